"""Strict JSON objects, log reports and text queries against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from searchframe.functions.json import json_object
from searchframe.functions.text import token_sequence
from searchframe.plans import catalog, catalog_jobs, logs
from searchframe.plans.logs import LINE_COLUMNS, events
from searchframe.sources.documents import FIELD_NAMES, load_inferred
from searchframe.sources.tables import scan_table


def test_only_whole_json_objects_are_accepted(spark):
    texts = {'{"a":1}': True, ' \n{"a":{"b":[1]}} ': True, "{}": True, '{"a":1} {"b":2}': False, '{"a":1}x}': False, '{"a":1}}': False,
             '{"a":1},{"b":2}': False, '{"a":1},"end",{"b":1}': False, "[1]": False, "1": False, "": False, '{"a":': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_object(F.col("t")).isNotNull().alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_other_text_costs_less_than_objects(spark, tmp_path):
    """Most log lines are no JSON; telling so must not cost a failed parse."""
    padding = F.repeat(F.lit("ab "), 50)
    lines = {"plain": F.concat(F.col("id").cast("string"), F.lit(" - "), padding), "object": F.format_string('{"a": %d, "b": "%s"}', "id", padding)}
    for name, line in lines.items():
        spark.range(200_000).select(line.alias("t")).write.parquet(str(tmp_path / name))

    def seconds(name: str) -> float:
        began = time.perf_counter()
        spark.read.parquet(str(tmp_path / name)).select(json_object(F.col("t"))).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - began

    took = {name: min(seconds(name) for _ in range(4)) for name in lines}
    assert took["plain"] < took["object"]


def test_inferred_fields_with_awkward_names(spark):
    bodies = spark.createDataFrame([(1, 1, "k", '{"doc_id": "x", "a.b": 5, "price": 2.5}'), (1, 2, None, '{"price": 3}')],
                                   "batch_id long, line_no long, doc_id string, body string")
    rows = {r.line_no: r for r in load_inferred(bodies).collect()}
    assert rows[1].doc_id == "k" and rows[1].body_doc_id == "x" and rows[1]["a.b"] == 5 and rows[2]["a.b"] is None


def first_events(spark, data_dir):
    """One event per line of a *.log file, the earliest delivery, picked in plain Python."""
    lines = scan_table(spark, data_dir, "log_lines").select(*LINE_COLUMNS)
    best = {}
    for e in events(lines, scan_table(spark, data_dir, "geo_ranges")).collect():
        key = (e.source_file, e.line_no)
        if e.source_file.endswith(".log") and (key not in best or e.ingest_time < best[key].ingest_time):
            best[key] = e
    return list(best.values())


def test_log_reports_equal_plain_python(spark, odd_dir):
    found = first_events(spark, odd_dir)
    traffic, late, hours, clients = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0]), Counter(), defaultdict(Counter)
    countries, services = defaultdict(lambda: [0, set(), 0]), defaultdict(lambda: [0, 0])
    for e in found:
        kind = "none" if e.response is None else f"{str(e.response)[0]}xx"
        traffic[e.day, kind][0] += 1
        traffic[e.day, kind][1] += e.bytes or 0
        late[e.day][0] += 1
        late[e.day][1] += e.ingest_time - e.event_time > dt.timedelta(hours=1)
        if (e.response or 0) >= 500:
            hours[e.event_time.replace(minute=0, second=0, microsecond=0)] += 1
        if e.clientip is not None:
            clients[e.day][e.clientip] += 1
        if e.geoip:
            place = countries[e.geoip.country]
            place[0] += 1
            place[1].add(e.clientip)
            place[2] += e.bytes or 0
        if (e.fields or {}).get("service") is not None:
            services[e.day, e.fields["service"]][0] += 1
            services[e.day, e.fields["service"]][1] += e.fields.get("level") == "error"
    assert {(r[0], r[1]): [r[2], r[3]] for r in logs.log_daily_traffic(spark, odd_dir).collect()} == traffic
    assert {r[0]: [r[1], r[2]] for r in logs.log_late_arrivals(spark, odd_dir).collect()} == late
    assert {r.hour: r.errors for r in logs.log_error_histogram(spark, odd_dir).collect() if r.errors} == hours
    top = {(r.day, r["rank"]): (r.clientip, r.events) for r in logs.log_top_clients(spark, odd_dir).collect()}
    assert top == {(d, i): c for d, n in clients.items() for i, c in enumerate(sorted(n.items(), key=lambda c: (-c[1], c[0]))[:10], 1)}
    assert {r[0]: [r[1], r[2], r[3]] for r in logs.log_country_traffic(spark, odd_dir).collect()} == {c: [n, len(s), b] for c, (n, s, b) in countries.items()}
    assert {(r.day, r.service): [r.requests, r.errors] for r in logs.log_status_by_service(spark, odd_dir).collect()} == services


def test_days_are_utc_in_any_session(spark, odd_dir):
    want = sorted(map(tuple, catalog.agg_date_histogram(spark, odd_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert sorted(map(tuple, catalog.agg_date_histogram(spark, odd_dir).collect())) == want


def test_phrase_scores_equal_plain_python(spark, odd_dir):
    docs = [(r.doc_key, token_sequence(r.description), r.price) for r in scan_table(spark, odd_dir, "products").collect()]
    pairs = Counter(p for _, t, _ in docs for p in set(zip(t, t[1:])))
    phrase = pairs.most_common(1)[0][0]
    full = [t for _, t, _ in docs if t]
    mean = sum(map(len, full)) / len(full)
    weight = sum(math.log(1 + (len(full) - n + 0.5) / (n + 0.5)) for n in (sum(w in t for t in full) for w in phrase))
    want = {}
    for key, t, _ in docs:
        if tf := sum(p == phrase for p in zip(t, t[1:])):
            want[key] = weight * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(t) / mean))
    got = {r.doc_key: r.score for r in catalog.text_phrase_match(spark, odd_dir, " ".join(phrase)).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k]) for k in want) and want
    ranges = {r.key: r.doc_count for r in catalog.search_facet_ranges(spark, odd_dir, phrase[0]).collect()}
    assert ranges["*-200.0"] == sum(phrase[0] in t and p is not None and p < 200 for _, t, p in docs) and len(ranges) == 4


def test_replay_diff_equals_plain_python(spark, odd_dir):
    before = {r.doc_key: r for r in scan_table(spark, odd_dir, "products").collect()}
    after = {r.doc_key: r for r in catalog_jobs.catalog_apply_changes(spark, odd_dir).collect()}
    want = {k: ("removed", []) for k in before.keys() - after.keys()} | {k: ("added", []) for k in after.keys() - before.keys()}
    for k in before.keys() & after.keys():
        if fields := [f for f in FIELD_NAMES if before[k][f] != after[k][f]]:
            want[k] = ("changed", fields)
    assert {r.doc_key: (r.change, r.changed_fields) for r in catalog_jobs.catalog_replay_diff(spark, odd_dir).collect()} == want


def test_phrase_in_a_very_long_text(spark, tmp_path):
    """The text is tokenised a fixed number of times, not once for each of its words."""
    text = " ".join(f"w{i}" for i in range(20_000)) + " blue lamp"  # made-up words
    spark.createDataFrame([("a", text), ("b", "lamp blue")], "doc_key string, description string").write.parquet(f"{tmp_path}/products.parquet")
    began = time.monotonic()
    assert [r.doc_key for r in catalog.text_phrase_match(spark, str(tmp_path), "Blue lamp").collect()] == ["a"]
    assert time.monotonic() - began < 15
