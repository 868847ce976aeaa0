"""Boolean requests, spelling suggestions, client visits and hourly traffic against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from searchframe.operators.bool_search import Equals, Matches, Request, bool_search
from searchframe.plans import catalog, logs
from searchframe.sources.tables import scan_table

from . import brute
from .test_json_and_reports import first_events


@pytest.fixture(scope="module")
def products(spark, odd_dir):
    return [r.asDict() for r in scan_table(spark, odd_dir, "products").collect()]


def test_bool_requests_equal_plain_python(spark, odd_dir, products):
    def text(field, word):
        return brute.bm25_scores({i: brute.tokens(p[field]) for i, p in enumerate(products)}, [word])

    laptop, lamp, speaker = text("description", "laptop"), text("name", "lamp"), text("description", "speaker")
    given = [p["category"] for p in products if p["category"] is not None]
    n = given.count("kitchen")
    rarity = math.log(1 + (len(given) - n + 0.5) / (n + 0.5))
    want = Counter()
    for i, p in enumerate(products):
        kitchen = p["category"] == "kitchen"
        if kitchen and p["in_stock"] is not False and (p["price"] or 0) >= 500:
            want["mixed", p["doc_key"], round(rarity + laptop.get(i, 0), 6)] += 1
        if i in lamp or i in speaker:
            want["optional", p["doc_key"], round(lamp.get(i, 0) + speaker.get(i, 0), 6)] += 1
        if p["in_stock"]:
            want["filtered", p["doc_key"], round(speaker.get(i, 0), 6)] += 1
        if not kitchen:
            want["excluded", p["doc_key"], 0.0] += 1
    got = Counter((r.request, r.doc_key, round(r.score, 6)) for r in catalog.search_bool_requests(spark, odd_dir).collect())
    assert got == want and {k[0] for k in want} == {"mixed", "optional", "filtered", "excluded"}


def test_bool_search_clause_rules(spark):
    docs = spark.createDataFrame([("a", "red lamp", 5.0), ("b", "red", None), ("c", None, 1.0)], "k string, t string, p double")
    requests = {
        "all": Request(),
        "should only": Request(should=(Matches("t", "lamp"), F.col("p") < 2)),
        "should beside filter": Request(should=(F.col("p") > 2,), filter=(Matches("t", "RED"),)),
        "null passes must_not": Request(must_not=(F.col("p") > 2,)),
        "no words": Request(must=(Matches("t", "--"),)),
        "value": Request(filter=(Equals("t", "red"),)),
    }
    got = defaultdict(dict)
    for r in bool_search(docs, "k", requests).collect():
        got[r.request][r.k] = r.score
    assert got["all"] == {"a": 0, "b": 0, "c": 0} and set(got["should only"]) == {"a", "c"}
    assert got["should only"]["c"] == 1 and got["should beside filter"] == {"a": 1, "b": 0}
    assert set(got["null passes must_not"]) == {"b", "c"} and "no words" not in got and got["value"] == {"b": 0}
    assert bool_search(docs, "k", {}).count() == 0


def visits(events):
    """Runs of (client, time, bytes) events with at most half an hour between neighbours."""
    out = []
    for client, time, size in sorted(events, key=lambda e: e[:2]):
        if out and out[-1][0] == client and time - out[-1][2] <= dt.timedelta(minutes=30):
            out[-1][2:] = time, out[-1][3] + 1, out[-1][4] + (size or 0)
        else:
            out.append([client, time, time, 1, size or 0])
    return sorted(map(tuple, out))


def test_client_sessions_and_hours_equal_plain_python(spark, odd_dir):
    found = first_events(spark, odd_dir)
    want = visits([(e.clientip, e.event_time, e.bytes) for e in found if e.clientip is not None])
    assert sorted(map(tuple, logs.log_client_sessions(spark, odd_dir).collect())) == want
    hours = defaultdict(list)
    for e in found:
        hours[e.event_time.replace(minute=0, second=0, microsecond=0)].append(e)
    events = logs.stored_events(spark, odd_dir, "clientip", "bytes", "response", "format", with_geo=True)
    rows = logs.hourly_traffic(events).collect()
    assert len(rows) == (max(hours) - min(hours)) / dt.timedelta(hours=1) + 1
    for r in rows:
        es = hours.get(r.hour, [])
        formats = Counter(e.format for e in es)
        assert tuple(r)[1:] == (len(es), formats["json"], formats["access"], formats["unparsed"],
                                sum((e.response or 0) >= 500 for e in es), len({e.clientip for e in es} - {None}),
                                sum(e.geoip is not None for e in es), sum(e.bytes or 0 for e in es))


def test_session_gap_is_inclusive(spark):
    start = dt.datetime(2025, 3, 1, 23, 50)
    times = [start, start + dt.timedelta(minutes=30), start + dt.timedelta(minutes=60, microseconds=1)]
    events = spark.createDataFrame([("a", t, None) for t in times] + [(None, start, 1)], "clientip string, event_time timestamp, bytes long")
    got = sorted(map(tuple, logs.client_sessions(events).collect()))
    assert got == [("a", times[0], times[1], 2, 0), ("a", times[2], times[2], 1, 0)]
