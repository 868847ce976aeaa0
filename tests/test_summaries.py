"""Daily summaries, nested ranges and combined reports against plain Python on the given tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from searchframe.operators.nested_ranges import locate_narrowest
from searchframe.plans import catalog, shop
from searchframe.plans.logs import log_parse_quality, log_search_day_range, stored_events


@pytest.fixture(scope="module")
def folder(odd_dir):
    return odd_dir


@pytest.fixture(scope="module")
def events(spark, folder):
    """All events in plain rows."""
    fields = F.col("fields")
    return stored_events(spark, folder, "clientip", "request", "response", fields["service"].alias("service"),
                         fields["latency_ms"].alias("latency")).collect()


def test_the_narrowest_range_wins(spark):
    rng = random.Random(2)
    ranges = [(f, f + rng.choice([0, 3, 250, 70_000, 300_000]), rng.randrange(3), f"r{i}") for i, f in
              enumerate(rng.randrange(10 << 24, (10 << 24) + 200_000) for _ in range(150))]
    ranges += [(0, (1 << 32) - 1, 9, "everywhere"), (ranges[0][0], ranges[0][1], 9, "beaten"), (5, 4, 0, "empty")]
    addresses = [rng.randrange(10 << 24, (10 << 24) + 400_000) for _ in range(400)] + [r[0] for r in ranges[:50]] + [r[1] for r in ranges[:50]]
    rows = [(i, ".".join(str(a >> s & 255) for s in (24, 16, 8, 0))) for i, a in enumerate(addresses)] + [(-1, None), (-2, "host.example"), (-3, "::1")]
    got = locate_narrowest(spark.createDataFrame(rows, "id long, clientip string"),
                           spark.createDataFrame(ranges, "ip_from long, ip_to long, priority int, place string"), ["place"]).collect()
    assert len(got) == len(rows)
    ties = defaultdict(set)
    for f, t, p, place in ranges:
        ties[f, t, p].add(place)
    for r in got:
        holding = [(t - f, f, p, t) for f, t, p, _ in ranges if r.id >= 0 and f <= addresses[r.id] <= t]
        if not holding:
            assert (r.ip_from, r.ip_to, r.place) == (None, None, None)
        else:
            _, f, p, t = min(holding)
            assert (r.ip_from, r.ip_to) == (f, t) and r.place in ties[f, t, p]


def test_daily_report(spark, folder, events):
    report: dict = defaultdict(lambda: [0, 0, set(), 0, Decimal(0), 0, 0])
    for e in events:
        row = report[e.event_time.date()]
        row[0] += 1
        row[1] += (e.response or 0) >= 500
        row[2] |= {e.clientip} - {None}
    for s in pd.read_parquet(f"{folder}/purchases.parquet").drop_duplicates("sale_id").itertuples():
        try:
            day = dt.date.fromisoformat(s.sale_date) if len(s.sale_date) == 10 else None
        except ValueError:
            continue
        if day:
            report[day][3] += 1
            report[day][4] += Decimal(str(s.price)) * s.quantity
    for t in pd.read_parquet(f"{folder}/search_queries.parquet").issued_at:
        report[t.date()][5] += 1
    for t in pd.read_parquet(f"{folder}/product_changes.parquet").drop_duplicates("seq").changed_at:
        report[t.date()][6] += 1
    want = {(day, a, b, len(c), d, float(e.quantize(Decimal("0.01"), ROUND_HALF_UP)), f, g) for day, (a, b, c, d, e, f, g) in report.items()}
    assert {tuple(r) for r in shop.shop_daily_report(spark, folder).collect()} == want


def test_rows_of_filters_facets_and_log_reports(spark, odd_dir, events):
    products = pd.read_parquet(f"{odd_dir}/products.parquet")
    created = products.created_at.dt.tz_localize(None) if products.created_at.dt.tz else products.created_at
    dated = products[(created >= "2024-02-01") & (created < "2024-03-02")]
    assert {r.doc_key for r in catalog.product_filter_date_range(spark, odd_dir).collect()} == set(dated.doc_key)
    largest = Counter(products.category.dropna()).most_common(1)[0]
    assert {str(largest[0]), float(largest[1])} & {float(v) if isinstance(v, (int, float)) else v for r in catalog.agg_facets(spark, odd_dir).collect() for v in r}
    hits = {(r.source_file, r.line_no) for r in log_search_day_range(spark, odd_dir).collect()}
    words = {(e.source_file, e.line_no) for e in events if "2025.03.10" <= e.day <= "2025.03.12" and "checkout" in (e.request or "").lower()}
    assert hits <= words and hits
    lines = pd.read_parquet(f"{odd_dir}/log_lines.parquet").drop_duplicates(["source_file", "line_no"]).groupby("source_file").size()
    quality = log_parse_quality(spark, odd_dir).collect()
    assert {r.source_file: r.lines for r in quality} == lines.to_dict()
    assert all(r.lines == r.json_lines + r.access_lines + r.unparsed_lines for r in quality)
