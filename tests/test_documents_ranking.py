"""Typed JSON loading with rejects, distributed row numbering and pages, aggregation edges."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from searchframe.operators import aggs
from searchframe.sources.documents import accepted_and_rejected, parse_once

# Made-up JSON bodies for the test, covering accepted and rejected shapes.
BODIES = [
    (1, 1, None, '{"name": "a", "price": 1.5, "in_stock": true, "created_at": "2024-01-15"}'),
    (1, 2, "7", '  {"price": "129.50", "in_stock": "false", "created_at": "2024-01-15T10:00:00Z", "colour": "x"}\n'),
    (1, 3, None, '{"price": "n/a"}'),
    (1, 4, None, '{"in_stock": "yes"}'),
    (1, 5, None, '{"in_stock": 1}'),
    (1, 6, None, '{"created_at": "2024-01-15 10:00:00"}'),
    (1, 7, None, '{"created_at": "15/01/2024"}'),
    (1, 8, None, '{"name": "trunc'),
    (1, 9, None, '[1, 2]'),
    (1, 10, None, ''),
    (1, 11, None, '{"name": 5}'),
    (1, 12, None, '{"name": null, "rating": 4, "description": "caf\\u00e9 "}'),
    (1, 12, None, '{"name": null, "rating": 4, "description": "caf\\u00e9 "}'),
]


def test_load_typed_accepts_and_rejects(spark):
    df = spark.createDataFrame(BODIES, "batch_id long, line_no long, doc_id string, body string")
    accepted, rejected = accepted_and_rejected(parse_once(df))
    acc = {r.line_no: r for r in accepted.collect()}
    rej = {r.line_no: r.reject_reason for r in rejected.collect()}
    assert set(acc) == {1, 2, 12}
    assert acc[1].price == 1.5 and acc[1].in_stock is True and acc[1].created_at == dt.datetime(2024, 1, 15)
    assert acc[2].price == 129.5 and acc[2].in_stock is False and acc[2].doc_id == "7"
    assert acc[2].created_at == dt.datetime(2024, 1, 15, 10)
    assert acc[12].name is None and acc[12].rating == 4.0 and acc[12].description == "café "
    assert rej == {3: "bad_price", 4: "bad_in_stock", 5: "bad_in_stock", 6: "bad_created_at",
                   7: "bad_created_at", 8: "not_object", 9: "not_object", 10: "not_object", 11: "bad_name"}


def test_range_and_histogram_edges(spark):
    df = spark.createDataFrame([(50.0, dt.datetime(2024, 1, 31, 23)), (None, None), (200.0, dt.datetime(2024, 3, 1)),
                                (49.99, dt.datetime(2024, 1, 1))], "price double, ts timestamp")
    ranges = {r.key: r.doc_count for r in aggs.range_buckets(df, "price", [(None, 50.0), (50.0, 200.0),
                                                                           (40.0, None), (500.0, 600.0)]).collect()}
    assert ranges == {"*-50.0": 1, "50.0-200.0": 1, "40.0-*": 3, "500.0-600.0": 0}
    hist = [(r.month, r.doc_count) for r in aggs.date_histogram(df, "ts").orderBy("month").collect()]
    assert hist == [(dt.date(2024, 1, 1), 2), (dt.date(2024, 2, 1), 0), (dt.date(2024, 3, 1), 1)]
    empty = df.where(F.lit(False))
    assert aggs.date_histogram(empty, "ts").count() == 0
    stats = aggs.metrics(empty, "price").collect()[0]
    assert stats["count"] == 0 and stats["sum"] == 0.0 and stats["avg"] is None
    facets = {(r.facet, r.key, r.metric): r.value for r in aggs.facets(
        empty.withColumn("category", F.lit("x")), "category", "price", 10, [(None, 500.0)]).collect()}
    assert facets[("price_stats", "", "count")] == 0.0 and facets[("price_ranges", "*-500.0", "doc_count")] == 0.0
