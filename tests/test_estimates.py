"""Approximate distinct counts stay within their error bounds of the exact values."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from searchframe.plans import catalog, logs


def _bound(true: int) -> float:
    return 0.01 if true <= 1000 else 0.05


def test_distinct_names_estimate(spark, sf001):
    true = pd.read_parquet(f"{sf001}/products.parquet").name.dropna().nunique()
    est = catalog.agg_cardinality_approx(spark, sf001).collect()[0][0]
    assert abs(est - true) <= _bound(true) * true


def test_distinct_clients_per_day(spark, sf001):
    lines = logs.log_lines(spark, sf001).where(F.col("source_file").endswith(".log"))
    exact = {r.day: r.n for r in logs.events(lines, None).groupBy("day").agg(
        F.count_distinct("clientip").alias("n")).collect()}
    est = {r.day: r.clients_estimate for r in logs.log_distinct_clients_approx(spark, sf001).collect()}
    assert set(est) == set(exact)
    for day, true in exact.items():
        assert abs(est[day] - true) <= _bound(true) * true, day
