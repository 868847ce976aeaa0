"""Bucket and metric aggregations over a DataFrame.

Each function is one aggregate plan: partial aggregation runs in the map tasks, so a bucket
holding a large share of the rows costs no more than any other. Buckets skip null keys, metrics
skip null values, and an empty sum is 0 rather than null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _num(x: float | None) -> str:
    return "*" if x is None else repr(float(x))


def range_key(lo: float | None, hi: float | None) -> str:
    """Bucket key of a range: ``from-to``, ``*`` for an open end, shortest decimal form."""
    return f"{_num(lo)}-{_num(hi)}"


def count_all(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("doc_count"))


def top_terms(df: DataFrame, field: str, size: int = 10) -> DataFrame:
    """The ``size`` largest buckets of exact non-null values: (rank, key, doc_count).

    Ordered by count descending, then key ascending (byte order). The top-k runs as
    ``TakeOrderedAndProject`` on the per-value counts, and the rank is numbered on at most
    ``size`` rows.
    """
    counts = (df.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("key"))
              .agg(F.count(F.lit(1)).alias("doc_count")))
    top = counts.orderBy(F.desc("doc_count"), F.asc("key")).limit(size)
    w = Window.orderBy(F.desc("doc_count"), F.asc("key"))
    return top.select(F.row_number().over(w).alias("rank"), "key", "doc_count")


def metrics(df: DataFrame, field: str, names: Sequence[str] = ("count", "min", "max", "avg", "sum"),
            prefix: str = "", suffix: str = "") -> DataFrame:
    """Single-value metrics over the non-null values of ``field``."""
    c = F.col(field)
    exprs = {
        "count": F.count(c),
        "min": F.min(c),
        "max": F.max(c),
        "avg": F.avg(c),
        "sum": F.coalesce(F.sum(c), F.lit(0.0)),
    }
    return df.agg(*[exprs[n].alias(f"{prefix}{n}{suffix}") for n in names])


def extended_stats(df: DataFrame, field: str, sigma: float = 2.0) -> DataFrame:
    """Stats plus sum of squares, population and sample variance and deviation, and bounds."""
    c = F.col(field)
    base = df.agg(
        F.count(c).alias("count"), F.min(c).alias("min"), F.max(c).alias("max"), F.avg(c).alias("avg"),
        F.coalesce(F.sum(c), F.lit(0.0)).alias("sum"),
        F.coalesce(F.sum(c * c), F.lit(0.0)).alias("sum_of_squares"),
        F.var_pop(c).alias("variance"), F.var_samp(c).alias("variance_sample"),
        F.stddev_pop(c).alias("std_deviation"), F.stddev_samp(c).alias("std_deviation_sample"),
    )
    return base.withColumns({
        "variance_sample": F.when(F.col("count") >= 2, F.col("variance_sample")),
        "std_deviation_sample": F.when(F.col("count") >= 2, F.col("std_deviation_sample")),
        "std_upper": F.col("avg") + F.lit(sigma) * F.col("std_deviation"),
        "std_lower": F.col("avg") - F.lit(sigma) * F.col("std_deviation"),
    })


def range_buckets(df: DataFrame, field: str, ranges: Sequence[tuple[float | None, float | None]]) -> DataFrame:
    """Counts per ``[from, to)`` range, open ends as None, overlapping and empty ranges kept.

    One aggregate with a ``count_if`` per range (a row can count in several ranges), reshaped to
    one row per range: (key, range_from, range_to, doc_count).
    """
    c = F.col(field)
    aggs = []
    for i, (lo, hi) in enumerate(ranges):
        cond = c.isNotNull()
        if lo is not None:
            cond = cond & (c >= F.lit(float(lo)))
        if hi is not None:
            cond = cond & (c < F.lit(float(hi)))
        aggs.append(F.count_if(cond).alias(f"r{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(range_key(lo, hi)).alias("key"),
                     F.lit(None if lo is None else float(lo)).cast("double").alias("range_from"),
                     F.lit(None if hi is None else float(hi)).cast("double").alias("range_to"),
                     F.col(f"r{i}").alias("doc_count"))
            for i, (lo, hi) in enumerate(ranges)]
    return wide.select(F.inline(F.array(*rows)))


def fill_times(counts: DataFrame, bucket: str, unit: str) -> DataFrame:
    """Add the missing times between the first and last ``bucket``, one per ``unit``, with zeros.

    The range of a single bounds row is exploded, so its size is the number of buckets, not of rows.
    """
    bounds = counts.agg(F.min(bucket).alias("lo"), F.max(bucket).alias("hi")).where(F.col("lo").isNotNull())
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL 1 {unit.upper()}"))).alias(bucket))
    values = [c for c in counts.columns if c != bucket]
    return calendar.join(counts, bucket, "left").select(bucket, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in values])


def date_histogram(df: DataFrame, field: str, unit: str = "month", out: str = "month",
                   count_name: str = "doc_count") -> DataFrame:
    """Counts per calendar ``unit`` (UTC) with empty buckets between first and last filled in.

    Buckets are dates, or times when the unit is shorter than a day.
    """
    bucket = F.date_trunc(unit, F.col(field))
    if unit not in ("hour", "minute", "second"):
        bucket = F.to_date(bucket)
    counts = (df.where(F.col(field).isNotNull()).groupBy(bucket.alias(out))
              .agg(F.count(F.lit(1)).alias(count_name)))
    return fill_times(counts, out, unit)


def terms_with_metrics(df: DataFrame, field: str, size: int, metric_exprs: dict[str, Column]) -> DataFrame:
    """The ``size`` largest buckets with child metrics, computed in the same aggregate."""
    agg = (df.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("key"))
           .agg(F.count(F.lit(1)).alias("doc_count"), *[e.alias(n) for n, e in metric_exprs.items()]))
    return agg.orderBy(F.desc("doc_count"), F.asc("key")).limit(size)


def filter_bucket(df: DataFrame, predicate: Column, field: str) -> DataFrame:
    """One bucket defined by a predicate, with its row count and mean of ``field``."""
    p = F.coalesce(predicate, F.lit(False))
    return df.agg(F.count_if(p).alias("doc_count"), F.avg(F.when(p, F.col(field))).alias(f"avg_{field}"))


def top_hits(df: DataFrame, bucket_field: str, size_buckets: int, hits: int,
             order: Sequence[Column], project: Sequence[str]) -> DataFrame:
    """The first ``hits`` rows of each of the ``size_buckets`` largest buckets.

    The bucket list has at most ``size_buckets`` rows, so it is broadcast. The per-bucket limit
    is a ``row_number`` filter, which Spark plans as a ``WindowGroupLimit`` both before and after
    the shuffle: each map task forwards at most ``hits`` rows per bucket, however large it is.
    """
    buckets = top_terms(df, bucket_field, size_buckets).select(F.col("key").alias(bucket_field))
    inside = df.join(F.broadcast(buckets), bucket_field, "inner")
    w = Window.partitionBy(bucket_field).orderBy(*order)
    ranked = inside.withColumn("hit_rank", F.row_number().over(w)).where(F.col("hit_rank") <= hits)
    return ranked.select(bucket_field, "hit_rank", *project)


def cardinality(field: str, exact: bool = True, rsd: float = 0.005) -> Column:
    """Distinct non-null values: exact by default, else a HyperLogLog++ estimate with relative
    standard deviation ``rsd`` (0.005 keeps small counts within a fraction of a percent)."""
    c = F.col(field)
    return F.count_distinct(c) if exact else F.approx_count_distinct(c, rsd)


def facets(df: DataFrame, term_field: str, num_field: str, size: int,
           ranges: Sequence[tuple[float | None, float | None]]) -> DataFrame:
    """Sibling facets in one job: top terms, numeric stats and range counts.

    Output rows are (facet, key, metric, value). Everything derives from a single per-term
    aggregate: the term facet takes its largest buckets, while the stats and range facets
    re-aggregate its few rows. Both branches share one shuffle (Spark reuses the identical
    exchange), and the global re-aggregation always yields a row, so an empty input still
    reports zero counts.
    """
    c = F.col(num_field)
    range_aggs = []
    for i, (lo, hi) in enumerate(ranges):
        cond = c.isNotNull()
        if lo is not None:
            cond = cond & (c >= F.lit(float(lo)))
        if hi is not None:
            cond = cond & (c < F.lit(float(hi)))
        range_aggs.append(F.count_if(cond).alias(f"r{i}"))
    per_term = df.groupBy(F.col(term_field).alias("key")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(c).alias("cnt"), F.sum(c).alias("sm"),
        F.min(c).alias("mn"), F.max(c).alias("mx"), *range_aggs)
    terms_rows = (per_term.where(F.col("key").isNotNull())
                  .orderBy(F.desc("rows"), F.asc("key")).limit(size)
                  .select(F.lit("categories").alias("facet"), "key", F.lit("doc_count").alias("metric"),
                          F.col("rows").cast("double").alias("value")))
    total = per_term.agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias("count"), F.min("mn").alias("min"),
                         F.max("mx").alias("max"), F.coalesce(F.sum("sm"), F.lit(0.0)).alias("sum"),
                         *[F.coalesce(F.sum(f"r{i}"), F.lit(0)).alias(f"r{i}") for i in range(len(ranges))])
    total = total.withColumn("avg", F.when(F.col("count") > 0, F.col("sum") / F.col("count")))

    def row(facet: str, key: str, metric: str, value: Column) -> Column:
        return F.struct(F.lit(facet).alias("facet"), F.lit(key).alias("key"),
                        F.lit(metric).alias("metric"), value.cast("double").alias("value"))

    stat_rows = [row("price_stats", "", m, F.col(m)) for m in ("count", "min", "max", "avg", "sum")]
    range_rows = [row("price_ranges", range_key(lo, hi), "doc_count", F.col(f"r{i}"))
                  for i, (lo, hi) in enumerate(ranges)]
    global_rows = total.select(F.inline(F.array(*stat_rows, *range_rows)))
    return terms_rows.unionByName(global_rows)
