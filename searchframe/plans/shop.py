"""The shop's daily report over web traffic, sales, searches and catalog changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchframe.functions.scalars import round_half_up, strict_date
from searchframe.plans.logs import stored_events
from searchframe.plans.sales import sales
from searchframe.sources.tables import scan_table

COUNTS = ["requests", "server_errors", "visitors", "sales", "searches", "catalog_changes"]


def shop_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per UTC day on which anything happened.

    Each source is counted on its own first, so only a few rows a day meet.
    """
    def day(time: str) -> Column:
        return F.to_date(time).alias("day")

    per_client = stored_events(spark, data_dir, "response", "clientip").groupBy(day("event_time"), "clientip").agg(
        F.count("*").alias("n"), F.count_if(F.col("response") >= 500).alias("errors"))
    traffic = per_client.groupBy("day").agg(F.sum("n").alias("requests"), F.sum("errors").alias("server_errors"), F.count("clientip").alias("visitors"))
    sold = sales(spark, data_dir).withColumn("day", F.to_date(strict_date("sale_date"))).where("day is not null").groupBy("day").agg(
        F.count("*").alias("sales"), F.sum("amount").alias("revenue"))
    searches = scan_table(spark, data_dir, "search_queries").groupBy(day("issued_at")).agg(F.count("*").alias("searches"))
    changes = scan_table(spark, data_dir, "product_changes").select("seq", day("changed_at")).distinct().groupBy("day").agg(
        F.count("*").alias("catalog_changes"))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [traffic, sold, searches, changes])
    report = together.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS],
                                         F.coalesce(round_half_up(F.sum("revenue"), 2), F.lit(0.0)).alias("revenue"))
    return report.select("day", "requests", "server_errors", "visitors", "sales", "revenue", "searches", "catalog_changes")
