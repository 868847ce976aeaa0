"""Workload-wide jobs that read every table of the search and reporting workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchframe.sources.tables import table_counts as count_tables

WORKLOAD_TABLES = ["products", "product_changes", "doc_bodies", "employees", "purchases", "log_lines",
                   "geo_ranges", "search_queries"]


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per workload table (repeats included), all counted in one job."""
    return count_tables(spark, data_dir, WORKLOAD_TABLES)
