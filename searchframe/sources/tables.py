"""Reading and writing Parquet tables.

A table is a folder of Parquet files. ``data_dir`` arguments name a folder holding one
``<table>.parquet`` per table. Writes go to a new path and never remove what is stored already. The
written table is read back so that later steps start from the stored schema and benefit from scan
pushdown. A table that is loaded again and again has a location instead (``replace_table``), which
keeps every load and names the current one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchframe.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole table with its stored schema.

    Every job starts here, so this also sets the session's time zone to UTC: days and hours of
    stored timestamps are UTC days and hours whatever zone the session was made with.
    """
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files of a table, from the beginning.

    The table is a folder of files or a single file; the latter is streamed from its parent folder
    by name, since Spark streams folders only.
    """
    table = scan_table(spark, data_dir, name)
    files = table.inputFiles()
    single = len(files) == 1 and files[0].endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(table.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(table_path(data_dir, name))


def scan_filtered(spark: SparkSession, location: str, predicate: Column) -> DataFrame:
    """Read the current table at ``location`` with a predicate applied at the source (it reaches PushedFilters)."""
    return current_table(spark, location).where(predicate)


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan out to ``searchframe.scan.partitions`` partitions before heavy per-row work.

    Off unless the session sets that option. It helps with files of a single row group, which Spark
    reads in one task each; large tables arrive in many splits and need no shuffle here.
    """
    partitions = int(df.sparkSession.conf.get("searchframe.scan.partitions", "0"))
    return df.repartition(partitions) if partitions else df


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key of a table whose rows with equal keys are identical copies."""
    return df.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` tuple.

    One aggregate of ``max(struct(order..., row...))``: partial aggregation runs before the
    shuffle, so a key holding a large share of the rows is reduced inside each map task.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others]).alias("_w")
    out = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return out.select(*keys, *[F.col("_w")[c].alias(c) for c in order + others]).select(*df.columns)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read the stored table back."""
    if partition_by:  # few files per partition value, with large values split over several tasks
        df = df.hint("rebalance", *partition_by)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Make ``df`` the whole content of the table at ``location`` and read it back.

    The load goes to a folder of its own and becomes current once it is complete, so a failed load
    changes nothing and readers of the earlier table are not disturbed. Earlier loads stay stored.
    """
    spark = df.sparkSession
    load = uuid.uuid4().hex
    df.write.parquet(os.path.join(location, "loads", load))
    entry = spark.range(1).select(F.lit(load).alias("load"), F.current_timestamp().alias("loaded_at"))
    entry.coalesce(1).write.mode("append").parquet(os.path.join(location, "history"))
    return current_table(spark, location)


def current_table(spark: SparkSession, location: str) -> DataFrame:
    """The latest complete load of the table at ``location``."""
    latest = spark.read.parquet(os.path.join(location, "history")).agg(F.max_by("load", "loaded_at")).first()[0]
    return spark.read.parquet(os.path.join(location, "loads", latest))


def write_keyed(df: DataFrame, location: str, key: str, order_by: Sequence[str] | None = None) -> DataFrame:
    """Make ``df`` the table at ``location``, with one row per ``key``, in place of any earlier one.

    Rows sharing a key are collapsed first: to the row with the largest ``order_by`` when given,
    otherwise to one of the (identical) copies. Rows are clustered by key inside each file so
    that row-group statistics make key lookups cheap.
    """
    keyed = latest_per_key(df, [key], list(order_by)) if order_by else one_row_per_key(df, [key])
    return replace_table(keyed.sortWithinPartitions(key), location)


def table_counts(spark: SparkSession, data_dir: str, names: Sequence[str]) -> DataFrame:
    """Row count per table, as one job over a union of count-only scans."""
    parts = [scan_table(spark, data_dir, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, parts)
