"""Structured Streaming log ingestion.

Lines of log files arrive as a stream; only files named ``*.log`` are kept. Each micro-batch runs
the same per-event pipeline as the batch jobs (JSON lifting, access parsing, event time,
geolocation as a stream-static join against the range table) and is written to a Parquet store
partitioned by day. The file sink and the checkpoint make a restart neither repeat nor lose
rows; there is no state, so no watermark is needed and a late event simply lands in the day it
happened. A second query reads the stored events as they arrive and prints them on the executors'
consoles, so no line is parsed twice.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchframe.operators.logparse import is_log_file
from searchframe.plans.logs import LINE_COLUMNS, events, hourly_traffic
from searchframe.session import run_dir, use_utc
from searchframe.sources.tables import scan_table, stream_table

FILES_PER_BATCH = 1000


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of ``*.log`` text files in ``folder`` as a stream, with their file name and ingest time.

    Files are read whole once they appear, so they should be finished (rotated) files. Spark does not
    number lines of text files, so ``line_no`` is null.
    """
    use_utc(spark)
    lines = spark.readStream.option("pathGlobFilter", "*.log").text(folder)
    return lines.select(F.col("_metadata.file_path").alias("source_file"), F.lit(None).cast("long").alias("line_no"),
                        F.col("value").alias("message"),
                        F.col("_metadata.file_modification_time").alias("ingest_time"))


def start_ingest(lines: DataFrame, ranges: DataFrame | None, out_dir: str, checkpoint_dir: str,
                 echo: bool = True, available_now: bool = True) -> list[StreamingQuery]:
    """Start the ingestion queries: the day-partitioned store and, optionally, the console echo.

    The echo prints every stored event in full, as one line of JSON, on the console of the executor
    that reads it; no event passes through the driver. With ``available_now`` it starts once the store
    holds all lines, and this function waits for that.
    """
    ev = events(lines.where(is_log_file()), ranges)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    store = (ev.writeStream.format("parquet").partitionBy("day")
             .option("checkpointLocation", os.path.join(checkpoint_dir, "store"))
             .trigger(**trigger).start(out_dir))
    if not echo:
        return [store]
    if available_now:
        store.awaitTermination()

    def echo_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                print("\n".join(batch["event"].to_pylist()), flush=True)
            yield batch.slice(0, 0)

    held = lines.sparkSession.readStream.schema(ev.schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(out_dir)
    printed = (held.select(F.to_json(F.struct("*")).alias("event")).mapInArrow(echo_events, "event string")
               .writeStream.format("noop")
               .option("checkpointLocation", os.path.join(checkpoint_dir, "echo"))
               .trigger(**trigger).start())
    return [store, printed]


def run_ingest(spark: SparkSession, data_dir: str, echo: bool = True) -> DataFrame:
    """Stream all lines of ``log_lines`` through the pipeline into a fresh store and read it back."""
    base = run_dir(spark, "log-ingest")
    lines = stream_table(spark, data_dir, "log_lines", FILES_PER_BATCH).select(*LINE_COLUMNS)
    ranges = scan_table(spark, data_dir, "geo_ranges")
    for q in start_ingest(lines, ranges, os.path.join(base, "events"), os.path.join(base, "checkpoints"), echo):
        q.awaitTermination()
    return spark.read.parquet(os.path.join(base, "events"))


def archive_log_folder(spark: SparkSession, folder: str, ranges: DataFrame | None, out_dir: str, checkpoint_dir: str,
                       ingest_time: dt.datetime | None = None) -> DataFrame:
    """Ingest the finished ``*.log`` text files of ``folder`` and report the stored traffic per hour.

    ``ingest_time`` replaces the files' modification times, which stand in for missing event times.
    """
    lines = read_log_files(spark, folder)
    if ingest_time is not None:
        lines = lines.withColumn("ingest_time", F.lit(ingest_time))
    for q in start_ingest(lines, ranges, out_dir, checkpoint_dir):
        q.awaitTermination()
    return hourly_traffic(spark.read.parquet(out_dir))


def stream_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line of ``*.log`` files, streamed from the start into a fresh store."""
    base = run_dir(spark, "log-lines")
    lines = stream_table(spark, data_dir, "log_lines", FILES_PER_BATCH).select(*LINE_COLUMNS).where(is_log_file())
    q = (lines.writeStream.format("parquet").option("checkpointLocation", os.path.join(base, "checkpoint"))
         .trigger(availableNow=True).start(os.path.join(base, "lines")))
    q.awaitTermination()
    return spark.read.parquet(os.path.join(base, "lines")).select(*LINE_COLUMNS)
