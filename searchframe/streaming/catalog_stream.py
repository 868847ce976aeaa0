"""Applying the catalog change feed as a stream of micro-batches.

The stored state is a table of change folds (``operators.changes.fold``): per key the latest reset and,
per field, the latest (order, value) that set it. The base table is the first fold, and every
micro-batch appends the fold of its own rows. Reading the state takes the ``max`` over all folds of a
key. That is associative, commutative and idempotent, so:

* a micro-batch writes only what it changes, and never rewrites the catalog;
* a late change with a smaller seq than changes already applied still lands correctly;
* a micro-batch that runs again after a failure, or a second stream over the same feed, changes nothing.

``compact_state`` writes the merged folds as a new state when there are many small ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from searchframe.operators import changes as C
from searchframe.session import run_dir
from searchframe.sources.tables import scan_table, stream_table

FILES_PER_BATCH = 1000


def init_state(base: DataFrame, state_dir: str) -> None:
    """Store the base table's fold. Doing it again is harmless."""
    C.fold(C.base_actions(base)).write.mode("append").parquet(state_dir)


def append_batch(state_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that appends the fold of one micro-batch of feed rows."""
    def append(batch: DataFrame, batch_id: int) -> None:
        C.fold(C.feed_actions(batch)).write.mode("append").parquet(state_dir)
    return append


def latest_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state of every key after all stored folds."""
    return C.merge_folds(spark.read.parquet(state_dir))


def compact_state(spark: SparkSession, state_dir: str, new_dir: str) -> None:
    """Write the merged state to ``new_dir``, for streams to go on with; the old one stays."""
    latest_state(spark, state_dir).write.parquet(new_dir)


def start_change_stream(spark: SparkSession, feed: DataFrame, state_dir: str, checkpoint_dir: str,
                        available_now: bool = True):
    """Start merging the streaming ``feed`` into the state stored under ``state_dir``."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (feed.writeStream.foreachBatch(append_batch(state_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(**trigger).start())


def run_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``product_changes`` into a stored copy of ``products``; return the final catalog."""
    base = run_dir(spark, "catalog-stream")
    state_dir = os.path.join(base, "state")
    init_state(scan_table(spark, data_dir, "products"), state_dir)
    feed = stream_table(spark, data_dir, "product_changes", FILES_PER_BATCH)
    start_change_stream(spark, feed, state_dir, os.path.join(base, "checkpoint")).awaitTermination()
    return C.materialize(latest_state(spark, state_dir))
