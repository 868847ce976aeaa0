"""Sharding by fixed virtual slots.

Records are hashed into a fixed number of slots, and a stored map sends slots to shards. Only the
map changes when shards are added or grow uneven: rebalancing edits the entries of a few slots and
stores the result as the next version, so most records stay where they are.

The driver handles one number for each slot and never a record. The slot count bounds that table at
any corpus size; raise it when a slot (total bytes / slots) becomes too large to move.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchframe.llm.tables import read_table
from searchframe.session import run_dir

SLOTS = 8192
SHARDS = 8
MAP_SCHEMA = "version int, virtual_slot int, shard int"


def slot_of(slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from its doc_id and text."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")


def measured(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot): what sharding needs to know of each record."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), slot_of(slots).alias("virtual_slot"))


def rebalance(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """The edited map: slots leave shards that hold more than their even part of the bytes.

    A shard keeps its largest slots as far as they fit into the even part. The others, and slots
    without a shard, go from the largest down to the shard with the fewest bytes at that moment.
    """
    current = current or {}
    even = sum(slot_bytes.values()) / shards
    by_size = sorted(slot_bytes, key=lambda s: (-slot_bytes[s], s))
    load: dict[int, int] = defaultdict(int)
    edited, moving = {}, []
    for slot in by_size:
        home = current.get(slot)
        if home is not None and home < shards and load[home] + slot_bytes[slot] <= even:
            edited[slot] = home
            load[home] += slot_bytes[slot]
        else:
            moving.append(slot)
    lightest = [(load[s], s) for s in range(shards)]
    heapq.heapify(lightest)
    for slot in moving:
        held, shard = heapq.heappop(lightest)
        edited[slot] = shard
        heapq.heappush(lightest, (held + slot_bytes[slot], shard))
    return edited


class SlotMap:
    """The versioned slot-to-shard map, stored as a Parquet table with one folder per version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def store(self, version: int, shard_of: dict[int, int]) -> None:
        """Add a version; earlier ones stay readable. Storing a version twice is an error."""
        rows = [(version, slot, shard) for slot, shard in sorted(shard_of.items())]
        self.spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{self.path}/v{version:06d}")

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema(MAP_SCHEMA).parquet(f"{self.path}/v{version:06d}")


def bytes_by_slot(records: DataFrame, slots: int = SLOTS) -> dict[int, int]:
    """Bytes in every slot, empty ones included: ``slots`` numbers, whatever the corpus size."""
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()
    return dict.fromkeys(range(slots), 0) | {r.virtual_slot: r.bytes for r in sums}


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add shard, and slot: the record's place in its shard, without gaps from 0.

    Places run through a shard's virtual slots in order. Counts per slot give each slot its offset,
    so numbering sorts one virtual slot at a time and never a whole shard.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("n")).join(F.broadcast(slot_map), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (records.withColumn("place", F.row_number().over(inside) - 1)
            .join(F.broadcast(offsets), "virtual_slot")  # one row a slot
            .withColumn("slot", (F.col("place") + F.col("offset")).cast("long")).drop("place", "offset"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Place every record in a shard so that shards hold nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law ('bytes'), shard, slot
    (place in the shard), grown_shard (null under this law) and virtual_slot. A null text has size 1.
    Every input row has one output row, repeated rows and null ids included; equal rows share a
    virtual slot. Other columns are ignored.
    """
    spark = docs.sparkSession
    records = measured(docs, slots)
    slot_map = SlotMap(spark, run_dir(spark, "slot-map"))
    slot_map.store(1, {slot: slot * shards // slots for slot in range(slots)})
    start = {r.virtual_slot: r.shard for r in slot_map.read(1).collect()}
    slot_map.store(2, rebalance(bytes_by_slot(records, slots), shards, start))
    return place(records, slot_map.read(2).select("virtual_slot", "shard")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards 0 to 7 for every row of ``documents``."""
    return shard_documents(read_table(spark, data_dir, "documents"))
