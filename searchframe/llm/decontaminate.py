"""Benchmark decontamination: test items that occur inside documents.

An item is contained in a document when at least ``threshold`` of its distinct five-word shingles
occur there. A document may be thousands of times longer than an item, so the search compares
containment and not resemblance:

1. Items are partitioned by size (number of distinct shingles, in powers of two). The MinHash
   sketch of an item holds its k smallest shingle hashes, and k comes from the partition's upper
   size u: k = floor((1 - threshold) * u) + 1. A document that contains the item lacks fewer than k
   of its shingles, so it has at least one of the sketch: no contained item is missed.
2. Documents that hold a sketch hash, and that have enough shingles for that item, are candidates.
3. Candidates are verified by counting the shingles themselves, as text.

Only SQL functions are used. Sketches are stored first, so that Spark knows their size and
broadcasts them only when they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchframe.llm.tables import read_table, stored
from searchframe.llm.words import shingle_hashes, shingle_texts, word_list

THRESHOLD = 0.8


def _needed(size: Column, threshold: float) -> Column:
    """The smallest number of shared shingles that reaches ``threshold``."""
    return F.ceil(size * F.lit(threshold) - F.lit(1e-9))


def item_sketches(items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(item_id, needed, hash): the MinHash sketch of every item of (item_id, hashes)."""
    size = F.size("hashes")
    upper = F.pow(F.lit(2), F.floor(F.log2(size)) + 1) - 1
    keep = F.floor(upper * F.lit(1 - threshold) + F.lit(1e-9)) + 1
    return items.select("item_id", _needed(size, threshold).alias("needed"),
                        F.explode(F.slice(F.array_sort("hashes"), 1, F.least(keep, size).cast("int"))).alias("hash"))


def contained_items(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows (doc_id, item_id, shared, item_shingles, containment), one for each contained item.

    A document with no contained item has no row. Null and empty texts hold nothing and are held
    by nothing. An item of one to four words has one shingle, its whole word sequence, which only a
    document of just those words has. Rows that repeat a doc_id are one document, and a null doc_id
    counts as a value; items that repeat an item_id are one item. Other columns are ignored.
    """
    words = docs.select("doc_id", word_list("text").alias("words"))
    items = stored(benchmark.select("item_id", word_list("text").alias("words"))
                   .select("item_id", F.explode(F.arrays_zip(shingle_texts("words").alias("text"),
                                                             shingle_hashes("words").alias("hash"))).alias("shingle"))
                   .groupBy("item_id").agg(F.collect_set("shingle.text").alias("shingles"),
                                           F.collect_set("shingle.hash").alias("hashes")), "decontaminate-items")
    sketches = stored(item_sketches(items, threshold), "decontaminate-sketches")
    hits = (words.select("doc_id", F.size("words").alias("n_words"), F.explode(shingle_hashes("words")).alias("hash"))
            .join(sketches, "hash").where(F.greatest(F.col("n_words") - 4, F.lit(1)) >= F.col("needed")))
    candidates = stored(hits.select("doc_id", "item_id").distinct(), "decontaminate-candidates")
    held = candidates.select(F.col("doc_id").alias("held_id")).distinct()
    shingles = (words.join(held, F.col("doc_id").eqNullSafe(F.col("held_id")), "left_semi")
                .select("doc_id", F.explode(F.array_distinct(shingle_texts("words"))).alias("shingle")))
    wanted = items.select("item_id", F.size("shingles").alias("item_shingles"), F.explode("shingles").alias("shingle"))
    shared = (shingles.join(wanted, "shingle").distinct()
              .groupBy("doc_id", "item_id", "item_shingles").agg(F.count("*").alias("shared")))
    return (shared.where(F.col("shared") >= _needed(F.col("item_shingles"), threshold))
            .select("doc_id", "item_id", "shared", "item_shingles",
                    (F.col("shared") / F.col("item_shingles")).alias("containment")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (document, benchmark item) pair of ``data_dir`` where the document holds the item."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
