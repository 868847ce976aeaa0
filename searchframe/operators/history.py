"""Every version of every document, from one replay of a change feed.

The state of a document after an action is the latest value set for each of its fields. It is worked
out inside (key, order bucket) groups, each of which starts from the state that all earlier buckets of
the key left behind. So a key with a large part of the feed is spread over its buckets, and no task
sorts all of its actions. Numbering the versions and finding their ends works the same way.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchframe.operators.changes import MIN_ORDER, fold, materialize
from searchframe.sources.documents import FIELD_NAMES
from searchframe.sources.tables import write_table

BUCKET_SIZE = 1 << 16


def _carried(actions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """For each (doc_key, bucket), the document that the key's earlier buckets leave, if one exists then."""
    parts = ("last_reset", *fields)
    earlier = Window.partitionBy("doc_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    state = fold(actions, fields, by=("doc_key", "bucket"))
    before = state.select("doc_key", "bucket", *[F.max(c).over(earlier).alias(c) for c in parts])
    return materialize(before, fields, by=("doc_key", "bucket"))


def version_changes(actions: DataFrame, fields: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """The actions that start or end a version: doc_key, bucket, order, ``starts`` and the fields after it.

    ``actions`` is laid out as in ``operators.changes``, with a column ``bucket`` that rises with the order.
    An action delivered twice counts once, as its repetition changes nothing.
    """
    carried = _carried(actions, fields).select(
        "doc_key", "bucket", F.lit(MIN_ORDER).alias("order"), F.lit("index").alias("op"),
        F.lit(None).cast("array<string>").alias("set_fields"), *fields, F.lit(True).alias("carried"))
    line = Window.partitionBy("doc_key", "bucket").orderBy("order", F.desc("carried"))
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)

    def latest(field: str) -> Column:
        sets = F.col("op").isin("index", "delete") | F.coalesce(F.array_contains("set_fields", field), F.lit(False))
        return F.last(F.when(sets, F.struct(F.col(field).alias("v"))), ignorenulls=True).over(so_far)["v"].alias(field)

    exists = F.last(F.when(F.col("op") != "update", F.col("op") == "index"), ignorenulls=True).over(so_far)
    states = actions.withColumn("carried", F.lit(False)).unionByName(carried).select(
        "doc_key", "bucket", "order", "carried", F.coalesce(exists, F.lit(False)).alias("exists"), *[latest(f) for f in fields])
    existed = F.coalesce(F.lag("exists").over(line), F.lit(False))
    same = F.lag(F.struct(*fields)).over(line).eqNullSafe(F.struct(*fields))
    compared = states.select("*", existed.alias("existed"), same.alias("same"))
    changed = F.when(F.col("exists"), ~F.col("existed") | ~F.col("same")).otherwise(F.col("existed"))
    return compared.where(~F.col("carried") & changed).select("doc_key", "bucket", "order", F.col("exists").alias("starts"), *fields)


def document_versions(actions: DataFrame, folder: str, fields: Sequence[str] = FIELD_NAMES,
                      bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """All versions of all documents: doc_key, version (from 1 for each key), from_seq, to_seq and the fields.

    A version starts with an index or update that creates the document or alters a field, and lasts until
    the next version or a delete; ``to_seq`` is null while it stands. ``from_seq`` is null for documents of
    the base table. ``folder`` takes the actions that start or end versions, which are read twice.
    """
    bucketed = actions.withColumn("bucket", F.floor(F.col("order") / F.lit(bucket_size)).cast("long"))
    edges = write_table(version_changes(bucketed, fields), os.path.join(folder, "version_changes"))
    buckets = Window.partitionBy("doc_key").orderBy("bucket")
    outside = edges.groupBy("doc_key", "bucket").agg(F.count_if("starts").alias("n"), F.min("order").alias("first")).select(
        "doc_key", "bucket", F.lead("first").over(buckets).alias("next_bucket"),
        (F.sum("n").over(buckets.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("earlier"))
    line = Window.partitionBy("doc_key", "bucket").orderBy("order")
    place = F.count_if("starts").over(line.rowsBetween(Window.unboundedPreceding, 0))
    placed = edges.withColumns({"place": place, "next": F.lead("order").over(line)}).where("starts")
    return placed.join(outside, ["doc_key", "bucket"]).select(
        "doc_key", (F.col("earlier") + F.col("place")).alias("version"),
        F.when(F.col("order") != MIN_ORDER, F.col("order")).alias("from_seq"),
        F.coalesce("next", "next_bucket").alias("to_seq"), *fields)


def documents_as_of(versions: DataFrame, seq: int, fields: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """The documents as they were right after the action ``seq``, read from ``document_versions``."""
    begun = F.col("from_seq").isNull() | (F.col("from_seq") <= seq)
    return versions.where(begun & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))).select("doc_key", *fields)
