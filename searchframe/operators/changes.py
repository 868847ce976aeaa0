"""Keyed document changes applied as set-based Spark jobs.

A change is a row (key, order, op, set_fields, fields...): ``index`` replaces the whole document
(creating it when absent), ``update`` overwrites the fields named in ``set_fields`` (null values
included) and is skipped when the key does not exist at that moment, ``delete`` removes the key.

**Replay as one aggregate.** The state after any sequence of changes is a per-key fold that is
associative, commutative and idempotent:

* ``last_reset`` = the latest index/delete (the base table counts as an index before every
  change), kept as ``max(struct(order, is_delete))``;
* for every field, the latest row that set it, ``max(struct(order, value))`` over index and delete
  rows and over updates that list the field.

A key exists when its last reset is an index; each field then comes from its latest setter. An
update that came after a delete never wins over the next index (which is later still), and if no
index follows, the key is gone anyway, so skipped updates never leak. Because the fold is a
``max``, Spark computes it with partial aggregation in the map tasks (a key holding a third of the
feed is pre-reduced before the shuffle), repeated deliveries of a change do not matter, and the
state can be merged with later changes in any arrival order, which the streaming merge relies on.

**Statuses** (was an update or delete aimed at an existing key?) need the state just before each
action, an as-of question. It is answered per (key, order bucket): a window inside each bucket,
plus the latest reset of all earlier buckets taken from a small per-(key, bucket) table, so a hot
key is split over its buckets instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchframe.sources.documents import FIELD_NAMES

OPS = ("index", "update", "delete")
MIN_ORDER = -(2 ** 62)  # precedes every feed order, with room for window frame arithmetic


def base_actions(table: DataFrame, key: str = "doc_key", fields: Sequence[str] = FIELD_NAMES,
                 order: Column | None = None) -> DataFrame:
    """A table's rows as index actions that precede every change."""
    o = order if order is not None else F.lit(MIN_ORDER)
    return table.select(F.col(key).alias("doc_key"), o.alias("order"), F.lit("index").alias("op"),
                        F.lit(None).cast("array<string>").alias("set_fields"), *[F.col(f) for f in fields])


def feed_actions(changes: DataFrame, ops: Sequence[str] = OPS, order: str = "seq",
                 fields: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """Change-feed rows whose op is exactly one of ``ops``, in the action layout."""
    return changes.where(F.col("op").isin(*ops)).select(
        "doc_key", F.col(order).alias("order"), "op", "set_fields", *[F.col(f) for f in fields])


def fold(actions: DataFrame, fields: Sequence[str] = FIELD_NAMES, by: Sequence[str] = ("doc_key",)) -> DataFrame:
    """Fold state of each group ``by``: (doc_key, last_reset, <field> struct(order, v) ...)."""
    reset = F.col("op").isin("index", "delete")
    aggs = [F.max(F.when(reset, F.struct(F.col("order").alias("order"),
                                         (F.col("op") == "delete").alias("deleted")))).alias("last_reset")]
    for f in fields:
        sets = reset | ((F.col("op") == "update") & F.coalesce(F.array_contains("set_fields", f), F.lit(False)))
        aggs.append(F.max(F.when(sets, F.struct(F.col("order").alias("order"), F.col(f).alias("v")))).alias(f))
    return actions.groupBy(*by).agg(*aggs)


def merge_folds(states: DataFrame, fields: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """Combine several fold states of the same keys (the fold is a max, so this is too)."""
    return states.groupBy("doc_key").agg(F.max("last_reset").alias("last_reset"),
                                         *[F.max(f).alias(f) for f in fields])


def materialize(state: DataFrame, fields: Sequence[str] = FIELD_NAMES, by: Sequence[str] = ("doc_key",)) -> DataFrame:
    """Documents that exist in a fold state, with their current fields."""
    alive = F.col("last_reset").isNotNull() & ~F.col("last_reset.deleted")
    return state.where(alive).select(*by, *[F.col(f)["v"].alias(f) for f in fields])


def apply_actions(actions: DataFrame, fields: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """State after replaying ``actions`` in order (one aggregate, see the module notes)."""
    return materialize(fold(actions, fields), fields)


def action_statuses(base_keys: DataFrame, changes: DataFrame, known_fields: Sequence[str] = FIELD_NAMES,
                    order: str = "seq", bucket_size: int = 1 << 16) -> DataFrame:
    """Outcome of every distinct action of a change feed replayed on top of ``base_keys``.

    Status: ``bad_op`` (op null or not exactly index/update/delete), else ``not_found`` (update or
    delete of a key that does not exist just before it), else ``unknown_field`` (update listing
    a field outside ``known_fields``), else ``ok``. Returns ``order``, doc_key, op, set_fields and
    ``status``; the documents themselves take no part, so no shuffle carries them.
    """
    acts = changes.select(order, "doc_key", "op", "set_fields").distinct()
    valid = F.coalesce(F.col("op").isin(*OPS), F.lit(False))
    bucket = F.floor(F.col("order") / F.lit(bucket_size)).cast("long")
    resets = F.when(valid & F.col("op").isin("index", "delete"),
                    F.struct(F.col("order").alias("order"), (F.col("op") == "delete").alias("deleted")))
    events = acts.select("doc_key", F.col(order).alias("order"), "op").withColumn("reset", resets) \
        .withColumn("probe", valid & F.col("op").isin("update", "delete")).drop("op")
    base = base_keys.select("doc_key", F.lit(MIN_ORDER).alias("order"),
                            F.struct(F.lit(MIN_ORDER).alias("order"), F.lit(False).alias("deleted")).alias("reset"),
                            F.lit(False).alias("probe"))
    timeline = events.unionByName(base).withColumn("bucket", bucket)
    per_bucket = timeline.groupBy("doc_key", "bucket").agg(F.max("reset").alias("bucket_last"))
    earlier = Window.partitionBy("doc_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("doc_key", "bucket", F.max("bucket_last").over(earlier).alias("carry"))
    probes = timeline.join(carry, ["doc_key", "bucket"], "left")
    inside = Window.partitionBy("doc_key", "bucket").orderBy("order").rangeBetween(Window.unboundedPreceding, -1)
    probes = probes.withColumn("prior", F.greatest(F.max("reset").over(inside), F.col("carry")))
    probes = probes.where("probe").select(F.col("order").alias("_order"),
                                          (F.col("prior").isNotNull() & ~F.col("prior.deleted")).alias("_exists"))
    unknown = F.exists(F.coalesce(F.col("set_fields"), F.array().cast("array<string>")),
                       lambda f: ~f.isin(*known_fields))
    status = (F.when(~valid, F.lit("bad_op"))
              .when(F.col("op").isin("update", "delete") & ~F.coalesce(F.col("_exists"), F.lit(False)),
                    F.lit("not_found"))
              .when((F.col("op") == "update") & unknown, F.lit("unknown_field"))
              .otherwise(F.lit("ok")))
    joined = acts.join(probes, acts[order] == probes["_order"], "left")
    return joined.withColumn("status", status).drop("_order", "_exists")


def upsert_replace(base: DataFrame, incoming: DataFrame, order: Sequence[str],
                   fields: Sequence[str] = FIELD_NAMES) -> DataFrame:
    """Insert or wholly replace documents by key; among incoming rows of one key the largest
    ``order`` wins. One fold of base rows and incoming rows as index actions."""
    rank = F.struct(*[F.col(c) for c in order])
    floor = F.struct(*[F.lit(MIN_ORDER).alias(c) for c in order])
    acts = base_actions(base, "doc_key", fields, floor).unionByName(base_actions(incoming, "doc_key", fields, rank))
    return apply_actions(acts, fields)


def delete_keys(base: DataFrame, keys: DataFrame, key: str = "doc_key") -> DataFrame:
    """Rows of ``base`` whose key is not among ``keys`` (distinct first, then an anti join)."""
    return base.join(keys.select(key).distinct(), key, "left_anti")


def generated_key(*parts: Column) -> Column:
    """A 20-character URL-safe id derived from ``parts``: stable on rerun, distinct for distinct
    inputs (the first 120 bits of a SHA-256)."""
    digest = F.unhex(F.sha2(F.concat_ws("\u001f", F.lit("auto-id"), *[p.cast("string") for p in parts]), 256))
    return F.translate(F.base64(F.substring(digest, 1, 15)), "+/", "-_")
