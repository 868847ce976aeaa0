"""Catalog write jobs: loading submitted JSON bodies and applying the change feed.

Stored tables are immutable Parquet folders, so every job writes its result as a new table
version in a fresh run folder (never in place) and returns that table read back. Side tables
(rejected bodies, skipped or failed actions) are written next to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchframe.operators import changes as C
from searchframe.operators.history import document_versions
from searchframe.plans.catalog import CATALOG_FIELDS
from searchframe.session import run_dir
from searchframe.sources.documents import FIELD_NAMES, accepted_and_rejected, load_inferred, parse_once
from searchframe.sources.tables import replace_table, scan_table, write_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [scan_table(spark, data_dir, n) for n in names]


def typed_bodies(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The accepted and the rejected bodies, parsed once and stored in ``folder``."""
    parsed = parse_once(scan_table(spark, data_dir, "doc_bodies"))
    return accepted_and_rejected(write_table(parsed, os.path.join(folder, "loaded_bodies")))


def auto_id_documents(accepted: DataFrame) -> DataFrame:
    """Accepted bodies without an id, under generated keys (stable on rerun, one per body line)."""
    return accepted.where(F.col("doc_id").isNull()).select(
        C.generated_key(F.col("batch_id"), F.col("line_no")).alias("doc_key"), *FIELD_NAMES)


def catalog_load_typed(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Load bodies with the declared schema in place of any table at ``location``; rejected ones go to a side table."""
    out = run_dir(spark, "catalog-load")
    accepted, rejected = typed_bodies(spark, data_dir, out)
    write_table(rejected, os.path.join(out, "rejected_bodies"))
    return replace_table(accepted, location or os.path.join(out, "catalog_loaded"))


def catalog_load_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bodies with field kinds inferred from the data into a new table."""
    out = run_dir(spark, "catalog-load")
    return write_table(load_inferred(scan_table(spark, data_dir, "doc_bodies")),
                       os.path.join(out, "catalog_inferred"))


def catalog_insert_auto_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted id-less bodies under generated keys."""
    (products,) = _tables(spark, data_dir, "products")
    out = run_dir(spark, "catalog")
    accepted, _ = typed_bodies(spark, data_dir, out)
    result = products.select(*CATALOG_FIELDS).unionByName(auto_id_documents(accepted))
    return write_table(result, os.path.join(out, "catalog"))


def catalog_upsert_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert or replace documents by supplied id; the latest (batch, line) of an id wins."""
    (products,) = _tables(spark, data_dir, "products")
    out = run_dir(spark, "catalog")
    accepted, _ = typed_bodies(spark, data_dir, out)
    incoming = accepted.where(F.col("doc_id").isNotNull()).withColumnRenamed("doc_id", "doc_key")
    result = C.upsert_replace(products, incoming, ["batch_id", "line_no"])
    return write_table(result, os.path.join(out, "catalog"))


def catalog_update_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's patches to existing documents; patches to absent keys are reported."""
    products, feed = _tables(spark, data_dir, "products", "product_changes")
    out = run_dir(spark, "catalog")
    patches = C.feed_actions(feed, ("update",))
    write_table(feed.where(F.col("op") == "update").join(products.select("doc_key"), "doc_key", "left_anti"),
                os.path.join(out, "patches_to_absent_keys"))
    result = C.apply_actions(C.base_actions(products).unionByName(patches))
    return write_table(result, os.path.join(out, "catalog"))


def catalog_delete_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every document the feed deletes; deletes of absent keys are reported."""
    products, feed = _tables(spark, data_dir, "products", "product_changes")
    out = run_dir(spark, "catalog")
    deleted = feed.where(F.col("op") == "delete").select("doc_key").distinct()
    write_table(deleted.join(products.select("doc_key"), "doc_key", "left_anti"),
                os.path.join(out, "deletes_of_absent_keys"))
    return write_table(C.delete_keys(products.select(*CATALOG_FIELDS), deleted), os.path.join(out, "catalog"))


def catalog_bulk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all index actions as one merge; the largest seq per key wins."""
    products, feed = _tables(spark, data_dir, "products", "product_changes")
    acts = C.base_actions(products).unionByName(C.feed_actions(feed, ("index",)))
    return write_table(C.apply_actions(acts), os.path.join(run_dir(spark, "catalog"), "catalog"))


def catalog_bulk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of feed actions per outcome; the non-ok actions are kept as a side table."""
    products, feed = _tables(spark, data_dir, "products", "product_changes")
    statuses = C.action_statuses(products.select("doc_key"), feed)
    out = run_dir(spark, "catalog")
    stored = write_table(statuses, os.path.join(out, "action_statuses"))
    write_table(stored.where(F.col("status") != "ok"), os.path.join(out, "rejected_actions"))
    return stored.groupBy("status").agg(F.count(F.lit(1)).alias("actions"))


def catalog_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog state after replaying the whole feed; skipped actions are reported."""
    products, feed = _tables(spark, data_dir, "products", "product_changes")
    out = run_dir(spark, "catalog")
    statuses = C.action_statuses(products.select("doc_key"), feed)
    write_table(statuses.where(F.col("status").isin("bad_op", "not_found")), os.path.join(out, "skipped_actions"))
    acts = C.base_actions(products).unionByName(C.feed_actions(feed))
    return write_table(C.apply_actions(acts), os.path.join(out, "catalog"))


def catalog_replay_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that the change feed added, removed or changed, and the fields that differ at the end."""
    before = _tables(spark, data_dir, "products")[0].select("doc_key", F.struct(*FIELD_NAMES).alias("before"))
    after = catalog_apply_changes(spark, data_dir).select("doc_key", F.struct(*FIELD_NAMES).alias("after"))
    differs = [F.when(~F.col(f"before.{f}").eqNullSafe(F.col(f"after.{f}")), f) for f in FIELD_NAMES]
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    change = F.when(both, "changed").when(F.col("before").isNull(), "added").otherwise("removed")
    fields = F.when(both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return (before.join(after, "doc_key", "full").select("doc_key", change.alias("change"), fields.alias("changed_fields"))
            .where("change <> 'changed' or size(changed_fields) > 0"))


def catalog_document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that each document went through in the change feed, stored as a table.

    ``operators.history.documents_as_of`` reads the catalog from it as it was after any action.
    """
    products, feed = _tables(spark, data_dir, "products", "product_changes")
    out = run_dir(spark, "catalog-history")
    versions = document_versions(C.base_actions(products).unionByName(C.feed_actions(feed)), out)
    return write_table(versions, os.path.join(out, "catalog_history"))


def catalog_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalog job: typed load, upsert and auto-id insert, feed replay, new table.

    All three phases are one fold: base rows, then accepted bodies in (batch, line) order, then
    the feed in seq order, ordered by struct(phase, a, b).
    """
    products, feed = _tables(spark, data_dir, "products", "product_changes")
    out = run_dir(spark, "catalog-refresh")
    accepted, rejected = typed_bodies(spark, data_dir, out)
    write_table(rejected, os.path.join(out, "rejected_bodies"))

    def phase(p: int, a, b):
        return F.struct(F.lit(p).alias("phase"), a.cast("long").alias("a"), b.cast("long").alias("b"))

    zero = F.lit(0)
    base = C.base_actions(products, order=phase(0, zero, zero))
    replaced = C.base_actions(accepted.where(F.col("doc_id").isNotNull()).withColumnRenamed("doc_id", "doc_key"),
                              order=phase(1, F.col("batch_id"), F.col("line_no")))
    inserted = C.base_actions(
        accepted.where(F.col("doc_id").isNull()).withColumn(
            "doc_key", C.generated_key(F.col("batch_id"), F.col("line_no"))),
        order=phase(1, F.col("batch_id"), F.col("line_no")))
    replay = C.feed_actions(feed).withColumn("order", phase(2, F.col("order"), zero))
    keys_before_feed = base.unionByName(replaced).unionByName(inserted).select("doc_key")
    statuses = C.action_statuses(keys_before_feed, feed)
    write_table(statuses.where(F.col("status").isin("bad_op", "not_found")), os.path.join(out, "skipped_actions"))
    state = C.apply_actions(base.unionByName(replaced).unionByName(inserted).unionByName(replay))
    table = write_table(state, os.path.join(out, "catalog"))
    write_table(table.agg(F.count(F.lit(1)).alias("row_count")), os.path.join(out, "catalog_row_count"))
    return table
