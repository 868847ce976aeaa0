"""Catalog tables that are kept up to date instead of being written anew."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchframe.functions.json import json_object
from searchframe.functions.text import tokens
from searchframe.operators import changes as C
from searchframe.operators.index import term_frequencies
from searchframe.operators.ranking import number_rows
from searchframe.session import run_dir
from searchframe.sources.bucketed import BucketedTable
from searchframe.sources.documents import FIELD_NAMES
from searchframe.sources.extending import ExtendingTable
from searchframe.sources.tables import scan_table, spread, write_table

PAGES_PER_PART = 100_000
TERM_COUNTS = ("doc_freq", "term_freq")


# --- merging what changes ----------------------------------------------------------------------

def create_catalog(products: DataFrame, location: str, buckets: int | None = None) -> BucketedTable:
    """Store a catalog as bucketed change states, so that late changes can still be merged in order."""
    return BucketedTable.create(C.fold(C.base_actions(products)), location, "doc_key", buckets)


def merge_actions(catalog: BucketedTable, actions: DataFrame) -> dict[str, int]:
    """Merge index, update and delete actions; returns how many documents were added, removed and changed."""
    def exists(row: Column) -> Column:
        return F.coalesce(~row["last_reset"]["deleted"], F.lit(False))

    def differs(old: Column, new: Column) -> Column:
        same = [old[f]["v"].eqNullSafe(new[f]["v"]) for f in FIELD_NAMES]
        return ~F.forall(F.array(*same), lambda s: s)

    states = {name: F.max(name) for name in ("last_reset", *FIELD_NAMES)}
    return catalog.merge(C.fold(actions), states, {
        "added": lambda old, new: ~exists(old) & exists(new),
        "removed": lambda old, new: exists(old) & ~exists(new),
        "changed": lambda old, new: exists(old) & exists(new) & differs(old, new)})


def merge_by_week(catalog: BucketedTable, feed: DataFrame, documents: int, folder: str) -> DataFrame:
    """Merge the feed one week of ``changed_at`` after the other; a row per week with its effect.

    ``documents`` is the catalog's size before. ``folder`` takes the feed, stored by week.
    """
    dated = feed.where(F.col("op").isin(*C.OPS)).withColumn("week", F.to_date(F.date_trunc("week", "changed_at")))
    by_week = write_table(dated, folder, partition_by=["week"])
    report = []
    for (week,) in by_week.select("week").distinct().orderBy("week").collect():
        done = merge_actions(catalog, C.feed_actions(by_week.where(F.col("week") == week)))
        documents += done["added"] - done["removed"]
        report.append((week, documents, done["added"], done["removed"], done["changed"]))
    return feed.sparkSession.createDataFrame(report, "week date, documents long, added long, removed long, changed long")


def catalog_weekly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored catalog week by week and report each merge."""
    base = run_dir(spark, "catalog-weekly")
    products = scan_table(spark, data_dir, "products")
    catalog = create_catalog(products, os.path.join(base, "catalog"))
    feed = scan_table(spark, data_dir, "product_changes")
    return merge_by_week(catalog, feed, products.count(), os.path.join(base, "feed_by_week"))


# --- loads that extend a table -----------------------------------------------------------------

def catalog_load_extending(spark: SparkSession, data_dir: str, later_field: str = "colour") -> DataFrame:
    """Load JSON bodies in two loads into one table, those with ``later_field`` second; report its fields."""
    base = run_dir(spark, "catalog-extending")
    once = scan_table(spark, data_dir, "doc_bodies").dropDuplicates(["batch_id", "line_no"])
    parsed = once.withColumn("fields", F.try_variant_get(json_object(F.col("body")), "$", "map<string,variant>"))
    write_table(parsed.where("fields is null").drop("fields"), os.path.join(base, "rejected_bodies"))
    table = ExtendingTable(spark, os.path.join(base, "catalog"), ["batch_id", "line_no", "doc_id"])
    later = F.map_contains_key("fields", later_field)
    for load in (~later, later):
        table.load(parsed.where(F.col("fields").isNotNull() & load), "fields")
    before = table.fields(loads=1).select("field", F.col("kind").alias("kind_before"))
    return table.fields().join(before, "field", "left").select("field", "kind_before", "kind", "documents")


# --- numbered pages ----------------------------------------------------------------------------

def store_pages(df: DataFrame, order: Sequence[Column], path: str, size: int = 10, pages_per_part: int = PAGES_PER_PART) -> DataFrame:
    """Store ``df`` in ``order`` with the number of each row's page, from 1 on.

    The pages lie in parts of ``pages_per_part``, each sorted, so a page is read from one part alone, and there from
    the row groups whose range of pages holds it.
    """
    numbered = number_rows(df, order).withColumn("page", F.expr(f"(position - 1) div {size} + 1"))
    parts = numbered.withColumn("part", F.expr(f"(page - 1) div {pages_per_part}"))
    parts.sortWithinPartitions("part", "position").write.partitionBy("part").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_page(stored: DataFrame, page: int, pages_per_part: int = PAGES_PER_PART) -> DataFrame:
    """One page of what ``store_pages`` returned, in order; other parts are not opened."""
    part = (page - 1) // pages_per_part
    return stored.where((F.col("part") == part) & (F.col("page") == page)).drop("part").orderBy("position")


def catalog_page_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last document of every page of the catalog by price, dearest first."""
    listing = scan_table(spark, data_dir, "products").select("doc_key", "name", "price")
    stored = store_pages(listing, [F.desc_nulls_last("price"), F.asc("doc_key")], os.path.join(run_dir(spark, "catalog-pages"), "listing"))
    ends = {f"{end}_{c}": by(c, "position") for end, by in (("first", F.min_by), ("last", F.max_by)) for c in ("doc_key", "price")}
    report = stored.groupBy("page").agg(F.count(F.lit(1)).alias("documents"), *[c.alias(name) for name, c in ends.items()])
    return report.select("page", "documents", "first_doc_key", "last_doc_key", "first_price", "last_price")


# --- text statistics ---------------------------------------------------------------------------

def changed_documents(products: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that the feed names, as they were and as they are after it."""
    actions = C.feed_actions(feed)
    before = products.join(actions.select("doc_key").distinct(), "doc_key", "left_semi")
    return before, C.apply_actions(C.base_actions(before).unionByName(actions))


def term_changes(before: DataFrame, after: DataFrame, field: str) -> DataFrame:
    """(term, doc_freq, term_freq): what the documents whose ``field`` differs add to the counts, or take away."""
    both = before.select("doc_key", F.col(field).alias("_old")).join(after.select("doc_key", F.col(field).alias("_new")), "doc_key", "full")
    altered = both.where(~F.col("_old").eqNullSafe(F.col("_new")))
    old, new = (term_frequencies(altered.select(tokens(c).alias("terms")), "terms") for c in ("_old", "_new"))
    taken = old.select("term", *[(-F.col(c)).alias(c) for c in TERM_COUNTS])
    return taken.unionByName(new).groupBy("term").agg(*[F.sum(c).alias(c) for c in TERM_COUNTS])


def text_term_stats_refresh(spark: SparkSession, data_dir: str, field: str = "description") -> DataFrame:
    """Stored term statistics, brought up to date with the change feed from the changed documents alone."""
    base = run_dir(spark, "term-stats")
    products, feed = (scan_table(spark, data_dir, name) for name in ("products", "product_changes"))
    stored = write_table(term_frequencies(spread(products).select(tokens(field).alias("terms")), "terms"), os.path.join(base, "stats"))
    change = write_table(term_changes(*changed_documents(products, feed), field), os.path.join(base, "changes"))
    earlier = stored.select("term", *TERM_COUNTS, *[F.col(c).alias(f"{c}_before") for c in TERM_COUNTS])
    parts = earlier.unionByName(change, allowMissingColumns=True)
    return parts.groupBy("term").agg(*[F.sum(c).alias(c) for c in TERM_COUNTS],
                                     *[F.coalesce(F.sum(f"{c}_before"), F.lit(0)).alias(f"{c}_before") for c in TERM_COUNTS]
                                     ).where("doc_freq > 0 or doc_freq_before > 0")
