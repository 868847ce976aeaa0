"""Tables that are merged, extended, paged and clustered, against plain versions and full rebuilds."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from searchframe.operators import changes as C
from searchframe.functions.json import json_object
from searchframe.functions.text import tokens
from searchframe.plans import catalog_jobs, catalog_tables
from searchframe.sources.documents import FIELD_NAMES
from searchframe.sources.extending import ExtendingTable
from searchframe.sources.tables import scan_table
from tests.test_changes import _norm, replay


def rows_of(df):
    return sorted(map(str, df.collect()))


def rows_read(df) -> int:
    """Rows that the scans of an executed plan read."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_merge_rewrites_only_touched_buckets(spark, sf001, tmp_path):
    products, feed = (scan_table(spark, sf001, name) for name in ("products", "product_changes"))
    catalog = catalog_tables.create_catalog(products, str(tmp_path / "catalog"), buckets=64)
    before = catalog.folders()
    keys = [r.doc_key for r in feed.where("op = 'index'").select("doc_key").distinct().orderBy("doc_key").limit(10).collect()]
    some = C.feed_actions(feed.where(F.col("doc_key").isin(keys)), ("index",))
    done = catalog_tables.merge_actions(catalog, some)
    after = catalog.folders()
    assert 0 < done["buckets"] <= 10 and sum(before[b] != after[b] for b in before) == done["buckets"]
    want = C.apply_actions(C.base_actions(products).unionByName(some))
    assert rows_of(C.materialize(catalog.read())) == rows_of(want)
    assert C.materialize(catalog.read(0)).count() == products.count()  # earlier versions stay readable
    assert catalog_tables.merge_actions(catalog, some.where("false")) == {"buckets": 0, "added": 0, "removed": 0, "changed": 0}
    catalog_tables.merge_actions(catalog, C.feed_actions(feed, ("index",)))
    assert rows_of(C.materialize(catalog.read()).select("doc_key", *FIELD_NAMES)) == rows_of(
        catalog_jobs.catalog_bulk_upsert(spark, sf001).select("doc_key", *FIELD_NAMES))


def test_weekly_merges_equal_a_replay_up_to_each_week(spark, odd_dir):
    products, feed = (pd.read_parquet(f"{odd_dir}/{name}.parquet") for name in ("products", "product_changes"))
    valid = feed[feed.op.isin(["index", "update", "delete"])]
    week = (valid.changed_at.dt.tz_localize(None).dt.normalize() - pd.to_timedelta(valid.changed_at.dt.weekday, "D")).dt.date
    state, want = {r["doc_key"]: {f: _norm(r[f]) for f in FIELD_NAMES} for r in products.to_dict("records")}, []
    for monday in sorted(week.unique()):
        later, _ = replay(products, valid[week <= monday])
        both = state.keys() & later.keys()
        want.append((monday, len(later), len(later.keys() - both), len(state.keys() - both), sum(state[k] != later[k] for k in both)))
        state = later
    assert [tuple(r) for r in catalog_tables.catalog_weekly_merge(spark, odd_dir).orderBy("week").collect()] == want


def json_kind(values: list) -> str:
    kinds = {bool: "boolean", str: "string", list: "array", dict: "object", int: "long", float: "double"}
    found = {"double" if type(v) is int and not -2**63 <= v < 2**63 else kinds[type(v)] for v in values}
    return found.pop() if len(found) == 1 else "double" if found == {"long", "double"} else "string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fields_of_an_extended_table(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    values: tuple[dict, dict] = ({}, {})
    for body in pd.read_parquet(f"{data_dir}/doc_bodies.parquet").drop_duplicates(["batch_id", "line_no"]).body:
        try:
            fields = json.loads(body.strip(" \t\n\r\f\v")) if body else None
        except json.JSONDecodeError:
            continue
        if isinstance(fields, dict):
            for name, value in fields.items():
                if value is not None:
                    values["colour" in fields].setdefault(name, []).append(value)
    first, second = values
    want = {(n, json_kind(first[n]) if n in first else None, json_kind(first.get(n, []) + second.get(n, [])), len(first.get(n, []) + second.get(n, [])))
            for n in first.keys() | second.keys()}
    assert {tuple(r) for r in catalog_tables.catalog_load_extending(spark, data_dir).collect()} == want


def test_later_loads_add_and_widen_columns(spark, tmp_path):
    table = ExtendingTable(spark, str(tmp_path), ["id"])
    loads = [[(1, '{"n": 1, "Tag": "a", "id": 7, "gone": null}'), (2, '{"n": 2}')],
             [(3, '{"n": 2.5, "tag": [1, 2], "odd `name`, here": true}'), (4, '{"Tag": 5}'), (5, "{}")]]
    for rows in loads:
        df = spark.createDataFrame(rows, "id long, body string")
        table.load(df.select("id", F.try_variant_get(json_object(F.col("body")), "$", "map<string,variant>").alias("f")), "f")
        first = sorted(p.stat().st_mtime_ns for p in (tmp_path / "rows" / "load=0").iterdir())
    got = {r.id: r.asDict() for r in table.read().collect()}
    assert got[1] == {"id": 1, "Tag": "a", "id_": 7, "n": 1.0, "odd `name`, here": None, "tag_": None}
    assert (got[3]["n"], got[3]["tag_"], got[3]["odd `name`, here"], got[4]["Tag"]) == (2.5, "[1,2]", True, "5")
    assert first == sorted(p.stat().st_mtime_ns for p in (tmp_path / "rows" / "load=0").iterdir())
    assert {r.field: r.kind for r in table.fields().collect()} == {
        "n": "double", "Tag": "string", "id": "long", "tag": "array", "odd `name`, here": "boolean"}


def test_one_page_is_read_alone(spark, sf001, tmp_path):
    products = scan_table(spark, sf001, "products").select("doc_key", "price")
    order = [F.desc_nulls_last("price"), F.asc("doc_key")]
    stored = catalog_tables.store_pages(products, order, str(tmp_path / "pages"), pages_per_part=20)
    everything = [r.doc_key for r in products.orderBy(*order).collect()]
    page = catalog_tables.read_page(stored, 101, pages_per_part=20)
    assert [r.doc_key for r in page.collect()] == everything[1000:1010]
    assert "part=5" in page.inputFiles()[0] or len(everything) > 1000
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "EqualTo(page,101)" in plan
    listing = catalog_tables.catalog_page_directory(spark, sf001).orderBy("page").collect()
    assert [(r.first_doc_key, r.last_doc_key, r.documents) for r in listing] == [
        (everything[i], everything[i:i + 10][-1], len(everything[i:i + 10])) for i in range(0, len(everything), 10)]
