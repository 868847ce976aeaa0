"""Keyed change jobs against a row-by-row replay, on the given tables and on small built rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from searchframe.operators import changes as C
from searchframe.plans import catalog_jobs as J
from searchframe.sources.documents import FIELD_NAMES

SCHEMA = ("doc_key string, name string, price double, category string, description string, in_stock boolean, "
          "created_at timestamp, rating double")
FEED_SCHEMA = ("seq long, doc_key string, op string, set_fields array<string>, name string, price double, "
               "category string, description string, in_stock boolean, created_at timestamp, rating double")


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    return v


def replay(products: pd.DataFrame, feed: pd.DataFrame):
    """Plain-Python replay: returns (state, status counts)."""
    state = {r["doc_key"]: {f: _norm(r[f]) for f in FIELD_NAMES} for r in products.to_dict("records")}
    status = {}
    rows = feed.drop_duplicates(subset=["seq"]).sort_values("seq").to_dict("records")
    for r in rows:
        op, key = r["op"], r["doc_key"]
        if op not in ("index", "update", "delete"):
            s = "bad_op"
        elif op == "index":
            state[key] = {f: _norm(r[f]) for f in FIELD_NAMES}
            s = "ok"
        elif key not in state:
            s = "not_found"
        elif op == "delete":
            del state[key]
            s = "ok"
        else:
            listed = [] if r["set_fields"] is None else list(r["set_fields"])
            s = "unknown_field" if any(f not in FIELD_NAMES for f in listed) else "ok"
            for f in listed:
                if f in FIELD_NAMES:
                    state[key][f] = _norm(r[f])
        status[s] = status.get(s, 0) + 1
    return state, status


def _got(df):
    return {r.doc_key: {f: _norm(getattr(r, f)) for f in FIELD_NAMES} for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_changes_and_report_match_replay(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want, status = replay(pd.read_parquet(f"{d}/products.parquet"), pd.read_parquet(f"{d}/product_changes.parquet"))
    assert _got(J.catalog_apply_changes(spark, d)) == want
    assert {r.status: r.actions for r in J.catalog_bulk_report(spark, d).collect()} == status


def test_change_edge_cases(spark):
    t = dt.datetime(2024, 1, 1)
    base = spark.createDataFrame([("1", "a", 1.0, "k", "d", True, t, 4.0),
                                  ("2", "b", 2.0, "k", None, False, None, None)], SCHEMA)
    feed_rows = [
        (5, "1", "update", ["price", "colour"], None, None, None, None, None, None, None),  # set to null
        (6, "1", "update", [], "zz", 9.0, None, None, None, None, None),  # empty list: no change
        (7, "2", "delete", None, None, None, None, None, None, None, None),
        (8, "2", "update", ["name"], "ghost", None, None, None, None, None, None),  # after delete: skipped
        (9, "3", "update", ["name"], "x", None, None, None, None, None, None),  # absent key
        (10, "4", "index", None, "new", 3.0, "k ", None, None, None, None),
        (10, "4", "index", None, "new", 3.0, "k ", None, None, None, None),  # delivered twice
        (11, "4", "UPDATE", ["name"], "bad", None, None, None, None, None, None),  # bad op
        (12, "5", None, None, None, None, None, None, None, None, None),  # null op
        (3, "1", "update", ["name"], "early", None, None, None, None, None, None),  # late arrival
    ]
    feed = spark.createDataFrame(feed_rows, FEED_SCHEMA)
    state = _got(C.apply_actions(C.base_actions(base).unionByName(C.feed_actions(feed))))
    assert set(state) == {"1", "4"}
    assert state["1"]["name"] == "early" and state["1"]["price"] is None and state["1"]["rating"] == 4.0
    assert state["4"]["category"] == "k " and state["4"]["description"] is None
    statuses = {r.seq: r.status for r in C.action_statuses(base.select("doc_key"), feed).collect()}
    assert statuses == {5: "unknown_field", 6: "ok", 7: "ok", 8: "not_found", 9: "not_found", 10: "ok",
                        11: "bad_op", 12: "bad_op", 3: "ok"}


def test_bucketed_status_crosses_buckets(spark):
    base = spark.createDataFrame([("1", "a", 1.0, "k", "d", True, None, 4.0)], SCHEMA)
    rows = [(s, "1", op, ["name"] if op == "update" else None, "n", None, None, None, None, None, None)
            for s, op in [(1, "delete"), (5, "update"), (9, "index"), (13, "update"), (20, "delete"), (30, "update")]]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    statuses = {r.seq: r.status for r in C.action_statuses(base.select("doc_key"), feed, bucket_size=4).collect()}
    assert statuses == {1: "ok", 5: "not_found", 9: "ok", 13: "ok", 20: "ok", 30: "not_found"}


def test_upsert_delete_and_generated_keys(spark, sf001):
    up = _got(J.catalog_upsert_replace(spark, sf001))
    ins = J.catalog_insert_auto_id(spark, sf001)
    keys = [r.doc_key for r in ins.select("doc_key").collect()]
    assert len(keys) == len(set(keys))
    again = sorted(r.doc_key for r in J.catalog_insert_auto_id(spark, sf001).select("doc_key").collect())
    assert sorted(keys) == again
    products = pd.read_parquet(f"{sf001}/products.parquet")
    assert set(products.doc_key) <= set(up)
    feed = pd.read_parquet(f"{sf001}/product_changes.parquet")
    deleted = set(feed[feed.op == "delete"].doc_key)
    remaining = {r.doc_key for r in J.catalog_delete_by_id(spark, sf001).select("doc_key").collect()}
    assert remaining == set(products.doc_key) - deleted
