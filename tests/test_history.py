"""Document versions against a row-by-row replay of the feed."""

from __future__ import annotations

import pandas as pd
import pytest

from searchframe.operators import changes as C
from searchframe.operators.history import document_versions, documents_as_of
from searchframe.plans import catalog_jobs as J
from searchframe.sources.documents import FIELD_NAMES
from tests.test_changes import FEED_SCHEMA, SCHEMA, _got, _norm, replay


def slow_versions(products: pd.DataFrame, feed: pd.DataFrame) -> dict:
    """(doc_key, version) -> [from_seq, to_seq, fields], one action after the other."""
    state, found, count = {}, {}, {}

    def start(key, seq, fields):
        count[key] = count.get(key, 0) + 1
        state[key] = fields
        found[key, count[key]] = [seq, None, fields]

    for r in products.to_dict("records"):
        start(r["doc_key"], None, {f: _norm(r[f]) for f in FIELD_NAMES})
    for r in feed.drop_duplicates(subset=["seq"]).sort_values("seq").to_dict("records"):
        key, op, old = r["doc_key"], r["op"], state.get(r["doc_key"])
        if op == "index":
            new = {f: _norm(r[f]) for f in FIELD_NAMES}
        elif op == "update" and old is not None:
            listed = [] if r["set_fields"] is None else list(r["set_fields"])
            new = old | {f: _norm(r[f]) for f in listed if f in FIELD_NAMES}
        elif op == "delete" and old is not None:
            new = None
        else:
            continue
        if new == old:
            continue
        if old is not None:
            found[key, count[key]][1] = r["seq"]
        if new is None:
            del state[key]
        else:
            start(key, r["seq"], new)
    return found


def versions_of(df) -> dict:
    return {(r.doc_key, r.version): [r.from_seq, r.to_seq, {f: _norm(r[f]) for f in FIELD_NAMES}] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_replay(spark, data_root, folder, tmp_path):
    d = f"{data_root}/{folder}"
    products, feed = pd.read_parquet(f"{d}/products.parquet"), pd.read_parquet(f"{d}/product_changes.parquet")
    want = slow_versions(products, feed)
    assert versions_of(J.catalog_document_history(spark, d)) == want
    actions = C.base_actions(spark.read.parquet(f"{d}/products.parquet")).unionByName(
        C.feed_actions(spark.read.parquet(f"{d}/product_changes.parquet")))
    split = document_versions(actions, str(tmp_path), bucket_size=16)  # keys spread over many buckets
    assert versions_of(split) == want
    middle = int(feed["seq"].median())
    assert _got(documents_as_of(split, middle)) == replay(products, feed[feed["seq"] <= middle])[0]


def test_history_of_deleted_and_recreated_documents(spark, tmp_path):
    base = spark.createDataFrame([("1", "a", 1.0, "k", "d", True, None, 4.0)], SCHEMA)
    rest = (1.0, "k", "d", True, None, 4.0)
    empty = (None,) * 7
    feed = spark.createDataFrame([
        (1, "1", "index", None, "a", *rest),  # equal: no new version
        (2, "1", "delete", None, *empty),
        (3, "1", "update", ["name"], "ghost", *empty[1:]),
        (70, "1", "delete", None, *empty),
        (80, "1", "index", None, "a", *rest),  # equal fields, but created anew
        (80, "1", "index", None, "a", *rest),
        (90, "1", "update", ["rating"], *empty),
    ], FEED_SCHEMA)
    for size in (1, 8, 1000):
        rows = document_versions(C.base_actions(base).unionByName(C.feed_actions(feed)), str(tmp_path / str(size)), bucket_size=size)
        got = sorted((r.version, r.from_seq, r.to_seq, r.name, r.rating) for r in rows.collect())
        assert got == [(1, None, 2, "a", 4.0), (2, 80, 90, "a", 4.0), (3, 90, None, "a", None)]
    none = C.base_actions(base.limit(0)).unionByName(C.feed_actions(feed.limit(0)))
    assert document_versions(none, str(tmp_path / "none")).count() == 0
