"""Full-text and batch search checked against plain-Python versions on the sf0.01 tables."""

from __future__ import annotations

import pandas as pd
import pytest
from searchframe.plans import catalog as C

from . import brute


@pytest.fixture(scope="module")
def products(sf001):
    df = pd.read_parquet(f"{sf001}/products.parquet")
    return df.astype(object).where(df.notna(), None).to_dict("records")


@pytest.fixture(scope="module")
def queries(sf001):
    df = pd.read_parquet(f"{sf001}/search_queries.parquet")
    return df.astype(object).where(df.notna(), None).to_dict("records")


def test_text_match_scores(spark, sf001, products):
    docs = {p["doc_key"]: brute.tokens(p["description"]) for p in products}
    want = brute.bm25_scores(docs, ["speaker"])
    got = {r.doc_key: r.score for r in C.text_match(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_text_multi_match_takes_best_field(spark, sf001, products):
    names = {p["doc_key"]: brute.tokens(p["name"]) for p in products}
    descs = {p["doc_key"]: brute.tokens(p["description"]) for p in products}
    a, b = brute.bm25_scores(names, ["camera"]), brute.bm25_scores(descs, ["camera"])
    want = {k: max(a.get(k, 0.0), b.get(k, 0.0)) for k in set(a) | set(b)}
    got = {r.doc_key: r.score for r in C.text_multi_match(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_text_rank_bm25_top10(spark, sf001, products):
    docs = {p["doc_key"]: brute.tokens(p["description"]) for p in products}
    scores = brute.bm25_scores(docs, ["speaker", "lamp"])
    want = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.doc_key, r.score) for r in C.text_rank_bm25(spark, sf001).orderBy("rank").collect()]
    assert [k for k, _ in got] == [k for k, _ in want]


def test_text_fuzzy_prefix_wildcard(spark, sf001, products):
    def keys(mode, text):
        return brute.query_matches(products, {"mode": mode, "field": "name", "query_text": text})
    assert {r.doc_key for r in C.text_fuzzy(spark, sf001).collect()} == keys("fuzzy", "kettel")
    assert {r.doc_key for r in C.text_prefix(spark, sf001).collect()} == keys("prefix", "lap")
    assert {r.doc_key for r in C.text_wildcard(spark, sf001).collect()} == keys("wildcard", "*phone*")
