"""SimHash fingerprints and components against a brute-force version."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from searchframe.llm import simhash
from tests.llm.rows import SCHEMA, empty_documents, odd_documents, prose


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(codes, limit):
    root = list(range(len(codes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= limit:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(codes))]


@pytest.mark.parametrize("text", [None, "", "  ", "a", "A b", "A B c", "É É é X Y z\x0bq", prose(1, 500), "same " * 300])
def test_fingerprint_equals_bitwise_count(text):
    assert simhash.fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("size", [1, 2, 40, 700])
def test_tree_search_connects_what_brute_force_connects(size):
    rng = random.Random(size)
    codes = {rng.getrandbits(64)}
    while len(codes) < size:  # families a few bits apart, and lone codes
        base = rng.choice(sorted(codes)) if rng.random() < 0.7 else rng.getrandbits(64)
        codes.add(base ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 3))}))
    codes = sorted(codes)
    array = np.array(codes, np.uint64)
    a, b = simhash.node_links(array, 2)
    label = np.arange(len(codes))
    simhash.merge_labels(label, np.searchsorted(array, a), np.searchsorted(array, b))
    assert label.tolist() == slow_components(codes, 2)


def test_components_over_spark_with_hot_nodes(spark, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_LIMIT", 20)  # makes upper nodes split
    rng = random.Random(5)
    base = rng.getrandbits(64)
    codes = sorted({base ^ sum({1 << rng.randrange(64) for _ in range(3)}) for _ in range(150)} | {rng.getrandbits(64) for _ in range(50)})
    rows = spark.createDataFrame([(simhash._signed(c),) for c in codes], "code long")
    found = {r.code: r.root for r in simhash.link_components(simhash.code_links(rows, 2)).collect()}
    got = [found.get(simhash._signed(c), simhash._signed(c)) for c in codes]
    want = slow_components(codes, 2)
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_odd_rows(spark):
    rows = [r.asDict() for r in simhash.near_duplicates(odd_documents(spark)).collect()]
    assert len(rows) == 13
    by_id = {r["doc_id"]: r for r in rows if r["doc_id"]}
    assert by_id[2]["component_id"] == 1 and by_id[2]["fingerprint"] == by_id[1]["fingerprint"]
    assert by_id[4]["fingerprint"] == by_id[5]["fingerprint"] == by_id[6]["fingerprint"] == "0" * 16
    assert by_id[6]["component_id"] == 4


def test_empty_table_and_clashing_columns(spark):
    assert simhash.near_duplicates(empty_documents(spark)).count() == 0
    one = spark.createDataFrame([(1, "a b c", "x", "y", 1)], SCHEMA).withColumnsRenamed({"lang": "fingerprint", "source": "code"})
    assert simhash.near_duplicates(one).count() == 1
