"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint holds, for each of 64 bits, the majority vote of the document's shingle hashes.
Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and each
connected group of links is one component.

The index is a tree of masked bit patterns. Its upper nodes are found with Spark: two codes within
distance d agree on at least one of d + 1 disjoint bit blocks, so every code is posted to the d + 1
nodes (mask, pattern) of its blocks, and linked codes always share a node. A node with more than
``NODE_LIMIT`` codes is factored again over the bits that its mask leaves free, until every node
is small; the free bits run out before that can fail. Inside a node, the codes are sorted by Gray
rank, neighbours are grouped, and the bits that a group shares are factored into its parent. A
search adds up differences on the way down and leaves out whole groups beyond the limit.

A node returns a spanning forest of its links and never all pairs, so a large family of near
copies costs one edge a code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from searchframe.llm.tables import read_table, stored

BITS = 64
HASH_SEED = 42
NODE_LIMIT = 8192
FAN_OUT = 16
HASH_BLOCK = 1 << 16
QUERY_BLOCK = 256


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of ``text``; 0 for a null text or one without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z change case
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    width = min(words_per_shingle, len(words)) - 1
    starts = np.concatenate(([0], spaces + 1))[: len(words) - width].tolist()
    ends = np.concatenate((spaces, [len(joined)]))[width:].tolist()
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), HASH_BLOCK):
        block = zip(starts[at:at + HASH_BLOCK], ends[at:at + HASH_BLOCK])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in block], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big")


def fingerprint_column(text: str | Column, words_per_shingle: int = 3) -> Column:
    """The fingerprint as a signed long."""
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        codes = [fingerprint(t, words_per_shingle) for t in texts]
        return pd.Series(np.array(codes, np.uint64).view(np.int64))

    return of(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def build_tree(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from the top down, each with the pattern and the own mask of its nodes.

    ``codes`` are in Gray order. A node covers ``FAN_OUT`` neighbours of the level below. Its own
    mask holds the bits that all its codes share and that its parent's codes do not all share.
    """
    every, some = codes, codes
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(every) > FAN_OUT:
        cuts = np.arange(0, len(every), FAN_OUT)
        every, some = np.bitwise_and.reduceat(every, cuts), np.bitwise_or.reduceat(some, cuts)
        levels.append((every, ~(every ^ some)))
    levels.reverse()
    own = [levels[0]]
    for (_, above), (pattern, shared) in zip(levels, levels[1:]):
        own.append((pattern, shared & ~np.repeat(above, FAN_OUT)[: len(pattern)]))
    return own


def merge_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of each linked pair; ``label`` names each member's smallest fellow."""
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def node_links(codes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among distinct ``codes``, found with the tree."""
    codes = codes[np.argsort(gray_rank(codes))]
    tree = build_tree(codes)
    label = np.arange(len(codes))
    for at in range(0, len(codes), QUERY_BLOCK):
        queries = codes[at:at + QUERY_BLOCK]
        width = len(tree[0][0])
        query = np.repeat(np.arange(len(queries)), width)
        node = np.tile(np.arange(width), len(queries))
        gone = np.zeros(len(query), np.int64)
        for depth, (pattern, mask) in enumerate(tree):
            if depth:
                query, gone = np.repeat(query, FAN_OUT), np.repeat(gone, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                inside = node < len(pattern)
                query, node, gone = query[inside], node[inside], gone[inside]
            gone = gone + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node])
            near = gone <= max_distance
            query, node, gone = query[near], node[near], gone[near]
        merge_labels(label, query + at, node)
    linked = np.flatnonzero(label != np.arange(len(codes)))
    return codes[linked], codes[label[linked]]


def _split_mask(free: int, parts: int) -> list[int]:
    """Cut the set bits of ``free`` into ``parts`` masks of nearly equal size."""
    bits = [b for b in range(BITS) if free >> b & 1]
    cuts = [len(bits) * i // parts for i in range(parts + 1)]
    return [sum(1 << b for b in bits[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def code_links(codes: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect the distinct longs ``code`` within ``max_distance`` bits."""
    spark = codes.sparkSession

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [node_links(np.asarray(c, np.int64).view(np.uint64), max_distance) for c in batch["codes"]]
            for a, b in found:
                if len(a):
                    yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    masks, here, found = [0], codes.select("code", F.lit(0).cast("long").alias("mask")), None
    while masks:
        below = {m: _split_mask(~m & (1 << BITS) - 1, max_distance + 1) for m in masks}
        steps = spark.createDataFrame([(_signed(m), _signed(m | part)) for m, parts in below.items() for part in parts],
                                      "mask long, next long")
        posted = (here.join(F.broadcast(steps), "mask")  # at most (max_distance + 1) rows a mask
                  .select("code", F.col("next").alias("mask"), F.col("code").bitwiseAND(F.col("next")).alias("pattern")))
        large = stored(posted.groupBy("mask", "pattern").count().where(F.col("count") > NODE_LIMIT), "simhash-nodes")
        masks = [r.mask & (1 << BITS) - 1 for r in large.select("mask").distinct().collect()]
        small = posted.join(large, ["mask", "pattern"], "left_anti") if masks else posted
        nodes = small.groupBy("mask", "pattern").agg(F.collect_list("code").alias("codes")).where(F.size("codes") > 1)
        part = nodes.select("codes").mapInPandas(links, "a long, b long")
        found = part if found is None else found.unionByName(part)
        if masks:
            here = stored(posted.join(large, ["mask", "pattern"], "left_semi").select("code", "mask").distinct(),
                          "simhash-large")
    return found.distinct()


def link_components(links: DataFrame) -> DataFrame:
    """Name the connected group of every linked code: (code, root).

    Each round sends every vertex to the least of itself and its neighbours, under an order that
    changes from round to round, and contracts the links. Chains shrink by a constant share.
    """
    links = stored(links, "simhash-links")
    labels, turn = None, 0
    while not links.isEmpty():
        turn += 1
        order = F.lit(_signed(xxhash.xxh64_intdigest(str(turn))))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy("a").agg(F.least(F.min(F.col("b").bitwiseXOR(order)),
                                                    F.col("a").bitwiseXOR(order)).bitwiseXOR(order).alias("up")),
                      "simhash-step")
        ends = [step.select(F.col("a").alias(side), F.col("up").alias(f"{side}_up")) for side in ("a", "b")]
        links = stored(links.join(ends[0], "a").join(ends[1], "b").where("a_up <> b_up")
                       .select(F.least("a_up", "b_up").alias("a"), F.greatest("a_up", "b_up").alias("b")).distinct(),
                       "simhash-links")
        if labels is None:
            labels = step.select(F.col("a").alias("code"), F.col("up").alias("root"))
        else:
            labels = stored(labels.join(step, F.col("root") == F.col("a"), "left")
                            .select("code", F.coalesce("up", "root").alias("root")), "simhash-labels")
    return labels if labels is not None else links.select(F.col("a").alias("code"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links, the document's own
    included. A null or empty text has fingerprint zero and links like any other. Repeated rows
    stay; a null doc_id stays and names no component (its component_id is null when all ids of
    its group are). Columns other than doc_id and text are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprint_column("text", words_per_shingle).alias("code")), "simhash-codes")
    codes = stored(prints.groupBy("code").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    labels = link_components(code_links(codes.select("code"), max_distance))
    rooted = stored(codes.join(labels, "code", "left")
                    .select("code", "first_id", F.coalesce("root", "code").alias("root")), "simhash-rooted")
    groups = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash-groups")
    members = stored(rooted.join(groups, "root").select("code", "component_id"), "simhash-members")
    return prints.join(members, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def surplus_copies(docs: DataFrame, key: str, words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The ``key`` of every row but one of each near-duplicate component.

    ``key`` is a stored column that differs in every row. The row left out, to be kept, has the smallest
    doc_id, then the smallest key; rows without a doc_id come last. Components are those of
    ``near_duplicates``, whatever doc_ids they share.
    """
    prints = stored(docs.select(key, "doc_id", fingerprint_column("text", words_per_shingle).alias("code")), "simhash-codes")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    codes = stored(prints.groupBy("code").agg(F.min(place).alias("first")), "simhash-distinct")
    labels = link_components(code_links(codes.select("code"), max_distance))
    kept = (codes.join(labels, "code", "left").groupBy(F.coalesce("root", "code").alias("root"))
            .agg(F.min("first").alias("first")).select(F.col(f"first.{key}").alias(key)))
    return prints.select(key).join(stored(kept, "simhash-kept"), key, "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every row of ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
