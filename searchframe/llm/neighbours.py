"""Approximate nearest neighbours with a permutation index.

Every vector is represented by the order of its nearest pivots. Vectors that see the pivots in a
similar order are near each other, and the footrule distance (the sum of differences in place)
compares two orders without touching the vectors. The index posts each vector under its nearest
pivots, together with the pivot's place. A search reads the posting lists of the query's own nearest
pivots, adds up footrule distances, and reranks the closest candidates by exact inner product.

Equal vectors form one class and are indexed once, so a vector with many copies neither fills the
posting lists nor repeats its search. Classes are dealt into blocks of bounded size, each with its own
inverted file, and every block of queries meets every block of the index in a task of its own.

Pivots are a bounded sample (``PIVOTS`` vectors); everything else covers all vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchframe.llm.tables import read_table, stored

PIVOTS = 256
NEAREST_PIVOTS = 64
CANDIDATE_SHARE = 0.2
LEAST_CANDIDATES = 1000
INDEX_BLOCK = 8192
QUERY_BLOCK = 1024


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) rows that can take part, as doubles.

    Null ids, null and zero vectors, and vectors with a null or non-finite component are left out,
    as are vectors whose length is not the commonest one (the shortest of several such lengths).
    """
    rows = table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == length.n) if length else rows


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    keep = max(1, min(NEAREST_PIVOTS, len(pivots) // 2))
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :keep]


class InvertedFile:
    """Posting lists by pivot: the vectors that have it among their nearest, and at which place."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        self.vectors, self.pivots = vectors, pivots
        orders = nearest_pivots(vectors, pivots)
        self.keep = orders.shape[1]
        flat = orders.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        self.members = by_pivot // self.keep
        self.places = by_pivot % self.keep
        self.cuts = np.searchsorted(flat[by_pivot], np.arange(len(pivots) + 1))

    def search(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the members with the largest inner products, and those products."""
        wanted = min(len(self.vectors), max(LEAST_CANDIDATES, k, math.ceil(CANDIDATE_SHARE * len(self.vectors))))
        found = []
        for query, order in zip(queries, nearest_pivots(queries, self.pivots)):
            footrule = np.zeros(len(self.vectors), np.int32)
            for place, pivot in enumerate(order):  # a pivot missing from a list counts as place ``keep``
                at = slice(self.cuts[pivot], self.cuts[pivot + 1])
                footrule[self.members[at]] += abs(self.places[at] - place) - (self.keep - place) - (self.keep - self.places[at])
            near = np.argpartition(footrule, wanted - 1)[:wanted] if wanted < len(footrule) else np.arange(len(footrule))
            score = np.einsum("ij,j->i", self.vectors[near], query)
            if k < len(near):
                best = score >= np.partition(score, len(near) - k)[len(near) - k]  # ties at the end stay
                near, score = near[best], score[best]
            found.append((near, score))
        return found


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` nearest other rows of each query: (query_id, rank, vec_id, score).

    ``vectors`` are (vec_id, vector) rows from ``usable_vectors``. Nearness is the inner product in
    double precision, and ties go to the smaller vec_id. Equal vectors have equal scores. A row that
    repeats a vec_id with the same vector is one row.
    """
    spark = vectors.sparkSession
    inside = Window.partitionBy("vector").orderBy("vec_id")
    rows = stored(vectors.distinct(), "neighbours-rows")
    first = (rows.withColumn("place", F.dense_rank().over(inside)).where(F.col("place") <= k + 1)
             .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    classes = stored(first.select(F.col("ids")[0].alias("class_id"), "ids", "vector"), "neighbours-classes")
    size = classes.count()
    sample = classes.orderBy(F.xxhash64("class_id"), "class_id").limit(PIVOTS).select("vector").collect()
    pivots = spark.sparkContext.broadcast(np.array([r.vector for r in sample], np.float64))

    asked = stored(rows.where(is_query).join(classes.select("class_id", "vector"), "vector").select("vec_id", "class_id"),
                   "neighbours-queries")
    distinct = asked.select("class_id").distinct()
    index_blocks = max(1, math.ceil(size / INDEX_BLOCK))
    query_blocks = max(1, math.ceil(distinct.count() / QUERY_BLOCK))

    def dealt(blocks: int, salt: str) -> Column:
        return F.pmod(F.xxhash64("class_id", F.lit(salt)), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    index = (classes.select("class_id", "vector", dealt(index_blocks, "index").alias("i"))
             .select("class_id", "vector", "i", every(query_blocks).alias("q")))
    queries = (classes.join(distinct, "class_id", "left_semi").select("class_id", "vector", dealt(query_blocks, "query").alias("qb"))
               .select(F.col("class_id").alias("query_class"), F.col("vector").alias("query"), "qb", every(index_blocks).alias("ib")))

    def search(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if members.empty or asking.empty:
            return pd.DataFrame({"query_class": [], "class_id": [], "score": []})
        block = InvertedFile(np.vstack(members["vector"].to_numpy()), pivots.value)
        found = block.search(np.vstack(asking["query"].to_numpy()), k + 1)
        ids = members["class_id"].to_numpy()
        return pd.DataFrame({"query_class": np.repeat(asking["query_class"].to_numpy(), [len(n) for n, _ in found]),
                             "class_id": np.concatenate([ids[n] for n, _ in found]),
                             "score": np.concatenate([s for _, s in found])})

    hits = index.groupBy("i", "q").cogroup(queries.groupBy("ib", "qb")).applyInPandas(
        search, "query_class long, class_id long, score double")
    best = Window.partitionBy("query_class").orderBy(F.desc("score"), "vec_id")
    ranked = (hits.join(classes.select("class_id", "ids"), "class_id")
              .select("query_class", "score", F.explode("ids").alias("vec_id"))
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1))
    lists = stored(ranked.groupBy("query_class").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("hits")),
                   "neighbours-hits")
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("vec_id").alias("query_id"), F.col("class_id").alias("query_class")).join(lists, "query_class")
            .select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose vec_id is divisible by 20."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest(vectors, F.col("vec_id") % 20 == 0, 20)
