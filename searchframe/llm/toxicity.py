"""Toxicity scores from a logistic regression trained with FTRL-proximal.

Features are hashed words, pairs of neighbouring words, and pairs with one word between, each counted
once a text. FTRL-proximal gives every weight its own learning rate, so rare words still learn fast, and
its L1 penalty keeps the weights of uninformative features at exactly zero. The few that remain are
broadcast, and every text is scored as a whole.

Training reads a bounded sample (``TRAINING_ROWS`` labelled rows, those with the smallest hashes).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchframe.llm.tables import read_table

TRAINING_ROWS = 12_000
UPDATES = 36_000
DIMENSIONS = 1 << 20
ALPHA, BETA, L1, L2 = 3.0, 1.0, 25.0, 1.0
THRESHOLD = 0.7
#: ASCII characters other than letters and digits part words.
PARTING = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def hashed_features(text: str | None) -> np.ndarray:
    """Feature numbers in text order, with repeats."""
    words = (text or "").lower().encode("utf-8", "replace").translate(PARTING).split()
    h = np.array([zlib.crc32(w) for w in words], np.uint64)
    near = h[:-1] * np.uint64(0x9E3779B1) + h[1:] * np.uint64(0x85EBCA6B)
    skip = h[:-2] * np.uint64(0xC2B2AE35) + h[2:] * np.uint64(0x27D4EB2F)
    return (np.concatenate((h, near >> np.uint64(9), skip >> np.uint64(9))) % np.uint64(DIMENSIONS)).astype(np.int32)


def _probability(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def train(texts: list[str | None], labels: list[int]) -> np.ndarray:
    """Weights for ``DIMENSIONS`` features and, last, the bias. Both labels weigh the same in all.

    The rows are read over and over until ``UPDATES`` rows were seen, so small samples learn as much.
    """
    z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(np.abs(z[at]) <= L1, 0.0, w)

    rows = [np.append(np.unique(hashed_features(t)), DIMENSIONS) for t in texts]
    rare = max(1.0, (len(labels) - sum(labels)) / max(1, sum(labels)))
    for _ in range(round(UPDATES / max(1, len(rows)))):
        for at, label in zip(rows, labels):
            w = weights(at)
            slope = (_probability(w.sum()) - label) * (rare if label else 1.0)
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    return weights(np.arange(DIMENSIONS + 1))


def fit(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Train on at most ``TRAINING_ROWS`` rows of (doc_id, text, label); returns the nonzero weights.

    Training is sequential, so the sample goes to one task. Rows with a null label take no part.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"order": [], "text": [], "label": []}), *batches]).sort_values("order", kind="stable")
        w = train(rows["text"].tolist(), rows["label"].astype(int).tolist())
        at = np.flatnonzero(w)
        yield pd.DataFrame({"at": at, "weight": w[at]})

    ids = (labelled.where("label is not null").select(F.xxhash64("doc_id").alias("order"), "text", F.col("label").cast("int")))
    found = ids.orderBy("order").limit(TRAINING_ROWS).coalesce(1).mapInPandas(run, "at int, weight double").toPandas()
    return found["at"].to_numpy(np.int64), found["weight"].to_numpy(np.float64)


def toxicity(text: str | Column, model: tuple[np.ndarray, np.ndarray], spark: SparkSession) -> Column:
    """The probability (0 to 1) that a text is toxic. A null or empty text gets that of no features."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, weight = shared.value
        table = np.zeros(DIMENSIONS + 1)
        table[at] = weight

        def of(text: str | None) -> float:
            features = hashed_features(text)
            telling = np.unique(features[table[features] != 0])
            return _probability(table[telling].sum() + table[DIMENSIONS])

        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    return score(text)


def held_out() -> Column:
    """Documents set aside for measuring: the checksum of doc_id, as text, leaves 1 of 3."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``: doc_id, held_out, score and predicted (score >= 0.7)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (read_table(spark, data_dir, "labels").where(~held_out() & F.col("toxic").isNotNull())
              .select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS))
    model = fit(docs.join(F.broadcast(labels), "doc_id"))  # at most TRAINING_ROWS labels
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity("text", model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
