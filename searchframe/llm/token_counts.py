"""Token totals by source, language and tokenizer version, maintained by deltas.

Counting tokens over a whole corpus is slow, so totals are never counted twice. Each batch of changes
is summed into signed rows: an insert adds a document and its tokens, a delete takes them away, and a
revised count takes the old one away and adds the new one. Totals are the sum of all committed batches.

A batch is written under an attempt of its own and counts only once it is listed in the commit table.
A repeated batch id counts once, by its first listed attempt, so a job can retry after any failure.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchframe.llm.tables import read_table, stored
from searchframe.session import run_dir

KEYS = ["source", "lang", "tokenizer"]
CHANGE_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch_id string, attempt string"
COMMIT_SCHEMA = "batch_id string, attempt string, committed_at timestamp"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the rank files split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern sees it; the control characters that Python adds are none there.
LONG_SPACE = re.compile(r"([^\S\x1c-\x1f]{10000,}(?=[^\S\x1c-\x1f][\S\x1c-\x1f]|\Z))")


@cache
def load_encoding(rank_file: str):
    """The byte-pair encoding of a rank file (token in base64, space, rank); loaded once a process."""
    import tiktoken
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(encoding, text: str) -> int:
    """Number of tokens of ``text``, whatever it holds.

    The split pattern takes white space up to its last character before a word as one piece, and finds its end by going
    back, which fails on very long runs. Such runs are handed over as the one piece that they are.
    """
    return sum(len(encoding._encode_single_piece(part) if i % 2 else encoding.encode_ordinary(part))
               for i, part in enumerate(LONG_SPACE.split(text)))


def token_count(text: str | Column, rank_file: str) -> Column:
    """Number of tokens of a whole text; 0 for a null one. Executors must see ``rank_file``."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: count_tokens(load_encoding(rank_file), t) if t else 0).astype("int64")

    return count(text)


def signed(counted: DataFrame, sign: int) -> DataFrame:
    """Changes that insert (1) or delete (-1) documents of (source, lang, tokenizer, tokens)."""
    return counted.groupBy(*KEYS).agg(F.lit(sign).cast("long") * F.count("*").alias("documents"),
                                      F.lit(sign).cast("long") * F.sum("tokens").alias("tokens")).toDF(*KEYS, "documents", "tokens")


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace the counts ``old`` by ``new``, for example under a new tokenizer."""
    return signed(old, -1).unionByName(signed(new, 1))


class TokenRollup:
    """The stored deltas and commits below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        for name, schema in (("changes", CHANGE_SCHEMA), ("commits", COMMIT_SCHEMA)):  # adds an empty part
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/{name}")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch; returns False, and changes nothing, when it is committed already."""
        if not self._read("commits", COMMIT_SCHEMA).where(F.col("batch_id") == batch_id).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        named = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        (named.select(*KEYS, "documents", "tokens", F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"))
         .write.mode("append").parquet(f"{self.path}/changes"))
        (self.spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), F.now().alias("committed_at"))
         .write.mode("append").parquet(f"{self.path}/commits"))
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) over all committed batches; empty groups go."""
        valid = (self._read("commits", COMMIT_SCHEMA).groupBy("batch_id")
                 .agg(F.min(F.struct("committed_at", "attempt"))["attempt"].alias("attempt")))
        return (self._read("changes", CHANGE_SCHEMA).join(valid, ["batch_id", "attempt"], "left_semi").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 or tokens <> 0"))


def counted_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """(source, lang, tokenizer, tokens) of every row; null sources and languages are groups too."""
    version = F.lit(os.path.basename(rank_file))
    return docs.select("source", "lang", version.alias("tokenizer"), token_count("text", rank_file).alias("tokens"))


def document_token_totals(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Totals of ``documents`` from a new rollup, kept up to date over several batches.

    Texts are counted once. A part of the documents is first listed without counts, which a later batch
    revises; another part is deleted and inserted again, and that last batch is sent twice. The totals
    equal a full count.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    rollup = TokenRollup(spark, run_dir(spark, "token-counts"))
    counted = stored(counted_documents(read_table(spark, data_dir, "documents"), rank_file), "token-counts-documents")
    late, steady, moved = (counted.where(F.col("tokens") % 3 == part) for part in range(3))
    listed = late.withColumns({"tokenizer": F.lit("uncounted"), "tokens": F.lit(0).cast("long")})
    rollup.commit("inserted", signed(listed.unionByName(steady).unionByName(moved), 1))
    rollup.commit("counted", revised(listed, late))
    rollup.commit("deleted", signed(moved, -1))
    for _ in range(2):
        rollup.commit("inserted again", signed(moved, 1))
    return rollup.totals()
