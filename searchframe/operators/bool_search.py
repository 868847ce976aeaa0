"""Boolean searches: required, optional, excluded and filter clauses, many requests in one job.

A document is a hit when it meets every ``must`` and ``filter`` clause and no ``must_not`` clause.
``should`` clauses are optional beside a ``must`` or ``filter``; in a request without either, at
least one of them has to match. A null field fails its clause, and so passes ``must_not``. The score
is the sum over the matching ``must`` and ``should`` clauses.

All requests share one scan for the statistics and one for the hits.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchframe.functions.predicates import all_of, none_of
from searchframe.functions.text import analyze, tokens
from searchframe.operators.bm25 import idf, matches_any, stats_columns, terms_score


@dataclass(frozen=True)
class Matches:
    """The text field holds a word of ``text``; scored by BM25."""

    field: str
    text: str

    def holds(self) -> Column:
        return matches_any(f"_{self.field}_tok", analyze(self.text))

    def stats(self) -> list[Column]:
        return stats_columns(f"_{self.field}_tok", analyze(self.text))

    def score(self, stats: Column) -> Column:
        return terms_score(f"_{self.field}_tok", analyze(self.text), stats)


@dataclass(frozen=True)
class Equals:
    """The field has exactly this value; the rarer the value, the higher it scores."""

    field: str
    value: str | bool | int | float

    def holds(self) -> Column:
        return F.col(self.field) == F.lit(self.value)

    def stats(self) -> list[Column]:
        return [F.count(self.field).alias("n_docs"), F.count_if(self.holds()).alias("doc_freq")]

    def score(self, stats: Column) -> Column:
        return idf(stats["n_docs"], stats["doc_freq"])


# Any other condition, such as a range or a prefix, is a boolean Column; it scores 1.
Clause = Matches | Equals | Column


def _holds(clause: Clause) -> Column:
    return clause if isinstance(clause, Column) else clause.holds()


@dataclass(frozen=True)
class Request:
    """One boolean search."""

    must: tuple[Clause, ...] = ()
    should: tuple[Clause, ...] = ()
    must_not: tuple[Clause, ...] = ()
    filter: tuple[Clause, ...] = ()

    def hit(self) -> Column:
        required = [_holds(c) for c in (*self.must, *self.filter)]
        if self.should and not required:
            required = [reduce(Column.__or__, [F.coalesce(_holds(c), F.lit(False)) for c in self.should])]
        return F.coalesce(all_of(*required), F.lit(False)) & none_of(*[_holds(c) for c in self.must_not])


def bool_search(docs: DataFrame, key: str, requests: Mapping[str, Request]) -> DataFrame:
    """(request, ``key``, score) for every hit of every named request.

    ``docs`` must be the whole table, since the scores' statistics are taken from it.
    """
    if not requests:
        return docs.select(F.lit("").alias("request"), key, F.lit(0.0).alias("score")).where(F.lit(False))
    scored = list(dict.fromkeys(c for r in requests.values() for c in (*r.must, *r.should)
                                if not isinstance(c, Column)))
    clauses = [c for r in requests.values() for c in (*r.must, *r.should, *r.must_not, *r.filter)]
    fields = sorted({c.field for c in clauses if isinstance(c, Matches)})
    docs = docs.withColumns({f"_{f}_tok": tokens(f) for f in fields})
    if scored:
        stats = docs.agg(*[F.struct(*c.stats()).alias(f"c{i}") for i, c in enumerate(scored)])
        docs = docs.withColumn("_stats", stats.select(F.struct("*")).scalar())

    def score(request: Request) -> Column:
        parts = [F.when(_holds(c), 1.0 if isinstance(c, Column) else c.score(F.col("_stats")[f"c{scored.index(c)}"]))
                 .otherwise(0.0) for c in (*request.must, *request.should)]
        return sum(parts, F.lit(0.0))

    hits = [F.when(r.hit(), F.struct(F.lit(name).alias("request"), score(r).alias("score"))) for name, r in requests.items()]
    found = docs.select(key, F.explode(F.array_compact(F.array(*hits))).alias("_hit"))
    return found.select("_hit.request", key, "_hit.score")
