"""BM25 relevance for one query over a text field.

score(d) = sum over query terms t present in d of
    idf(t) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl)),
    idf(t) = ln(1 + (N - n_t + 0.5) / (n_t + 0.5))
with k1 = 1.2 and b = 0.75 (Robertson and Zaragoza, 2009). N counts the documents with at least
one token in the field, avgdl is their mean token count, n_t counts those holding t. The
statistics always come from the whole table, before any filter, so that filtering does not
change a hit's score.

The statistics are one aggregate over the table, used as a single scalar subquery (one struct
row) that is evaluated once and shipped with the plan: no join and no shuffle of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchframe.functions.text import term_count

K1 = 1.2
B = 0.75


def stats_columns(tok: str, terms: Sequence[str]) -> list[Column]:
    """Aggregates n_docs (N), avgdl and df_i for each query term."""
    t = F.col(tok)
    has = F.size(t) > 0
    aggs = [F.count_if(has).alias("n_docs"), F.avg(F.when(has, F.size(t))).alias("avgdl")]
    return aggs + [F.count_if(F.array_contains(t, F.lit(term))).alias(f"df_{i}") for i, term in enumerate(terms)]


def corpus_stats(docs: DataFrame, tok: str, terms: Sequence[str]) -> DataFrame:
    """One row of ``stats_columns`` over ``docs``."""
    return docs.agg(*stats_columns(tok, terms))


def idf(n_docs: Column, doc_freq: Column) -> Column:
    return F.log(F.lit(1.0) + (n_docs - doc_freq + F.lit(0.5)) / (doc_freq + F.lit(0.5)))


def length_norm(dl: Column, avgdl: Column) -> Column:
    return F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / avgdl)


def term_weight(tf: Column, dl: Column, avgdl: Column, idf_col: Column) -> Column:
    return idf_col * tf * F.lit(K1 + 1) / (tf + length_norm(dl, avgdl))


def terms_score(tok: str, terms: Sequence[str], stats: Column) -> Column:
    """BM25 score of a token array for ``terms``, with ``stats`` a struct of ``stats_columns``."""
    t = F.col(tok)
    score = F.lit(0.0)
    for i, term in enumerate(terms):
        tf = term_count(t, term)
        weight = term_weight(tf, F.size(t), stats["avgdl"], idf(stats["n_docs"], stats[f"df_{i}"]))
        score = score + F.when(tf > 0, weight).otherwise(F.lit(0.0))
    return score


def with_bm25(docs: DataFrame, tok: str, terms: Sequence[str], out: str = "score") -> DataFrame:
    """Add column ``out``: the BM25 score of each row of ``docs`` for the query ``terms``
    (distinct, analysed); 0 when none match.

    ``docs`` must be the whole table, before any filter: the statistics are computed over it.
    Filters applied afterwards are pushed below the scoring, so only hits are scored.
    """
    if not terms:
        return docs.withColumn(out, F.lit(0.0))
    stats = corpus_stats(docs, tok, terms)
    holder = f"_{out}_stats"
    with_stats = docs.withColumn(holder, stats.select(F.struct(*stats.columns)).scalar())
    return with_stats.withColumn(out, terms_score(tok, terms, F.col(holder))).drop(holder)


def with_phrase_bm25(docs: DataFrame, tok: str, phrase: Sequence[str], out: str = "score") -> DataFrame:
    """Add column ``out``: the BM25 score of a phrase, 0 where its tokens never follow each other.

    The phrase counts as one term: it occurs where all its tokens start in a row, and its weight is the
    sum of theirs. As in ``with_bm25``, ``docs`` must be the whole table.
    """
    if not phrase:
        return docs.withColumn(out, F.lit(0.0))
    terms = list(dict.fromkeys(phrase))
    stats = corpus_stats(docs, tok, terms)
    st, t = F.col("_phrase_stats"), F.col(tok)
    # The lambdas see single tokens only. One that names the whole array would tokenise the text again for each of its
    # tokens, once Spark has pushed a filter on the score below the tokeniser.
    def places(tokens: Column, term: str) -> Column:
        return F.transform(tokens, lambda token: token == term)

    starts = places(t, phrase[0])
    for step, term in enumerate(phrase[1:], 1):
        follows = places(F.slice(t, step + 1, F.size(t)), term)
        starts = F.zip_with(starts, follows, lambda start, next_one: start & F.coalesce(next_one, F.lit(False)))
    held = reduce(Column.__and__, [F.array_contains(t, term) for term in terms])
    tf = F.when(held, F.size(F.filter(starts, lambda start: start))).otherwise(0)
    weight = sum((idf(st["n_docs"], st[f"df_{terms.index(term)}"]) for term in phrase), F.lit(0.0))
    score = F.when(tf > 0, term_weight(tf, F.size(t), st["avgdl"], weight)).otherwise(0.0)
    return (docs.withColumn("_phrase_stats", stats.select(F.struct(*stats.columns)).scalar())
            .withColumn(out, score).drop("_phrase_stats"))


def matches_any(tok: str, terms: Sequence[str]) -> Column:
    """The token array holds at least one of ``terms``."""
    if not terms:
        return F.lit(False)
    return F.arrays_overlap(F.col(tok), F.array(*[F.lit(x) for x in terms]))
