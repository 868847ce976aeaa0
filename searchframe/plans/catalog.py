"""Catalog searches and aggregations over the ``products`` table.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame. Field kinds of the catalog:
``name`` and ``description`` are text (searched as tokens), ``category`` is a keyword (whole
value, case-sensitive), ``price`` and ``rating`` are numbers, ``in_stock`` a flag and
``created_at`` a UTC timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchframe.functions import predicates as P
from searchframe.functions.text import analyze, glob_to_like, has_token_like, has_token_prefix, token_sequence, tokens
from searchframe.operators import aggs
from searchframe.operators.bm25 import matches_any, with_bm25, with_phrase_bm25
from searchframe.operators.bool_search import Equals, Matches, Request, bool_search
from searchframe.operators.fuzzy import fuzzy_term_hits
from searchframe.operators.index import term_frequencies
from searchframe.operators.ranking import number_rows, page, top_k
from searchframe.sources.tables import scan_table, spread

CATALOG_FIELDS = ["doc_key", "name", "price", "category", "description", "in_stock", "created_at", "rating"]
TEXT_FIELDS = ("name", "description")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "products")


# --- scans and filters -------------------------------------------------------------------------

def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalog with its stored schema."""
    return products(spark, data_dir).select(*CATALOG_FIELDS)


def product_select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only doc_key, name and price of every document (the scan reads just those columns)."""
    return products(spark, data_dir).select("doc_key", "name", "price")


def product_filter_term(spark: SparkSession, data_dir: str, value: str = "kitchen") -> DataFrame:
    """Documents whose keyword category equals ``value`` exactly."""
    return products(spark, data_dir).where(P.term("category", value)).select("doc_key", "category")


def product_filter_terms(spark: SparkSession, data_dir: str, values=("kitchen", "garden")) -> DataFrame:
    """Documents whose category equals any of ``values``."""
    return products(spark, data_dir).where(P.terms("category", values)).select("doc_key", "category")


def product_filter_price_range(spark: SparkSession, data_dir: str, gte: float = 100, lte: float = 500) -> DataFrame:
    """Documents with ``gte <= price <= lte``."""
    return products(spark, data_dir).where(P.in_range("price", gte=gte, lte=lte)).select("doc_key", "price")


def product_filter_date_range(spark: SparkSession, data_dir: str, gte: str = "2024-02-01",
                              lte: str = "2024-03-01") -> DataFrame:
    """Documents created between two UTC dates, the upper date counting as a whole day."""
    return (products(spark, data_dir).where(P.date_range("created_at", gte=gte, lte=lte))
            .select("doc_key", "created_at"))


def product_filter_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with any description value, empty strings included."""
    return products(spark, data_dir).where(P.exists("description")).select("doc_key")


def product_filter_all_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kitchen documents priced 50 to 150 and in stock; pure filtering, no score."""
    cond = P.all_of(P.term("category", "kitchen"), P.in_range("price", gte=50, lte=150), P.is_true("in_stock"))
    return products(spark, data_dir).where(cond).select("doc_key", "category", "price", "in_stock")


def product_filter_none_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are neither kitchen nor out of stock; missing fields do not exclude."""
    cond = P.none_of(P.term("category", "kitchen"), P.term("in_stock", False))
    return products(spark, data_dir).where(cond).select("doc_key", "category", "in_stock")


def product_get_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog documents for every key the change feed touches, each once.

    A semi join against the distinct keys: the key list is aggregated first (partial aggregation
    collapses a hot key inside each task) and AQE broadcasts it when it turns out small.
    """
    ids = scan_table(spark, data_dir, "product_changes").select("doc_key").distinct()
    return products(spark, data_dir).join(ids, "doc_key", "left_semi").select(*CATALOG_FIELDS)


def product_sort_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document numbered by price descending, then creation ascending, missing values last."""
    order = [F.desc_nulls_last("price"), F.asc_nulls_last("created_at"), F.asc("doc_key")]
    df = products(spark, data_dir).select("doc_key", "price", "created_at")
    return number_rows(df, order).select("position", "doc_key", "price", "created_at")


def product_paginate(spark: SparkSession, data_dir: str, offset: int = 20, size: int = 10) -> DataFrame:
    """One page of documents by price descending (nulls last), then key."""
    order = [F.desc_nulls_last("price"), F.asc("doc_key")]
    df = products(spark, data_dir).select("doc_key", "name", "price")
    return page(df, order, offset, size).select("position", "doc_key", "name", "price")


# --- aggregations ------------------------------------------------------------------------------

def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of catalog rows."""
    return aggs.count_all(products(spark, data_dir))


def agg_terms(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """The ten largest category buckets with their rank."""
    return aggs.top_terms(products(spark, data_dir), "category", size).select(
        F.col("rank").cast("int"), "key", "doc_count")


def agg_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, minimum, maximum and sum of prices."""
    return aggs.metrics(products(spark, data_dir), "price", ("avg", "min", "max", "sum"), suffix="_price")


def agg_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, avg and sum of prices together."""
    return aggs.metrics(products(spark, data_dir), "price")


def agg_extended_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics with sum of squares, variances, deviations and 2-sigma bounds."""
    return aggs.extended_stats(products(spark, data_dir), "price")


PRICE_RANGES = [(None, 50.0), (50.0, 200.0), (200.0, 1000.0), (1000.0, None)]


def agg_range(spark: SparkSession, data_dir: str, ranges=PRICE_RANGES) -> DataFrame:
    """Counts per price range, open ends and empty ranges included."""
    return aggs.range_buckets(products(spark, data_dir), "price", ranges)


def agg_date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per UTC month of creation, empty months filled with 0."""
    return aggs.date_histogram(products(spark, data_dir), "created_at", "month", "month")


def agg_terms_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean price and mean rating inside the ten largest category buckets."""
    return aggs.terms_with_metrics(products(spark, data_dir), "category", 10,
                                   {"avg_price": F.avg("price"), "avg_rating": F.avg("rating")})


def agg_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The in-stock bucket: its count and mean price."""
    return aggs.filter_bucket(products(spark, data_dir), P.is_true("in_stock"), "price")


def agg_top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two dearest documents of each of the ten largest category buckets."""
    order = [F.desc_nulls_last("price"), F.asc("doc_key")]
    df = products(spark, data_dir).select("doc_key", "name", "price", "category")
    return aggs.top_hits(df, "category", 10, 2, order, ["doc_key", "name", "price"]).select(
        "category", F.col("hit_rank").cast("int"), "doc_key", "name", "price")


def agg_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct category values."""
    return products(spark, data_dir).agg(aggs.cardinality("category").alias("distinct_categories"))


def agg_cardinality_approx(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct product names (relative standard deviation ``rsd``)."""
    return products(spark, data_dir).agg(
        aggs.cardinality("name", exact=False, rsd=rsd).cast("long").alias("distinct_names_estimate"))


def agg_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category counts, price statistics and price ranges in one job."""
    ranges = [(None, 500.0), (500.0, 1000.0), (1000.0, None)]
    df = products(spark, data_dir).select("category", "price")
    return aggs.facets(df, "category", "price", 10, ranges)


# --- full-text search --------------------------------------------------------------------------

def _with_tokens(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    df = spread(products(spark, data_dir))
    return df.withColumns({f"{f}_tok": tokens(f) for f in fields})


def text_term_stats(spark: SparkSession, data_dir: str, field: str = "description") -> DataFrame:
    """Per-term document frequency and total frequency of a text field."""
    return term_frequencies(spread(products(spark, data_dir)).select(tokens(field).alias("terms")), "terms")


def text_match(spark: SparkSession, data_dir: str, query: str = "Speaker", field: str = "description") -> DataFrame:
    """Documents whose field holds an analysed query word, with their BM25 score."""
    terms = analyze(query)
    docs = with_bm25(_with_tokens(spark, data_dir, field), f"{field}_tok", terms)
    return docs.where(matches_any(f"{field}_tok", terms)).select("doc_key", "score")


def text_match_any(spark: SparkSession, data_dir: str, query: str = "speaker lamp",
                   max_price: float = 200.0) -> DataFrame:
    """Any of several words in description, filtered to in-stock and cheap, scored by BM25."""
    terms = analyze(query)
    docs = with_bm25(_with_tokens(spark, data_dir, "description"), "description_tok", terms)
    cond = matches_any("description_tok", terms) & P.is_true("in_stock") & P.in_range("price", lte=max_price)
    return docs.where(cond).select("doc_key", "score")


def text_rank_bm25(spark: SparkSession, data_dir: str, query: str = "speaker lamp", k: int = 10) -> DataFrame:
    """The ten best description matches by BM25, ties by key."""
    terms = analyze(query)
    docs = with_bm25(_with_tokens(spark, data_dir, "description"), "description_tok", terms)
    scored = docs.where(matches_any("description_tok", terms)).select("doc_key", "score")
    return top_k(scored, [F.desc("score"), F.asc("doc_key")], k).select("rank", "doc_key", "score")


def text_match_keyword(spark: SparkSession, data_dir: str, query: str = "kitchen") -> DataFrame:
    """A match query on a keyword field compares the whole, unanalysed value."""
    return products(spark, data_dir).where(P.term("category", query)).select("doc_key")


def text_multi_match(spark: SparkSession, data_dir: str, query: str = "camera") -> DataFrame:
    """One query over name and description; a hit scores its best field."""
    terms = analyze(query)
    docs = _with_tokens(spark, data_dir, *TEXT_FIELDS)
    docs = with_bm25(with_bm25(docs, "name_tok", terms, "s_name"), "description_tok", terms, "s_desc")
    cond = matches_any("name_tok", terms) | matches_any("description_tok", terms)
    return docs.where(cond).select("doc_key", F.greatest("s_name", "s_desc").alias("score"))


def text_bool_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """must description 'speaker', should name 'lamp', must_not category 'toys', filter price <= 500."""
    request = Request(must=(Matches("description", "speaker"),), should=(Matches("name", "lamp"),),
                      must_not=(Equals("category", "toys"),), filter=(P.in_range("price", lte=500.0),))
    return bool_search(spread(products(spark, data_dir)), "doc_key", {"speaker": request}).select("doc_key", "score")


def search_bool_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four boolean searches with different kinds of clauses, answered together."""
    speaker, kitchen = Matches("description", "speaker"), Equals("category", "kitchen")
    requests = {
        "mixed": Request(must=(kitchen,), should=(Matches("description", "laptop"),), must_not=(Equals("in_stock", False),),
                         filter=(P.in_range("price", gte=500.0),)),
        "optional": Request(should=(Matches("name", "lamp"), speaker)),
        "filtered": Request(should=(speaker,), filter=(Equals("in_stock", True),)),
        "excluded": Request(must_not=(kitchen,)),
    }
    return bool_search(spread(products(spark, data_dir)), "doc_key", requests)


def text_wildcard(spark: SparkSession, data_dir: str, pattern: str = "*phone*", field: str = "name") -> DataFrame:
    """Documents with a field token matching a glob as a whole."""
    like = glob_to_like(F.lit(pattern))
    docs = _with_tokens(spark, data_dir, field)
    return docs.where(has_token_like(F.col(f"{field}_tok"), like)).select("doc_key")


def text_prefix(spark: SparkSession, data_dir: str, prefix: str = "lap", field: str = "name") -> DataFrame:
    """Documents with a field token starting with ``prefix`` (not analysed, case-sensitive)."""
    docs = _with_tokens(spark, data_dir, field)
    return docs.where(has_token_prefix(F.col(f"{field}_tok"), prefix)).select("doc_key")


def text_fuzzy(spark: SparkSession, data_dir: str, value: str = "kettel", field: str = "name") -> DataFrame:
    """Documents with a field token within AUTO edit distance of ``value``."""
    docs = spread(products(spark, data_dir)).select("doc_key", field)
    return fuzzy_term_hits(docs, "doc_key", field, value).select("doc_key")


def search_hit_facets(spark: SparkSession, data_dir: str, word: str = "lamp") -> DataFrame:
    """Category counts over all documents whose description holds ``word``."""
    docs = _with_tokens(spark, data_dir, "description")
    hits = docs.where(matches_any("description_tok", analyze(word)) & F.col("category").isNotNull())
    return hits.groupBy("category").agg(F.count(F.lit(1)).alias("doc_count"))


def search_facet_ranges(spark: SparkSession, data_dir: str, query: str = "laptop smartphone") -> DataFrame:
    """Counts per price range over all documents whose description holds any word of ``query``."""
    hits = _with_tokens(spark, data_dir, "description").where(matches_any("description_tok", analyze(query)))
    return aggs.range_buckets(hits, "price", [(None, 200), (200, 500), (500, 1000), (1000, None)])


def text_phrase_match(spark: SparkSession, data_dir: str, phrase: str = "Ponalumél with", field: str = "description") -> DataFrame:
    """Documents whose field holds the words of ``phrase`` one after the other, scored by BM25."""
    docs = with_phrase_bm25(_with_tokens(spark, data_dir, field), f"{field}_tok", token_sequence(phrase))
    return docs.where("score > 0").select("doc_key", "score")


def search_sorted_page(spark: SparkSession, data_dir: str, word: str = "lamp", offset: int = 10,
                       size: int = 10) -> DataFrame:
    """Second page of in-stock name-or-description hits, sorted by price ascending."""
    terms = analyze(word)
    docs = _with_tokens(spark, data_dir, *TEXT_FIELDS)
    hits = docs.where((matches_any("name_tok", terms) | matches_any("description_tok", terms))
                      & P.is_true("in_stock")).select("doc_key", "name", "price")
    order = [F.asc_nulls_last("price"), F.asc("doc_key")]
    return page(hits, order, offset, size).select("position", "doc_key", "name", "price")
