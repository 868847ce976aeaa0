"""Mixing a corpus to target domain weights, with soft domain membership.

Few documents carry a domain label, and many belong partly to several domains. So a classifier,
fitted on a labelled table, first gives every document a probability for each domain. Then each
document gets a nonnegative rate (how often it is read in one pass of training), such that the
expected tokens of every domain, sum(rate * tokens * probability), match the target weights.

The rates solve a least-squares problem by projected gradient steps from rate 1, so they stay close
to reading everything once. A step needs one sum a domain over the corpus, and the rate of a
document follows from its probabilities and the steps so far; nothing else is kept or shuffled.

Only SQL functions touch the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchframe.llm.tables import read_table, stored

BUCKETS = 1 << 16
LABELLED_ROWS = 20_000
SMOOTHING = 1.0
LEAST_DEVIATIONS = 4.0
LEAST_DOCS = 4
MAX_STEPS = 40
TOLERANCE = 1e-3
ON_TARGET = 1e-2
DOMAIN_TARGETS = {"clean": 0.9, "low_quality": 0.08, "toxic": 0.02}


def word_buckets(text: str) -> Column:
    """Each word's hashed bucket, in text order; empty for a null or blank text."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


@dataclass
class DomainModel:
    """Bernoulli naive Bayes over the telling buckets of hashed words.

    ``telling`` lists those buckets, ``weights`` what each adds to a domain's score, in the same order, and
    ``priors`` the scores of a text without any of them.
    """

    telling: list[int]
    priors: dict[str, float]
    weights: dict[str, list[float]]

    def found(self, buckets: str) -> Column:
        """The places in ``telling`` of a text's buckets, each once, from 1 on."""
        place = {bucket: i for i, bucket in enumerate(self.telling, 1)}
        table = _constant((place.get(b, 0) for b in range(BUCKETS)), "int")
        return F.array_distinct(F.filter(F.transform(buckets, lambda b: F.get(table, b)), lambda i: i > 0))

    def scores(self, found: str) -> list[Column]:
        """The log score of each domain, from the column of ``found``."""
        return [F.aggregate(found, F.lit(prior), _adding(_constant([0.0, *self.weights[d]], "double"))).alias(f"_s_{d}")
                for d, prior in self.priors.items()]

    def probabilities(self) -> list[Column]:
        """A probability for each domain, summing to 1, from the columns that ``scores`` names."""
        scores = {d: F.col(f"_s_{d}") for d in self.priors}
        return [(1 / sum((F.exp(F.least(other - own, F.lit(500.0))) for other in scores.values()), F.lit(0.0)))
                .alias(_column(d)) for d, own in scores.items()]


def _constant(values: Iterable[float], kind: str) -> Column:
    """An array that Spark folds into one constant, however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _adding(table: Column) -> Callable[[Column, Column], Column]:
    return lambda total, bucket: total + F.get(table, bucket)


def _column(domain: str) -> str:
    return f"p_{domain}"


def fit_domains(labelled: DataFrame, domains: Sequence[str]) -> DomainModel:
    """Fit on (text, domain) rows; rows with a null domain take no part, and copies count once.

    A bucket counts once a document, and is expected in a domain in proportion to the domain's part
    of all such counts, so longer documents don't look like a sign of their domain. Its weight shrinks
    with its evidence: to nothing at ``LEAST_DEVIATIONS`` standard deviations, hardly at many. So neutral
    words add no noise, in small tables and in large ones. The absence of a telling word counts as well.

    A domain without labelled rows is taken to be rarer than any other. Without any labelled row, all domains are
    equally likely everywhere.
    """
    rows = stored(labelled.where("domain is not null")
                  .select("domain", F.array_sort(F.array_distinct(word_buckets("text"))).alias("buckets")).distinct(),
                  "mixing-labelled")
    totals = rows.groupBy("domain").agg(F.count("*").alias("n"), F.sum(F.size("buckets")).alias("held")).orderBy("domain").collect()
    if unknown := {r.domain for r in totals} - set(domains):
        raise ValueError(f"labelled domains {sorted(unknown)} have no target")
    every, held = sum(r.n for r in totals), max(1, sum(r.held for r in totals))
    missing = {d: log(SMOOTHING / (2 * every)) if every else 0.0 for d in domains if d not in {r.domain for r in totals}}
    if not totals:
        return DomainModel([], missing, {d: [] for d in domains})
    seen = rows.select("domain", F.explode("buckets").alias("bucket")).groupBy("bucket")
    counts = seen.agg(*[F.count_if(F.col("domain") == r.domain).alias(f"n{i}") for i, r in enumerate(totals)],
                      F.count("*").alias("n"))
    weights = []
    for i, r in enumerate(totals):
        part = max(r.held, 1) / held
        expected = F.col("n") * part
        apart = F.abs(F.col(f"n{i}") - expected) / F.sqrt(expected * (1 - part) + 0.5)
        share = (F.col(f"n{i}") + F.col("n") / F.lit(every) * SMOOTHING) / F.lit(r.n + 2 * SMOOTHING)
        weights += [apart.alias(f"apart{i}"), F.ln(share / (1 - share)).alias(f"with{i}"), F.ln(1 - share).alias(f"without{i}")]
    apart = F.greatest(*[F.col(f"apart{i}") for i in range(len(totals))], F.lit(0.0))
    evidence = (1 - (LEAST_DEVIATIONS / apart) ** 2).alias("evidence")
    table = (counts.where(F.col("n") >= LEAST_DOCS).select("bucket", *weights).where(apart > LEAST_DEVIATIONS)
             .select("*", evidence).collect())  # at most BUCKETS rows
    priors = {r.domain: log(r.n / every) + sum(row.evidence * row[f"without{i}"] for row in table) for i, r in enumerate(totals)}
    return DomainModel([row.bucket for row in table], priors | missing,
                       {r.domain: [round(row.evidence * row[f"with{i}"], 4) for row in table] for i, r in enumerate(totals)}
                       | {d: [0.0] * len(table) for d in missing})


def memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``docs`` with tokens (its number of words) and a probability for each domain."""
    names = ["tokens", *map(_column, model.priors)]
    kept = docs.drop(*names)
    return (kept.withColumn("_words", word_buckets("text")).withColumn("_found", model.found("_words"))
            .select(*kept.columns, F.size("_words").alias("tokens"), *model.scores("_found"))
            .select(*kept.columns, "tokens", *model.probabilities()))


def rate_column(steps: list[dict[str, float]]) -> Column:
    """The rate that follows from a document's probabilities after ``steps``."""
    rate = F.lit(1.0)
    for step in steps:
        change = sum((F.col(_column(d)) * size for d, size in step.items()), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - change)
    return rate


def fit_rates(members: DataFrame, targets: dict[str, float], whole: str | None = None) -> tuple[list[dict[str, float]], bool]:
    """Projected gradient steps that bring the expected domain totals to ``targets``.

    Targets are weights of the corpus's own number of tokens. Each domain's error is divided by its
    tokens, which bounds the curvature by 1, so full steps converge. A domain without tokens
    cannot be raised and is left out. Steps end when all totals are within ``TOLERANCE`` of the
    corpus, or when they no longer bring the totals closer.

    The domain ``whole`` is never lowered. Where it holds more than its weight, the targets are weights
    of a larger total, in which all of it has room, and the other domains are read more often.

    Returns the steps, and whether every total came within ``ON_TARGET`` of the corpus.
    """
    steps: list[dict[str, float]] = []
    own: dict[str, float] = {}
    last = best = float("inf")
    for _ in range(MAX_STEPS):
        rate = rate_column(steps)
        row = members.agg(*[F.coalesce(F.sum(rate * F.col("tokens") * F.col(_column(d))), F.lit(0.0)).alias(d)
                            for d in targets]).first()
        got = row.asDict()
        own = own or got
        total = sum(own.values())
        weights = {d: w / sum(targets.values()) for d, w in targets.items()}
        size = max(total, max(own[whole], got[whole]) / weights[whole]) if whole else total
        aim = {d: size * w for d, w in weights.items()}
        off = max((abs(got[d] - aim[d]) for d in targets if own[d] > 0), default=0.0)
        best = min(best, max(abs(got[d] - aim[d]) for d in targets))
        if off <= TOLERANCE * total or off > 0.98 * last:
            break
        last = off
        step = {d: (got[d] - aim[d]) / own[d] for d in targets if own[d] > 0}
        if whole in step:
            step[whole] = min(0.0, step[whole])  # rounding may leave a trace above 0
        steps.append(step)
    return steps, best <= ON_TARGET * total


def copies(rate: Column) -> Column:
    """Whole readings for a rate: its whole part, and one more for a hashed share of the documents."""
    share = F.pmod(F.xxhash64("doc_id", "tokens"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return F.floor(rate + share).cast("int")


def fit_mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
            whole: str | None = None) -> tuple[DomainModel, DataFrame, list[dict[str, float]]]:
    """The domain model, a table with tokens, p_<domain>, rate, copies and on_target for every row, and the steps.

    on_target says whether the rates bring all domains within 1% of their targets; where a domain has no
    documents, none can. ``labelled`` holds (text, domain); its domains must be among those of ``targets``. Null and empty
    texts have no tokens and the probabilities of a text without telling words. Every row stays,
    repeated rows too; columns with the names of the new ones are replaced, and the text is left out.
    ``whole`` names a domain whose rate stays at 1 or more.
    """
    model = fit_domains(labelled, list(targets))
    members = stored(memberships(docs.drop("rate", "copies", "on_target"), model).drop("text"), "mixing-members")
    steps, met = fit_rates(members, targets, whole)
    return model, with_rates(members, steps).withColumn("on_target", F.lit(met)), steps


def with_rates(members: DataFrame, steps: list[dict[str, float]]) -> DataFrame:
    """Add rate and copies to a table that has tokens and probabilities."""
    return members.withColumn("rate", rate_column(steps)).withColumn("copies", copies(F.col("rate")))


def mixed_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], whole: str | None = None) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says: not at all, once, or several times.

    All columns come back as they are, whatever their names. An empty table stays empty.
    """
    model, _, steps = fit_mix(docs.select("doc_id", "text"), labelled, targets, whole)
    whole_rows = docs.select("doc_id", "text", F.struct("*").alias("_document"))
    # stored, as Spark would otherwise work out the rates again for the filter
    rated = stored(with_rates(memberships(whole_rows, model), steps).select("_document", "copies"), "mixing-rated")
    return rated.where("copies > 0").select("_document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_document.*")


def labelled_domains(spark: SparkSession, data_dir: str, rows: int = LABELLED_ROWS) -> DataFrame:
    """(text, domain) of at most ``rows`` labelled documents: toxic, low_quality or clean."""
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality")
              .when((F.col("toxic") == 0) & (F.col("quality") == 1), "clean"))
    labels = (read_table(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))
              .where("domain is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return read_table(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "domain")  # at most ``rows``


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading rate of every row of ``documents`` for the weights in ``DOMAIN_TARGETS``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_mix(docs, labelled_domains(spark, data_dir), DOMAIN_TARGETS)[1]
