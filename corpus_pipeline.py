"""From raw documents to training shards.

Each stage works on all rows that the stage before it kept, and is stored before the next one reads
it: language identification, near-duplicate removal, benchmark decontamination, mixing to target
weights, and sharding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchframe.llm import decontaminate, language, mixing, sharding, simhash
from searchframe.llm.tables import free_name, read_table, stored, with_row_keys


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without a letter have none and go.

    All other columns stay as they are, whatever their names.
    """
    samples = language.language_samples(read_table(spark, data_dir, "documents").where(~language.held_out()))
    whole_rows = docs.select("text", F.struct("*").alias("_document"))
    found = language.identify_language(whole_rows, samples).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.select(F.col("_document").withField("lang", F.col("lang_pred")).alias("_document")).select("_document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate component, that with the smallest doc_id."""
    row = free_name(docs, "_row")
    keyed = with_row_keys(docs, row, "pipeline-rows")
    others = stored(simhash.surplus_copies(keyed, row), "pipeline-copies")
    return keyed.join(others, row, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; every row is judged by its own text."""
    row = free_name(docs, "_row")
    keyed = with_row_keys(docs, row, "pipeline-rows")
    texts = keyed.select(F.col(row).alias("doc_id"), "text")
    held = stored(decontaminate.contained_items(texts, read_table(spark, data_dir, "benchmark"))
                  .select(F.col("doc_id").alias(row)).distinct(), "pipeline-contaminated")
    return keyed.join(held, row, "left_anti").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents as their rates say; clean ones are read at least about once."""
    return mixing.mixed_documents(docs, mixing.labelled_domains(spark, data_dir), mixing.DOMAIN_TARGETS, whole="clean")


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shard and place of every remaining document."""
    return sharding.shard_documents(docs)


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_domains),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last one's table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
