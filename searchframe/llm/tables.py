"""Reading the corpus tables and storing intermediate results where all executors see them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchframe.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and gives Spark the true size of the
    result, from which it chooses between broadcast and shuffled joins.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame, name: str, job: str) -> DataFrame:
    """Store ``df`` with a further column ``name`` that differs in every row, repeated rows too.

    The keys are read back, never worked out again, so each stays with its row.
    """
    return stored(df.withColumn(name, F.monotonically_increasing_id()), job)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
