"""Tables laid out for filters on several columns.

A table sorted by one column helps only filters on that column. Here every column gives each row a place from
0 to 15, and the bits of all places are interleaved into the row's cell. Rows are stored in the order of their
cells, so each file covers a narrow part of every column. The ranges that Parquet keeps for each file and row
group, and Bloom filters for values that are looked up exactly, let a read leave the others out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PLACE_BITS = 4
ROWS_PER_FILE = 1_000_000
LEAST_FILES = 64
TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"


def places(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column's place: by hash for text, which is looked up exactly, else by equal parts of its values."""
    ranged = [c for c in columns if not isinstance(df.schema[c].dataType, StringType)]
    parts = 1 << PLACE_BITS
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    bounds = df.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 1000).alias(c) for c in ranged]).first() if ranged else {}
    found = []
    for c in columns:
        if c in ranged:
            above = [(F.col(c).cast("double") > bound).cast("int") for bound in bounds[c] or []]
            found.append(F.coalesce(sum(above, F.lit(0)), F.lit(0)))
        else:
            found.append(F.coalesce(F.pmod(F.xxhash64(c), F.lit(parts)).cast("int"), F.lit(0)))
    return found


def interleaved(numbers: Sequence[Column]) -> Column:
    """One number from the bits of several: the highest bits of all first."""
    cell = F.lit(0)
    for bit in range(PLACE_BITS):
        for i, number in enumerate(numbers):
            cell = cell + F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(numbers) + i)
    return cell


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], key: str, exact: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` at the new folder ``path``, clustered by ``columns`` (at most seven), and read it back.

    ``exact`` columns get Bloom filters. ``key`` spreads rows of one cell over files where a cell is large.
    """
    files = max(LEAST_FILES, -(-df.count() // ROWS_PER_FILE))
    celled = df.withColumn("_cell", interleaved(places(df, columns)))
    writer = celled.repartitionByRange(files, "_cell", key).sortWithinPartitions("_cell", key).drop("_cell").write
    for column in exact:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    spark = df.sparkSession
    earlier = spark.conf.get(TIMESTAMP_TYPE)
    spark.conf.set(TIMESTAMP_TYPE, "TIMESTAMP_MICROS")  # the default kind keeps no ranges
    try:
        writer.parquet(path)
    finally:
        spark.conf.set(TIMESTAMP_TYPE, earlier)
    return spark.read.parquet(path)
