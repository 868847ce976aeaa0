"""Tables that later loads extend: new fields join, and kinds widen, while stored files stay as they are.

Every load is stored with the columns and kinds that its own values call for, beside a list of its fields.
Reading casts each load to the kinds that fit all of them. So a load never waits for a rewrite, however large
the table is.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks for the kinds of JSON values that a field holds, added up over its values.
BOOLEAN, STRING, WHOLE, NUMBER, ARRAY, OBJECT = (1 << i for i in range(6))
COLUMN_TYPES = {"boolean": "boolean", "long": "bigint", "double": "double"}  # all others are text


def value_mark(value: Column) -> Column:
    """The mark of a JSON value: whole numbers have no fraction or exponent and fit 64 bits."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "BOOLEAN", BOOLEAN).when(kind == "STRING", STRING).when(kind == "BIGINT", WHOLE)
            .when(kind.startswith("ARRAY"), ARRAY).when(kind.startswith("OBJECT"), OBJECT).otherwise(NUMBER))


def common_kind(marks: Column) -> Column:
    """The narrowest kind that takes all marked values."""
    return (F.when(marks == BOOLEAN, "boolean").when(marks == WHOLE, "long").when(marks.isin(NUMBER, WHOLE | NUMBER), "double")
            .when(marks == ARRAY, "array").when(marks == OBJECT, "object").otherwise("string"))


class ExtendingTable:
    """The table at ``location``; ``keys`` are the columns that rows have besides their fields."""

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]):
        self.spark, self.location, self.keys = spark, location, list(keys)
        self.loads = 0

    def _path(self, part: str, load: int) -> str:
        return os.path.join(self.location, part, f"load={load}")

    def load(self, rows: DataFrame, fields: str) -> None:
        """Add ``rows``, whose column ``fields`` maps names to JSON values. JSON null is no value."""
        values = rows.select(F.explode(fields).alias("field", "value")).where(~F.is_variant_null("value"))
        found = values.groupBy("field").agg(F.bit_or(value_mark(F.col("value"))).alias("marks"), F.count("*").alias("documents"))
        found.coalesce(1).write.parquet(self._path("fields", self.loads))
        kinds = self._kinds(self._marks(self.loads, self.loads + 1))
        columns = [F.try_variant_get(F.element_at(fields, name), "$", COLUMN_TYPES.get(kind, "string")).alias(column)
                   for name, (column, kind) in kinds.items()]
        rows.select(*self.keys, *columns).write.parquet(self._path("rows", self.loads))
        self.loads += 1

    def _marks(self, first: int, end: int) -> DataFrame:
        return self.spark.read.schema("field string, marks int, documents long").parquet(*[self._path("fields", i) for i in range(first, end)])

    def _kinds(self, marks: DataFrame) -> dict[str, tuple[str, str]]:
        """Column and kind by field. Column names differ in more than case, also from the keys."""
        taken, kinds = {key.lower() for key in self.keys}, {}
        for field, kind in self._merged(marks).select("field", "kind").orderBy("field").collect():  # one row for each column
            column = field
            while column.lower() in taken:
                column += "_"
            taken.add(column.lower())
            kinds[field] = column, kind
        return kinds

    @staticmethod
    def _merged(marks: DataFrame) -> DataFrame:
        merged = marks.groupBy("field").agg(F.bit_or("marks").alias("marks"), F.sum("documents").alias("documents"))
        return merged.select("field", common_kind(F.col("marks")).alias("kind"), "documents")

    def fields(self, loads: int | None = None) -> DataFrame:
        """(field, kind, documents) over the first ``loads`` loads, or all."""
        return self._merged(self._marks(0, self.loads if loads is None else loads))

    def read(self) -> DataFrame:
        """All rows with the columns of every load. Arrays, objects and mixed values are text."""
        columns = self._kinds(self._marks(0, self.loads))
        parts = []
        for load in range(self.loads):
            stored, own = self.spark.read.parquet(self._path("rows", load)), self._kinds(self._marks(load, load + 1))
            parts.append(stored.select(*self.keys, *[
                (_quoted(own[field][0]) if field in own else F.lit(None)).cast(COLUMN_TYPES.get(kind, "string")).alias(column)
                for field, (column, kind) in columns.items()]))
        return reduce(DataFrame.unionByName, parts)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
