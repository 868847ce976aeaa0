"""Keyed tables of which a merge rewrites only what it touches.

Rows are stored in buckets by the hash of their key. A merge reads and rewrites the buckets that hold a
changed key, in a folder of its own, and then lists, as the next version, the folder of every bucket: new
ones for the touched buckets, the old ones for all others. A version counts once its list is written, so a
failed merge changes nothing, and earlier versions stay readable.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 16
BUCKET = "_bucket"


class BucketedTable:
    """The table at ``location`` with one row per ``key``.

    The driver handles the list of buckets, which has one short row for about a million documents.
    """

    def __init__(self, spark: SparkSession, location: str, key: str):
        self.spark, self.location, self.key = spark, location, key

    @classmethod
    def create(cls, rows: DataFrame, location: str, key: str, buckets: int | None = None) -> BucketedTable:
        """Store ``rows``, which have one row per key, as version 0 at a new location."""
        table = cls(rows.sparkSession, location, key)
        buckets = buckets or max(LEAST_BUCKETS, -(-rows.count() // ROWS_PER_BUCKET))
        folder = table._write(rows.withColumn(BUCKET, table._bucket_of(buckets)).repartition(BUCKET))
        table._list(0, dict.fromkeys(range(buckets), folder))
        return table

    def _bucket_of(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _write(self, rows: DataFrame) -> str:
        folder = uuid.uuid4().hex
        (rows.sortWithinPartitions(BUCKET, self.key).write.partitionBy(BUCKET)
         .parquet(os.path.join(self.location, "rows", folder)))
        return folder

    def _list(self, version: int, folders: Mapping[int, str]) -> None:
        """Make a version readable. Two merges that write the same version at once can't both succeed."""
        rows = [(bucket, folder) for bucket, folder in sorted(folders.items())]
        listed = self.spark.createDataFrame(rows, "bucket int, folder string")
        listed.coalesce(1).write.parquet(os.path.join(self.location, "versions", f"version={version}"))

    def version(self) -> int:
        """The latest version."""
        return self._versions().agg(F.max("version")).first()[0]

    def _versions(self) -> DataFrame:
        return self.spark.read.schema("bucket int, folder string, version int").parquet(os.path.join(self.location, "versions"))

    def folders(self, version: int | None = None) -> dict[int, str]:
        """The folder that holds each bucket in a version, the latest by default."""
        version = self.version() if version is None else version
        return {r.bucket: r.folder for r in self._versions().where(F.col("version") == version).collect()}

    def read(self, version: int | None = None) -> DataFrame:
        """The whole table as of a version, the latest by default."""
        return self._read(self.folders(version)).drop(BUCKET)

    def _read(self, folders: Mapping[int, str]) -> DataFrame:
        """The buckets in ``folders``, one scan for each folder; other buckets in it are not opened."""
        by_folder: dict[str, list[int]] = {}
        for bucket, folder in folders.items():
            by_folder.setdefault(folder, []).append(bucket)
        parts = [self.spark.read.parquet(os.path.join(self.location, "rows", folder)).where(F.col(BUCKET).isin(buckets))
                 for folder, buckets in by_folder.items()]
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result

    def merge(self, changes: DataFrame, combine: Mapping[str, Column],
              counts: Mapping[str, Callable[[Column, Column], Column]] | None = None) -> dict[str, int]:
        """Merge ``changes``, rows like the table's with one per key, and store the next version.

        ``combine`` holds, for each column, the aggregate that makes it out of the stored row and the changed
        one. ``counts`` names conditions on (stored row or null, new row) to count on the way. Returns those
        counts, and ``buckets``, the number of rewritten ones.
        """
        version = self.version()
        folders = self.folders(version)
        changes = changes.withColumn(BUCKET, self._bucket_of(len(folders)))
        touched = [r[0] for r in changes.select(BUCKET).distinct().collect()]  # at most one number for each bucket
        if not touched:
            return {"buckets": 0} | dict.fromkeys(counts or {}, 0)
        stored = self._read({bucket: folders[bucket] for bucket in touched})
        columns = [c for c in stored.columns if c not in (self.key, BUCKET)]
        both = stored.withColumn("_stored", F.lit(True)).unionByName(changes.withColumn("_stored", F.lit(False)))
        merged = (both.repartition(BUCKET).groupBy(BUCKET, self.key)
                  .agg(*[value.alias(name) for name, value in combine.items()],
                       F.max(F.when(F.col("_stored"), F.struct(*columns))).alias("_before")))
        seen = Observation()
        measures = [F.count_if(condition(F.col("_before"), F.struct(*columns))).alias(name) for name, condition in (counts or {}).items()]
        merged = merged.observe(seen, F.count(F.lit(1)).alias("_rows"), *measures)
        folder = self._write(merged.select(BUCKET, self.key, *columns))
        self._list(version + 1, folders | dict.fromkeys(touched, folder))
        return {"buckets": len(touched)} | {name: seen.get[name] for name in counts or {}}
