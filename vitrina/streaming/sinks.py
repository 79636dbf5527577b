"""Restart-safe sinks for ``foreachBatch``.

Structured Streaming replays a micro-batch after a failure with the same batch
ID and the same input offsets. Both sinks here key what they write by batch ID
and overwrite it, so a replay rewrites identical rows instead of adding more.

``BatchLog`` keeps each batch's rows in its own folder; readers see the union,
or the newest row per key when batches carry running totals.

``VersionedTable`` is a copy-on-write table: batch ``b`` merges its rows into
the newest complete version older than ``b`` and publishes version ``b``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.sources.files import _fs_path, is_complete

BATCH_COLUMN = "batch_id"


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}"


def _complete_batches(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs_path(spark, root)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH_COLUMN}="):
            batch = int(name.split("=", 1)[1])
            if is_complete(spark, _batch_dir(root, batch)):
                ids.append(batch)
    return sorted(ids)


class BatchLog:
    """One folder per micro-batch under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(_batch_dir(self.root, batch_id))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Rows of every complete batch, with their ``batch_id``."""
        batches = _complete_batches(spark, self.root)
        if not batches:
            return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")
        dirs = [_batch_dir(self.root, b) for b in batches]
        return spark.read.option("basePath", self.root).schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(*dirs)

    def latest_per_key(self, spark: SparkSession, schema: str, keys: list[str]) -> DataFrame:
        """For running totals: the row of the newest batch for each key."""
        rows = self.read(spark, schema)
        newest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
        return rows.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", BATCH_COLUMN)


class VersionedTable:
    """A table whose every version is a complete folder named by batch ID."""

    def __init__(self, root: str, schema: str):
        self.root = root.rstrip("/")
        self.schema = schema

    def _version_before(self, spark: SparkSession, batch_id: int) -> int | None:
        older = [b for b in _complete_batches(spark, self.root) if b < batch_id]
        return older[-1] if older else None

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest complete version, or the newest older than ``before``."""
        version = self._version_before(spark, before if before is not None else 2**62)
        if version is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(_batch_dir(self.root, version))

    def merge(self, batch: DataFrame, batch_id: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Publish version ``batch_id`` = ``combine(previous version, batch)``."""
        spark = batch.sparkSession
        merged = combine(self.read(spark, before=batch_id), batch)
        merged.write.mode("overwrite").parquet(_batch_dir(self.root, batch_id))
