"""Readers of the corpus tables; each takes only the columns a job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``, reduced to ``columns`` when any are named."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df
