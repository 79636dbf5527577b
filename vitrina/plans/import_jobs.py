"""Load CSV exports of the raw tables into typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.plans.stages import RAW_TABLES
from vitrina.sources.files import publish, run_folder, write_table
from vitrina.sources.tables import read_table


def import_tables(spark: SparkSession, csv_dir: str) -> str:
    """Store the typed customers, articles and sales of ``csv_dir``; the folder returned serves every job as its ``data_dir``."""
    out = run_folder(spark, csv_dir, "import")
    for name in RAW_TABLES:
        write_table(read_table(spark, csv_dir, name), f"{out}/{name}.parquet")
    publish(spark, out)
    return out


def csv_import_job(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The sales of a folder of CSV exports, after all three tables have been stored."""
    return read_table(spark, import_tables(spark, csv_dir), "transactions_train")
