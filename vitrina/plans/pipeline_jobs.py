"""The whole chain, raw tables to leaderboard, as one restartable job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.plans.pipeline import PipelineConfig
from vitrina.plans.stages import StoredPipeline


def end_to_end_run(spark: SparkSession, data_dir: str, config: PipelineConfig | None = None, retries: int = 1) -> DataFrame:
    """ETL, split, features, popularity, collaborative, hybrid and evaluation; returns the leaderboard.

    Every stage publishes its tables whole before its completion marker, so a
    run stopped anywhere and started again redoes only the stages without a
    marker and ends with the same tables and rows.
    """
    run = StoredPipeline(spark, data_dir, config, retries)
    out = run.ensure("evaluation")
    return spark.read.parquet(f"{out}/metrics_all_models")
