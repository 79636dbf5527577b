"""Units sold per day over a sales stream with late baskets.

A stateful count per day runs in update mode: each micro-batch emits the new
running total of every day it touched, and the batch log keeps them; the
newest total per day is the answer. There is no watermark: the state holds one
row per day, and files may arrive in any order, so every row counts in its own
day however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.streaming.sinks import BatchLog

DAILY_SCHEMA = "t_dat date, sales bigint"


def daily_totals(sales: DataFrame) -> DataFrame:
    """Running units sold per ``t_dat``."""
    return sales.groupBy("t_dat").agg(F.count(F.lit(1)).alias("sales"))


def run(sales: DataFrame, log_root: str, checkpoint: str) -> None:
    """Drain the stream into the batch log and stop when no input is left."""
    log = BatchLog(log_root)
    query = (
        daily_totals(sales)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: log.write(df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def result(spark, log_root: str) -> DataFrame:
    """The newest total of every day."""
    return BatchLog(log_root).latest_per_key(spark, DAILY_SCHEMA, ["t_dat"])
