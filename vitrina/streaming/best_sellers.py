"""Best-seller lists per generation that move on with the sales stream.

The stored state counts sales per day, generation and article. Each micro-batch
adds its counts and drops the days that the latest day has left behind, so
the state holds one window, however long the stream runs. A late row counts in its
own day if that is still in the window; a day that has left can't come back,
because the latest day only advances. Versions are keyed by batch ID, so a
replayed batch merges into the same older version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.cleaning import valid_sales
from vitrina.operators.features import rank_in_generations, recent_window
from vitrina.streaming.sinks import VersionedTable

KEYS = ["t_dat", "age_group", "article_id"]
STATE_SCHEMA = "t_dat date, age_group string, article_id string, purchase_count bigint"


def day_counts(sales: DataFrame, segments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Valid sales per day, generation and article; ``segments`` is the whole register, with its generations.

    Sales are counted per customer first, so the guest card reaches the join as one row per day and article.
    """
    valid = valid_sales(sales, segments, catalogue)
    per_buyer = valid.groupBy("customer_id", "t_dat", "article_id").agg(F.count(F.lit(1)).alias("n"))
    labelled = per_buyer.join(segments.select("customer_id", "age_group"), "customer_id")
    return labelled.groupBy(*KEYS).agg(F.sum("n").cast("bigint").alias("purchase_count"))


def moved_window(stored: DataFrame, counts: DataFrame, days: int) -> DataFrame:
    """Both counts added up, without the days before the window that ends on their latest day."""
    return recent_window(stored.unionByName(counts), days).groupBy(*KEYS).agg(F.sum("purchase_count").cast("bigint").alias("purchase_count"))


def run(sales: DataFrame, segments: DataFrame, catalogue: DataFrame, table_root: str, checkpoint: str, days: int = 90) -> None:
    """Merge all waiting sales into the stored window and stop."""
    table = VersionedTable(table_root, STATE_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(day_counts(batch, segments, catalogue), batch_id, lambda stored, counts: moved_window(stored, counts, days))

    sales.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def result(spark, table_root: str, k: int = 12) -> DataFrame:
    """Each generation's ``k`` best sellers of the window; articles that only others bought count 0."""
    window = VersionedTable(table_root, STATE_SCHEMA).read(spark)
    ranked = rank_in_generations(window.select("article_id").distinct(), window.groupBy("age_group", "article_id").agg(F.sum("purchase_count").alias("purchase_count")))
    return ranked.where(F.col("rank_in_generation") <= k).select("age_group", "rank_in_generation", "article_id", "purchase_count")
