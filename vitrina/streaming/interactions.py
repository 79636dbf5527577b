"""Customer-article purchase counts kept current by merging each micro-batch.

Every batch counts its valid rows per pair and merges them into the stored
table: counts of pairs already there are added, new pairs are inserted.
The stored table is versioned by batch ID, so a replayed batch merges into
the same older version again and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.columns import pad_article_id
from vitrina.streaming.sinks import VersionedTable

KEYS = ["customer_id", "article_id"]
INTERACTION_SCHEMA = "customer_id string, article_id string, interaction_count bigint"


def batch_counts(sales: DataFrame) -> DataFrame:
    """Rows per pair among sales with a positive price, article IDs padded."""
    valid = sales.where(F.col("price") > 0).select("customer_id", pad_article_id(F.col("article_id")).alias("article_id"))
    return valid.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("interaction_count"))


def upsert_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Merge batch counts into stored counts by key; a customer's rows stand together, so its ID is stored about once."""
    merged = stored.unionByName(counts).repartition("customer_id").groupBy(*KEYS)
    return merged.agg(F.sum("interaction_count").cast("bigint").alias("interaction_count")).sortWithinPartitions(*KEYS)


def run(sales: DataFrame, table_root: str, checkpoint: str) -> None:
    table = VersionedTable(table_root, INTERACTION_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_counts(batch), batch_id, upsert_counts)

    query = (
        sales.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def result(spark, table_root: str) -> DataFrame:
    return VersionedTable(table_root, INTERACTION_SCHEMA).read(spark)
