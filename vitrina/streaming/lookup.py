"""Answer recommendation look-ups as they stream in.

Each micro-batch of requests joins the stored hybrid recommendations and the
catalogue (both static) and writes its answers to its own batch folder, so a
replayed batch replaces its answers and every request is answered once.
Arrival order does not matter: answers depend only on the request itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.hybrid import lookup_recommendations
from vitrina.streaming.sinks import BatchLog

ANSWER_SCHEMA = "request_id bigint, customer_id string, rank int, article_id string, name string, category string, color string"


def run(requests: DataFrame, recs: DataFrame, catalogue: DataFrame, log_root: str, checkpoint: str) -> None:
    log = BatchLog(log_root)

    def answer(batch: DataFrame, batch_id: int) -> None:
        log.write(lookup_recommendations(batch, recs, catalogue), batch_id)

    query = (
        requests.writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def result(spark, log_root: str) -> DataFrame:
    return BatchLog(log_root).read(spark, ANSWER_SCHEMA).drop("batch_id").select(
        "request_id", "customer_id", F.col("rank").cast("int").alias("rank"), "article_id", "name", "category", "color"
    )
