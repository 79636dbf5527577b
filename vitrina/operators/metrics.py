"""Ranking metrics at k against held-out purchases.

Per test customer the truth is its test purchases with repeats (``n`` rows).
A hit is a recommended position whose article was bought. Hits come from a
semi join of the recommendations with the distinct bought pairs; the running
hit number is a ``row_number`` over a customer's hits (at most k rows), so
no Python runs per customer. Means run over every test customer, including
those a model gives nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

MODELS = ("popularity", "collaborative", "hybrid")


def ground_truth(test: DataFrame) -> DataFrame:
    """Test purchases per customer: the count with repeats and the sorted distinct articles."""
    return test.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.array_sort(F.collect_set("article_id")).alias("articles"),
    )


def _ideal_dcg(m: F.Column) -> F.Column:
    positions = F.sequence(F.lit(1), F.greatest(m, F.lit(1)))
    total = F.aggregate(positions, F.lit(0.0), lambda acc, j: acc + F.lit(1.0) / F.log2(j + F.lit(1)))
    return F.when(m >= 1, total)


def customer_metrics(models: Mapping[str, DataFrame], test: DataFrame, k: int = 12) -> DataFrame:
    """AP, precision, recall and NDCG at k per model and test customer, unrounded."""
    names = list(models)
    truth = test.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    bought = test.select("customer_id", "article_id").distinct()
    recs = None
    for name, df in models.items():
        part = df.where(F.col("rank") <= k).select(F.lit(name).alias("model"), "customer_id", "article_id", "rank")
        recs = part if recs is None else recs.unionByName(part)
    predicted = recs.select("model", "customer_id").distinct().withColumn("has_prediction", F.lit(True))
    hits = recs.join(bought, ["customer_id", "article_id"], "left_semi")
    hit_no = F.row_number().over(Window.partitionBy("model", "customer_id").orderBy("rank"))
    per = (
        hits.withColumn("_hit_no", hit_no)
        .groupBy("model", "customer_id")
        .agg(
            F.sum(F.col("_hit_no") / F.col("rank")).alias("_ap_sum"),
            F.count_distinct("article_id").alias("_hits"),
            F.sum(F.lit(1.0) / F.log2(F.col("rank") + F.lit(1))).alias("_dcg"),
        )
    )
    base = truth.select(F.explode(F.array(*[F.lit(m) for m in names])).alias("model"), "customer_id", "n")
    joined = base.join(per, ["model", "customer_id"], "left").join(predicted, ["model", "customer_id"], "left")
    m = F.least(F.col("n"), F.lit(k))
    hits_col = F.coalesce(F.col("_hits"), F.lit(0))
    return joined.select(
        "model",
        "customer_id",
        F.coalesce(F.col("_ap_sum") / m, F.lit(0.0)).alias("average_precision"),
        (hits_col / F.lit(float(k))).alias("precision_at_k"),
        (hits_col / F.col("n")).cast("double").alias("recall_at_k"),
        F.coalesce(F.col("_dcg") / _ideal_dcg(m), F.lit(0.0)).alias("ndcg_at_k"),
        (hits_col > 0).alias("hit"),
        F.coalesce(F.col("has_prediction"), F.lit(False)).alias("has_prediction"),
    )


def _per_model(metrics: DataFrame, names: list[str], columns) -> DataFrame:
    """One row per model from a single aggregate pass; empty input gives NULL means."""
    aggs = []
    for i, name in enumerate(names):
        of = F.col("model") == F.lit(name)
        for alias, build in columns:
            aggs.append(build(of).alias(f"_{i}_{alias}"))
    wide = metrics.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("model"), *[F.col(f"_{i}_{alias}").alias(alias) for alias, _ in columns])
            for i, name in enumerate(names)
        ]
    )
    return wide.select(F.inline(rows))


def model_evaluation(metrics: DataFrame, names: list[str] | tuple[str, ...] = MODELS) -> DataFrame:
    """Unrounded MAP, hit percentage, customers evaluated and cold-start count per model."""
    columns = [
        ("map_at_12", lambda of: F.avg(F.when(of, F.col("average_precision")))),
        ("coverage_pct", lambda of: F.lit(100.0) * F.avg(F.when(of, F.col("hit").cast("double")))),
        ("n_evaluated", lambda of: F.count_if(of)),
        ("cold_start", lambda of: F.count_if(of & ~F.col("has_prediction"))),
    ]
    return _per_model(metrics, list(names), columns)


def leaderboard(metrics: DataFrame, names: list[str] | tuple[str, ...] = MODELS) -> DataFrame:
    """Rounded means of the four metrics, hit percentage and cold-start count per model."""
    columns = [
        ("map_at_12", lambda of: F.round(F.avg(F.when(of, F.col("average_precision"))), 5)),
        ("ndcg_at_12", lambda of: F.round(F.avg(F.when(of, F.col("ndcg_at_k"))), 5)),
        ("precision_at_12", lambda of: F.round(F.avg(F.when(of, F.col("precision_at_k"))), 5)),
        ("recall_at_12", lambda of: F.round(F.avg(F.when(of, F.col("recall_at_k"))), 5)),
        ("coverage_pct", lambda of: F.round(F.lit(100.0) * F.avg(F.when(of, F.col("hit").cast("double"))), 2)),
        ("cold_start", lambda of: F.count_if(of & ~F.col("has_prediction"))),
    ]
    return _per_model(metrics, list(names), columns)


def cold_start_customers(models: Mapping[str, DataFrame], test: DataFrame) -> DataFrame:
    """Test customers without any recommendation, per model."""
    customers = test.select("customer_id").distinct()
    out = None
    for name, df in models.items():
        part = customers.join(df.select("customer_id"), "customer_id", "left_anti").select(
            F.lit(name).alias("model"), "customer_id"
        )
        out = part if out is None else out.unionByName(part)
    return out
