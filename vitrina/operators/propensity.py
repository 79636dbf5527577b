"""Chance that a customer buys in the coming week, learned from earlier weeks.

Every one of the last weeks of the train sales is an example: what was known of
a customer when the week began, and whether it then bought. A logistic
regression on these gives probabilities that fit the share of buyers. Sales of
a week never enter the features of that week.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Purchases of so many last weeks are counted apart.
SPANS = (1, 4, 13, 26)
NEVER = 200


def history_before(week: int) -> list[Column]:
    """Aggregates over rows of (customer_id, week, units) for what is known before ``week`` weeks ago.

    Week 1 is the latest of the train sales, so ``week`` = 0 stands for the week after them.
    """
    known = F.col("week") > week
    return [
        F.coalesce(F.sum(F.when(known, F.col("units"))), F.lit(0)).alias(f"all_{week}"),
        *(F.coalesce(F.sum(F.when(known & (F.col("week") <= week + span), F.col("units"))), F.lit(0)).alias(f"last{span}_{week}") for span in SPANS),
        F.count_if(known).alias(f"active_{week}"),
        F.coalesce(F.min(F.when(known, F.col("week") - week)), F.lit(NEVER)).alias(f"since_{week}"),
        F.coalesce(F.max(F.when(known, F.col("week") - week)), F.lit(0)).alias(f"first_{week}"),
        F.coalesce(F.max((F.col("week") == week).cast("int")), F.lit(0)).alias(f"bought_{week}"),
    ]


HISTORY = ["all", *(f"last{span}" for span in SPANS), "active", "since", "first"]
REGISTER = ["is_active", "subscribed", "young", "member"]


def weekly_examples(customers: DataFrame, train: DataFrame, weeks: int = 8) -> DataFrame:
    """What was known of every row of the clean register ``customers`` at the start of a week, and whether it then bought.

    ``anchor`` counts the weeks back from the end of ``train``; 0 is the coming week, of which nothing is known yet.
    """
    latest = train.agg(F.max("t_dat")).scalar()
    week = (F.floor(F.datediff(latest, "t_dat") / 7) + 1).cast("int")
    weekly = train.select("customer_id", week.alias("week")).groupBy("customer_id", "week").agg(F.count(F.lit(1)).alias("units"))
    anchors = range(weeks + 1)
    known = weekly.groupBy("customer_id").agg(*(c for a in anchors for c in history_before(a)))
    about = customers.select(
        "customer_id", F.coalesce(F.col("Active"), F.lit(0)).cast("double").alias("is_active"), F.coalesce(F.col("FN"), F.lit(0)).cast("double").alias("subscribed"),
        (F.coalesce(F.col("age"), F.lit(0)) <= 30).cast("double").alias("young"), F.coalesce(F.col("club_member_status") == "ACTIVE", F.lit(False)).cast("double").alias("member"),
    )
    rows = about.join(known, "customer_id", "left")
    empty = {"since": NEVER}
    example = lambda a: F.struct(
        F.lit(a).alias("anchor"), *(F.log1p(F.coalesce(F.col(f"{h}_{a}"), F.lit(empty.get(h, 0))).cast("double")).alias(h) for h in HISTORY),
        F.coalesce(F.col(f"bought_{a}"), F.lit(0)).cast("double").alias("label"), F.coalesce(F.col(f"all_{a}"), F.lit(0)).cast("long").alias("total_purchases"),
    )
    return rows.select("customer_id", *REGISTER, F.inline(F.array(*(example(a) for a in anchors))))


def purchase_propensity(examples: DataFrame) -> DataFrame:
    """(customer_id, total_purchases, probability) for the coming week; learning reads ``examples`` several times."""
    steps = [
        VectorAssembler(inputCols=[*HISTORY, *REGISTER], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=1e-4),
    ]
    learned = Pipeline(stages=steps).fit(examples.where("anchor > 0"))
    judged = learned.transform(examples.where("anchor = 0"))
    return judged.select("customer_id", "total_purchases", vector_to_array("probability")[1].alias("probability"))


def ranking_quality(judged: DataFrame, score: str, label: str) -> DataFrame:
    """One row with ``auc``: the share of pairs of a buyer and a non-buyer in which the buyer scores higher, ties half."""
    # A row per score to six places, so the ordered window has a million rows at most.
    counts = judged.groupBy(F.round(score, 6).alias("score")).agg(F.count_if(F.col(label)).alias("hits"), F.count_if(~F.col(label)).alias("others"))
    below = F.coalesce(F.sum("others").over(Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pairs = counts.select("hits", "others", below.alias("below"))
    won = F.sum(F.col("hits") * (F.col("below") + F.col("others") / 2))
    return pairs.agg(F.try_divide(won, F.sum("hits").cast("double") * F.sum("others")).alias("auc"))
