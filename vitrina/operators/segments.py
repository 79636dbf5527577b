"""Who the customers are and whether they come back: profiles per segment, and cohorts by first purchase."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.baskets import BASKET
from vitrina.operators.features import age_segments, latest_date

UNKNOWN = "unknown"


def segment_profile(register: DataFrame, sales: DataFrame) -> DataFrame:
    """Spend, basket frequency and channel mix per generation and club status that occurs in the register.

    Sales are reduced to a row per buyer before the register is joined. A buyer's baskets per week are taken over
    the time from the first to the last purchase, one week at least.
    """
    per_basket = sales.groupBy(*BASKET).agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("spend"))
    channel = lambda i: F.sum(F.when(F.col("sales_channel_id") == i, F.col("units")).otherwise(0)).alias(f"units_{i}")
    per_buyer = per_basket.groupBy("customer_id").agg(
        F.sum("units").alias("units"), F.sum("spend").alias("spend"), F.count(F.lit(1)).alias("baskets"), channel(1), channel(2),
        F.greatest(F.datediff(F.max("t_dat"), F.min("t_dat")) / 7, F.lit(1.0)).alias("weeks"),
    )
    labels = age_segments(register).select("customer_id", F.coalesce("age_group", F.lit(UNKNOWN)).alias("age_group"))
    status = register.select("customer_id", F.coalesce("club_member_status", F.lit(UNKNOWN)).alias("club_member_status"))
    total = lambda c, dtype: F.coalesce(F.sum(c), F.lit(0)).cast(dtype).alias(c)
    groups = labels.join(status, "customer_id").join(per_buyer, "customer_id", "left").groupBy("age_group", "club_member_status").agg(
        F.count(F.lit(1)).alias("customers"), F.count("units").alias("buyers"), total("units", "bigint"), total("spend", "double"),
        total("baskets", "bigint"), F.avg(F.col("baskets") / F.col("weeks")).alias("baskets_per_week"), F.sum("units_1").alias("_1"), F.sum("units_2").alias("_2"),
    )
    return groups.select(
        "age_group", "club_member_status", "customers", "buyers", "units", "spend", F.try_divide("spend", "buyers").alias("spend_per_buyer"),
        "baskets", "baskets_per_week", *(F.try_divide(F.lit(100.0) * F.col(f"_{i}"), F.col("units")).alias(f"channel_{i}_pct") for i in (1, 2)),
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and month since then: who came back, units and spend, with rows for months without sales."""
    month = F.trunc("t_dat", "month").alias("month")
    active = sales.groupBy("customer_id", month).agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("spend"))
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    found = active.join(cohorts, "customer_id").groupBy("cohort_month", since).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("units").alias("units"), F.sum("spend").alias("spend")
    )
    last = F.months_between(F.trunc(latest_date(sales), "month"), "cohort_month").cast("int")
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), last)).alias("months_since"))
    none = F.lit(0).cast("bigint")
    return grid.join(found, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", F.coalesce("active_customers", none).alias("active_customers"),
        (100.0 * F.coalesce("active_customers", none) / F.col("cohort_size")).alias("retention_pct"),
        F.coalesce("units", none).alias("units"), F.coalesce("spend", F.lit(0.0)).alias("spend"),
    )


def behaviour_segments(buyers: DataFrame, k: int = 4, starts: int = 8) -> DataFrame:
    """Group the rows of ``customer_rfm`` into ``k`` segments, numbered from the most to the fewest purchases.

    Recency, purchases and price are compared by their logarithms in standard deviations. K-means can end in a poor
    division, so the closest of several ``starts`` is taken.
    """
    kept = buyers.select("customer_id", "recency_days", "total_purchases", "avg_price")
    measures = [F.log1p("recency_days"), F.log("total_purchases"), F.log("avg_price")]
    scales = kept.agg(*(f(m) for m in measures for f in (F.avg, F.stddev_pop))).first()
    if scales[0] is None:
        return kept.withColumn("segment", F.lit(1))
    # The deviation of equal values can come out as a tiny number above 0.
    scaled = [(m - F.lit(scales[2 * i])) / scales[2 * i + 1] if scales[2 * i + 1] > 1e-9 else F.lit(0.0) for i, m in enumerate(measures)]
    rows = kept.withColumn("features", array_to_vector(F.array(*scaled)))
    models = [KMeans(k=k, seed=seed, maxIter=100).fit(rows) for seed in range(starts)]
    found = min(models, key=lambda model: model.summary.trainingCost).transform(rows)
    sizes = found.groupBy("prediction").agg(F.avg("total_purchases").alias("mean")).orderBy(F.desc("mean"), "prediction").collect()
    order = F.array(*(F.lit(row.prediction) for row in sizes))
    return found.select(*kept.columns, F.array_position(order, F.col("prediction")).cast("int").alias("segment"))


def segment_means(found: DataFrame) -> DataFrame:
    """Customers and mean recency, purchases and price of every segment."""
    means = (F.avg(c).alias(c) for c in ("recency_days", "total_purchases", "avg_price"))
    return found.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), *means)
