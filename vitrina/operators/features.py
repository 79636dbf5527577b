"""Time split and customer, article, generation and interaction features.

Anchor dates ("now") are always the latest sale date of the input, taken as a
scalar subquery, never the clock. Per-customer statistics are plain grouped
aggregates, so the guest-card customer that holds a large share of all rows is
combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.columns import GENERATION_BINS, GENERATION_LABELS, right_closed_bins

NO_PURCHASE_RECENCY = 999
DEFAULT_CHANNEL = 1


def latest_date(df: DataFrame, col: str = "t_dat") -> F.Column:
    return df.agg(F.max(col).alias("latest")).scalar()


def temporal_split(sales: DataFrame, eval_weeks: int = 1) -> tuple[DataFrame, DataFrame]:
    """Train is every sale up to ``max(t_dat) - 7 * eval_weeks``, test the rest."""
    cutoff = F.date_sub(latest_date(sales), 7 * int(eval_weeks))
    return sales.where(F.col("t_dat") <= cutoff), sales.where(F.col("t_dat") > cutoff)


def split_summary(train: DataFrame, test: DataFrame) -> DataFrame:
    """Rows, first and last date of each side; an empty side has 0 rows and NULL dates."""

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("split"),
            F.count(F.lit(1)).alias("rows"),
            F.min("t_dat").alias("first_date"),
            F.max("t_dat").alias("last_date"),
        )

    return side(train, "train").unionByName(side(test, "test"))


def age_segments(customers: DataFrame, bins=GENERATION_BINS) -> DataFrame:
    """Every customer with its generation label from right-closed age bins."""
    return customers.select("customer_id", "age", right_closed_bins(F.col("age"), bins).alias("age_group"))


def segment_distribution(segments: DataFrame, labels=GENERATION_LABELS) -> DataFrame:
    """Customers per generation, one row per label, zeros included."""
    counts = segments.agg(
        *[F.count_if(F.col("age_group") == F.lit(label)).alias(f"_n{i}") for i, label in enumerate(labels)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("age_group"), F.lit(i + 1).alias("label_order"), F.col(f"_n{i}").alias("customers"))
            for i, label in enumerate(labels)
        ]
    )
    return counts.select(F.inline(rows))


def recent_window(train: DataFrame, days: int = 90) -> DataFrame:
    """Sales on or after ``max(t_dat) - days``: ``days + 1`` calendar days."""
    return train.where(F.col("t_dat") >= F.date_sub(latest_date(train), int(days)))


def customer_rfm(train: DataFrame) -> DataFrame:
    """Recency, frequency and spend per buyer of ``train``."""
    per_customer = train.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.count_distinct("article_id").alias("unique_articles"),
        F.avg("price").alias("avg_price"),
        F.min("t_dat").alias("first_purchase"),
        F.max("t_dat").alias("last_purchase"),
    )
    weeks = F.greatest(F.datediff("last_purchase", "first_purchase") / F.lit(7.0), F.lit(1.0))
    return per_customer.select(
        "customer_id",
        "total_purchases",
        "unique_articles",
        "avg_price",
        "first_purchase",
        "last_purchase",
        F.datediff(latest_date(train), F.col("last_purchase")).alias("recency_days"),
        (F.col("total_purchases") / weeks).alias("purchase_frequency"),
    )


def preferred_channel(train: DataFrame) -> DataFrame:
    """Most used sales channel per buyer; the smaller ID wins a tie."""
    per_channel = train.groupBy("customer_id", "sales_channel_id").agg(F.count(F.lit(1)).alias("n"))
    best = per_channel.groupBy("customer_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("sales_channel_id"))).alias("b"))
    return best.select("customer_id", F.col("b.sales_channel_id").alias("preferred_channel"))


def customer_features(customers: DataFrame, train: DataFrame) -> DataFrame:
    """Every clean customer with generation and train-period purchase features.

    Customers without train sales get 0 counts, 0.0 price and frequency,
    channel 1 and recency 999.
    """
    rfm = customer_rfm(train).drop("first_purchase", "last_purchase")
    joined = (
        customers.withColumn("age_group", right_closed_bins(F.col("age"), GENERATION_BINS))
        .join(rfm, "customer_id", "left")
        .join(preferred_channel(train), "customer_id", "left")
    )
    return joined.select(
        *customers.columns,
        "age_group",
        F.coalesce("total_purchases", F.lit(0).cast("long")).alias("total_purchases"),
        F.coalesce("unique_articles", F.lit(0).cast("long")).alias("unique_articles"),
        F.coalesce("avg_price", F.lit(0.0)).alias("avg_price"),
        F.coalesce("preferred_channel", F.lit(DEFAULT_CHANNEL).cast("tinyint")).alias("preferred_channel"),
        F.coalesce("recency_days", F.lit(NO_PURCHASE_RECENCY)).alias("recency_days"),
        F.coalesce("purchase_frequency", F.lit(0.0)).alias("purchase_frequency"),
    )


def generation_popularity(window: DataFrame, segments: DataFrame, labels=GENERATION_LABELS) -> DataFrame:
    """Every (generation, recently sold article) with its purchase count and rank.

    The grid is dense: each label gets every article of the window, zero counts
    included, built by exploding the label list on the distinct articles (no
    cross join). Sales are first counted per (customer, article), so a customer
    with a huge share of the rows reaches the join on customer_id as at most one
    row per article. Rank is by count descending, then article ID. Each rank
    window holds one label's articles, which the catalogue bounds.
    """
    labelled = segments.where(F.col("age_group").isNotNull()).select("customer_id", "age_group")
    per_buyer = window.groupBy("customer_id", "article_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = (
        per_buyer.join(labelled, "customer_id")
        .groupBy("age_group", "article_id")
        .agg(F.sum("_n").cast("long").alias("purchase_count"))
    )
    return rank_in_generations(window.select("article_id").distinct(), counts, labels)


def rank_in_generations(articles: DataFrame, counts: DataFrame, labels=GENERATION_LABELS) -> DataFrame:
    """Every label with every one of ``articles``, ranked by ``counts`` (age_group, article_id, purchase_count)."""
    grid = articles.select("article_id", F.explode(F.array(*[F.lit(x) for x in labels])).alias("age_group"))
    dense = grid.join(counts, ["age_group", "article_id"], "left").select(
        "age_group", "article_id", F.coalesce("purchase_count", F.lit(0).cast("long")).alias("purchase_count")
    )
    order = Window.partitionBy("age_group").orderBy(F.desc("purchase_count"), F.asc("article_id"))
    return dense.withColumn("rank_in_generation", F.row_number().over(order))


def generation_top_articles(gen_pop: DataFrame, n: int = 3) -> DataFrame:
    return gen_pop.where(F.col("rank_in_generation") <= n)


def article_popularity(window: DataFrame) -> DataFrame:
    """Units, distinct buyers, mean price and global rank of each article sold recently.

    The global rank is one window over the sold articles, which the catalogue
    bounds (it does not grow with the sales log).
    """
    stats = window.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("global_popularity"),
        F.count_distinct("customer_id").alias("unique_buyers"),
        F.avg("price").alias("avg_price_sold"),
    )
    order = Window.orderBy(F.desc("global_popularity"), F.asc("article_id"))
    return stats.withColumn("global_rank", F.row_number().over(order))


def article_features(articles: DataFrame, popularity: DataFrame) -> DataFrame:
    """Every clean article with its recent popularity; unsold ones share rank max + 1."""
    last = popularity.agg(F.coalesce(F.max("global_rank"), F.lit(0)).alias("m")).scalar() + F.lit(1)
    joined = articles.join(popularity, "article_id", "left")
    return joined.select(
        *articles.columns,
        F.coalesce("global_popularity", F.lit(0).cast("long")).alias("global_popularity"),
        F.coalesce("unique_buyers", F.lit(0).cast("long")).alias("unique_buyers"),
        F.col("avg_price_sold"),
        F.coalesce(F.col("global_rank"), last).cast("int").alias("global_rank"),
    )


def interactions(train: DataFrame, min_purchases: int = 2) -> DataFrame:
    """Purchase counts per (customer, article) for customers with enough train rows."""
    pairs = train.groupBy("customer_id", "article_id").agg(F.count(F.lit(1)).alias("interaction_count"))
    # Counted from the sales: these are combined before they are shuffled, pairs hardly are.
    active = train.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= min_purchases)
    return pairs.join(active.select("customer_id"), "customer_id", "left_semi")


def matrix_stats(matrix: DataFrame) -> DataFrame:
    """Users, items, pairs and density (percent) of an interaction matrix."""
    stats = matrix.agg(
        F.count_distinct("customer_id").alias("users"),
        F.count_distinct("article_id").alias("items"),
        F.count(F.lit(1)).alias("pairs"),
    )
    density = F.coalesce(
        F.try_divide(F.lit(100.0) * F.col("pairs"), F.col("users").cast("double") * F.col("items")), F.lit(0.0)
    )
    return stats.select("users", "items", "pairs", density.alias("density_pct"))


def sorted_history(sales: DataFrame) -> DataFrame:
    """Each sale with its 1-based position in its customer's chronological history.

    Order: t_dat, article_id, price, sales_channel_id. Positions are built in
    three levels so no window holds a whole customer's rows: day offsets per
    customer (one row per active day), offsets of distinct sales within a day,
    and copy numbers of identical rows.
    """
    keys = ["customer_id", "t_dat", "article_id", "price", "sales_channel_id"]
    distinct_rows = sales.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    days = distinct_rows.groupBy("customer_id", "t_dat").agg(F.sum("_m").alias("_day_rows"))
    by_day = Window.partitionBy("customer_id").orderBy("t_dat").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_day_offset", F.coalesce(F.sum("_day_rows").over(by_day), F.lit(0)))
    in_day = (
        Window.partitionBy("customer_id", "t_dat")
        .orderBy("article_id", "price", "sales_channel_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = (
        distinct_rows.withColumn("_row_offset", F.coalesce(F.sum("_m").over(in_day), F.lit(0)))
        .join(days.select("customer_id", "t_dat", "_day_offset"), ["customer_id", "t_dat"])
        .withColumn("_start", F.col("_day_offset") + F.col("_row_offset"))
    )
    return _expand_positions(starts, keys)


def _expand_positions(starts: DataFrame, keys: list[str], chunk: int = 100_000) -> DataFrame:
    """Expand each distinct row to its ``_m`` copies with consecutive positions.

    Groups larger than ``chunk`` copies are split into chunks first and the
    chunks spread over tasks.
    """
    small = starts.where(F.col("_m") <= chunk).select(
        *keys, F.explode(F.sequence(F.col("_start") + 1, F.col("_start") + F.col("_m"))).alias("position")
    )
    big = (
        starts.where(F.col("_m") > chunk)
        .select(*keys, "_start", "_m", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_m") - 1) / chunk))).alias("_c"))
        .repartition(*[F.col(k) for k in keys], F.col("_c"))
        .select(
            *keys,
            F.explode(
                F.sequence(
                    F.col("_start") + F.col("_c") * chunk + 1,
                    F.col("_start") + F.least((F.col("_c") + 1) * chunk, F.col("_m")),
                )
            ).alias("position"),
        )
    )
    return small.unionByName(big).select(
        "customer_id", F.col("position").cast("int").alias("position"), "t_dat", "article_id", "price", "sales_channel_id"
    )
