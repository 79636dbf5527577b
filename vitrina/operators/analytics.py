"""Exploratory sales analytics: every chart of the study as the table it draws.

Inputs are the clean sales (``t_dat, customer_id, article_id, price,
sales_channel_id``), the clean catalogue and the clean register. Where a top-n
ranks product names or colours, the ranked set is an aggregate bounded by the
catalogue, so a single ranking window over it is cheap at any log size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.columns import (
    AGE_BANDS,
    COLOUR_GENERATION_BINS,
    GENERATION_BINS,
    STUDY_GENERATION_BINS,
    normal_interval,
    pad_article_id,
    right_closed_bins,
    safe_corr,
    season_code,
    season_name,
    weekday_name,
    weekday_number,
)
from vitrina.operators.scale import join_in_place, top_k_per_group

ARTICLE_ATTRIBUTES = ("prod_name", "product_type_name", "product_group_name", "colour_group_name", "index_group_name")
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def enrich_sales(sales: DataFrame, catalogue: DataFrame, register: DataFrame) -> DataFrame:
    """Each sale with article attributes and the buyer's cleaned age; misses give NULL."""
    attrs = catalogue.select("article_id", *ARTICLE_ATTRIBUTES)
    ages = register.select("customer_id", "age")
    return join_in_place(sales, ages, "customer_id", "left").join(attrs, "article_id", "left").select(
        "t_dat", "customer_id", "article_id", "price", "sales_channel_id", *ARTICLE_ATTRIBUTES, "age"
    )


def monthly_units(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Units sold per article and month with the article's attributes; ``t_dat`` is the first of the month.

    Sales are counted before the catalogue is joined, so the join reads at
    most one row per article and month.
    """
    units = sales.groupBy(F.trunc("t_dat", "MM").alias("t_dat"), "article_id").agg(F.count(F.lit(1)).alias("units"))
    return units.join(catalogue.select("article_id", *ARTICLE_ATTRIBUTES), "article_id", "left")


def _units(df: DataFrame) -> F.Column:
    """Units sold in a group: the sum of ``units``, or the rows where each row is one unit."""
    return F.sum("units") if "units" in df.columns else F.count(F.lit(1))


def calendar_columns(sales: DataFrame) -> DataFrame:
    """Year, month, year-month, weekday name and southern-hemisphere season."""
    month = F.month("t_dat")
    return sales.select(
        "*",
        F.year("t_dat").cast("int").alias("year"),
        month.cast("int").alias("month"),
        F.date_format("t_dat", "yyyy-MM").alias("year_month"),
        weekday_name(F.col("t_dat")).alias("weekday"),
        season_name(month).alias("season"),
        season_code(month).alias("season_code"),
    )


def age_histogram(customers: DataFrame, bins: int = 30, col: str = "age") -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed; empty bins are 0."""
    values = customers.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    span = hi - lo
    raw_bin = F.floor((F.col("v") - lo) * F.lit(bins) / span) + F.lit(1)
    b = F.when(span == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("customers"))
    grid = stats.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi")
    grid = grid.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("lower"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("upper"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("customers", F.lit(0).cast("long")).alias("customers")
    )


def density_curve(customers: DataFrame, points: int = 200, bins=GENERATION_BINS) -> DataFrame:
    """Gaussian kernel density of age with Scott's bandwidth, overall and per generation.

    Ages are aggregated to (curve, age, count) first; that table is bounded by
    the small-integer age domain, so it is broadcast against the curve grid.
    """
    labelled = customers.where(F.col("age").isNotNull()).select(
        F.col("age").cast("double").alias("a"), right_closed_bins(F.col("age"), bins).alias("_g")
    )
    values = labelled.select(F.explode(F.array(F.lit("all"), F.col("_g"))).alias("group_name"), "a").where(
        F.col("group_name").isNotNull()
    )
    counts = values.groupBy("group_name", "a").agg(F.count(F.lit(1)).alias("c"))
    stats = values.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("a").alias("s"), F.min("a").alias("lo"), F.max("a").alias("hi")
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    start, stop = F.col("lo") - 3 * F.col("h"), F.col("hi") + 3 * F.col("h")
    grid = stats.select(
        "group_name", "n", "h", start.alias("_x0"), stop.alias("_x1"), F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    ).select("group_name", "n", "h", "point", (F.col("_x0") + (F.col("point") - 1) * (F.col("_x1") - F.col("_x0")) / F.lit(float(points - 1))).alias("x"))
    z = (F.col("x") - F.col("a")) / F.col("h")
    kernel = F.col("c") * F.exp(-0.5 * z * z)
    dens = grid.join(F.broadcast(counts), "group_name").groupBy("group_name", "point", "x", "n", "h").agg(F.sum(kernel).alias("_k"))
    return dens.select(
        "group_name", F.col("point").cast("int").alias("point"), "x",
        (F.col("_k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def box_stats(df: DataFrame, col: str = "price") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers at the furthest data points inside, and outlier counts."""
    v = F.col(col)
    values = df.where(v.isNotNull())
    q = values.agg(F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q1, med, q3 = q.select(F.col("q")[0]).scalar(), q.select(F.col("q")[1]).scalar(), q.select(F.col("q")[2]).scalar()
    iqr = q3 - q1
    low_fence, high_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    fences = values.agg(
        F.min(F.when(v >= low_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= high_fence, v)).alias("upper_whisker"),
    )
    lw, uw = fences.select("lower_whisker").scalar(), fences.select("upper_whisker").scalar()
    counts = values.agg(F.count_if(v < lw).alias("outliers_low"), F.count_if(v > uw).alias("outliers_high"))
    return counts.select(
        q1.alias("q1"), med.alias("median"), q3.alias("q3"), iqr.alias("iqr"),
        lw.alias("lower_whisker"), uw.alias("upper_whisker"), "outliers_low", "outliers_high",
    )


def value_counts(pairs: Sequence[tuple[str, DataFrame, F.Column]]) -> DataFrame:
    """Rows per non-NULL value of each (attribute name, table, expression)."""
    out = None
    for attribute, df, expr in pairs:
        part = (
            df.select(expr.cast("string").alias("value"))
            .where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(attribute).alias("attribute"), "value", "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def catalog_top_values(catalogue: DataFrame, attributes: Sequence[str] = ("product_type_name", "product_group_name", "colour_group_name"), n: int = 10) -> DataFrame:
    """Most common values of catalogue attributes and their share of the top ``n``."""
    long = catalogue.select(
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])).alias("_p")
    ).select("_p.attribute", "_p.value")
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("articles"))
    top = top_k_per_group(counts, ["attribute"], [F.desc("articles"), F.asc("value")], n)
    share = F.lit(100.0) * F.col("articles") / F.sum("articles").over(Window.partitionBy("attribute"))
    return top.select("attribute", F.col("rank").cast("int").alias("rank"), "value", "articles", share.alias("share_pct"))


def top_names(df: DataFrame, n: int, group: Sequence[str] = (), name_col: str = "prod_name", count_col: str = "sales") -> DataFrame:
    """The ``n`` names with most units per group, ties by name; NULL names are left out."""
    counts = df.where(F.col(name_col).isNotNull()).groupBy(*group, name_col).agg(_units(df).alias(count_col))
    ranked = top_k_per_group(counts, list(group), [F.desc(count_col), F.asc(name_col)], n)
    return ranked.select(*group, F.col("rank").cast("int").alias("rank"), name_col, count_col)


def average_ticket(sales: DataFrame) -> DataFrame:
    """Mean price per unit sold (rows are units; baskets are not formed)."""
    return sales.agg(F.count(F.lit(1)).alias("rows"), F.avg("price").alias("avg_price"))


def channel_share(sales: DataFrame) -> DataFrame:
    counts = sales.groupBy("sales_channel_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("pct", F.lit(100.0) * F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def price_outliers(transactions: DataFrame, catalogue: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Sales above the threshold per index group, plus a total row, which is there without any such sale, too."""
    groups = catalogue.select("article_id", "index_group_name")
    high = transactions.where(F.col("price") > threshold).select(pad_article_id(F.col("article_id")).alias("article_id"))
    rows = high.groupBy("article_id").agg(F.count(F.lit(1)).alias("rows")).join(groups, "article_id", "left")
    per_group = rows.groupBy("index_group_name").agg(F.sum("rows").alias("rows"))
    total = rows.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
    return per_group.select("index_group_name", F.lit(False).alias("is_total"), "rows").unionByName(
        total.select(F.lit(None).cast("string").alias("index_group_name"), F.lit(True).alias("is_total"), "rows")
    )


def priciest_products(transactions: DataFrame, catalogue: DataFrame, threshold: float = 0.1, n: int = 5) -> DataFrame:
    """Highest distinct (name, price) pairs among catalogued outlier sales."""
    high = transactions.where(F.col("price") > threshold).select(pad_article_id(F.col("article_id")).alias("article_id"), "price")
    pairs = high.join(catalogue.select("article_id", "prod_name"), "article_id").select("prod_name", "price").distinct()
    ranked = top_k_per_group(pairs, [], [F.desc("price"), F.asc("prod_name")], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "prod_name", "price")


def daily_sales(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("t_dat").agg(F.count(F.lit(1)).alias("sales"))


def peak_days(daily: DataFrame, n: int = 5) -> DataFrame:
    ranked = top_k_per_group(daily, [], [F.desc("sales"), F.asc("t_dat")], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "t_dat", "sales")


def age_band_categories(transactions: DataFrame, register: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Units per age band and index group for registered buyers of catalogued articles."""
    sales = transactions.select("customer_id", pad_article_id(F.col("article_id")).alias("article_id"))
    joined = sales.join(register.select("customer_id", "age"), "customer_id").join(
        catalogue.select("article_id", "index_group_name"), "article_id"
    )
    banded = joined.select(right_closed_bins(F.col("age"), AGE_BANDS).alias("age_band"), "index_group_name").where(
        F.col("age_band").isNotNull()
    )
    return banded.groupBy("age_band", "index_group_name").agg(F.count(F.lit(1)).alias("sales"))


def weekday_sales(transactions: DataFrame) -> DataFrame:
    """Exactly seven rows, Monday first, zeros included."""
    day = weekday_number(F.col("t_dat"))
    wide = transactions.agg(*[F.count_if(day == F.lit(i + 1)).alias(f"_d{i}") for i in range(7)])
    rows = [
        F.struct(F.lit(i + 1).alias("weekday_no"), F.lit(name).alias("weekday"), F.col(f"_d{i}").alias("sales"))
        for i, name in enumerate(WEEKDAYS)
    ]
    return wide.select(F.inline(F.array(*rows)))


def monthly_categories(transactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    sales = transactions.select(F.month("t_dat").cast("int").alias("month"), pad_article_id(F.col("article_id")).alias("article_id"))
    joined = sales.join(catalogue.select("article_id", "index_group_name"), "article_id")
    return joined.groupBy("month", "index_group_name").agg(F.count(F.lit(1)).alias("sales"))


def with_generation(enriched: DataFrame, bins=STUDY_GENERATION_BINS) -> DataFrame:
    return enriched.withColumn("age_group", right_closed_bins(F.col("age"), bins))


def mean_with_interval(df: DataFrame, group: Sequence[str], value: str = "price") -> DataFrame:
    """Rows, mean and 95% normal interval of ``value`` per group."""
    stats = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(value).alias("avg_price"), F.stddev_samp(value).alias("_s")
    )
    low, high = normal_interval(F.col("avg_price"), F.col("_s"), F.col("rows"))
    return stats.select(*group, "rows", "avg_price", low.alias("ci_low"), high.alias("ci_high"))


def spend_by_generation(enriched: DataFrame) -> DataFrame:
    labelled = with_generation(enriched).where(F.col("age_group").isNotNull())
    return mean_with_interval(labelled, ["age_group"])


def correlation_matrix(df: DataFrame, cols: Sequence[str] = ("price", "age", "sales_channel_id")) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where both are present."""
    cols = list(cols)
    aggs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j >= i:
                aggs.append(safe_corr(F.col(x), F.col(y)).alias(f"_c{i}_{j}"))
    wide = df.agg(*aggs)
    rows = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = (i, j) if j >= i else (j, i)
            value = F.col(f"_c{a}_{b}")
            if i == j:
                value = F.when(value.isNotNull(), F.lit(1.0))
            rows.append(F.struct(F.lit(x).alias("var_x"), F.lit(y).alias("var_y"), value.alias("corr")))
    return wide.select(F.inline(F.array(*rows)))


def purchases_per_customer(transactions: DataFrame) -> DataFrame:
    per = transactions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.count(F.lit(1)).alias("buyers"), F.avg("_n").alias("mean_purchases"), F.max("_n").alias("max_purchases"))


def season_top_products(named_sales: DataFrame, season: str = "Winter", n: int = 10) -> DataFrame:
    seasonal = named_sales.where(season_name(F.month("t_dat")) == F.lit(season))
    return top_names(seasonal, n)


def year_season_top_products(named_sales: DataFrame, n: int = 10) -> DataFrame:
    """Best sellers per calendar year and season with the period's total units."""
    keyed = named_sales.withColumns({"year": F.year("t_dat").cast("int"), "season": season_name(F.month("t_dat"))})
    totals = keyed.groupBy("year", "season").agg(_units(keyed).alias("total_sales"))
    top = top_names(keyed, n, ["year", "season"])
    return top.join(totals, ["year", "season"]).select("year", "season", "rank", "prod_name", "sales", "total_sales")


def seasonal_price(sales: DataFrame) -> DataFrame:
    keyed = sales.select(F.year("t_dat").cast("int").alias("year"), season_name(F.month("t_dat")).alias("season"), "price")
    return mean_with_interval(keyed, ["year", "season"])


def price_season_correlation(sales: DataFrame) -> DataFrame:
    code = season_code(F.month("t_dat"))
    return sales.agg(F.count(F.lit(1)).alias("rows"), safe_corr(F.col("price"), code).alias("corr"))


def generation_top_products(enriched: DataFrame, n: int = 5) -> DataFrame:
    labelled = with_generation(enriched).where(F.col("age_group").isNotNull())
    return top_names(labelled, n, ["age_group"])


def sales_by_index_group(enriched: DataFrame) -> DataFrame:
    counts = enriched.where(F.col("index_group_name").isNotNull()).groupBy("index_group_name").agg(_units(enriched).alias("sales"))
    order = Window.orderBy(F.desc("sales"), F.asc("index_group_name"))
    return counts.select(F.row_number().over(order).cast("int").alias("rank"), "index_group_name", "sales")


def colour_share_by_group(enriched: DataFrame, groups: Sequence[str] = ("ladieswear", "menswear"), n: int = 10) -> DataFrame:
    """Colour shares of each group's units, for the ``n`` colours most sold across the groups."""
    chosen = enriched.where(F.col("index_group_name").isin(*groups))
    counts = chosen.groupBy("index_group_name", "colour_group_name").agg(_units(chosen).alias("rows"))
    counts = counts.withColumn("pct", F.lit(100.0) * F.col("rows") / F.sum("rows").over(Window.partitionBy("index_group_name")))
    colour_totals = counts.groupBy("colour_group_name").agg(F.sum("rows").alias("_total"))
    top_colours = top_k_per_group(colour_totals, [], [F.desc("_total"), F.asc("colour_group_name")], n).select("colour_group_name")
    return counts.join(top_colours, "colour_group_name", "left_semi").select("index_group_name", "colour_group_name", "rows", "pct")


def colour_share_by_generation(enriched: DataFrame, n: int = 10, bins=COLOUR_GENERATION_BINS) -> DataFrame:
    """Colour shares per generation for the top colours; every label x colour appears."""
    labels = [label for _, _, label in bins]
    labelled = enriched.withColumn("age_group", right_closed_bins(F.col("age"), bins)).where(F.col("age_group").isNotNull())
    counts = labelled.groupBy("age_group", "colour_group_name").agg(F.count(F.lit(1)).alias("rows"))
    label_totals = counts.groupBy("age_group").agg(F.sum("rows").alias("_label_rows"))
    colour_totals = counts.groupBy("colour_group_name").agg(F.sum("rows").alias("_total"))
    top_colours = top_k_per_group(colour_totals, [], [F.desc("_total"), F.asc("colour_group_name")], n)
    grid = top_colours.select("colour_group_name", F.explode(F.array(*[F.lit(x) for x in labels])).alias("age_group"))
    joined = grid.join(counts, ["age_group", "colour_group_name"], "left").join(label_totals, "age_group", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0).cast("long"))
    pct = F.coalesce(F.try_divide(F.lit(100.0) * rows, F.col("_label_rows")), F.lit(0.0))
    return joined.select("age_group", "colour_group_name", rows.alias("rows"), pct.alias("pct"))


QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_quantiles(df: DataFrame, col: str = "price", levels: Sequence[float] = QUANTILE_LEVELS, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from mergeable sketches: rank error at most ``1 / accuracy``."""
    levels = list(levels)
    q = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(F.col(col), F.array(*[F.lit(p) for p in levels]), accuracy).alias("_q")
    )
    return q.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in levels]).alias("p"), F.col("_q").alias(col)))
    ).select(F.col("p").cast("double").alias("p"), F.col(col).alias("price"))


def bootstrap_mean_interval(
    df: DataFrame,
    group: str,
    value: str = "price",
    replicates: int = 5000,
    seed: int = 42,
    level: float = 0.95,
) -> DataFrame:
    """Mean per group with a percentile bootstrap interval of the mean.

    Uses the Poisson bootstrap: every row is drawn Poisson(1) times in each
    replicate, so a distinct (group, value) with c rows is drawn Poisson(c)
    times. Rows are first reduced to distinct values with counts; a pandas
    function then draws the weights of each value, seeded by the value itself,
    so the result doesn't depend on how rows are partitioned, and emits partial
    sums per Arrow batch, which Spark adds up per group and replicate.
    """
    counts = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group, value).agg(
        F.count(F.lit(1)).alias("_c")
    )
    keyed = counts.select(
        F.col(group).alias("g"), F.col(value).cast("double").alias("v"), "_c", F.xxhash64(F.lit(seed), F.col(group), F.col(value)).alias("_seed")
    )

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for g, part in pdf.groupby("g", sort=False):
                sw, swx = np.zeros(replicates), np.zeros(replicates)
                for v, c, own_seed in zip(part["v"], part["_c"], part["_seed"], strict=True):
                    weights = np.random.default_rng(own_seed & (2**64 - 1)).poisson(c, replicates)
                    sw += weights
                    swx += v * weights
                yield pd.DataFrame({"g": g, "replicate": np.arange(replicates, dtype=np.int32), "sw": sw, "swx": swx})

    partial = keyed.mapInPandas(draw, "g string, replicate int, sw double, swx double")
    # a replicate that draws no row at all has no mean and is left out
    means = partial.groupBy("g", "replicate").agg(F.try_divide(F.sum("swx"), F.sum("sw")).alias("_mean"))
    tail = (1.0 - level) / 2.0
    bounds = means.groupBy("g").agg(F.percentile("_mean", F.array(F.lit(tail), F.lit(1.0 - tail))).alias("_b"))
    stats = df.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("g")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(value).alias("avg_price")
    )
    joined = stats.join(bounds, "g", "left")
    ok = F.col("rows") >= 2
    return joined.select(
        F.col("g").alias(group), "rows", "avg_price",
        F.when(ok, F.col("_b")[0]).alias("ci_low"), F.when(ok, F.col("_b")[1]).alias("ci_high"),
    )
