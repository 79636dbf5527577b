"""Data-quality checks of the raw tables: profiles, NULLs, duplicates, orphans, ranges.

Each check is a single aggregate pass per table whose wide result row is
turned into long rows with ``inline``; nothing is removed from the inputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.columns import pad_article_id


def _long(df: DataFrame, structs: list[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*structs)))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: type name, row count, non-NULL and exact distinct counts."""
    out = None
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns):
            aggs += [F.count(F.col(c)).alias(f"_nn{i}"), F.count_distinct(F.col(c)).alias(f"_d{i}")]
        wide = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("row_count"),
                F.col(f"_nn{i}").alias("non_null"),
                F.col(f"_d{i}").alias("distinct_count"),
            )
            for i, c in enumerate(df.columns)
        ]
        part = _long(wide, rows)
        out = part if out is None else out.unionByName(part)
    return out


def describe_numeric(columns: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per measure.

    ``columns`` lists (table name, column name, table). Quartiles are exact; the
    aggregate keeps one counter per distinct value, which suits measures with a
    bounded set of values such as ages, prices per article and channels.
    """
    out = None
    for table, col, df in columns:
        v = F.col(col).cast("double")
        q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        part = df.where(F.col(col).isNotNull()).agg(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.count(F.lit(1)).alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            q.alias("_q"),
            F.max(v).alias("max"),
        )
        part = part.select(
            "table_name", "column_name", "count", "mean", "std", "min",
            F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
        )
        out = part if out is None else out.unionByName(part)
    return out


def null_report(tables: Mapping[str, DataFrame], only_missing: bool = False) -> DataFrame:
    """NULL count and percentage per column, ranked within each table, highest first."""
    out = None
    for table, df in tables.items():
        wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        rows = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").alias("null_count"),
                F.coalesce(F.try_divide(F.lit(100.0) * F.col(f"_n{i}"), F.col("_rows")), F.lit(0.0)).alias("null_pct"),
            )
            for i, c in enumerate(df.columns)
        ]
        part = _long(wide, rows)
        out = part if out is None else out.unionByName(part)
    if only_missing:
        out = out.where(F.col("null_count") > 0)
    order = Window.partitionBy("table_name").orderBy(F.desc("null_count"), F.asc("column_name"))
    return out.withColumn("rank", F.row_number().over(order))


def duplicate_keys(keys: Sequence[tuple[str, str, DataFrame, Column]]) -> DataFrame:
    """Rows beyond the first per key value, and how many key values repeat.

    ``keys`` lists (table name, key name, table, key expression). NULL keys form
    one value. Counting is a partial aggregate per key.
    """
    out = None
    for table, key_name, df, key in keys:
        counts = df.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
        part = counts.agg(
            F.lit(table).alias("table_name"),
            F.lit(key_name).alias("key_name"),
            F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("extra_rows"),
            F.count_if(F.col("_c") > 1).alias("keys_repeated"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fully identical rows per table (NULL equals NULL), reported and kept."""
    out = None
    for table, df in tables.items():
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        part = counts.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
            F.count_if(F.col("_c") > 1).alias("repeated_groups"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _orphans(transactions: DataFrame, customers: DataFrame, articles: DataFrame) -> DataFrame:
    known_articles = articles.select(pad_article_id(F.col("article_id")).alias("_a")).distinct().withColumn("_ka", F.lit(True))
    known_customers = customers.select(F.col("customer_id").alias("_cu")).distinct().withColumn("_kc", F.lit(True))
    sales = transactions.select(pad_article_id(F.col("article_id")).alias("_a"), F.col("customer_id").alias("_cu"))
    flagged = sales.join(known_articles, "_a", "left").join(known_customers, "_cu", "left")
    return flagged.agg(
        F.count_distinct(F.when(F.col("_ka").isNull(), F.col("_a"))).alias("orphan_articles"),
        F.count_if(F.col("_ka").isNull()).alias("orphan_article_rows"),
        F.count_distinct(F.when(F.col("_kc").isNull(), F.col("_cu"))).alias("orphan_customers"),
        F.count_if(F.col("_kc").isNull()).alias("orphan_customer_rows"),
    )


def orphan_keys(transactions: DataFrame, customers: DataFrame, articles: DataFrame) -> DataFrame:
    """Distinct sold articles and buyers missing from their dimension, and their rows."""
    return _orphans(transactions, customers, articles)


def range_checks(transactions: DataFrame, customers: DataFrame, outlier_threshold: float = 0.1) -> DataFrame:
    """Non-positive, missing and outlier prices, and the raw age span."""
    ages = customers.where(F.col("age").isNotNull()).agg(
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
        F.avg("age").alias("age_mean"),
        F.count_if((F.col("age") < 16) | (F.col("age") > 99)).alias("ages_outside_16_99"),
    )
    prices = transactions.agg(
        F.count_if(F.col("price") <= 0).alias("nonpositive_price"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("price") > outlier_threshold).alias("price_outliers"),
    )
    return prices.select(
        "*",
        *[ages.select(c).scalar().alias(c) for c in ("age_min", "age_max", "age_mean", "ages_outside_16_99")],
    )


def audit(customers: DataFrame, articles: DataFrame, transactions: DataFrame) -> DataFrame:
    """All raw-table checks as long rows (table_name, check_name, column_name, value)."""
    tables = {"customers": customers, "articles": articles, "transactions_train": transactions}
    parts = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
        wide = df.agg(*aggs)
        structs = [F.struct(F.lit(table).alias("table_name"), F.lit("row_count").alias("check_name"), F.lit("").alias("column_name"), F.col("_rows").cast("double").alias("value"))]
        structs += [
            F.struct(F.lit(table).alias("table_name"), F.lit("null_count").alias("check_name"), F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("double").alias("value"))
            for i, c in enumerate(df.columns)
        ]
        parts.append(_long(wide, structs))
    dup = duplicate_rows(tables).select(
        "table_name", F.lit("duplicate_rows").alias("check_name"), F.lit("").alias("column_name"), F.col("duplicate_rows").cast("double").alias("value")
    )
    keys = duplicate_keys(
        [("customers", "customer_id", customers, F.col("customer_id")), ("articles", "article_id", articles, F.col("article_id"))]
    ).select("table_name", F.lit("duplicate_key_rows").alias("check_name"), F.col("key_name").alias("column_name"), F.col("extra_rows").cast("double").alias("value"))
    orphans = _orphans(transactions, customers, articles)
    orphan_rows = _long(
        orphans,
        [
            F.struct(F.lit("transactions_train").alias("table_name"), F.lit("orphan_articles").alias("check_name"), F.lit("article_id").alias("column_name"), F.col("orphan_articles").cast("double").alias("value")),
            F.struct(F.lit("transactions_train").alias("table_name"), F.lit("orphan_customers").alias("check_name"), F.lit("customer_id").alias("column_name"), F.col("orphan_customers").cast("double").alias("value")),
        ],
    )
    ranges = range_checks(transactions, customers)
    range_rows = _long(
        ranges,
        [
            F.struct(F.lit("transactions_train").alias("table_name"), F.lit("nonpositive_price").alias("check_name"), F.lit("price").alias("column_name"), F.col("nonpositive_price").cast("double").alias("value")),
            F.struct(F.lit("customers").alias("table_name"), F.lit("age_min").alias("check_name"), F.lit("age").alias("column_name"), F.col("age_min").cast("double").alias("value")),
            F.struct(F.lit("customers").alias("table_name"), F.lit("age_max").alias("check_name"), F.lit("age").alias("column_name"), F.col("age_max").cast("double").alias("value")),
            F.struct(F.lit("customers").alias("table_name"), F.lit("age_mean").alias("check_name"), F.lit("age").alias("column_name"), F.col("age_mean").cast("double").alias("value")),
        ],
    )
    out = parts[0]
    for p in [*parts[1:], dup, keys, orphan_rows, range_rows]:
        out = out.unionByName(p)
    return out
