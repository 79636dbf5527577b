"""Cleaning of the raw register, catalogue and sales log (the ETL stage).

The stage fills missing ages and flags, normalises catalogue text, samples a
customer cohort, keeps the cohort's valid sales and enforces referential
consistency between the three tables. All steps are joins, aggregates and
column expressions; semi joins replace the ID sets of a single-machine script.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.columns import normalize_text, pad_article_id, seeded_md5
from vitrina.operators.scale import join_in_place, smallest_by_hash
from vitrina.sources.tables import ARTICLES_COLUMNS, CUSTOMERS_COLUMNS, TRANSACTIONS_COLUMNS

CLEAN_CUSTOMER_TYPES = {"FN": "tinyint", "Active": "tinyint", "age": "smallint"}
SALES_COLUMNS = [name for name, _ in TRANSACTIONS_COLUMNS]


def impute_median(df: DataFrame, col: str = "age", cast: str = "smallint") -> DataFrame:
    """Fill NULLs of ``col`` with the exact median of the whole table, then truncate.

    The median is the mean of the two middle values for an even count. It is a
    scalar subquery, so the plan stays lazy and needs no join.
    """
    median = df.agg(F.percentile(F.col(col), F.lit(0.5)).alias("median"))
    return df.withColumn(col, F.coalesce(F.col(col), median.scalar()).cast(cast))


def fill_flags(df: DataFrame, cols: tuple[str, ...] = ("FN", "Active")) -> DataFrame:
    """NULL flags become 0; values become whole numbers."""
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)).cast("tinyint"))
    return df


def clean_customers(customers: DataFrame) -> DataFrame:
    """Typed clean customer rows: median-filled age, zero-filled flags."""
    out = fill_flags(impute_median(customers, "age"))
    return out.select(*[name for name, _ in CUSTOMERS_COLUMNS])


def clean_articles(articles: DataFrame) -> DataFrame:
    """One row per padded article ID with every text column normalised.

    Exact repeats collapse. Should differing rows share a padded ID, the row
    with the smallest raw ID (as text) wins; the choice is an aggregate, so it
    does not depend on input order.
    """
    names = [name for name, _ in ARTICLES_COLUMNS]
    strings = {name for name, dtype in ARTICLES_COLUMNS if dtype == "string" and name != "article_id"}
    values = [normalize_text(F.col(n)).alias(n) if n in strings else F.col(n) for n in names if n != "article_id"]
    keyed = articles.select(
        pad_article_id(F.col("article_id")).alias("_padded"),
        F.struct(F.col("article_id").alias("_raw"), *values).alias("_row"),
    ).where(F.col("_padded").isNotNull())
    best = keyed.groupBy("_padded").agg(F.min("_row").alias("_row"))
    return best.select(F.col("_padded").alias("article_id"), *[F.col(f"_row.{n}").alias(n) for n in names if n != "article_id"])


def sample_customers(customers: DataFrame, fraction: float = 0.10, seed: int = 42) -> DataFrame:
    """Exactly ``round(fraction * N)`` customers (half to even), without replacement.

    The sample is the customers with the smallest ``md5(seed + ':' + id)``, so
    it depends only on the IDs and the seed, and a larger fraction gives a
    superset. ``N`` counts register rows.
    """
    exact_fraction = F.lit(repr(float(fraction))).cast("decimal(38,18)")
    n = customers.agg(F.bround(exact_fraction * F.count(F.lit(1)), 0).cast("long").alias("n"))
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    hashed = ids.withColumn("_h", seeded_md5(seed, F.col("customer_id")))
    return smallest_by_hash(hashed, "_h", n.scalar()).select("customer_id")


def valid_sales(transactions: DataFrame, cohort: DataFrame | None, catalogue_ids: DataFrame) -> DataFrame:
    """Sales of cohort customers with a positive price and a catalogued article.

    The article ID is returned padded; identical rows are all kept. A NULL
    price fails ``price > 0`` and drops. ``cohort=None`` keeps every customer
    of the register (pass the register's IDs then).
    """
    sales = transactions.where(F.col("price") > 0).withColumn("article_id", pad_article_id(F.col("article_id")))
    if cohort is not None:
        sales = join_in_place(sales, cohort.select("customer_id"), "customer_id", "left_semi")
    sales = sales.join(catalogue_ids.select("article_id"), "article_id", "left_semi")
    return sales.select(*SALES_COLUMNS)


def enforce_consistency(sales: DataFrame, customers: DataFrame, articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers and articles that still have at least one clean sale."""
    buyers = sales.select("customer_id").distinct()
    sold = sales.select("article_id").distinct()
    return customers.join(buyers, "customer_id", "left_semi"), articles.join(sold, "article_id", "left_semi")


@dataclass(frozen=True)
class CleanTables:
    """Outputs of the ETL stage."""

    customers: DataFrame
    articles: DataFrame
    sales: DataFrame
    catalogue: DataFrame
    register: DataFrame


def run_etl(
    customers: DataFrame,
    articles: DataFrame,
    transactions: DataFrame,
    fraction: float = 0.10,
    seed: int = 42,
) -> CleanTables:
    """Clean, sample and reconcile the three raw tables.

    ``register`` is every cleaned customer (the median is taken over the whole
    register before sampling) and ``catalogue`` the whole clean catalogue;
    ``customers`` and ``articles`` are the consistent subsets with sales.
    """
    register = clean_customers(customers)
    catalogue = clean_articles(articles)
    cohort = register.select("customer_id") if fraction >= 1.0 else sample_customers(customers, fraction, seed)
    sales = valid_sales(transactions, cohort, catalogue)
    cohort_rows = register.join(cohort, "customer_id", "left_semi")
    kept_customers, kept_articles = enforce_consistency(sales, cohort_rows, catalogue)
    return CleanTables(kept_customers, kept_articles, sales, catalogue, register)


def rejected_sales(transactions: DataFrame, customers: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Raw sales that cleaning drops, each with the first reason that applies.

    Reasons in order: 'missing_price', 'nonpositive_price', 'unknown_customer'
    (no exact match in the register), 'unknown_article' (padded ID not in the
    clean catalogue). Together with the clean sales of a full-register ETL run
    the rows give back the input as a multiset.
    """
    known_customers = customers.select("customer_id").distinct().withColumn("_known_customer", F.lit(True))
    known_articles = catalogue.select("article_id").withColumn("_known_article", F.lit(True))
    flagged = (
        transactions.withColumn("article_id", pad_article_id(F.col("article_id")))
        .join(known_customers, "customer_id", "left")
        .join(known_articles, "article_id", "left")
    )
    reason = (
        F.when(F.col("price").isNull(), F.lit("missing_price"))
        .when(F.col("price") <= 0, F.lit("nonpositive_price"))
        .when(F.col("_known_customer").isNull(), F.lit("unknown_customer"))
        .when(F.col("_known_article").isNull(), F.lit("unknown_article"))
    )
    return flagged.select(*SALES_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())
