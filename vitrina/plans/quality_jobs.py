"""Data-quality jobs over the raw tables as stored; nothing is changed or removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.columns import pad_article_id
from vitrina.operators import quality
from vitrina.sources.files import run_folder, write_table
from vitrina.plans.etl_jobs import _padded_sql
from vitrina.sources.tables import TABLE_COLUMNS, RawTables, read_requests


def _tables(spark: SparkSession, data_dir: str, with_requests: bool) -> dict[str, DataFrame]:
    raw = RawTables.load(spark, data_dir)
    tables = {"customers": raw.customers, "articles": raw.articles, "transactions_train": raw.transactions}
    if with_requests:
        tables["recommendation_requests"] = read_requests(spark, data_dir)
    return tables


def data_quality_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, NULLs, duplicates, orphans, prices and ages as long audit rows; written."""
    raw = RawTables.load(spark, data_dir)
    out = run_folder(spark, data_dir, "audit")
    write_table(quality.audit(raw.customers, raw.articles, raw.transactions), out)
    return spark.read.parquet(out)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count, non-NULL and distinct counts per column of every raw table."""
    return quality.table_profile(_tables(spark, data_dir, True))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of raw age, price and sales channel."""
    raw = RawTables.load(spark, data_dir)
    return quality.describe_numeric(
        [
            ("customers", "age", raw.customers),
            ("transactions_train", "price", raw.transactions),
            ("transactions_train", "sales_channel_id", raw.transactions),
        ]
    )


def null_report(spark: SparkSession, data_dir: str, only_missing: bool = False) -> DataFrame:
    """NULL counts and shares per column, ranked within each raw table."""
    return quality.null_report(_tables(spark, data_dir, False), only_missing)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the supposed keys of the raw tables."""
    raw = RawTables.load(spark, data_dir)
    requests = read_requests(spark, data_dir)
    return quality.duplicate_keys(
        [
            ("customers", "customer_id", raw.customers, F.col("customer_id")),
            ("articles", "article_id", raw.articles, F.col("article_id")),
            ("articles", "article_id_padded", raw.articles, pad_article_id(F.col("article_id"))),
            ("recommendation_requests", "request_id", requests, F.col("request_id")),
        ]
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully identical rows per raw table."""
    return quality.duplicate_rows(_tables(spark, data_dir, True))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold articles and buyers missing from their dimension tables."""
    raw = RawTables.load(spark, data_dir)
    return quality.orphan_keys(raw.transactions, raw.customers, raw.articles)


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-positive, missing and outlier prices and the raw age span."""
    raw = RawTables.load(spark, data_dir)
    return quality.range_checks(raw.transactions, raw.customers)


# Reference SQL (DuckDB, raw tables as views by name) stating what the audit
# jobs return; tests compare the jobs with it.

ORPHAN_KEYS_SQL = f"""
WITH sales AS (SELECT customer_id, {_padded_sql("article_id")} AS article_id FROM transactions_train),
catalogue AS (SELECT DISTINCT {_padded_sql("article_id")} AS article_id FROM articles),
lost_articles AS (SELECT * FROM sales WHERE article_id NOT IN (SELECT article_id FROM catalogue)),
lost_customers AS (SELECT * FROM sales WHERE customer_id NOT IN (SELECT customer_id FROM customers))
SELECT (SELECT count(DISTINCT article_id) FROM lost_articles) AS orphan_articles,
       (SELECT count(*) FROM lost_articles) AS orphan_article_rows,
       (SELECT count(DISTINCT customer_id) FROM lost_customers) AS orphan_customers,
       (SELECT count(*) FROM lost_customers) AS orphan_customer_rows
"""


def _duplicate_rows_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) WHERE copies > 1) AS repeated_groups"""


DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    _duplicate_rows_sql(t) for t in ("customers", "articles", "transactions_train", "recommendation_requests")
)


def _duplicate_keys_sql(table: str, key_name: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{key_name}' AS key_name,
       count(*) - count(DISTINCT k) - CASE WHEN count(*) > count(k) THEN 1 ELSE 0 END AS extra_rows,
       (SELECT count(*) FROM (SELECT {key} AS k FROM {table} GROUP BY 1 HAVING count(*) > 1)) AS keys_repeated
FROM (SELECT {key} AS k FROM {table})"""


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    [
        _duplicate_keys_sql("customers", "customer_id", "customer_id"),
        _duplicate_keys_sql("articles", "article_id", "article_id"),
        _duplicate_keys_sql("articles", "article_id_padded", _padded_sql("article_id")),
        _duplicate_keys_sql("recommendation_requests", "request_id", "request_id"),
    ]
)


def _null_counts_sql(table: str) -> str:
    columns = [name for name, _ in TABLE_COLUMNS[table]]
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count, count(*) AS n FROM {table}"
        for c in columns
    )


_NULL_COUNTS_SQL = "\nUNION ALL\n".join(_null_counts_sql(t) for t in ("customers", "articles", "transactions_train"))

NULL_REPORT_SQL = f"""
SELECT table_name, column_name, null_count,
       CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * null_count / n END AS null_pct,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, column_name) AS INTEGER) AS rank
FROM ({_NULL_COUNTS_SQL})
"""
