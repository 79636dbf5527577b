"""Typed readers for the raw retail tables.

Each reader selects the declared columns with their declared types, so a
projection later in a plan prunes the Parquet scan (``ReadSchema``) and filters
reach it as ``PushedFilters``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.sources.files import path_exists, read_csv

CUSTOMERS_COLUMNS: tuple[tuple[str, str], ...] = (
    ("customer_id", "string"),
    ("FN", "double"),
    ("Active", "double"),
    ("club_member_status", "string"),
    ("fashion_news_frequency", "string"),
    ("age", "double"),
    ("postal_code", "string"),
)

ARTICLES_COLUMNS: tuple[tuple[str, str], ...] = (
    ("article_id", "string"),
    ("product_code", "bigint"),
    ("prod_name", "string"),
    ("product_type_no", "int"),
    ("product_type_name", "string"),
    ("product_group_name", "string"),
    ("colour_group_code", "int"),
    ("colour_group_name", "string"),
    ("department_no", "int"),
    ("department_name", "string"),
    ("index_code", "string"),
    ("index_name", "string"),
    ("index_group_no", "int"),
    ("index_group_name", "string"),
    ("section_name", "string"),
    ("garment_group_name", "string"),
    ("detail_desc", "string"),
)

TRANSACTIONS_COLUMNS: tuple[tuple[str, str], ...] = (
    ("t_dat", "date"),
    ("customer_id", "string"),
    ("article_id", "string"),
    ("price", "double"),
    ("sales_channel_id", "tinyint"),
)

REQUESTS_COLUMNS: tuple[tuple[str, str], ...] = (
    ("request_id", "bigint"),
    ("requested_at", "timestamp"),
    ("customer_id", "string"),
    ("source", "string"),
)

TABLE_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "customers": CUSTOMERS_COLUMNS,
    "articles": ARTICLES_COLUMNS,
    "transactions_train": TRANSACTIONS_COLUMNS,
    "recommendation_requests": REQUESTS_COLUMNS,
}


def ddl(columns: tuple[tuple[str, str], ...]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)


def typed(df: DataFrame, columns: tuple[tuple[str, str], ...]) -> DataFrame:
    """Select and cast the declared columns; anything else is not read."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns])


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """``<name>.parquet`` in the folder, or ``<name>.csv`` where only that exists."""
    base = f"{data_dir.rstrip('/')}/{name}"
    return f"{base}.csv" if not path_exists(spark, f"{base}.parquet") and path_exists(spark, f"{base}.csv") else f"{base}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder with its declared schema, from Parquet or headed CSV."""
    path = table_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        return typed(spark.read.parquet(path), TABLE_COLUMNS[name])
    header = spark.read.option("header", True).option("escape", '"').csv(path).columns
    types = dict(TABLE_COLUMNS[name])
    return typed(read_csv(spark, path, ddl(tuple((c, types.get(c, "string")) for c in header))), TABLE_COLUMNS[name])


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of the pipeline, lazily read."""

    customers: DataFrame
    articles: DataFrame
    transactions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> RawTables:
        return cls(
            customers=read_table(spark, data_dir, "customers"),
            articles=read_table(spark, data_dir, "articles"),
            transactions=read_table(spark, data_dir, "transactions_train"),
        )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recommendation_requests")
