"""Sales-analytics jobs: the exploratory study as tables.

Unless stated otherwise they read the clean sales of a full-register ETL run
(every customer kept), stored once as a pipeline stage, with article
attributes and buyer ages attached.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import analytics, cleaning
from vitrina.plans.etl_jobs import CLEAN_ARTICLES_SQL, CLEAN_SALES_CTE, _padded_sql
from vitrina.plans.pipeline import PipelineConfig
from vitrina.plans.stages import stored_pipeline
from vitrina.sources.files import run_folder, write_table
from vitrina.sources.tables import RawTables


class SalesStudy:
    """Clean inputs of the sales study over one folder of raw tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        pipe, _ = stored_pipeline(spark, data_dir, "etl", PipelineConfig(fraction=1.0))
        self.raw = pipe.raw
        self.clean = pipe.etl

    @property
    def sales(self) -> DataFrame:
        return self.clean.sales

    @cached_property
    def enriched(self) -> DataFrame:
        return analytics.enrich_sales(self.clean.sales, self.clean.catalogue, self.clean.register)

    @property
    def monthly(self) -> DataFrame:
        return analytics.monthly_units(self.clean.sales, self.clean.catalogue)


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales with article attributes and the buyer's age."""
    return SalesStudy(spark, data_dir).enriched


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales with year, month, year-month, weekday and season."""
    return analytics.calendar_columns(SalesStudy(spark, data_dir).sales)


def age_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of cleaned customer ages."""
    return analytics.age_histogram(cleaning.clean_customers(RawTables.load(spark, data_dir).customers), bins)


def density_curve(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Kernel density of cleaned ages, overall and per generation."""
    return analytics.density_curve(cleaning.clean_customers(RawTables.load(spark, data_dir).customers), points)


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of raw sale prices."""
    return analytics.box_stats(RawTables.load(spark, data_dir).transactions, "price")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of membership, newsletter, index group, channel, month and year-month."""
    study = SalesStudy(spark, data_dir)
    customers, sales = study.raw.customers, study.sales
    return analytics.value_counts(
        [
            ("club_member_status", customers, F.col("club_member_status")),
            ("fashion_news_frequency", customers, F.col("fashion_news_frequency")),
            ("index_group_name", study.clean.catalogue, F.col("index_group_name")),
            ("sales_channel_id", sales, F.col("sales_channel_id")),
            ("month", sales, F.month("t_dat")),
            ("year_month", sales, F.date_format("t_dat", "yyyy-MM")),
        ]
    )


def catalog_top_values(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Most common product types, groups and colours of the clean catalogue."""
    return analytics.catalog_top_values(cleaning.clean_articles(RawTables.load(spark, data_dir).articles), n=n)


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Best-selling product names."""
    return analytics.top_names(SalesStudy(spark, data_dir).monthly, n)


def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per unit sold."""
    return analytics.average_ticket(SalesStudy(spark, data_dir).sales)


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of units per sales channel."""
    return analytics.channel_share(SalesStudy(spark, data_dir).sales)


def price_outliers(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Raw sales above the outlier price, in total and per index group."""
    raw = RawTables.load(spark, data_dir)
    return analytics.price_outliers(raw.transactions, cleaning.clean_articles(raw.articles), threshold)


def priciest_products(spark: SparkSession, data_dir: str, threshold: float = 0.1, n: int = 5) -> DataFrame:
    """Highest distinct name and price pairs among outlier sales."""
    raw = RawTables.load(spark, data_dir)
    return analytics.priciest_products(raw.transactions, cleaning.clean_articles(raw.articles), threshold, n)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per day over the raw log."""
    return analytics.daily_sales(RawTables.load(spark, data_dir).transactions)


def peak_days(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The busiest days of the raw log."""
    return analytics.peak_days(daily_sales(spark, data_dir), n)


def age_band_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per age band and index group."""
    raw = RawTables.load(spark, data_dir)
    return analytics.age_band_categories(
        raw.transactions, cleaning.clean_customers(raw.customers), cleaning.clean_articles(raw.articles)
    )


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per weekday, Monday first."""
    return analytics.weekday_sales(RawTables.load(spark, data_dir).transactions)


def monthly_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per month of the year and index group."""
    raw = RawTables.load(spark, data_dir)
    return analytics.monthly_categories(raw.transactions, cleaning.clean_articles(raw.articles))


def spend_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit price per buyer generation with a normal 95% interval."""
    return analytics.spend_by_generation(SalesStudy(spark, data_dir).enriched)


def bootstrap_spend_interval(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """Mean unit price per buyer generation with a bootstrap 95% interval."""
    labelled = analytics.with_generation(SalesStudy(spark, data_dir).enriched).where(F.col("age_group").isNotNull())
    return analytics.bootstrap_mean_interval(labelled, "age_group", "price", replicates, seed)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of price, buyer age and channel."""
    return analytics.correlation_matrix(SalesStudy(spark, data_dir).enriched)


def purchases_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum units per buyer of the raw log."""
    return analytics.purchases_per_customer(RawTables.load(spark, data_dir).transactions)


def season_top_products(spark: SparkSession, data_dir: str, season: str = "Winter", n: int = 10) -> DataFrame:
    """Best-selling names of one season across years."""
    return analytics.season_top_products(SalesStudy(spark, data_dir).monthly, season, n)


def year_season_top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Best-selling names and total units per calendar year and season."""
    return analytics.year_season_top_products(SalesStudy(spark, data_dir).monthly, n)


def seasonal_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit price per calendar year and season with a 95% interval."""
    return analytics.seasonal_price(SalesStudy(spark, data_dir).sales)


def price_season_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of unit price and season code."""
    return analytics.price_season_correlation(SalesStudy(spark, data_dir).sales)


def generation_top_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Best-selling names per buyer generation."""
    return analytics.generation_top_products(SalesStudy(spark, data_dir).enriched, n)


def sales_by_index_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per index group, highest first."""
    return analytics.sales_by_index_group(SalesStudy(spark, data_dir).monthly)


def colour_share_by_gender(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Colour shares of ladieswear and menswear units for the top colours."""
    return analytics.colour_share_by_group(SalesStudy(spark, data_dir).monthly, ("ladieswear", "menswear"), n)


def colour_share_by_generation(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Colour shares per generation for the top colours, zeros included."""
    return analytics.colour_share_by_generation(SalesStudy(spark, data_dir).enriched, n)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based price quantiles of the whole raw log."""
    return analytics.approx_quantiles(RawTables.load(spark, data_dir).transactions, "price")


INSIGHT_TABLES = (
    "seasonal_price",
    "year_season_top_products",
    "price_season_correlation",
    "spend_by_generation",
    "generation_top_products",
    "channel_share",
    "colour_share_by_gender",
    "colour_share_by_generation",
    "top_products",
    "sales_by_index_group",
    "average_ticket",
    "correlation_matrix",
)


def sales_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole sales study in one job over one clean input.

    The clean, enriched sales are written once and every study table is
    computed from that stored copy and written beside it. The result lists
    each written table with its row count.
    """
    study = SalesStudy(spark, data_dir)
    root = run_folder(spark, data_dir, "insights")
    write_table(study.enriched, f"{root}/enriched_sales")
    enriched = spark.read.parquet(f"{root}/enriched_sales")
    sales = enriched.select("t_dat", "customer_id", "article_id", "price", "sales_channel_id")
    monthly = analytics.monthly_units(sales, study.clean.catalogue)
    tables = {
        "seasonal_price": analytics.seasonal_price(sales),
        "year_season_top_products": analytics.year_season_top_products(monthly),
        "price_season_correlation": analytics.price_season_correlation(sales),
        "spend_by_generation": analytics.spend_by_generation(enriched),
        "generation_top_products": analytics.generation_top_products(enriched),
        "channel_share": analytics.channel_share(sales),
        "colour_share_by_gender": analytics.colour_share_by_group(monthly),
        "colour_share_by_generation": analytics.colour_share_by_generation(enriched),
        "top_products": analytics.top_names(monthly, 10),
        "sales_by_index_group": analytics.sales_by_index_group(monthly),
        "average_ticket": analytics.average_ticket(sales),
        "correlation_matrix": analytics.correlation_matrix(enriched),
    }
    summary = None
    for name in INSIGHT_TABLES:
        write_table(tables[name], f"{root}/{name}")
        part = spark.read.parquet(f"{root}/{name}").agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        summary = part if summary is None else summary.unionByName(part)
    return summary


# Reference SQL (DuckDB, raw tables as views by name) stating what the sales
# jobs return; tests compare the jobs with it.

DAILY_SALES_SQL = """
SELECT t_dat, count(*) AS sales FROM transactions_train GROUP BY t_dat
"""

PEAK_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sales DESC, t_dat) AS INTEGER) AS rank, t_dat, sales
FROM ({DAILY_SALES_SQL})
QUALIFY rank <= 5
"""

WEEKDAY_SALES_SQL = """
SELECT CAST(d.weekday_no AS INTEGER) AS weekday_no,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][d.weekday_no] AS weekday,
       coalesce(s.sales, 0) AS sales
FROM range(1, 8) AS d(weekday_no)
LEFT JOIN (SELECT isodow(t_dat) AS weekday_no, count(*) AS sales FROM transactions_train GROUP BY 1) s USING (weekday_no)
"""

PURCHASES_PER_CUSTOMER_SQL = """
SELECT count(*) AS buyers, avg(n) AS mean_purchases, max(n) AS max_purchases
FROM (SELECT customer_id, count(*) AS n FROM transactions_train GROUP BY customer_id)
"""

CHANNEL_SHARE_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT sales_channel_id, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM clean_sales GROUP BY sales_channel_id
"""

AVERAGE_TICKET_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT count(*) AS rows, avg(price) AS avg_price FROM clean_sales
"""

TOP_PRODUCTS_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT CAST(row_number() OVER (ORDER BY sales DESC, prod_name) AS INTEGER) AS rank, prod_name, sales
FROM (
  SELECT a.prod_name, count(*) AS sales
  FROM clean_sales s JOIN clean_articles a USING (article_id)
  GROUP BY a.prod_name
)
QUALIFY rank <= 10
"""

SALES_BY_INDEX_GROUP_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT CAST(row_number() OVER (ORDER BY sales DESC, index_group_name) AS INTEGER) AS rank, index_group_name, sales
FROM (
  SELECT a.index_group_name, count(*) AS sales
  FROM clean_sales s JOIN clean_articles a USING (article_id)
  GROUP BY a.index_group_name
)
"""

PRICE_OUTLIERS_SQL = f"""
WITH clean_articles AS ({CLEAN_ARTICLES_SQL}),
outliers AS (
  SELECT a.index_group_name
  FROM transactions_train t
  LEFT JOIN clean_articles a ON a.article_id = {_padded_sql("t.article_id")}
  WHERE t.price > 0.1
)
SELECT index_group_name, false AS is_total, count(*) AS rows FROM outliers GROUP BY index_group_name
UNION ALL
SELECT NULL, true, count(*) FROM outliers
"""
