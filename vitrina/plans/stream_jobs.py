"""Streaming jobs over a folder of raw tables.

Each job reads its table as a stream, drains everything available, stops, and
returns the stored result. Checkpoints and outputs live under the session's
work root, so running a job again resumes from its checkpoint: rows already
processed are neither lost nor counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina import __version__
from vitrina.operators import cleaning, features
from vitrina.plans import model_jobs
from vitrina.sources.files import dataset_root
from vitrina.sources.tables import RawTables
from vitrina.streaming import best_sellers, daily_sales, interactions, lookup
from vitrina.streaming.sources import backlog_stream, file_version


def _stream_root(spark: SparkSession, data_dir: str, name: str, table: str = "transactions_train") -> str:
    """Checkpoint and output folder of one stream; a new release starts fresh ones.

    So does a table of one file that has been replaced. A folder goes on as files are added to it.
    """
    return f"{dataset_root(spark, data_dir)}/streams-v{__version__}/{name}{file_version(spark, data_dir, table)}"


def streaming_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per day, maintained while the sales log streams in with late rows."""
    root = _stream_root(spark, data_dir, "daily_sales")
    sales = backlog_stream(spark, data_dir, "transactions_train")
    daily_sales.run(sales, f"{root}/log", f"{root}/checkpoint")
    return daily_sales.result(spark, f"{root}/log")


def streaming_interaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-article purchase counts merged batch by batch into a stored table."""
    root = _stream_root(spark, data_dir, "interactions")
    sales = backlog_stream(spark, data_dir, "transactions_train")
    interactions.run(sales, f"{root}/table", f"{root}/checkpoint")
    return interactions.result(spark, f"{root}/table")


def streaming_generation_popularity(spark: SparkSession, data_dir: str, days: int = 90, k: int = 12) -> DataFrame:
    """Each generation's best sellers of the last ``days`` days, kept current while the sales log streams in."""
    raw = RawTables.load(spark, data_dir)
    segments = features.age_segments(cleaning.clean_customers(raw.customers))
    root = _stream_root(spark, data_dir, f"generation_popularity-{days}")
    sales = backlog_stream(spark, data_dir, "transactions_train")
    best_sellers.run(sales, segments, cleaning.clean_articles(raw.articles), f"{root}/table", f"{root}/checkpoint", days)
    return best_sellers.result(spark, f"{root}/table", k)


def streaming_request_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look-up requests answered as they arrive from the stored hybrid recommendations."""
    recs = model_jobs.hybrid_model_job(spark, data_dir)
    catalogue = cleaning.clean_articles(RawTables.load(spark, data_dir).articles)
    root = _stream_root(spark, data_dir, "request_lookup", "recommendation_requests")
    requests = backlog_stream(spark, data_dir, "recommendation_requests")
    lookup.run(requests, recs, catalogue, f"{root}/answers", f"{root}/checkpoint")
    return lookup.result(spark, f"{root}/answers")


# Reference SQL (DuckDB, raw tables as views by name) for the final state of
# the interaction stream once the whole table has arrived.
STREAMING_INTERACTION_COUNTS_SQL = """
SELECT customer_id,
       CASE WHEN length(article_id) < 10 THEN lpad(article_id, 10, '0') ELSE article_id END AS article_id,
       count(*) AS interaction_count
FROM transactions_train
WHERE price > 0
GROUP BY 1, 2
"""
