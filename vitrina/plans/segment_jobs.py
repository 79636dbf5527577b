"""Jobs on customer segments and cohorts, over the clean sales of the whole register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import features, segments
from vitrina.plans.etl_jobs import CLEAN_SALES_CTE, FULL_REGISTER
from vitrina.plans.stages import stored_pipeline
from vitrina.sources.files import run_folder, write_table


def customer_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, basket frequency and channel mix per generation and club status."""
    pipe, _ = stored_pipeline(spark, data_dir, "etl", FULL_REGISTER)
    return segments.segment_profile(pipe.etl.register, pipe.etl.sales)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month come back in later months, and what they spend."""
    pipe, _ = stored_pipeline(spark, data_dir, "etl", FULL_REGISTER)
    return segments.cohort_retention(pipe.etl.sales)


def behaviour_segments_job(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Buyers grouped by recency, frequency and price level; each segment's size and means are written beside it."""
    pipe, _ = stored_pipeline(spark, data_dir, "etl", FULL_REGISTER)
    root = run_folder(spark, data_dir, "behaviour")
    write_table(features.customer_rfm(pipe.etl.sales), f"{root}/buyers")
    write_table(segments.behaviour_segments(spark.read.parquet(f"{root}/buyers"), k), f"{root}/segments")
    found = spark.read.parquet(f"{root}/segments")
    write_table(segments.segment_means(found), f"{root}/report")
    return found


# Reference SQL (DuckDB, raw tables as views by name); tests compare the jobs with it.

CUSTOMER_SEGMENT_PROFILE_SQL = f"""
WITH {CLEAN_SALES_CTE},
register AS (
  SELECT customer_id, coalesce(club_member_status, 'unknown') AS club_member_status,
         trunc(coalesce(age, (SELECT median(age) FROM customers))) AS age
  FROM customers
),
labelled AS (
  SELECT customer_id, club_member_status,
         CASE WHEN age > 0 AND age <= 25 THEN 'Gen Z' WHEN age > 25 AND age <= 40 THEN 'Millennials'
              WHEN age > 40 AND age <= 60 THEN 'Gen X' WHEN age > 60 AND age <= 120 THEN 'Seniors' ELSE 'unknown' END AS age_group
  FROM register
),
buyers AS (
  SELECT customer_id, count(*) AS units, sum(price) AS spend, count(DISTINCT (t_dat, sales_channel_id)) AS baskets,
         greatest((max(t_dat) - min(t_dat)) / 7.0, 1) AS weeks,
         count(*) FILTER (sales_channel_id = 1) AS units_1, count(*) FILTER (sales_channel_id = 2) AS units_2
  FROM clean_sales GROUP BY customer_id
)
SELECT age_group, club_member_status, count(*) AS customers, count(units) AS buyers,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS units, coalesce(sum(spend), 0) AS spend, sum(spend) / count(units) AS spend_per_buyer,
       CAST(coalesce(sum(baskets), 0) AS BIGINT) AS baskets, avg(baskets / weeks) AS baskets_per_week,
       100.0 * sum(units_1) / sum(units) AS channel_1_pct, 100.0 * sum(units_2) / sum(units) AS channel_2_pct
FROM labelled LEFT JOIN buyers USING (customer_id)
GROUP BY age_group, club_member_status
"""

COHORT_RETENTION_SQL = f"""
WITH {CLEAN_SALES_CTE},
dated AS (
  SELECT customer_id, price, date_trunc('month', t_dat) AS sold,
         date_trunc('month', min(t_dat) OVER (PARTITION BY customer_id)) AS cohort_month
  FROM clean_sales
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort_month),
grid AS (
  SELECT *, unnest(range(0, date_diff('month', cohort_month, (SELECT max(sold) FROM dated)) + 1)) AS months_since FROM sizes
)
SELECT CAST(g.cohort_month AS DATE) AS cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, 100.0 * count(DISTINCT customer_id) / cohort_size AS retention_pct,
       count(customer_id) AS units, coalesce(sum(price), 0) AS spend
FROM grid g LEFT JOIN dated d ON d.cohort_month = g.cohort_month AND date_diff('month', d.cohort_month, d.sold) = months_since
GROUP BY g.cohort_month, months_since, cohort_size
"""
