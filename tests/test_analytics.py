"""Sales-analytics operators against numpy on small rows built here."""

import datetime
import math

import numpy as np
import pytest

from vitrina.operators import analytics
from vitrina.operators.analytics import bootstrap_mean_interval
from vitrina.plans import insight_jobs, quality_jobs


def test_bootstrap_interval_is_close_to_the_normal_interval(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(round(x, 4))) for x in rng.gamma(2.0, 0.015, 4000)] + [("b", 0.02), ("b", 0.04), ("c", 0.5)]
    df = spark.createDataFrame(rows, "g string, price double")
    got = {r.g: r for r in bootstrap_mean_interval(df, "g").collect()}
    a = np.array([v for g, v in rows if g == "a"])
    half = 1.96 * a.std(ddof=1) / math.sqrt(len(a))
    assert got["a"].rows == 4000 and abs(got["a"].avg_price - a.mean()) < 1e-12
    assert abs(got["a"].ci_low - (a.mean() - half)) <= 0.1 * half
    assert abs(got["a"].ci_high - (a.mean() + half)) <= 0.1 * half
    assert got["c"].ci_low is None and got["c"].ci_high is None
    again = {r.g: r for r in bootstrap_mean_interval(df, "g").collect()}
    assert (again["a"].ci_low, again["a"].ci_high) == (got["a"].ci_low, got["a"].ci_high)


def day(text):
    return datetime.date.fromisoformat(text)


@pytest.fixture
def shop(spark):
    """Sales, catalogue and register made up for the tests: nine units, one of an unknown article, one of an unknown buyer."""
    sales = spark.createDataFrame(
        [
            (day("2020-01-05"), "ann", "1", 0.1, 1), (day("2020-01-31"), "ann", "1", 0.3, 2), (day("2020-07-01"), "bob", "1", 0.2, 2),
            (day("2020-07-02"), "bob", "2", 0.4, 2), (day("2020-07-03"), "ann", "2", 0.6, 1), (day("2020-07-03"), "ann", "2", 0.6, 1),
            (day("2021-07-04"), "bob", "3", 0.5, 1), (day("2021-07-04"), "eve", "3", 0.7, 1), (day("2021-07-05"), "bob", "9", 0.9, 1),
        ],
        "t_dat date, customer_id string, article_id string, price double, sales_channel_id int",
    )
    catalogue = spark.createDataFrame(
        [
            ("1", "shirt", "top", "upper", "red", "menswear"), ("2", "dress", "dress", "full", "red", "ladieswear"),
            ("3", "coat", "coat", "upper", "blue", "ladieswear"),
        ],
        ["article_id", *analytics.ARTICLE_ATTRIBUTES],
    )
    register = spark.createDataFrame([("ann", 22.0), ("bob", 41.0)], "customer_id string, age double")
    return sales, catalogue, register


def tuples(df):
    return sorted(map(tuple, df.collect()))


def test_best_sellers_from_monthly_counts_and_from_single_sales(shop):
    sales, catalogue, register = shop
    for df in (analytics.monthly_units(sales, catalogue), analytics.enrich_sales(sales, catalogue, register)):
        assert tuples(analytics.top_names(df, 2)) == [(1, "dress", 3), (2, "shirt", 3)]
        assert tuples(analytics.season_top_products(df, "Winter", 5)) == [(1, "dress", 3), (2, "coat", 2), (3, "shirt", 1)]
        assert tuples(analytics.year_season_top_products(df, 1)) == [
            (2020, "Summer", 1, "shirt", 2, 2), (2020, "Winter", 1, "dress", 3, 4), (2021, "Winter", 1, "coat", 2, 3),
        ]
        assert tuples(analytics.sales_by_index_group(df)) == [(1, "ladieswear", 5), (2, "menswear", 3)]
        assert tuples(analytics.colour_share_by_group(df)) == [
            ("ladieswear", "blue", 2, 40.0), ("ladieswear", "red", 3, 60.0), ("menswear", "red", 3, 100.0),
        ]


def test_enriched_sales_keep_unknown_articles_and_buyers(shop):
    rows = analytics.enrich_sales(*shop).collect()
    assert len(rows) == 9
    assert [(r.prod_name, r.age) for r in rows if r.article_id == "9"] == [(None, 41.0)]
    assert [(r.prod_name, r.age) for r in rows if r.customer_id == "eve"] == [("coat", None)]


def test_months_and_ages_of_categories(shop):
    sales, catalogue, register = shop
    padded = catalogue.withColumn("article_id", analytics.pad_article_id("article_id"))
    assert tuples(analytics.monthly_categories(sales, padded)) == [(1, "menswear", 2), (7, "ladieswear", 5), (7, "menswear", 1)]
    assert sorted(r.sales for r in analytics.age_band_categories(sales, register, padded).collect()) == [1, 2, 2, 2]


def test_prices_per_season(shop):
    got = {(r.year, r.season): (r.rows, round(r.avg_price, 9)) for r in analytics.seasonal_price(shop[0]).collect()}
    assert got == {(2020, "Summer"): (2, 0.2), (2020, "Winter"): (4, 0.45), (2021, "Winter"): (3, 0.7)}


def test_best_sellers_never_join_buyers(spark, small_dir):
    for job in (insight_jobs.top_products, insight_jobs.sales_by_index_group, insight_jobs.colour_share_by_gender):
        assert "customer_id" not in job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]


def test_a_second_run_leaves_the_first_result_readable(spark, small_dir):
    first = quality_jobs.data_quality_audit_job(spark, small_dir)
    second = quality_jobs.data_quality_audit_job(spark, small_dir)
    assert first.count() > 0 and first.exceptAll(second).count() == 0
