"""Cleaning and sampling operators on small rows built here, odd values included."""

import datetime
import hashlib

import pytest
from pyspark.sql import functions as F

from vitrina.operators import cleaning
from vitrina.operators.scale import join_in_place, number_copies, smallest_by_hash
from vitrina.sources.tables import ARTICLES_COLUMNS, CUSTOMERS_COLUMNS, TRANSACTIONS_COLUMNS, ddl

CUSTOMER_DDL = ddl(CUSTOMERS_COLUMNS)
ARTICLE_DDL = ddl(ARTICLES_COLUMNS)
SALES_DDL = ddl(TRANSACTIONS_COLUMNS)


def _article(article_id, name="Tee", colour="\tSky Blue ", desc=None):
    return (article_id, 123, name, 1, "T-shirt", "Tops", 9, colour, 1, "Dept", "A", "Ladies", 1, "Ladieswear", "S", "G", desc)


def test_clean_customers_fills_median_and_flags(spark):
    rows = [("a", 1.0, None, "ACTIVE", "NONE", 37.0, "p"), ("b", None, 1.0, None, None, 38.9, "p"), ("c", None, None, "PENDING", "None", None, "q")]
    out = {r.customer_id: r for r in cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMER_DDL)).collect()}
    assert [out[c].age for c in "abc"] == [37, 38, 37]
    assert (out["a"].FN, out["b"].FN, out["c"].Active) == (1, 0, 0)
    assert out["c"].fashion_news_frequency == "None"


def test_clean_articles_pads_normalises_and_collapses(spark):
    rows = [
        _article("0123456001"),
        _article("0123456001"),
        _article("123456002", name=" Tee ", desc=" Cottoné TOP "),
        _article("12345678901", name=None, colour=" "),
    ]
    out = {r.article_id: r for r in cleaning.clean_articles(spark.createDataFrame(rows, ARTICLE_DDL)).collect()}
    assert sorted(out) == ["0123456001", "0123456002", "12345678901"]
    assert out["0123456001"].colour_group_name == "sky blue"
    assert out["0123456002"].prod_name == "tee"
    assert out["0123456002"].detail_desc == "cottoné top"
    assert out["12345678901"].prod_name == "unknown"
    assert out["12345678901"].colour_group_name == ""


def test_sample_customers_is_exact_seeded_and_nested(spark):
    ids = [f"{i:064x}" for i in range(1, 1001)]
    customers = spark.createDataFrame([(c,) for c in ids], "customer_id string")
    got = {r.customer_id for r in cleaning.sample_customers(customers, 0.1, 42).collect()}
    expected = set(sorted(ids, key=lambda c: hashlib.md5(f"42:{c}".encode()).hexdigest())[:100])
    assert got == expected
    bigger = {r.customer_id for r in cleaning.sample_customers(customers, 0.25, 42).collect()}
    assert len(bigger) == 250 and got <= bigger
    assert cleaning.sample_customers(customers.limit(5), 0.1, 42).count() == 0


def test_smallest_by_hash_matches_sorting_per_stratum(spark):
    rows = [(i % 3, hashlib.md5(str(i).encode()).hexdigest()) for i in range(3000)]
    df = spark.createDataFrame(rows, "s int, h string")
    got = sorted((r.s, r.h) for r in smallest_by_hash(df, "h", 37, ["s"]).collect())
    expected = sorted(x for s in range(3) for x in sorted(r for r in rows if r[0] == s)[:37])
    assert got == expected


def test_number_copies_numbers_identical_rows(spark):
    df = spark.createDataFrame([("x",)] * 7 + [("y",)] * 2, "v string")
    got = sorted((r.v, r.copy_no) for r in number_copies(df, ["v"], chunk=3).collect())
    assert got == [("x", i) for i in range(1, 8)] + [("y", 1), ("y", 2)]


def _sales(spark, per_month):
    rows = []
    for month, n in per_month.items():
        for i in range(n):
            rows.append((datetime.date(2022, month, 1 + i % 28), "c", "0000000001", 0.01, 1))
    return spark.createDataFrame(rows, SALES_DDL)


def test_rejected_and_clean_sales_give_back_the_input(spark):
    customers = spark.createDataFrame([("c1", None, None, None, None, 30.0, "p")], CUSTOMER_DDL)
    catalogue = cleaning.clean_articles(spark.createDataFrame([_article("0000000001")], ARTICLE_DDL))
    day = datetime.date(2022, 1, 3)
    sales = spark.createDataFrame(
        [(day, "c1", "1", 0.02, 1), (day, "c1", "1", 0.02, 1), (day, "c1", "1", None, 1), (day, "c1", "1", -0.5, 2),
         (day, "zz", "1", 0.02, 1), (day, "c1", "7", 0.02, 1)],
        SALES_DDL,
    )
    rejected = {r.reason: r for r in cleaning.rejected_sales(sales, customers, catalogue).collect()}
    assert sorted(rejected) == ["missing_price", "nonpositive_price", "unknown_article", "unknown_customer"]
    clean = cleaning.valid_sales(sales, customers, catalogue)
    assert clean.count() == 2 and clean.where(F.col("article_id") == "0000000001").count() == 2


def test_rows_of_a_hot_key_are_joined_in_place(spark):
    """Made-up sales, most of them by one customer, with unknown and missing customers and one registered twice."""
    sales = spark.createDataFrame([(c, i) for i, c in enumerate(["guest"] * 50 + ["ghost"] * 20 + ["a", "b", "b", None])], "customer_id string, n int")
    ages = spark.createDataFrame([("guest", 30), ("a", 40), ("b", 50), ("b", 51), (None, 1)], "customer_id string, age int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for how in ("left", "left_semi"):
            got = join_in_place(sales, ages, "customer_id", how, rows_per_task=10)
            assert sorted(map(repr, got.collect())) == sorted(map(repr, sales.join(ages, "customer_id", how).collect()))
            plan = got._jdf.queryExecution().sparkPlan().toString()
            assert plan.count("SortMergeJoin") == 1 and "BroadcastHashJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
