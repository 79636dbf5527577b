"""Streaming jobs fed file by file, stopped and restarted, against batch results."""

import datetime
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import df_rows
from vitrina.operators import cleaning, features
from vitrina.operators.analytics import daily_sales
from vitrina.plans import stream_jobs
from vitrina.sources.tables import TRANSACTIONS_COLUMNS, ddl
from vitrina.streaming import best_sellers
from vitrina.streaming import daily_sales as stream_daily
from vitrina.streaming import interactions as stream_interactions
from vitrina.streaming.sinks import VersionedTable
from vitrina.streaming.sources import stream_table

SALES_DDL = ddl(TRANSACTIONS_COLUMNS)
DAY = datetime.date(2022, 3, 1)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SALES_DDL).coalesce(1).write.mode("overwrite").parquet(f"{folder}/transactions_train.parquet/{name}")


def _batches():
    on_time = [(DAY + datetime.timedelta(days=d), f"c{d % 3}", "1", 0.01 * (d % 4), 1) for d in range(60)]
    # the newest day of the first file is DAY + 59; these baskets arrive exactly 45 and 20 days late
    late = [(DAY + datetime.timedelta(days=14), "c9", "0000000002", 0.03, 2)] * 3
    early_again = [(DAY + datetime.timedelta(days=39), "c1", "1", None, 1), (DAY + datetime.timedelta(days=59), "c1", "1", 0.02, 2)]
    very_late = [(DAY, "c4", "1", 0.02, 1)] * 2  # older than all days seen in the two files before it
    return [on_time, late, early_again, very_late]


def test_daily_sales_stream_counts_late_rows_once_across_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    root = f"{scratch}/daily"
    batches = _batches()
    _land(spark, landing, "part-0", batches[0])
    stream_daily.run(stream_table(spark, landing, "transactions_train"), f"{root}/log", f"{root}/cp")
    for i, rows in enumerate(batches[1:], start=1):
        _land(spark, landing, f"part-{i}", rows)
    stream_daily.run(stream_table(spark, landing, "transactions_train"), f"{root}/log", f"{root}/cp")
    stream_daily.run(stream_table(spark, landing, "transactions_train"), f"{root}/log", f"{root}/cp")
    got = sorted(map(tuple, stream_daily.result(spark, f"{root}/log").collect()))
    everything = spark.createDataFrame([r for b in batches for r in b], SALES_DDL)
    assert got == sorted(map(tuple, daily_sales(everything).collect()))
    assert sum(n for _, n in got) == sum(len(b) for b in batches)


def test_interaction_upsert_merges_batches_without_double_counting(spark, scratch):
    landing = f"{scratch}/landing"
    root = f"{scratch}/pairs"
    batches = _batches()
    for i, rows in enumerate(batches):
        _land(spark, landing, f"part-{i}", rows)
    sales = stream_table(spark, landing, "transactions_train")
    stream_interactions.run(sales, f"{root}/table", f"{root}/cp")
    stream_interactions.run(stream_table(spark, landing, "transactions_train"), f"{root}/table", f"{root}/cp")
    got = sorted(map(tuple, stream_interactions.result(spark, f"{root}/table").collect()))
    everything = spark.createDataFrame([r for b in batches for r in b], SALES_DDL)
    expected = sorted(map(tuple, stream_interactions.batch_counts(everything).collect()))
    assert got == expected
    assert ("c9", "0000000002", 3) in got
    assert len([p for p in os.listdir(f"{root}/table") if p.startswith("batch_id=")]) == len(batches)


def test_best_sellers_follow_the_latest_day_in_any_order_of_files(spark, scratch):
    """Made-up sales of 150 days in shuffled files, with a stop between them, against one pass over all of them."""
    draw = random.Random(8)
    sales = [(DAY + datetime.timedelta(days=draw.randrange(150)), f"c{draw.randrange(12)}", str(draw.randrange(20)), 0.01 * draw.randrange(4), 1) for _ in range(900)]
    sales += [(DAY + datetime.timedelta(days=400), "stranger", "1", 0.01, 1), (DAY + datetime.timedelta(days=400), "c1", "1", 0.0, 1)]
    groups = ["Gen Z", "Millennials", "Gen X", None]
    segments = spark.createDataFrame([(f"c{i}", groups[i % 4]) for i in range(10)], "customer_id string, age_group string")
    catalogue = spark.createDataFrame([(f"{i:010}",) for i in range(18)], "article_id string")
    for i in range(6):
        _land(spark, f"{scratch}/landing", f"part-{i}", sales[i::6])
        if i % 3 == 2:
            best_sellers.run(stream_table(spark, f"{scratch}/landing", "transactions_train"), segments, catalogue, f"{scratch}/table", f"{scratch}/cp", 30)
    valid = cleaning.valid_sales(spark.createDataFrame(sales, SALES_DDL), segments, catalogue)
    expected = features.generation_popularity(features.recent_window(valid, 30), segments).where("rank_in_generation <= 5")
    got = best_sellers.result(spark, f"{scratch}/table", 5)
    assert df_rows(got) == df_rows(expected, got.columns) and got.count() == 20


def test_replayed_batch_merges_into_the_same_older_version(spark, scratch):
    table = VersionedTable(f"{scratch}/t", stream_interactions.INTERACTION_SCHEMA)
    batch = spark.createDataFrame([("c", "a", 2)], stream_interactions.INTERACTION_SCHEMA)
    table.merge(batch, 0, stream_interactions.upsert_counts)
    table.merge(batch, 1, stream_interactions.upsert_counts)
    table.merge(batch, 1, stream_interactions.upsert_counts)
    assert [tuple(r) for r in table.read(spark).collect()] == [("c", "a", 4)]
    assert table.read(spark).select(F.sum("interaction_count")).first()[0] == 4


def test_streamed_lookups_equal_the_batch_lookup(spark, small_dir):
    from vitrina.plans import model_jobs

    streamed = stream_jobs.streaming_request_lookup(spark, small_dir)
    batch = model_jobs.recommendation_lookup_job(spark, small_dir)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(*streamed.columns).collect()))
    assert streamed.groupBy("request_id", "rank").count().where("count > 1").count() == 0


def test_many_waiting_files_take_few_batches(spark, small_dir, scratch):
    sales = spark.read.parquet(f"{small_dir}/transactions_train.parquet")
    sales.repartition(12).write.parquet(f"{scratch}/transactions_train.parquet")
    got = stream_jobs.streaming_interaction_upsert(spark, scratch)
    assert df_rows(got) == df_rows(stream_interactions.batch_counts(sales), got.columns)
    versions = {os.path.dirname(path) for path in got.inputFiles()}
    assert [os.path.basename(v) for v in versions] == [f"batch_id={3:012d}"]


def test_replaced_file_is_a_new_stream(spark, small_dir, scratch):
    table = spark.read.parquet(f"{small_dir}/transactions_train.parquet").toArrow()
    for rows in (500, 100, 100):
        pq.write_table(table.slice(0, rows), f"{scratch}/transactions_train.parquet")
        assert stream_jobs.streaming_daily_sales(spark, scratch).toPandas().iloc[:, -1].sum() == rows
