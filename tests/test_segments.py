import datetime
import math

import numpy as np

from vitrina.operators import segments

BUYERS = "customer_id string, recency_days int, total_purchases long, avg_price double"
SALES = "t_dat date, customer_id string, article_id string, price double, sales_channel_id tinyint"


def test_buyer_who_returns_later_is_active_in_these_months_only(spark):
    rows = [(datetime.date(2022, m, d), "x", "a", 0.5, 1) for m, d in ((1, 31), (2, 1), (4, 5))]
    got = sorted(map(tuple, segments.cohort_retention(spark.createDataFrame(rows, SALES)).collect()))
    assert [(row[1], row[3], row[4], row[5]) for row in got] == [(0, 1, 100.0, 1), (1, 1, 100.0, 1), (2, 0, 0.0, 0), (3, 1, 100.0, 1)]
    assert segments.cohort_retention(spark.createDataFrame([], SALES)).count() == 0


def plain_spread(points, k, starts):
    """The smallest spread that plain k-means finds from many starts."""
    draw, best = np.random.default_rng(1), math.inf
    for _ in range(starts):
        centres = points[draw.choice(len(points), k, replace=False)]
        for _ in range(60):
            near = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[near == i].mean(0) if (near == i).any() else centres[i] for i in range(k)])
        best = min(best, ((points - centres[near]) ** 2).sum())
    return best


def test_behaviour_segments_are_about_as_close_as_possible(spark):
    draw = np.random.default_rng(2)
    rows = [(f"c{i}", int(draw.integers(0, 300)), int(draw.geometric(0.2)), float(draw.lognormal(-3, 0.5))) for i in range(300)]
    got = segments.behaviour_segments(spark.createDataFrame(rows, BUYERS)).toPandas()
    points = np.stack([np.log1p(got.recency_days), np.log(got.total_purchases), np.log(got.avg_price)], 1)
    points = (points - points.mean(0)) / points.std(0)
    spread = sum(((part - part.mean(0)) ** 2).sum() for part in (points[got.segment == s] for s in range(1, 5)))
    assert len(got) == 300 and spread <= 1.05 * plain_spread(points, 4, 100)
    assert got.groupby("segment").total_purchases.mean().is_monotonic_decreasing


def test_behaviour_segments_of_equal_buyers_and_of_none(spark):
    same = spark.createDataFrame([(f"c{i}", 3, 2, 0.1) for i in range(5)], BUYERS)
    assert {r.segment for r in segments.behaviour_segments(same).collect()} == {1}
    assert segments.behaviour_segments(same.limit(0)).count() == 0
