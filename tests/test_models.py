import random

import numpy as np
import pyarrow as pa
import pytest

from vitrina.operators import propensity
from vitrina.plans import model_jobs


@pytest.fixture(scope="module")
def chances(spark, small_dir):
    return model_jobs.purchase_propensity_job(spark, small_dir).toPandas()


def test_every_registered_customer_has_a_chance(spark, small_dir, chances):
    assert len(chances) == chances.customer_id.nunique() == spark.read.parquet(f"{small_dir}/customers.parquet").count()
    assert chances.probability.between(0, 1).all() and chances.bought.any()


def test_ranking_quality_equals_comparing_all_pairs(spark, chances):
    pairs = [(b, o) for b in chances[chances.bought].total_purchases for o in chances[~chances.bought].total_purchases]
    expected = sum((b > o) + (b == o) / 2 for b, o in pairs) / len(pairs)
    got = propensity.ranking_quality(spark.createDataFrame(chances), "total_purchases", "bought").first().auc
    assert got == pytest.approx(expected)
