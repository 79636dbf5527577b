import random
from math import floor, sqrt

import pyarrow as pa
import pytest

from vitrina.operators import neighbors
from vitrina.plans import model_jobs
from vitrina.plans.pipeline import PipelineConfig, RetailPipeline


def plain_neighbors(matrix, targets, n):
    """The same by comparing every pair; ``matrix`` maps customers to {article: units}."""
    found = set()
    square = {c: sum(x * x for x in v.values()) for c, v in matrix.items()}
    for u in targets:
        rated = []
        for v in matrix:
            dot = sum(x * matrix[v].get(a, 0) for a, x in matrix.get(u, {}).items())
            if v != u and dot:
                rated.append((-floor(dot / sqrt(square[u] * square[v]) * 1e9 + 0.5), v))
        found |= {(u, v, -w, rank) for rank, (w, v) in enumerate(sorted(rated)[:n], 1)}
    return found


@pytest.fixture(scope="module")
def purchases():
    """Made-up purchases: a best seller, one customer who bought everything, and several with equal purchases."""
    draw = random.Random(2)
    matrix = {f"c{i:03}": {f"a{int(draw.paretovariate(0.6)) % 90:02}": draw.randrange(1, 4) for _ in range(draw.randrange(1, 9))} for i in range(200)}
    matrix |= {f"e{i}": {"a01": 1, "a07": 2} for i in range(25)}
    matrix["guest"] = {f"a{i:02}": 50 + i for i in range(90)}
    return matrix


@pytest.mark.parametrize(("n", "block"), [(10, 50_000), (3, 40), (200, 100)])
def test_equals_comparing_every_pair(spark, purchases, n, block):
    rows = [(c, a, x) for c, bought in purchases.items() for a, x in bought.items()]
    matrix = spark.createDataFrame(rows, "customer_id string, article_id string, interaction_count long")
    targets = [*list(purchases)[::2], "guest", "nobody"]
    asked = spark.createDataFrame([(t,) for t in targets], "customer_id string")
    got = neighbors.nearest_customers(matrix, asked, n, block).select("target_id", "neighbor_id", "w", "neighbor_rank")
    assert {tuple(r) for r in got.collect()} == plain_neighbors(purchases, targets, n)


def test_best_unbought_articles_equal_plain_sums(purchases):
    targets = list(purchases)[::3]
    table = lambda ids: pa.table({
        "customer_id": list(ids), "articles": [list(purchases[c]) for c in ids], "counts": pa.array([list(purchases[c].values()) for c in ids], pa.list_(pa.int32())),
        "square": [sum(x * x for x in purchases[c].values()) for c in ids],
    })
    near = neighbors.Nearest(table(targets), 10)
    near.meet(table(list(purchases)[:90]))
    near.meet(table(list(purchases)[90:]))
    got, expected = set(), set()
    for target, article, rank, score in neighbors.together(near.top_unbought(10, 4)):
        got |= set(zip(near.ids.take(pa.array(target)).to_pylist(), near.names.take(pa.array(article)).to_pylist(), rank.tolist(), score.tolist()))
    sums = {t: {} for t in targets}
    for u, v, w, _ in plain_neighbors(purchases, targets, 10):
        for article, units in purchases[v].items():
            if article not in purchases[u]:
                sums[u][article] = sums[u].get(article, 0) + w * units
    for u, found in sums.items():
        expected |= {(u, a, i, -s) for i, (s, a) in enumerate(sorted((-s, a) for a, s in found.items())[:4], 1)}
    assert got == expected


def test_buyers_of_a_best_seller_are_not_all_compared():
    """Made-up groups of customers with their own articles, who all bought one best seller besides."""
    articles = [[0, 1 + 3 * (i % 100), 2 + 3 * (i % 100), 3 + 3 * (i % 100)] for i in range(20_000)]
    customers = pa.table({
        "customer_id": [f"{i:05}" for i in range(20_000)], "articles": articles, "counts": [[1, 2, 2, 1]] * 20_000, "square": [10] * 20_000,
    })
    buyers = neighbors.Buyers(customers)
    place, weight = buyers.nearest(*map(neighbors.np.array, (articles[5], [1, 2, 2, 1])), 50)
    assert place.tolist() == list(range(5, 5000, 100)) and set(weight.tolist()) == {10**9}
    assert buyers.walked < 0.1 * buyers.length(0)


def test_a_known_limit_spares_the_best_seller():
    """Made-up buyers of one best seller: with the limit from an earlier block, only those who can reach it are compared."""
    articles = [[0, 1 + i % 100] for i in range(20_000)]
    customers = pa.table({"customer_id": [f"{i:05}" for i in range(20_000)], "articles": articles, "counts": [[1, 1]] * 20_000, "square": [2] * 20_000})
    asked = tuple(map(neighbors.np.array, (articles[5], [1, 1])))
    plain, limited = neighbors.Buyers(customers), neighbors.Buyers(customers)
    expected, got = plain.nearest(*asked, 300), limited.nearest(*asked, 300, 10**9)
    assert set(got[1].tolist()) == {10**9} and len(got[0]) == 200
    assert got[0].tolist() == [i for i, w in zip(*expected) if w == 10**9]
    assert limited.walked < 0.1 * plain.walked


def test_no_more_is_read_than_all_lists_of_buyers():
    """Made-up random purchases, in which hardly any customer can be ruled out early."""
    draw = random.Random(3)
    articles = [sorted(draw.sample(range(300), 40)) for _ in range(4000)]
    customers = pa.table({"customer_id": [f"{i:05}" for i in range(4000)], "articles": articles, "counts": [[1] * 40] * 4000, "square": [40] * 4000})
    for least in (0, 200_000_000):
        buyers = neighbors.Buyers(customers)
        _, weight = buyers.nearest(*map(neighbors.np.array, (articles[5], [1] * 40)), 200, least)
        shared = sorted((len(set(articles[5]) & set(other)) for other in articles), reverse=True)[:200]
        assert weight.tolist() == [floor(x / 40 * 1e9 + 0.5) for x in shared]
        assert buyers.walked <= sum(map(buyers.length, articles[5]))


def test_scores_the_whole_register(spark, small_dir):
    rows = model_jobs.register_scoring_job(spark, small_dir).toPandas()
    whole = RetailPipeline.from_dir(spark, small_dir, PipelineConfig(fraction=1.0)).for_whole_register()
    register = {r.customer_id: r.age_group for r in whole.customer_features.collect()}
    assert set(rows.customer_id) == set(register)
    lists = {c: tuple(g.sort_values("rank").article_id) for c, g in rows.groupby("customer_id")}
    assert all(len(set(a)) == len(a) == 12 for a in lists.values())
    assert sorted(rows["rank"].unique()) == list(range(1, 13))
    buyers = {r.customer_id for r in whole.etl.sales.select("customer_id").distinct().collect()}
    by_group = {}
    for customer, group in register.items():
        if customer not in buyers:
            by_group.setdefault(group, set()).add(lists[customer])
    assert by_group and all(len(found) == 1 for found in by_group.values())
