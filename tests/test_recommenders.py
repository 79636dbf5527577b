"""Recommenders and metrics against hand-worked cases and brute force on small rows."""

import math
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from vitrina.operators import collaborative, hybrid, metrics, popularity

MATRIX_DDL = "customer_id string, article_id string, interaction_count bigint"


def _matrix(spark, rows):
    return spark.createDataFrame(rows, MATRIX_DDL)


def _targets(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_id string")


def test_cosine_golden_case(spark):
    m = _matrix(spark, [("c1", "a1", 2), ("c1", "a2", 1), ("c2", "a1", 1), ("c2", "a3", 1)])
    got = collaborative.user_similarity(m, _targets(spark, ["c1"])).collect()
    assert [(r.target_id, r.neighbor_id, round(r.similarity, 6)) for r in got] == [("c1", "c2", 0.632456)]


def test_collaborative_golden_case(spark):
    m = _matrix(
        spark,
        [("c1", "a1", 2), ("c1", "a2", 1), ("c2", "a1", 1), ("c2", "a3", 1), ("c3", "a2", 1), ("c3", "a3", 1), ("c3", "a4", 1)],
    )
    sims = {r.neighbor_id: round(r.similarity, 6) for r in collaborative.user_similarity(m, _targets(spark, ["c1"])).collect()}
    assert sims == {"c2": 0.632456, "c3": 0.258199}
    recs = collaborative.recommend_collaborative(m, _targets(spark, ["c1"]), k=12, n_neighbors=200).orderBy("rank").collect()
    assert [(r.article_id, r.rank) for r in recs][:2] == [("a3", 1), ("a4", 2)]
    assert (round(recs[0].score, 6), round(recs[1].score, 6)) == (0.890654, 0.258199)


def _brute_force(rows, targets, n, k):
    users = sorted({u for u, _, _ in rows})
    items = sorted({i for _, i, _ in rows})
    vec = {u: np.zeros(len(items)) for u in users}
    for u, i, c in rows:
        vec[u][items.index(i)] += c
    out = {}
    for t in targets:
        sims = []
        for v in users:
            if v == t or not np.dot(vec[t] > 0, vec[v] > 0):
                continue
            s = round(float(np.dot(vec[t], vec[v]) / math.sqrt(np.dot(vec[t], vec[t]) * np.dot(vec[v], vec[v]))), 9)
            if s > 0:
                sims.append((-s, v))
        near = sorted(sims)[:n]
        scores = {}
        for neg, v in near:
            for j, item in enumerate(items):
                if vec[v][j] > 0 and vec[t][j] == 0:
                    scores[item] = scores.get(item, 0.0) + -neg * vec[v][j]
        ranked = sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:k]
        out[t] = [a for a, _ in ranked]
    return out


def test_collaborative_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = {}
    for _ in range(300):
        u, i = f"u{rng.integers(0, 40):02d}", f"a{rng.integers(0, 25):02d}"
        rows[(u, i)] = rows.get((u, i), 0) + int(rng.integers(1, 4))
    flat = [(u, i, c) for (u, i), c in rows.items()]
    targets = sorted({u for u, _, _ in flat})[:12]
    got = collaborative.recommend_collaborative(_matrix(spark, flat), _targets(spark, targets), k=5, n_neighbors=6).collect()
    lists = {}
    for r in sorted(got, key=lambda r: (r.customer_id, r.rank)):
        lists.setdefault(r.customer_id, []).append(r.article_id)
    expected = {t: v for t, v in _brute_force(flat, targets, 6, 5).items() if v}
    assert lists == expected


def test_grid_search_equals_single_runs(spark):
    flat = [(f"u{a % 9}", f"a{(a * 7) % 11}", 1 + a % 3) for a in range(60)]
    m, t = _matrix(spark, flat), _targets(spark, ["u1", "u2", "u3"])
    grid = collaborative.recommend_collaborative_grid(m, t, (2, 4), k=4)
    for n in (2, 4):
        single = collaborative.recommend_collaborative(m, t, k=4, n_neighbors=n).select("customer_id", "article_id", "rank")
        part = grid.where(F.col("n_neighbors") == n).select("customer_id", "article_id", "rank")
        assert sorted(map(tuple, single.collect())) == sorted(map(tuple, part.collect()))


def test_pairs_and_scores_are_not_shuffled(spark):
    m, t = _matrix(spark, [("c1", "a1", 2), ("c2", "a1", 1), ("c2", "a3", 1)]), _targets(spark, ["c1"])
    assert [tuple(r) for r in collaborative.candidate_scores(m, t).orderBy("article_id").collect()] == [
        ("c1", "a1", 0.707106781, True), ("c1", "a3", 0.707106781, False),
    ]
    for made in (collaborative.user_similarity(m, t), collaborative.candidate_scores(m, t), collaborative.recommend_collaborative(m, t)):
        after_comparing, found, _ = made._jdf.queryExecution().sparkPlan().toString().partition("MapInArrow")
        assert found and not any(word in after_comparing for word in ("Join", "Aggregate", "Window"))


def test_popularity_golden_case(spark):
    gen_pop = spark.createDataFrame(
        [("Gen Z", a, 10 - r, r) for r, a in enumerate(["a5", "a1", "a2", "a3", "a4"], start=1)],
        "age_group string, article_id string, purchase_count bigint, rank_in_generation int",
    )
    names = {"a1": "tee", "a2": "tee", "a3": "x3", "a4": "x4", "a5": "x5", "a6": "x6", "a7": "x7"}
    feats = spark.createDataFrame(
        [(a, names[a], r) for r, a in enumerate(["a6", "a7", "a1", "a2", "a3", "a4", "a5"], start=1)],
        "article_id string, prod_name string, global_rank int",
    )
    lists = popularity.generation_lists(gen_pop, feats, k=6, labels=("Gen Z",))
    got = [r.article_id for r in lists.where("segment = 'Gen Z'").orderBy("rank").collect()]
    assert got == ["a5", "a1", "a3", "a4", "a6", "a7"]
    fallback = [r.article_id for r in lists.where(f"segment = '{popularity.FALLBACK_SEGMENT}'").orderBy("rank").collect()]
    assert fallback == ["a6", "a7", "a1", "a3", "a4", "a5"]


def test_hybrid_keeps_primary_then_fills(spark):
    ddl = "customer_id string, article_id string, rank int"
    primary = spark.createDataFrame([("c", "a2", 1), ("c", "a9", 2)], ddl)
    fallback = spark.createDataFrame([("c", "a9", 1), ("c", "a1", 2), ("c", "a3", 3), ("d", "a1", 1)], ddl)
    got = hybrid.recommend_hybrid(_targets(spark, ["c", "d"]), primary, fallback, k=3)
    assert sorted(map(tuple, got.collect())) == [("c", "a1", 3), ("c", "a2", 1), ("c", "a9", 2), ("d", "a1", 1)]


def test_metrics_worked_example(spark):
    recs = spark.createDataFrame([("u", "1", 1), ("u", "2", 2), ("u", "3", 3)], "customer_id string, article_id string, rank int")
    test = spark.createDataFrame([("u", "1"), ("u", "1"), ("u", "3"), ("v", "5")], "customer_id string, article_id string")
    rows = {r.customer_id: r for r in metrics.customer_metrics({"m": recs}, test, 12).collect()}
    u, v = rows["u"], rows["v"]
    assert round(u.average_precision, 6) == 0.555556
    assert u.precision_at_k == 2 / 12
    assert round(u.recall_at_k, 6) == 0.666667
    assert round(u.ndcg_at_k, 6) == 0.703918
    assert (u.hit, u.has_prediction, v.hit, v.has_prediction, v.average_precision) == (True, True, False, False, 0.0)
    board = metrics.leaderboard(metrics.customer_metrics({"m": recs}, test, 12), ["m"]).collect()[0]
    assert board.cold_start == 1 and board.coverage_pct == 50.0


def test_generation_popularity_matches_counting_by_hand(spark):
    from collections import Counter

    from vitrina.operators.features import generation_popularity

    # made-up sales: one customer holds most rows, one customer has no generation
    rows = [("hot", f"a{i % 3}") for i in range(50)] + [("c1", "a1"), ("c1", "a4"), ("c2", "a4"), ("nogen", "a5")]
    window = spark.createDataFrame(rows, "customer_id string, article_id string")
    segments = spark.createDataFrame(
        [("hot", "Gen Z"), ("c1", "Gen Z"), ("c2", "Seniors"), ("nogen", None)], "customer_id string, age_group string"
    )
    got = {(r.age_group, r.article_id): (r.purchase_count, r.rank_in_generation) for r in generation_popularity(window, segments, ("Gen Z", "Seniors")).collect()}
    labels = {"hot": "Gen Z", "c1": "Gen Z", "c2": "Seniors"}
    counts = Counter((labels[c], a) for c, a in rows if c in labels)
    articles = sorted({a for _, a in rows})
    for label in ("Gen Z", "Seniors"):
        order = sorted(articles, key=lambda a: (-counts[(label, a)], a))
        for rank, a in enumerate(order, start=1):
            assert got[(label, a)] == (counts[(label, a)], rank)
    assert len(got) == 2 * len(articles)


def test_similarity_of_very_large_counts(spark):
    many = 2_000_000_000
    matrix = spark.createDataFrame([("a", "1", many), ("b", "1", many), ("c", "1", 1)], "customer_id string, article_id string, interaction_count long")
    got = collaborative.user_similarity(matrix, matrix.where("customer_id = 'a'")).collect()
    assert {r.neighbor_id: r.similarity for r in got} == {"b": 1.0, "c": 1.0}
