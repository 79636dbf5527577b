import numpy as np

from vitrina.llm import vector_search as vs

SCHEMA = "vec_id long, embedding array<float>, label int"


def nearest_by_hand(rows, asked, k):
    out = {}
    for i in asked:
        q = np.array(rows[i], np.float64)
        ranked = sorted((-float(q @ np.array(v, np.float64)), j) for j, v in rows.items() if j != i)
        out[i] = [j for _, j in ranked[:k]]
    return out


def test_finds_nearest_of_several_shards(spark):
    rng = np.random.default_rng(2)
    rows = {i: [float(np.float32(x)) for x in rng.normal(size=16) * rng.uniform(0.5, 2)] for i in range(900)}
    df = spark.createDataFrame([(i, v, 0) for i, v in rows.items()], SCHEMA)
    got = vs.nearest(df, df.where("vec_id % 20 = 0"), k=10, shard_rows=300).collect()
    want = nearest_by_hand(rows, range(0, 900, 20), 10)
    assert sorted(r["rank"] for r in got if r.query_id == 0) == list(range(1, 11))
    hits = sum(r.vec_id in want[r.query_id] for r in got)
    assert len(got) == 450 and hits >= 0.97 * 450
    assert all(abs(r.score - np.dot(rows[r.query_id], rows[r.vec_id])) < 1e-12 for r in got)


def test_equal_and_unusable_vectors(spark):
    one, two = [1.0, 0.0], [0.5, 0.5]
    rows = [(i, one, 0) for i in range(40)] + [(100, two, 0)]
    odd = [(200, None, 0), (201, [0.0, 0.0], 0), (202, [None, 1.0], 0), (203, [float("nan"), 1.0], 0), (204, [9.0], 0), (None, one, 0)]
    df = spark.createDataFrame(rows + odd + rows[:3], SCHEMA)
    got = vs.nearest(df, df.where("vec_id in (0, 5, 100, 200, 201)"), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 1), (0, 2), (0, 3), (5, 0), (5, 1), (5, 2), (100, 0), (100, 1), (100, 2)]
    assert vs.nearest(df.limit(0), df, k=3).count() == 0
