import hashlib
import math

import numpy as np
import pytest

from vitrina.llm import centroids


def plain_clusters(rows, k=8, rounds=10):
    """The same by full distance tables; rows are (vec_id, components)."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    vectors = np.array([v for _, v in kept])
    middle = np.array([v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]])
    for _ in range(rounds + 1):
        distance = ((vectors[:, None] - middle[None]) ** 2).sum(axis=2)
        nearest, before = distance.argmin(axis=1), middle.copy()
        for c in set(nearest.tolist()):
            middle[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    least = distance.min(axis=1)
    return sorted(
        (i, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), hashlib.sha256(",".join(map(str, before[c])).encode()).hexdigest())
        for (i, _), c, d in zip(kept, nearest, least)
    )


@pytest.mark.parametrize(("k", "dimensions", "spread"), [(8, 64, 900), (40, 5, 6), (3, 2, 2), (1, 4, 9), (200, 3, 50)])
def test_nearest_equals_full_comparison(k, dimensions, spread):
    draw = np.random.default_rng(k)
    vectors, middle = draw.integers(-spread, spread, (2000, dimensions)), draw.integers(-spread, spread, (k, dimensions))
    distance = ((vectors[:, None] - middle[None]) ** 2).sum(axis=2)
    cluster, least = centroids.nearest(vectors, middle)
    assert (cluster == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


def test_embeddings(spark, as_folder):
    draw = np.random.default_rng(1)
    rows = [(i, (draw.normal(size=64) + 3 * (i % 5)).astype("float32").tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(300)]  # a group of copies
    odd = [None, [], [1.0] * 63, [None] * 64, [math.nan] * 64, [math.inf] + [0.0] * 63, [0.0] * 64]
    rows += [(2000 + i, v) for i, v in enumerate(odd)]
    folder = as_folder(embeddings=spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(map(tuple, centroids.embedding_clusters(spark, folder).collect())) == plain_clusters(rows)


@pytest.mark.parametrize("n", [0, 3])
def test_fewer_vectors_than_centroids(spark, as_folder, n):
    rows = [(i, [float(i)] * 64) for i in range(n)]
    got = centroids.embedding_clusters(spark, as_folder(embeddings=spark.createDataFrame(rows, "vec_id long, embedding array<float>"))).collect()
    assert sorted((r.vec_id, r.distance) for r in got) == [(i, 0) for i in range(n)]
