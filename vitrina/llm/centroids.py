"""Cluster vectors around centroids with exact integer distances.

Every round assigns each vector to its nearest centroid and moves the centroids
to the mean of their vectors. The nearest one is found by a threshold
algorithm: in each dimension the centroids lie in a sorted list, which is
walked outwards from the vector's own value. Centroids met for the first time
get their exact distance. Those not met yet are at least as far away, in every
dimension, as the walk has come; once these frontier distances sum to more than
the best exact one, no other centroid can be nearest or tie. The walk runs in
numpy for a block of vectors at once.

Components are whole numbers (``scaled`` makes them), so results don't depend
on the order of rows or tasks. Spark sums the vectors of a cluster; the driver
holds the centroids only, whose number is a parameter. Vectors that are NULL,
of another length, or hold a NULL, non-finite or too large component take no
part. Repeated rows count as often as they occur. An empty table gives an empty
result, and with fewer vectors than centroids each vector starts one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.storage import stored
from vitrina.llm.tables import read_table

FAR = np.iinfo(np.int64).max
#: With components of less than this size, squared distances over 64 dimensions fit 64 bits.
LARGEST = 1 << 27
BLOCK_VALUES = 1 << 18


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid of every vector; ties go to the smaller number."""
    n, k = len(vectors), len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    right = np.stack([np.searchsorted(v, x) for v, x in zip(values.T, vectors.T)], axis=1)
    left = right - 1
    distance = np.full((n, k), FAR)
    open_, dims = np.arange(n), np.arange(vectors.shape[1])
    while len(open_):
        x, lo, hi = vectors[open_], left[open_], right[open_]
        below = np.where(lo >= 0, x - values[np.maximum(lo, 0), dims], FAR)
        above = np.where(hi < k, values[np.minimum(hi, k - 1), dims] - x, FAR)
        down = below <= above
        met = np.zeros((len(open_), k), bool)
        met[np.arange(len(open_))[:, None], order[np.where(down, lo, hi), dims]] = True
        row, centroid = np.nonzero(met & (distance[open_] == FAR))
        distance[open_[row], centroid] = ((x[row] - centroids[centroid]) ** 2).sum(axis=1)
        frontier = (np.minimum(below, above) ** 2).sum(axis=1)
        left[open_], right[open_] = lo - down, hi + ~down
        seen_all = (distance[open_] < FAR).all(axis=1)
        open_ = open_[~seen_all & (frontier <= distance[open_].min(axis=1))]
    return distance.argmin(axis=1), distance.min(axis=1)


def scaled(vectors: DataFrame, column: str, dimensions: int, factor: int) -> DataFrame:
    """Usable rows of ``vectors`` with ``column`` as whole numbers, floor(factor * component)."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double") * factor) >= LARGEST))
    usable = vectors.where((F.size(column) == dimensions) & ~bad)
    return usable.withColumn(column, F.transform(column, lambda x: F.floor(x.cast("double") * factor)))


def _blocks(batches: Iterator[pa.RecordBatch], column: str, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of rows with their vectors, clusters and distances."""
    rows = max(1, BLOCK_VALUES // centroids.size * centroids.shape[0])
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            block = batch.slice(start, rows)
            vectors = block.column(column).flatten().to_numpy().reshape(block.num_rows, -1)
            yield block, vectors, *nearest(vectors, centroids)


def moved(vectors: DataFrame, column: str, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at floor(sum / count) of the vectors nearest to it; one without vectors stays."""
    k, dimensions = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, block, cluster, _ in _blocks(batches, column, centroids):
            np.add.at(sums, cluster, block)
            counts += np.bincount(cluster, minlength=k)
        place = np.arange(k * dimensions)
        columns = [place // dimensions, place % dimensions, sums.ravel(), counts[place // dimensions]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "dimension", "total", "n"])

    parts = vectors.select(column).mapInArrow(totals, "cluster long, dimension long, total long, n long")
    result = centroids.copy()
    for row in parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        result[row.cluster, row.dimension] = row.total // row.n
    return result


def clustered(vectors: DataFrame, column: str, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """All rows of ``vectors`` with new last columns cluster and distance, and the final centroids.

    ``column`` holds arrays of long as ``scaled`` makes them; ``start`` has a row per centroid.
    """
    centroids = start
    for _ in range(rounds):
        before, centroids = centroids, moved(vectors, column, centroids)
        if (centroids == before).all():
            break
    kept = [c for c in vectors.columns if c not in ("cluster", "distance")]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, cluster, distance in _blocks(batches, column, centroids):
            yield pa.RecordBatch.from_arrays([*block.select(kept).columns, pa.array(cluster, pa.int32()), pa.array(distance)], names=[*kept, "cluster", "distance"])

    schema = vectors.select(*kept).withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")}).schema
    return vectors.mapInArrow(assign, schema), centroids


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Cluster of every usable embedding, with its distance, the clusters' inertia and a digest of the centroid."""
    table = scaled(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"), "embedding", dimensions=64, factor=1024)
    vectors = stored(table, "vectors")
    first = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vec_id", "embedding").limit(k)
    start = np.array([row.embedding for row in first.select("embedding").collect()], np.int64)
    if not len(start):
        kinds = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid_sha256": "string"}
        return vectors.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()])
    found, centroids = clustered(vectors, "embedding", start, rounds)
    found = stored(found.drop("embedding"), "clusters")
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()]
    # A row per centroid, whose number is a parameter.
    about = F.broadcast(spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return found.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
