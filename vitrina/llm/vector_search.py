"""Nearest vectors by largest inner product, from robust-pruned directed graphs.

Vectors are dealt into shards of bounded size, and each shard gets a graph. A
new vector is searched for in the graph so far; of what the search meets, an
edge is kept only to vectors that no kept neighbour is much closer to, so edges
lead in different directions and few are needed. A query walks the graph of
every shard from the same entry vectors, always on from the best vectors met
that it has not left yet (beam search), and the shards' answers are merged.

Inner products are searched as distances: one more coordinate fills every
vector up to the length of the longest, which leaves their order the same.
Scores are computed on the original vectors in double precision.

Equal vectors are one vertex. It keeps their ``k + 1`` smallest IDs, as no
other ID can be among the ``k`` nearest when ties go to smaller IDs. Vectors
that are NULL, zero, of another length than most, or hold a NULL or non-finite
component take no part; neither do rows without an ID.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.storage import stored
from vitrina.llm.tables import read_table

#: Vectors of one shard: at 64 components about 4 MB, and 2 MB of edges.
SHARD_ROWS = 16_384
#: Vectors added or searched for at once.
BATCH = 512
#: Vertices each search leaves per step.
WIDTH = 4
ENTRIES = 16


@dataclass
class Graph:
    """Vectors as rows, and the edges of each as row numbers; -1 fills short lists."""

    vectors: np.ndarray
    edges: np.ndarray

    def search(self, queries: np.ndarray, beam: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and squared distances of the ``beam`` nearest vertices found, nearest first.

        Only the first ``size`` vertices are in the graph so far. Missing answers are -1.
        """
        size = len(self.vectors) if size is None else size
        rows = np.arange(len(queries))[:, None]
        entries = np.unique(np.linspace(0, size - 1, min(ENTRIES, size)).astype(np.int64))
        # The last column takes the marks of missing neighbours.
        met = np.zeros((len(queries), size + 1), np.int32)
        ids = np.full((len(queries), beam), -1)
        far = np.full((len(queries), beam), np.inf, np.float32)
        left = np.ones((len(queries), beam), bool)
        new = np.broadcast_to(entries, (len(queries), len(entries)))
        step = 0
        while True:
            mark = np.arange(1, new.shape[1] + 1) + step
            step += new.shape[1]
            fresh = (new >= 0) & (met[rows, new] == 0)
            at = np.where(fresh, new, size)
            met[rows, at] = mark
            fresh &= met[rows, at] == mark  # of equal neighbours, one
            distance = np.full(new.shape, np.inf, np.float32)
            q, c = np.nonzero(fresh)
            gap = self.vectors[new[q, c]] - queries[q]
            distance[q, c] = np.einsum("ij,ij->i", gap, gap)
            ids = np.concatenate([ids, np.where(fresh, new, -1)], axis=1)
            far = np.concatenate([far, distance], axis=1)
            left = np.concatenate([left, ~fresh], axis=1)
            best = np.argsort(far, axis=1, kind="stable")[:, :beam]
            ids, far, left = ids[rows, best], far[rows, best], left[rows, best]
            going = np.flatnonzero(~left.all(axis=1))
            if not len(going):
                return ids, far
            ahead = np.argsort(left, axis=1, kind="stable")[:, :WIDTH]
            leave = np.where(left[rows, ahead], -1, ids[rows, ahead])
            left[rows, ahead] = True
            new = np.where(leave[:, :, None] >= 0, self.edges[leave], -1).reshape(len(queries), -1)

    def pruned(self, points: np.ndarray, ids: np.ndarray, slack: float) -> np.ndarray:
        """For each point, those of its candidates (a row of ``ids``, -1 for none) that become its edges."""
        rows = np.arange(len(points))
        near = self.vectors[ids]
        gap = near - self.vectors[points][:, None]
        distance = np.einsum("ijk,ijk->ij", gap, gap)
        length = np.einsum("ijk,ijk->ij", near, near)
        between = length[:, :, None] + length[:, None, :] - 2 * near @ near.transpose(0, 2, 1)
        open_to = np.where((ids >= 0) & (ids != points[:, None]), distance, np.inf)
        out = np.full((len(points), self.edges.shape[1]), -1)
        for place in range(out.shape[1]):
            pick = open_to.argmin(axis=1)
            found = np.isfinite(open_to[rows, pick])
            if not found.any():
                break
            out[found, place] = ids[rows, pick][found]
            open_to[slack * between[rows, pick] <= distance] = np.inf
            open_to[rows, pick] = np.inf
        return out


def build_graph(vectors: np.ndarray, degree: int = 32, beam: int = 64, slack: float = 1.44) -> Graph:
    """Add ``vectors`` batch by batch; ``slack`` above 1 keeps some longer edges (it applies to squared distances)."""
    graph = Graph(vectors, np.full((len(vectors), degree), -1))
    start = 0
    while start < len(vectors):
        points = np.arange(start, min(len(vectors), start + min(BATCH, max(start, 2 * degree))))
        found = graph.search(vectors[points], beam, start)[0] if start else np.broadcast_to(points, (len(points), len(points)))
        graph.edges[points] = graph.pruned(points, found, slack)
        add_back_edges(graph, points, slack)
        start = points[-1] + 1
    return graph


def add_back_edges(graph: Graph, points: np.ndarray, slack: float) -> None:
    """Edges to ``points`` from the vertices that they point to; full lists are pruned again."""
    degree = graph.edges.shape[1]
    source, target = np.repeat(points, degree), graph.edges[points].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    for first in range(0, int(place.max(initial=-1)) + 1, degree):
        now = (place >= first) & (place < first + degree)
        ends, row = np.unique(target[now], return_inverse=True)
        more = np.full((len(ends), degree), -1)
        more[row, place[now] - first] = source[now]
        known = graph.edges[ends]
        more[(more[:, :, None] == known[:, None, :]).any(axis=2)] = -1
        every = np.concatenate([known, more], axis=1)
        every = np.take_along_axis(every, np.argsort(every < 0, axis=1, kind="stable"), axis=1)
        full = (every >= 0).sum(axis=1) > degree
        graph.edges[ends[~full]] = every[~full, :degree]
        for part in np.array_split(np.flatnonzero(full), full.sum() // BATCH + 1):
            graph.edges[ends[part]] = graph.pruned(ends[part], every[part], slack)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be compared."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
    )


def vertices(vectors: DataFrame, k: int, shard_rows: int) -> DataFrame:
    """One row per distinct vector: shard, embedding and its ``k + 1`` smallest IDs."""
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    kept = vectors.distinct().withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
    distinct = stored(kept.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, -(-distinct.count() // shard_rows))
    return distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, beam: int = 100, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries``, without rows of the query's own ID.

    Both have vec_id and embedding. Returns query_id, rank (from 1), vec_id and score.
    """
    vectors, queries = usable(vectors), usable(queries)
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    same_length = F.size("embedding") == (lengths["n"] if lengths else 0)
    indexed = vertices(vectors.where(same_length), k, shard_rows)
    shards = indexed.select("shard").distinct()
    # A row per shard and query: every shard answers every query.
    asked = queries.where(same_length).distinct().select(
        F.array("vec_id").alias("ids"), "embedding", F.lit(1).alias("is_query")
    ).join(F.broadcast(shards.agg(F.collect_list("shard").alias("shards"))))
    both = indexed.select("shard", "ids", "embedding", F.lit(0).alias("is_query")).unionByName(
        asked.select(F.explode("shards").alias("shard"), "ids", "embedding", "is_query")
    )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, index = None, [], None
        for batch in batches:
            keys = np.asarray(batch.column(0)) * 2 + np.asarray(batch.column(3))
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if keys[start] // 2 != shard:
                    shard, waiting, index = keys[start] // 2, [], None
                if keys[start] % 2 == 0:
                    waiting.append(part)
                    continue
                if index is None:
                    index = Shard(pa.Table.from_batches(waiting))
                for at in range(0, part.num_rows, BATCH):
                    yield index.answers(part.slice(at, BATCH), k, beam)

    dealt = both.repartition("shard").sortWithinPartitions("shard", "is_query", "ids")
    found = dealt.select("shard", "ids", "embedding", "is_query").mapInArrow(answer, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = stored(found, "neighbours").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


class Shard:
    """The graph of one shard with the IDs and original vectors of its vertices."""

    def __init__(self, rows: pa.Table):
        order = np.random.default_rng(3).permutation(rows.num_rows)
        rows = rows.take(pa.array(order))
        ids = rows.column("ids").combine_chunks()
        self.vectors = _matrix(rows.column("embedding"))
        self.ids, self.n_ids = np.asarray(ids.flatten()), np.asarray(ids.value_lengths())
        self.first = np.concatenate([[0], np.cumsum(self.n_ids)])
        squares = (self.vectors**2).sum(axis=1)
        self.scale = np.sqrt(squares.max())
        rest = np.sqrt(np.maximum(squares.max() - squares, 0))
        self.graph = build_graph((np.column_stack([self.vectors, rest]) / self.scale).astype(np.float32))

    def answers(self, asked: pa.RecordBatch, k: int, beam: int) -> pa.RecordBatch:
        queries, own = _matrix(asked.column(2)), np.asarray(asked.column(1).flatten())
        unit = queries / np.sqrt((queries**2).sum(axis=1, keepdims=True))
        found, _ = self.graph.search(np.column_stack([unit, np.zeros(len(unit))]).astype(np.float32), max(beam, k + 1))
        query, place = np.nonzero(found >= 0)
        vertex = found[query, place]
        score = np.einsum("ij,ij->i", self.vectors[vertex], queries[query])
        times = self.n_ids[vertex]
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        query, score, ids = np.repeat(query, times), np.repeat(score, times), self.ids[np.repeat(self.first[vertex], times) + step]
        other = ids != own[query]
        query, score, ids = query[other], score[other], ids[other]
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pa.RecordBatch.from_arrays(
            [pa.array(own[query[top]]), pa.array(ids[top]), pa.array(score[top])], names=["query_id", "vec_id", "score"]
        )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)
