"""Connected components of large graphs, and groups of rows in Arrow streams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b); the component is its smallest node.

    Two steps alternate until nothing changes. First every node ties its larger
    neighbours to the smallest node it knows, then every node ties itself and
    its smaller neighbours to their smallest. Paths shrink to stars in about
    log(length) rounds, and no step gathers the neighbours of a node: their
    minimum is aggregated and joined back.
    """
    links = stored(_downward(edges), "links")
    before = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            break
        before = seen
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tied = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = tied.groupBy("a").agg(F.min("b").alias("m"))
        below = tied.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(_downward(below.unionByName(least.toDF("a", "b"))), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.toDF("node", "component").unionByName(roots.select("node", F.col("node").alias("component")))


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def whole_groups(batches: Iterable[pa.RecordBatch], n_keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups of a stream sorted by its first ``n_keys`` (long) columns.

    With each table come the row numbers at which its groups start, and its length.
    """
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = np.stack([np.asarray(batch.column(i)) for i in range(n_keys)])
        changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        if last is not None and (keys[:, 0] != last).any():
            changes = np.concatenate([[0], changes])
        last = keys[:, -1]
        if len(changes):
            yield _bounded(pa.concat_tables([*waiting, table.slice(0, changes[-1])]), n_keys)
            waiting = [table.slice(changes[-1])]
        else:
            waiting.append(table)
    if waiting:
        yield _bounded(pa.concat_tables(waiting), n_keys)


def _bounded(table: pa.Table, n_keys: int) -> tuple[pa.Table, np.ndarray]:
    keys = np.stack([table.column(i).to_numpy() for i in range(n_keys)])
    changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
    return table.combine_chunks(), np.concatenate([[0], changes, [table.num_rows]])


def merge(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of i[k] and j[k] for all k; ``parent`` holds the smallest member of each set."""
    while True:
        low, high = np.minimum(parent[i], parent[j]), np.maximum(parent[i], parent[j])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(parent, high[apart], low[apart])
        while True:
            shorter = parent[parent]
            if (shorter == parent).all():
                break
            parent[:] = shorter
