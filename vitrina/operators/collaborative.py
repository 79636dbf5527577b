"""User-based collaborative filtering: cosine kNN over purchase-count vectors.

The similarity of a target ``u`` and a customer ``v`` is
``dot(u, v) / sqrt(|u|^2 |v|^2)`` over raw counts. ``vitrina.operators.neighbors``
compares the customers in blocks. The articles that a target's nearest customers
bought are scored in the same tasks, so neither pairs of customers nor scores of
single purchases are shuffled.

Dot products and squared norms stay integers. The similarity is rounded to 9
decimals and carried as the long ``w = round(sim * 1e9)``, so neighbour ranks
and the similarity-weighted scores ``sum(w * count)`` are exact and do not
depend on summation order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.neighbors import SCALE, Nearest, from_nearest, nearest_customers, similar_customers, together


def user_similarity(matrix: DataFrame, targets: DataFrame) -> DataFrame:
    """Cosine similarity (9 decimals) of each target and every customer sharing an article."""
    return similar_customers(matrix, targets).select("target_id", "neighbor_id", (F.col("w") / F.lit(SCALE)).alias("similarity"))


def nearest_neighbors(matrix: DataFrame, targets: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` most similar customers per target, ties by smaller ID; zero similarity left out."""
    near = nearest_customers(matrix, targets, n)
    return near.select(
        "target_id",
        F.col("neighbor_rank").cast("int").alias("neighbor_rank"),
        "neighbor_id",
        (F.col("w") / F.lit(SCALE)).alias("similarity"),
    )


def candidate_scores(matrix: DataFrame, targets: DataFrame, n_neighbors: int = 200) -> DataFrame:
    """Similarity-weighted purchase counts of each target's neighbours, bought or not."""

    def rows(near: Nearest) -> Iterator[pa.RecordBatch]:
        for target, article, score, bought in together(near.scores(n_neighbors)):
            columns = [near.ids.take(pa.array(target)), near.names.take(pa.array(article)), pa.array(score / SCALE), pa.array(bought)]
            yield pa.RecordBatch.from_arrays(columns, ["target_id", "article_id", "score", "already_bought"])

    return from_nearest(matrix, targets, n_neighbors, rows, "target_id string, article_id string, score double, already_bought boolean")


def recommend_collaborative(matrix: DataFrame, targets: DataFrame, k: int = 12, n_neighbors: int = 200) -> DataFrame:
    """Up to ``k`` unbought articles per target, by neighbour score then article ID.

    Targets outside the matrix, or without a positive unbought candidate, get
    no rows. There is no product-name de-duplication.
    """
    return recommend_collaborative_grid(matrix, targets, (n_neighbors,), k).drop("n_neighbors")


def recommend_collaborative_grid(
    matrix: DataFrame, targets: DataFrame, grid: tuple[int, ...] = (20, 50, 100, 200, 300), k: int = 12
) -> DataFrame:
    """Collaborative lists for every neighbour count of ``grid`` in one job.

    Neighbours are ranked once at the largest count; a neighbour of rank r
    then counts for every grid value ``n >= r``.
    """

    def rows(near: Nearest) -> Iterator[pa.RecordBatch]:
        for n in sorted(grid):
            for target, article, rank, score in together(near.top_unbought(n, k)):
                columns = [
                    pa.array([n] * len(target), pa.int32()), near.ids.take(pa.array(target)), near.names.take(pa.array(article)),
                    pa.array(rank, pa.int32()), pa.array(score / SCALE),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["n_neighbors", "customer_id", "article_id", "rank", "score"])

    return from_nearest(matrix, targets, max(grid), rows, "n_neighbors int, customer_id string, article_id string, rank int, score double")
