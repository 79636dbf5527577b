"""Popularity recommender: a generation's recent best sellers, filled from the global list.

A list depends only on the customer's generation, so the model builds one
k-article list per segment (four generations plus a fallback for customers
without one) and serves targets with a broadcast join against those 5 x k
rows. Customers are never joined to the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.columns import GENERATION_LABELS
from vitrina.operators.scale import top_k_per_group

FALLBACK_SEGMENT = "fallback"


def top_distinct_products(candidates: DataFrame, names: DataFrame, by: list[str], order: list[str], k: int) -> DataFrame:
    """First ``k`` candidates per ``by`` group in ``order``, one per product name.

    ``names`` maps article_id to prod_name; an article without a name is its
    own name. The first occurrence of each name is the one kept.
    """
    named = candidates.join(names.select("article_id", "prod_name"), "article_id", "left").withColumn(
        "_name", F.struct(F.col("prod_name"), F.when(F.col("prod_name").isNull(), F.col("article_id")).alias("_id"))
    )
    first = named.groupBy(*by, "_name").agg(F.min(F.struct(*[F.col(c) for c in order], F.col("article_id"))).alias("_b"))
    flat = first.select(*by, *[F.col(f"_b.{c}").alias(c) for c in order], F.col("_b.article_id").alias("article_id"))
    return top_k_per_group(flat, by, [F.col(c) for c in order] + [F.col("article_id")], k)


def generation_lists(gen_pop: DataFrame, article_feats: DataFrame, k: int = 12, labels=GENERATION_LABELS) -> DataFrame:
    """The k-article list of every generation and of the fallback segment.

    Candidate order: the generation's rows by rank (zero counts included), then
    every article by global rank and article ID. Names repeat-check across
    both parts.
    """
    segments = [*labels, FALLBACK_SEGMENT]
    own = gen_pop.select(
        F.col("age_group").alias("segment"),
        "article_id",
        F.lit(0).alias("tier"),
        F.col("rank_in_generation").cast("int").alias("pos"),
    )
    filler = article_feats.select(
        F.explode(F.array(*[F.lit(s) for s in segments])).alias("segment"),
        "article_id",
        F.lit(1).alias("tier"),
        F.col("global_rank").cast("int").alias("pos"),
    )
    ranked = top_distinct_products(own.unionByName(filler), article_feats, ["segment"], ["tier", "pos"], k)
    return ranked.select("segment", F.col("rank").cast("int").alias("rank"), "article_id")


def recommend_popular(targets: DataFrame, customer_feats: DataFrame, lists: DataFrame) -> DataFrame:
    """Each target gets its segment's list; no or unknown generation uses the fallback.

    ``lists`` holds at most five segments times k rows, so it is broadcast.
    """
    segment = (
        targets.select("customer_id")
        .join(customer_feats.select("customer_id", "age_group"), "customer_id", "left")
        .select("customer_id", F.coalesce(F.col("age_group"), F.lit(FALLBACK_SEGMENT)).alias("segment"))
    )
    return segment.join(F.broadcast(lists), "segment").select("customer_id", "article_id", "rank")
