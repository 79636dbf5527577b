"""Hybrid blending, list and row forms of recommendations, and the look-up service.

The hybrid keeps a target's collaborative items in order and fills with its
popularity items not yet present. De-duplication is by article ID: each
(customer, article) keeps its best (tier, rank), then the first k per
customer are ranked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.scale import salted_join, top_k_per_group

UNKNOWN_NAME = "Producto desconocido"
UNKNOWN_VALUE = "N/A"


def recommend_hybrid(targets: DataFrame, primary: DataFrame, fallback: DataFrame, k: int = 12) -> DataFrame:
    """Primary rows first, then fallback rows not yet present, cut at ``k``."""
    rows = primary.select("customer_id", "article_id", F.lit(0).alias("tier"), "rank").unionByName(
        fallback.select("customer_id", "article_id", F.lit(1).alias("tier"), "rank")
    )
    rows = rows.join(targets.select("customer_id").distinct(), "customer_id", "left_semi")
    best = rows.groupBy("customer_id", "article_id").agg(F.min(F.struct("tier", "rank")).alias("_b"))
    ranked = top_k_per_group(best, ["customer_id"], [F.col("_b.tier"), F.col("_b.rank")], k)
    return ranked.select("customer_id", "article_id", F.col("rank").cast("int").alias("rank"))


def to_lists(recs: DataFrame) -> DataFrame:
    """One ordered article list per customer; lists are at most k long."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col("article_id"))))
    return recs.groupBy("customer_id").agg(F.transform(ordered, lambda x: x["article_id"]).alias("articles"))


def to_rows(lists: DataFrame) -> DataFrame:
    """Lists back to rows with a 1-based rank; an empty list gives no row."""
    return lists.select("customer_id", F.posexplode("articles").alias("pos", "article_id")).select(
        "customer_id", "article_id", (F.col("pos") + 1).cast("int").alias("rank")
    )


def enrich_recommendations(recs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Ranked items with name, category and colour; unknown articles get defaults."""
    details = catalogue.select(
        "article_id",
        F.col("prod_name").alias("name"),
        F.col("product_type_name").alias("category"),
        F.col("colour_group_name").alias("color"),
        F.lit(True).alias("_known"),
    )
    joined = recs.join(details, "article_id", "left")
    known = F.col("_known").isNotNull()
    return joined.select(
        "customer_id",
        "rank",
        "article_id",
        F.when(known, F.col("name")).otherwise(F.lit(UNKNOWN_NAME)).alias("name"),
        F.when(known, F.col("category")).otherwise(F.lit(UNKNOWN_VALUE)).alias("category"),
        F.when(known, F.col("color")).otherwise(F.lit(UNKNOWN_VALUE)).alias("color"),
    )


def lookup_recommendations(
    requests: DataFrame, recs: DataFrame, catalogue: DataFrame, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Answer each request with its customer's ranked, described items.

    IDs match exactly (case and spaces count). A repeated request gets its own
    rows; requests for customers without recommendations get none. A customer
    asked for very often (the store's guest card) is a hot key, so its
    requests are spread over several tasks by ``salted_join``.
    """
    enriched = enrich_recommendations(recs, catalogue)
    asked = requests.select("request_id", "customer_id")
    answered = salted_join(asked, enriched, ["customer_id"], F.xxhash64("request_id"), rows_per_task)
    return answered.select("request_id", "customer_id", "rank", "article_id", "name", "category", "color")


def unmatched_requests(requests: DataFrame, recs: DataFrame) -> DataFrame:
    """Requests whose customer has no recommendations: reported as not found."""
    served = recs.select("customer_id").distinct()
    return requests.join(served, "customer_id", "left_anti").select(
        "request_id", "requested_at", "customer_id", "source", F.lit("not_found").alias("status")
    )
