"""Recommender jobs: popularity, collaborative, hybrid, serving and neighbour tuning.

Targets are the distinct customers of the test split. Model outputs are
written with an explicit ``rank`` column and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators import cleaning, collaborative, factors, hybrid, metrics, propensity
from vitrina.plans.pipeline import PipelineConfig
from vitrina.plans.stages import stored_pipeline
from vitrina.sources.files import publish, run_folder, write_table
from vitrina.sources.tables import read_requests

TUNING_GRID = (20, 50, 100, 200, 300)


def popularity_model_job(spark: SparkSession, data_dir: str, config: PipelineConfig | None = None) -> DataFrame:
    """k articles per test customer from its generation's list; written as recommendations_model1."""
    _, out = stored_pipeline(spark, data_dir, "popularity", config)
    return spark.read.parquet(f"{out}/recommendations_model1")


def generation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k-article list of each generation and of the fallback segment."""
    return stored_pipeline(spark, data_dir, "features")[0].generation_lists


def collaborative_model_job(spark: SparkSession, data_dir: str, config: PipelineConfig | None = None) -> DataFrame:
    """Neighbour-based lists for test customers; written as recommendations_model2 with a
    MAP@12 and hit-rate report on the test split."""
    _, out = stored_pipeline(spark, data_dir, "collaborative", config)
    return spark.read.parquet(f"{out}/recommendations_model2")


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of each test customer with every customer sharing an article."""
    pipe, _ = stored_pipeline(spark, data_dir, "features")
    return collaborative.user_similarity(pipe.interactions, pipe.targets)


def nearest_neighbors(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Each test customer's ``n`` most similar customers."""
    pipe, _ = stored_pipeline(spark, data_dir, "features")
    return collaborative.nearest_neighbors(pipe.interactions, pipe.targets, n)


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour-weighted article scores per test customer, marking past purchases."""
    pipe, _ = stored_pipeline(spark, data_dir, "features")
    c = pipe.config
    return collaborative.candidate_scores(pipe.interactions, pipe.targets, c.n_neighbors)


def hybrid_model_job(spark: SparkSession, data_dir: str, config: PipelineConfig | None = None) -> DataFrame:
    """Collaborative items first, popularity items as filler; written as recommendations_hybrid."""
    _, out = stored_pipeline(spark, data_dir, "hybrid", config)
    return spark.read.parquet(f"{out}/recommendations_hybrid")


def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid recommendations as one ordered list per customer."""
    return hybrid.to_lists(stored_pipeline(spark, data_dir, "hybrid")[0].hybrid)


def recommendation_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer logged look-ups with ranked, described hybrid items; list unmatched requests."""
    pipe, _ = stored_pipeline(spark, data_dir, "hybrid")
    root = run_folder(spark, data_dir, "lookup")
    recs = pipe.hybrid
    catalogue = cleaning.clean_articles(pipe.raw.articles)
    requests = read_requests(spark, data_dir)
    write_table(hybrid.unmatched_requests(requests, recs), f"{root}/requests_not_found")
    answers = hybrid.lookup_recommendations(requests, recs, catalogue)
    write_table(answers, f"{root}/answers")
    return spark.read.parquet(f"{root}/answers")


def recommendation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lists unpacked into ranked rows, the form that scoring and look-up read."""
    return hybrid.to_rows(recommendation_lists(spark, data_dir))


def register_scoring_job(spark: SparkSession, data_dir: str, config: PipelineConfig | None = None) -> DataFrame:
    """Recommendations for the coming period to every registered customer, learned from the whole sales log.

    The lists go into a new folder, which a marker names once it is complete, so readers never see half a table.
    """
    pipe, _ = stored_pipeline(spark, data_dir, "etl", (config or PipelineConfig()).with_(fraction=1.0))
    whole = pipe.for_whole_register()
    root = run_folder(spark, data_dir, "register")
    for name in ("interactions", "generation_lists", "collaborative"):
        write_table(getattr(whole, name), f"{root}/{name}")
        whole.__dict__[name] = spark.read.parquet(f"{root}/{name}")
    write_table(whole.hybrid, f"{root}/recommendations")
    publish(spark, root)
    return spark.read.parquet(f"{root}/recommendations")


def factor_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent-factor lists for test customers, written with a MAP@12 and hit-rate report on the test split."""
    pipe, _ = stored_pipeline(spark, data_dir, "features", PipelineConfig(fraction=1.0))
    root = run_folder(spark, data_dir, "factors")
    write_table(factors.recommend_by_factors(pipe.interactions, pipe.targets, pipe.config.k), f"{root}/recommendations")
    lists = spark.read.parquet(f"{root}/recommendations")
    scored = metrics.customer_metrics({"factors": lists.drop("score")}, pipe.test, pipe.config.k)
    write_table(metrics.model_evaluation(scored, ["factors"]), f"{root}/report")
    return lists


def purchase_propensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered customer's chance to buy in the held-out week, with what happened; the AUC is written beside it."""
    pipe, _ = stored_pipeline(spark, data_dir, "split", PipelineConfig(fraction=1.0))
    root = run_folder(spark, data_dir, "propensity")
    write_table(propensity.weekly_examples(pipe.etl.register, pipe.train), f"{root}/examples")
    chances = propensity.purchase_propensity(spark.read.parquet(f"{root}/examples"))
    bought = pipe.targets.withColumn("bought", F.lit(True))
    judged = chances.join(bought, "customer_id", "left").withColumn("bought", F.coalesce("bought", F.lit(False)))
    write_table(judged, f"{root}/chances")
    judged = spark.read.parquet(f"{root}/chances")
    write_table(propensity.ranking_quality(judged, "probability", "bought"), f"{root}/report")
    return judged


def neighbor_tuning_job(spark: SparkSession, data_dir: str, grid: tuple[int, ...] = TUNING_GRID) -> DataFrame:
    """Leaderboard of the collaborative model for each neighbour count; flags the best MAP@12.

    The lists of all grid values come from one neighbour ranking and are
    stored, then scored once; the leaderboard and the MAP used to
    pick the best count are both read from the stored per-customer metrics.
    """
    pipe, _ = stored_pipeline(spark, data_dir, "features")
    c = pipe.config
    root = run_folder(spark, data_dir, "tuning")
    lists = collaborative.recommend_collaborative_grid(pipe.interactions, pipe.targets, grid, c.k)
    write_table(lists, f"{root}/grid_lists")
    lists = spark.read.parquet(f"{root}/grid_lists")
    models = {str(n): lists.where(F.col("n_neighbors") == n).drop("n_neighbors", "score") for n in grid}
    write_table(metrics.customer_metrics(models, pipe.test, c.k), f"{root}/grid_customer_metrics")
    per_customer = spark.read.parquet(f"{root}/grid_customer_metrics")
    board = metrics.leaderboard(per_customer, list(models))
    raw_map = metrics.model_evaluation(per_customer, list(models)).select("model", F.round("map_at_12", 12).alias("_raw_map"))
    joined = board.join(raw_map, "model").withColumn("n_neighbors", F.col("model").cast("int"))
    best_first = Window.orderBy(F.desc_nulls_last("_raw_map"), F.asc("n_neighbors"))
    return joined.select(
        "n_neighbors", "map_at_12", "ndcg_at_12", "precision_at_12", "recall_at_12", "coverage_pct", "cold_start",
        (F.row_number().over(best_first) == 1).alias("is_best"),
    )
