"""The recommendation pipeline as lazily composed DataFrames.

``RetailPipeline`` wires the operators in data order: ETL, the time split,
features from the train split, the three recommenders and their evaluation.
Every attribute is a lazy DataFrame built once per pipeline object; nothing
runs until a caller writes or collects a result, so Catalyst sees each query
whole and prunes what that query does not need.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import cleaning, collaborative, features, hybrid, metrics, popularity
from vitrina.sources.tables import RawTables


@dataclass(frozen=True)
class PipelineConfig:
    """Parameters of the pipeline, with the defaults of the production run."""

    fraction: float = 0.10
    seed: int = 42
    eval_weeks: int = 1
    days: int = 90
    min_purchases: int = 2
    n_neighbors: int = 200
    k: int = 12

    def with_(self, **changes) -> PipelineConfig:
        return replace(self, **changes)


class RetailPipeline:
    """All stages of the chain over one set of raw tables."""

    def __init__(self, raw: RawTables, config: PipelineConfig | None = None):
        self.raw = raw
        self.config = config or PipelineConfig()

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, config: PipelineConfig | None = None) -> RetailPipeline:
        return cls(RawTables.load(spark, data_dir), config)

    def for_whole_register(self) -> RetailPipeline:
        """The same chain with nothing held out: every clean sale is learned from, every registered customer a target."""
        whole = RetailPipeline(self.raw, self.config)
        segments = features.age_segments(self.etl.register)
        whole.__dict__.update(
            etl=self.etl, split=(self.etl.sales, self.etl.sales.limit(0)), targets=segments.select("customer_id"), customer_features=segments,
        )
        return whole

    def with_split(self, train: DataFrame, test: DataFrame) -> RetailPipeline:
        """The same chain over the same clean tables with another split."""
        other = RetailPipeline(self.raw, self.config)
        other.__dict__.update(etl=self.etl, split=(train, test))
        return other

    # ETL and split
    @cached_property
    def etl(self) -> cleaning.CleanTables:
        c = self.config
        return cleaning.run_etl(self.raw.customers, self.raw.articles, self.raw.transactions, c.fraction, c.seed)

    @cached_property
    def split(self) -> tuple[DataFrame, DataFrame]:
        return features.temporal_split(self.etl.sales, self.config.eval_weeks)

    @property
    def train(self) -> DataFrame:
        return self.split[0]

    @property
    def test(self) -> DataFrame:
        return self.split[1]

    @cached_property
    def targets(self) -> DataFrame:
        return self.test.select("customer_id").distinct()

    # Features (train split only)
    @cached_property
    def window(self) -> DataFrame:
        return features.recent_window(self.train, self.config.days)

    @cached_property
    def customer_features(self) -> DataFrame:
        return features.customer_features(self.etl.customers, self.train)

    @cached_property
    def segments(self) -> DataFrame:
        return features.age_segments(self.etl.customers)

    @cached_property
    def article_popularity(self) -> DataFrame:
        return features.article_popularity(self.window)

    @cached_property
    def article_features(self) -> DataFrame:
        return features.article_features(self.etl.articles, self.article_popularity)

    @cached_property
    def generation_popularity(self) -> DataFrame:
        return features.generation_popularity(self.window, self.segments)

    @cached_property
    def interactions(self) -> DataFrame:
        return features.interactions(self.train, self.config.min_purchases)

    # Models
    @cached_property
    def generation_lists(self) -> DataFrame:
        return popularity.generation_lists(self.generation_popularity, self.article_features, self.config.k)

    @cached_property
    def popularity(self) -> DataFrame:
        return popularity.recommend_popular(self.targets, self.customer_features, self.generation_lists)

    @cached_property
    def collaborative(self) -> DataFrame:
        c = self.config
        return collaborative.recommend_collaborative(self.interactions, self.targets, c.k, c.n_neighbors)

    @cached_property
    def hybrid(self) -> DataFrame:
        return hybrid.recommend_hybrid(self.targets, self.collaborative, self.popularity, self.config.k)

    def models(self) -> dict[str, DataFrame]:
        return {"popularity": self.popularity, "collaborative": self.collaborative, "hybrid": self.hybrid}

    # Evaluation
    @cached_property
    def customer_metrics(self) -> DataFrame:
        return metrics.customer_metrics(self.models(), self.test, self.config.k)

    @cached_property
    def leaderboard(self) -> DataFrame:
        return metrics.leaderboard(self.customer_metrics, list(self.models()))
