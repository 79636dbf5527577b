"""Stored stages of the recommendation chain.

The chain runs in data order: ``etl``, ``split``, ``features``, then
``popularity`` and ``collaborative`` (independent of each other), ``hybrid``
and ``evaluation``. Each attempt at a stage writes its tables into a new folder
under the session's work root, and then a marker that names the folder; a stage
without a marker is redone whole, one with it is only read back. A rerun that
stops midway so leaves the earlier tables in use, and results that were returned
before stay readable. Later stages always
read the stored tables of earlier ones, which cuts the lineage (a lost
executor recomputes at most one stage) and keeps every plan short.

A stage folder is named by the parameters that stage depends on, by a
fingerprint of the raw inputs (size and modification time) and by the library
version, so new input data, other parameters or a new release never reuse
stale tables. A failing stage is retried
once before the error is raised.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitrina import __version__
from vitrina.operators import cleaning, features, metrics
from vitrina.plans.pipeline import PipelineConfig, RetailPipeline
from vitrina.sources.files import _fs_path, dataset_root, publish, published, write_metrics_csv, write_table
from vitrina.sources.tables import RawTables, table_path

log = logging.getLogger(__name__)

RAW_TABLES = ("customers", "articles", "transactions_train")


def write_etl_outputs(clean: cleaning.CleanTables, out_dir: str) -> None:
    """Publish the three clean tables of the ETL stage.

    The clean sales are written first; the kept customers and articles are
    then the register and catalogue rows found in the stored sales (which
    hold cohort customers only), so the sampling runs once.
    """
    write_table(clean.sales, f"{out_dir}/transactions_sample")
    sales = clean.sales.sparkSession.read.parquet(f"{out_dir}/transactions_sample")
    customers, articles = cleaning.enforce_consistency(sales, clean.register, clean.catalogue)
    write_table(customers, f"{out_dir}/customers_clean")
    write_table(articles, f"{out_dir}/articles_clean")


def write_split_outputs(pipe: RetailPipeline, out_dir: str) -> None:
    write_table(pipe.train, f"{out_dir}/train_transactions")
    write_table(pipe.test, f"{out_dir}/test_transactions")


def write_feature_outputs(pipe: RetailPipeline, out_dir: str) -> None:
    """Publish the four feature tables and the interaction-matrix report."""
    write_table(pipe.customer_features, f"{out_dir}/features_customers")
    write_table(pipe.article_features, f"{out_dir}/features_articles")
    write_table(pipe.generation_popularity, f"{out_dir}/gen_popularity")
    write_table(pipe.interactions, f"{out_dir}/features_interactions")
    stats = features.matrix_stats(pipe.interactions.sparkSession.read.parquet(f"{out_dir}/features_interactions"))
    write_table(stats, f"{out_dir}/interaction_stats")


def write_collaborative_outputs(pipe: RetailPipeline, out_dir: str) -> None:
    """Neighbour-based lists, and their MAP@12 and hit-rate report on the test split."""
    write_table(pipe.collaborative, f"{out_dir}/recommendations_model2")
    recs = pipe.raw.customers.sparkSession.read.parquet(f"{out_dir}/recommendations_model2")
    per_customer = metrics.customer_metrics({"collaborative": recs}, pipe.test, pipe.config.k)
    write_table(metrics.model_evaluation(per_customer, ["collaborative"]), f"{out_dir}/collaborative_report")


def write_leaderboard(board: DataFrame, out_dir: str) -> None:
    """Publish the leaderboard as Parquet and as the decimal-comma CSV report."""
    write_table(board, f"{out_dir}/metrics_all_models")
    write_metrics_csv(board.sparkSession.read.parquet(f"{out_dir}/metrics_all_models"), f"{out_dir}/metrics_all_models_csv")


@dataclass(frozen=True)
class Stage:
    needs: tuple[str, ...]
    params: tuple[str, ...]
    write: Callable[[RetailPipeline, str], None]
    load: Callable[[RetailPipeline, str], None]


def _load_etl(pipe: RetailPipeline, out: str) -> None:
    read = pipe.raw.customers.sparkSession.read.parquet
    lazy = pipe.etl
    pipe.__dict__["etl"] = cleaning.CleanTables(
        read(f"{out}/customers_clean"), read(f"{out}/articles_clean"), read(f"{out}/transactions_sample"),
        lazy.catalogue, lazy.register,
    )


def _loader(**tables: str) -> Callable[[RetailPipeline, str], None]:
    """Replace pipeline attributes by the stored tables of a stage."""

    def load(pipe: RetailPipeline, out: str) -> None:
        read = pipe.raw.customers.sparkSession.read.parquet
        for attr, table in tables.items():
            pipe.__dict__[attr] = read(f"{out}/{table}")

    return load


def _load_split(pipe: RetailPipeline, out: str) -> None:
    read = pipe.raw.customers.sparkSession.read.parquet
    pipe.__dict__["split"] = (read(f"{out}/train_transactions"), read(f"{out}/test_transactions"))


STAGES: dict[str, Stage] = {
    "etl": Stage((), ("fraction", "seed"), lambda p, out: write_etl_outputs(p.etl, out), _load_etl),
    "split": Stage(("etl",), ("eval_weeks",), write_split_outputs, _load_split),
    "features": Stage(
        ("split",), ("days", "min_purchases"), write_feature_outputs,
        _loader(
            customer_features="features_customers", article_features="features_articles",
            generation_popularity="gen_popularity", interactions="features_interactions",
        ),
    ),
    "popularity": Stage(
        ("features",), ("k",), lambda p, out: write_table(p.popularity, f"{out}/recommendations_model1"),
        _loader(popularity="recommendations_model1"),
    ),
    "collaborative": Stage(
        ("features",), ("k", "n_neighbors"), write_collaborative_outputs, _loader(collaborative="recommendations_model2"),
    ),
    "hybrid": Stage(
        ("popularity", "collaborative"), (), lambda p, out: write_table(p.hybrid, f"{out}/recommendations_hybrid"),
        _loader(hybrid="recommendations_hybrid"),
    ),
    "evaluation": Stage(("hybrid",), (), lambda p, out: write_leaderboard(p.leaderboard, out), lambda p, out: None),
}


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Path, size and modification time of every file of the raw tables, hashed."""
    parts = []
    for name in RAW_TABLES:
        fs, p = _fs_path(spark, table_path(spark, data_dir, name))
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            parts.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:10]


class StoredPipeline:
    """Runs or reads back the stages a caller needs, each at most once."""

    def __init__(self, spark: SparkSession, data_dir: str, config: PipelineConfig | None = None, retries: int = 1):
        self.spark = spark
        self.pipe = RetailPipeline(RawTables.load(spark, data_dir), config)
        self.root = f"{dataset_root(spark, data_dir)}/stages-{input_fingerprint(spark, data_dir)}-v{__version__}"
        self.retries = retries
        self.ran: list[str] = []
        self._ready: dict[str, str] = {}

    def _tag(self, stage: str) -> str:
        values = []
        todo, seen = [stage], set()
        while todo:
            name = todo.pop()
            if name in seen:
                continue
            seen.add(name)
            values += [f"{p}={getattr(self.pipe.config, p)}" for p in STAGES[name].params]
            todo += STAGES[name].needs
        return hashlib.sha1(",".join(sorted(values)).encode()).hexdigest()[:10]

    def folder(self, stage: str) -> str:
        return f"{self.root}/{stage}-{self._tag(stage)}"

    def done(self, stage: str) -> bool:
        return published(self.spark, self.folder(stage)) is not None

    def ensure(self, stage: str, rewrite: bool = False) -> str:
        """Make ``stage`` and everything it needs available; return its folder.

        ``rewrite`` writes the stage again even if an earlier run completed it.
        """
        if stage in self._ready:
            return self._ready[stage]
        spec = STAGES[stage]
        for need in spec.needs:
            self.ensure(need)
        out = published(self.spark, self.folder(stage))
        if rewrite or not out:
            for attempt in range(self.retries + 1):
                out = f"{self.folder(stage)}/{uuid.uuid4().hex}"
                try:
                    spec.write(self.pipe, out)
                    break
                except Exception:
                    if attempt == self.retries:
                        raise
                    log.warning("stage %s failed, retrying once", stage, exc_info=True)
            publish(self.spark, out)
            self.ran.append(stage)
        spec.load(self.pipe, out)
        self._ready[stage] = out
        return out


def stored_pipeline(
    spark: SparkSession, data_dir: str, through: str, config: PipelineConfig | None = None, rewrite: bool = False
) -> tuple[RetailPipeline, str]:
    """A pipeline whose stages up to ``through`` are stored tables; also the stage folder.

    ``rewrite`` writes the last of them anew.
    """
    stored = StoredPipeline(spark, data_dir, config)
    out = stored.ensure(through, rewrite)
    return stored.pipe, out
