"""The stored chain: restart after a stop, retry of a failed stage, equal results."""

import pytest

from vitrina.plans import pipeline_jobs, stages
from vitrina.plans.pipeline import PipelineConfig
from vitrina.plans.stages import StoredPipeline


@pytest.fixture(autouse=True)
def fresh_stage_root(monkeypatch, scratch):
    monkeypatch.setattr(stages, "dataset_root", lambda spark, data_dir: scratch)


def test_failed_stage_is_retried_once(spark, small_dir, monkeypatch):
    calls = []
    original = stages.STAGES["etl"]

    def flaky(pipe, out):
        calls.append(out)
        if len(calls) == 1:
            raise RuntimeError("lost executor")
        original.write(pipe, out)

    monkeypatch.setitem(stages.STAGES, "etl", stages.Stage(original.needs, original.params, flaky, original.load))
    run = StoredPipeline(spark, small_dir, PipelineConfig(seed=11))
    run.ensure("etl")
    assert len(calls) == 2 and run.ran == ["etl"]


def test_stage_failing_twice_fails_the_run(spark, small_dir, monkeypatch):
    original = stages.STAGES["etl"]

    def broken(pipe, out):
        raise RuntimeError("disk full")

    monkeypatch.setitem(stages.STAGES, "etl", stages.Stage(original.needs, original.params, broken, original.load))
    with pytest.raises(RuntimeError, match="disk full"):
        StoredPipeline(spark, small_dir, PipelineConfig(seed=12)).ensure("etl")


def test_rerun_stopped_midway_leaves_earlier_tables_in_use(spark, small_dir, monkeypatch):
    config = PipelineConfig(seed=7)
    before = pipeline_jobs.end_to_end_run(spark, small_dir, config)
    clean = spark.read.parquet(f"{StoredPipeline(spark, small_dir, config).ensure('etl')}/customers_clean")
    expected, customers = sorted(before.collect()), clean.count()
    original = stages.STAGES["etl"]

    def stopped(pipe, out):
        stages.write_table(pipe.etl.sales.limit(1), f"{out}/transactions_sample")
        raise KeyboardInterrupt

    monkeypatch.setitem(stages.STAGES, "etl", stages.Stage(original.needs, original.params, stopped, original.load))
    with pytest.raises(KeyboardInterrupt):
        StoredPipeline(spark, small_dir, config).ensure("etl", rewrite=True)
    assert sorted(pipeline_jobs.end_to_end_run(spark, small_dir, config).collect()) == expected
    assert clean.count() == customers
