"""Tests that shuffle partition counts scale with input size without changing results."""

import re
from inspect import signature

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from shelfcast.catalog import JOBS
from shelfcast.defaults import QUARTER_CUTOFF
from shelfcast.models.regression import TreeSettings
from shelfcast.operators import partitioning, series
from shelfcast.sources.storage import estimate_input_bytes
from shelfcast.sources.tables import read_sales
from tests.compare import assert_same_rows, get_reference_sql, run_sql

ITEM_COLUMN = "item_nbr"
N_TASKS = 13
SINGLE_STUMP_SETTINGS = TreeSettings(n_trees=1, max_depth=1)


@pytest.fixture(autouse=True)
def small_tasks(spark, odd_dir, monkeypatch):
    n_bytes = estimate_input_bytes(read_sales(spark, odd_dir))
    monkeypatch.setattr(partitioning, "INPUT_BYTES_PER_TASK", n_bytes / (N_TASKS - 0.5))


@pytest.mark.parametrize(
    "name",
    [
        "export_training_matrices",
        "metadata_features",
        "compare_aggregation_levels",
        "align_to_manifest",
        "model_features",
        "calendar_lag_features",
        "rolling_origin_backtest",
        "score_with_best_run",
        "densify_item_series",
        "log_baseline_runs",
    ],
)
def test_series_partition_count_scales_with_input_size(spark, odd_dir, name):
    tracker = spark.sparkContext.statusTracker()
    job = JOBS[name]
    previous_job_ids = set(tracker.getJobIdsForGroup())
    job_kwargs = (
        {"trees": SINGLE_STUMP_SETTINGS} if "trees" in signature(job).parameters else {}
    )
    result = job(spark, odd_dir, **job_kwargs).toArrow()
    new_jobs = map(
        tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids
    )
    stages = [
        tracker.getStageInfo(stage_id)
        for info in new_jobs
        if info
        for stage_id in info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= N_TASKS
    if not job_kwargs:
        assert_same_rows(result, run_sql(odd_dir, get_reference_sql(name)))


@pytest.fixture
def summing_tasks(monkeypatch, capsys):
    """Record the shuffle partition count of each daily sales aggregation."""
    partition_counts = []
    original_pack_days = series._pack_days

    def pack_days_spy(*args, **kwargs):
        packed_df = original_pack_days(*args, **kwargs)
        packed_df.explain()
        partition_counts.append(
            int(re.search(r"Exchange \w+\(.*, (\d+)\)", capsys.readouterr().out)[1])
        )
        return packed_df

    monkeypatch.setattr(series, "_pack_days", pack_days_spy)
    return partition_counts


@pytest.mark.parametrize(
    "name",
    [
        "metadata_features",
        "align_to_manifest",
        "model_features",
        "calendar_lag_features",
        "rolling_origin_backtest",
        "score_with_best_run",
        "densify_item_series",
        "log_baseline_runs",
    ],
)
def test_daily_aggregation_partition_count_scales_with_input_size(
    spark, odd_dir, summing_tasks, name
):
    job_kwargs = (
        {"trees": SINGLE_STUMP_SETTINGS}
        if "trees" in signature(JOBS[name]).parameters
        else {}
    )
    JOBS[name](spark, odd_dir, **job_kwargs)
    assert set(summing_tasks) == {N_TASKS}


@pytest.mark.parametrize(
    "name", ["metadata_features", "build_level_series", "validate_sales"]
)
def test_hot_key_handling_does_not_change_results(spark, odd_dir, monkeypatch, name):
    row_counts = sorted(
        count
        for _, count in read_sales(spark, odd_dir)
        .groupBy(ITEM_COLUMN)
        .count()
        .collect()
    )
    monkeypatch.setattr(partitioning, "PROBE_SHARE", 1.0)
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", row_counts[-2] - 1)
    assert_same_rows(
        JOBS[name](spark, odd_dir), run_sql(odd_dir, get_reference_sql(name))
    )


def test_hot_key_is_aggregated_across_multiple_tasks(spark, odd_dir):
    hot_key_df = spark.range(0, 1_000_000, 1, 10).select(lit(7).alias(ITEM_COLUMN))
    sales = read_sales(spark, odd_dir).select(ITEM_COLUMN).union(hot_key_df)
    counts_per_task = partitioning.aggregate_and_repartition(
        sales,
        lambda df: df.withColumn("task", spark_partition_id())
        .groupBy(ITEM_COLUMN, "task")
        .count(),
        [ITEM_COLUMN],
    )
    max_rows, total_rows = counts_per_task.agg(F.max("count"), F.sum("count")).first()
    assert (max_rows, total_rows) == (100_000, sales.count())
