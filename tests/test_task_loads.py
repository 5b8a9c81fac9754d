"""Tests that per-task load does not depend on the sales file layout or on item skew."""

import re
from inspect import signature

import pytest
from pyspark.sql import functions as F

from shelfcast.catalog import JOBS
from shelfcast.models.regression import TreeSettings
from shelfcast.operators import partitioning, series
from shelfcast.operators.history import add_calendar_history_features
from shelfcast.sources.storage import estimate_input_bytes
from shelfcast.sources.tables import read_sales
from tests.compare import assert_same_rows

N_TASKS = 12
N_UNBUFFERED = 2
SINGLE_STUMP_SETTINGS = TreeSettings(n_trees=1, max_depth=1)


@pytest.fixture
def count_as_wide(configure, monkeypatch):
    def force_wide_shuffle(df, most_buffered):
        configure(partitioning.SPLIT_SETTING, "128m")
        monkeypatch.setattr(
            partitioning, "INPUT_BYTES_PER_TASK", estimate_input_bytes(df) / N_TASKS + 1
        )
        monkeypatch.setattr(partitioning, "UNBUFFERED_TASKS", N_UNBUFFERED)
        monkeypatch.setattr(partitioning, "PROBE_SHARE", 1.0)
        monkeypatch.setattr(partitioning, "MOST_BUFFERED_ROWS", most_buffered)

    return force_wide_shuffle


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_shuffle_partition_counts(plan):
    """Return the partition count of each shuffle, in execution order."""
    return [int(count) for count in re.findall(r"Exchange \w+\(.*, (\d+)\)", plan)][
        ::-1
    ]


def create_sales_table(spark, base_dir, n_stores, n_days, n_files=1):
    """Write and read back a sales table with one unit of a single item per store and day."""
    spark.range(0, n_stores * n_days, 1, n_files).selectExpr(
        f"date_add(DATE '2014-01-01', int(id div {n_stores})) AS date",
        f"id % {n_stores} AS store_nbr",
        "7L AS item_nbr",
        "1D AS unit_sales",
        "false AS onpromotion",
    ).write.parquet(f"{base_dir}/sales")
    return spark.read.parquet(f"{base_dir}/sales")


@pytest.mark.parametrize("n_files", [8, 32])
def test_buffered_rows_per_task_are_bounded_regardless_of_split_size(
    spark, count_as_wide, configure, monkeypatch, tmp_path, n_files
):
    partition_sizes = []
    original_shuffle = partitioning._shuffled
    max_buffered_rows = 4000

    def shuffle_spy(df, *args):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return original_shuffle(df, *args)

    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    sales = create_sales_table(spark, tmp_path, 100 * n_files, 10, n_files)
    count_as_wide(sales, max_buffered_rows)
    monkeypatch.setattr(partitioning, "UNBUFFERED_TASKS", N_TASKS - 1)
    monkeypatch.setattr(partitioning, "_shuffled", shuffle_spy)
    assert series.day_rows(sales).count() == sum(partition_sizes) == 1000 * n_files
    assert max(partition_sizes) <= max_buffered_rows


def test_small_splits_are_shuffled_once(spark, count_as_wide, plan_of, tmp_path):
    sales = create_sales_table(spark, tmp_path, 10, 10)
    count_as_wide(sales, most_buffered=100)
    assert get_shuffle_partition_counts(plan_of(series.day_rows(sales))) == [N_TASKS]


def test_hot_item_across_many_stores_is_aggregated_in_bounded_tasks(
    spark, count_as_wide, plan_of, monkeypatch, tmp_path
):
    sales = create_sales_table(spark, tmp_path, 100, 10)
    expected = series.day_rows(sales).toArrow()
    count_as_wide(sales, most_buffered=1000)
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", 100)
    daily_df = series.day_rows(sales, series.BY_ITEM)
    plan = plan_of(daily_df)
    assert (
        get_shuffle_partition_counts(plan) == [N_TASKS, N_TASKS]
        and plan.count("FileScan") == 1
    )
    assert_same_rows(daily_df, expected)


def test_hot_series_in_large_row_groups_do_not_change_results(
    spark, odd_dir, count_as_wide, monkeypatch
):
    sales = read_sales(spark, odd_dir)
    expected = series.day_rows(sales).toArrow()
    max_series_rows = (
        sales.groupBy("store_nbr", "item_nbr").count().agg(F.max("count")).first()[0]
    )
    count_as_wide(sales, most_buffered=10)
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", max_series_rows - 1)
    assert_same_rows(series.day_rows(sales, series.BY_ITEM, in_ranges=True), expected)


@pytest.mark.parametrize("n_stores", [20, 40])
def test_partition_count_scales_with_row_count_for_dense_files(
    spark, count_as_wide, monkeypatch, tmp_path, n_stores
):
    sales = create_sales_table(spark, tmp_path, n_stores, 100)
    count_as_wide(sales, most_buffered=10_000)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    features = add_calendar_history_features(series.day_rows(sales))
    assert features.rdd.getNumPartitions() == n_stores
    assert features.agg(F.sum("lag_1"), F.sum("lag_7")).first() == (
        99 * n_stores,
        93 * n_stores,
    )


def test_sales_are_shuffled_without_derived_columns(
    spark, odd_dir, count_as_wide, plan_of
):
    count_as_wide(read_sales(spark, odd_dir), most_buffered=10)
    plan = plan_of(JOBS["rolling_origin_backtest"](spark, odd_dir), "formatted")
    shuffle_input = re.search(r"\) Exchange\nInput \[\d+\]: (.*)", plan)[1]
    assert sorted(re.findall(r"(\w+)#", shuffle_input)) == [
        "date",
        "item_nbr",
        "store_nbr",
        "unit_sales",
    ]


def test_partitioning_by_period_avoids_second_shuffle(
    spark, count_as_wide, plan_of, tmp_path
):
    sales = create_sales_table(spark, tmp_path, 10, 100)
    expected = series.day_rows(sales).toArrow()
    count_as_wide(sales, most_buffered=1000)
    daily_df = series.day_rows(
        sales, ["first_day", "store_nbr", "item_nbr"], in_ranges=True
    )
    assert get_shuffle_partition_counts(plan_of(daily_df)) == [N_TASKS]
    assert_same_rows(daily_df, expected)
