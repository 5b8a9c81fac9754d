"""Tests for the physical plan properties that determine how the jobs scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.catalog import JOBS
from shelfcast.operators.features import make_features
from shelfcast.operators.forecasts import preview_forecasts
from shelfcast.operators.lookups import join_items
from shelfcast.operators.series import aggregate_family_totals
from shelfcast.plans import planning
from shelfcast.sources.tables import read_items, read_sales, read_table


@pytest.fixture
def plan_of(spark, odd_dir):
    def explain(name: str, mode: str = "simple") -> str:
        with redirect_stdout(io.StringIO()) as buffer:
            JOBS[name](spark, odd_dir).explain(mode)
        return buffer.getvalue()

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("name", ["clean_sales", "enrich_sales"])
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert count_shuffles(plan_of(name)) == 0


@pytest.mark.parametrize(
    "name",
    [
        "align_to_manifest",
        "calendar_lag_features",
        "croston_forecast",
        "densify_item_series",
        "holiday_features",
        "intermittency_profile",
        "item_sequences",
        "item_series_autocorrelation",
        "metadata_features",
        "missing_day_runs",
        "model_features",
        "series_lag_baseline",
    ],
)
def test_series_jobs_pre_aggregate_and_reuse_partitioning(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 2
    assert "partial_" in plan.rpartition("+- Exchange ")[2].splitlines()[1]
    assert plan.count("+- Window ") <= 1
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_date_filter_is_pushed_down_and_columns_are_pruned(plan_of):
    plan = plan_of("store_weekday_profile", "formatted")
    assert "LessThan(date,2017-07-01)" in plan
    assert "ReadSchema: struct<date:date,store_nbr:bigint,unit_sales:double>" in plan


def test_forecast_date_filter_is_pushed_down_to_sales_scan(plan_of):
    assert "In(date, [2016-11-08," in plan_of("forecast_row_errors", "formatted")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["enrich_sales", "model_features", "promo_by_family"])
def test_large_catalog_is_not_broadcast(plan_of, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.usefixtures("as_if_large")
def test_large_catalog_join_does_not_reshuffle_daily_rows(plan_of):
    daily_shuffles, catalog_shuffles = 2, 1
    assert (
        count_shuffles(plan_of("model_features")) == daily_shuffles + catalog_shuffles
    )


@pytest.mark.parametrize("name", ["forecast_window_summary", "series_first_last_rows"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall("WindowGroupLimit .* Partial", plan))
        == plan.count("+- Window ")
        > 0
    )


def test_forecast_preview_is_limited_before_shuffle(spark, odd_dir, capsys):
    preview_forecasts(read_table(spark, odd_dir, "forecast_log"), ["run_id"]).explain()
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange ")[2]
    assert re.search("WindowGroupLimit .* 200, Partial", pre_shuffle_plan)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["build_level_series", "compare_aggregation_levels"])
def test_aggregation_levels_share_one_scan_and_one_join(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall("FileScan .*unit_sales", plan)) == plan.count("Join ") == 1


@pytest.mark.usefixtures("as_if_large")
def test_hot_item_is_pre_aggregated_across_tasks_before_catalog_join(
    spark, odd_dir, capsys
):
    aggregate_family_totals(
        read_sales(spark, odd_dir), read_items(spark, odd_dir), ["store_nbr"]
    ).explain()
    sales_side = capsys.readouterr().out.partition("Join ")[2].partition("FileScan")[0]
    first_shuffle = sales_side.rpartition("Exchange hashpartitioning(")[2]
    assert re.match(r"store_nbr\S+ item_nbr\S+ date.*\n.*partial_sum", first_shuffle)


@pytest.mark.usefixtures("as_if_large")
def test_family_filter_is_applied_before_window(spark, odd_dir, capsys):
    make_features(
        read_sales(spark, odd_dir), read_items(spark, odd_dir), ["TEA"]
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("Window ") < plan.index("Join ") and count_shuffles(plan) == 3


@pytest.mark.parametrize("level", planning.LEVEL_KEYS)
def test_store_filter_is_pushed_down(spark, odd_dir, capsys, level):
    forecast_request = planning.ForecastRequest(store_nbr=2)
    planning._build_level_features(spark, odd_dir, level, forecast_request).explain(
        "formatted"
    )
    assert "EqualTo(store_nbr,2)" in capsys.readouterr().out


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_splits_hot_item_when_catalog_is_shuffled(spark, odd_dir, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    n_hot = 90_000
    sales = spark.range(0, 100_000, 1, 20).selectExpr(
        "id", f"if(id < {n_hot}, 10, id) AS item_nbr"
    )
    joined_df = join_items(sales, read_items(spark, odd_dir))
    partition_ids = (
        joined_df.select("*", spark_partition_id().alias("task")).toPandas().task
    )
    assert len(partition_ids) == 100_000
    assert partition_ids.value_counts().max() < n_hot / 4
