"""Resumable end-to-end pipeline from raw sales to exported forecasts."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from shelfcast import defaults
from shelfcast.defaults import SERIES_KEYS
from shelfcast.models.experiments import stored_model, train_and_record
from shelfcast.models.regression import ROUTINE_TREES, TreeSettings
from shelfcast.models.run_store import Run, RunStore, stable_run_id
from shelfcast.operators.cleaning import clean
from shelfcast.operators.features import (
    ITEM_FEATURES,
    family_feature_names,
    make_features,
)
from shelfcast.operators.filters import filter_region, split_by_time, union_batches
from shelfcast.operators.forecasts import validate_horizon, select_forecast_window
from shelfcast.operators.lookups import join_and_filter_families, get_top_families
from shelfcast.sources.csv_files import export_forecast_csv
from shelfcast.sources.published import (
    register_job_settings,
    get_current_version,
    publish_once,
)
from shelfcast.sources.snapshots import read_snapshot, write_snapshot_once
from shelfcast.sources.storage import resolve_output_dir
from shelfcast.sources.tables import read_table, table_fingerprint

INPUT_TABLES = ("daily_sales", "store_master", "item_catalog")


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    runs_dir: str | None = None,
    state: str = defaults.STATE,
    n_families: int = defaults.N_FAMILIES,
    start: date = defaults.QUARTER_START,
    end: date = defaults.QUARTER_END,
    cutoff: date = defaults.QUARTER_CUTOFF,
    horizon: int = defaults.HORIZON,
    trees: TreeSettings = ROUTINE_TREES,
) -> DataFrame:
    """Build a snapshot and features from raw sales, train a model and export its forecasts.

    Each stage's output is written under its name for the next stage, the model to the run store
    and the export to ``forecast_csv``. A rerun on the same ``output_dir`` skips completed stages
    and recomputes partially written ones. Returns each stage's row count and total actual units.
    """
    validate_horizon(horizon)
    sales, stores, items = (read_table(spark, data_dir, name) for name in INPUT_TABLES)
    job_dir = resolve_output_dir(spark, output_dir, "run_all_stages")
    settings = {
        "inputs": [table_fingerprint(spark, data_dir, name) for name in INPUT_TABLES],
        "state": state,
        "n_families": n_families,
        "period": [start, end],
        "cutoff": cutoff,
        "horizon": horizon,
        "trees": trees,
    }
    run = Run(
        "region-demand",
        state,
        stable_run_id(register_job_settings(spark, job_dir, settings)),
    )
    run_store = RunStore.of_job(spark, runs_dir, job_dir)
    families = get_top_families(items, n_families)
    summaries = []

    def run_stage(
        name: str, actuals_col: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        write_once = write_snapshot_once if name == "snapshot" else publish_once
        stage_df = write_once(spark, f"{job_dir}/{name}", build)
        total_units = coalesce(F.sum(actuals_col), lit(0.0)).alias("units")
        summaries.append(
            stage_df.agg(
                lit(name).alias("stage"), count("*").alias("n_rows"), total_units
            )
        )
        return stage_df

    def score_test_rows() -> DataFrame:
        feature_cols = [*ITEM_FEATURES, *family_feature_names(families)]
        fit = partial(
            train_and_record, run_store, run, train, test, feature_cols, trees
        )
        forecast_window = select_forecast_window(test, SERIES_KEYS, cutoff, horizon)
        return stored_model(run_store, run, fit).score(forecast_window, SERIES_KEYS)

    def read_quarter() -> DataFrame:
        return read_snapshot(spark, f"{job_dir}/snapshot", start, end)

    region_sales = run_stage(
        "region", "unit_sales", lambda: clean(filter_region(sales, stores, state))
    )
    run_stage(
        "snapshot",
        "unit_sales",
        lambda: join_and_filter_families(region_sales, items, families),
    )
    quarter_sales = run_stage("quarter", "unit_sales", read_quarter)
    features = run_stage(
        "features", "units", lambda: make_features(quarter_sales, items)
    )
    train = run_stage("train", "units", lambda: split_by_time(features, cutoff)[0])
    test = run_stage("test", "units", lambda: split_by_time(features, cutoff)[1])
    forecast = run_stage("forecast", "y_true", score_test_rows)
    if not get_current_version(spark, f"{job_dir}/forecast_csv"):
        export_forecast_csv(forecast, SERIES_KEYS, f"{job_dir}/forecast_csv")
    return union_batches(summaries)
