"""Jobs that evaluate the baseline forecasts used to benchmark models."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    weekday,
    when,
)

from shelfcast.defaults import HISTORY_CUTOFF, SERIES_KEYS
from shelfcast.functions.errors import error, mae, rmse
from shelfcast.models.run_store import Run, RunStore, stable_run_id
from shelfcast.operators import baselines
from shelfcast.operators.cleaning import clip_returns
from shelfcast.operators.filters import split_by_time, split_label
from shelfcast.operators.history import HISTORY_ROWS, add_lags
from shelfcast.operators.metrics import (
    metrics_to_dict,
    compute_regression_metrics,
    union_predictions,
)
from shelfcast.operators.series import (
    LEVEL_SERIES,
    build_series,
    day_rows,
    build_series_vectors,
)
from shelfcast.sources.published import publish, publish_all
from shelfcast.sources.storage import materialize, resolve_output_dir
from shelfcast.sources.tables import (
    read_items,
    read_sales,
    read_table,
    table_fingerprint,
)

STORE = ("store_nbr",)


def store_weekday_profile(
    spark: SparkSession, data_dir: str, *, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """Compute mean units per sales record by store and weekday, using sales before the cutoff."""
    train_df, _ = split_by_time(clip_returns(read_sales(spark, data_dir)), cutoff)
    return baselines.weekday_profile(train_df, STORE, "unit_sales")


def weekday_baseline_by_store(
    spark: SparkSession, data_dir: str, *, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """Compute six error metrics per store for the weekday-mean baseline on the test split."""
    sales_df = clip_returns(read_sales(spark, data_dir))
    return compute_regression_metrics(
        baselines.weekday_baseline(sales_df, STORE, cutoff, "unit_sales"), STORE
    )


def validate_baselines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Evaluate two store-level baselines on sales records on or after the cutoff.

    ``store_lag_7`` predicts the store's sales value from seven records earlier, and
    ``store_weekday_mean`` predicts its training mean for the weekday. Writes each split's row count
    and date range to ``split``, and the means to ``weekday_means``. These all reuse one small
    aggregate by store and date, so the history is scanned once.
    """
    job_dir = resolve_output_dir(spark, output_dir, "validate_baselines")
    sales_df = clip_returns(read_sales(spark, data_dir))
    store_daily_df = materialize(
        sales_df.groupBy(*STORE, "date").agg(
            count("*").alias("n_rows"),
            count("unit_sales").alias("n_values"),
            F.sum("unit_sales").alias("units"),
        )
    )
    split_stats_df = store_daily_df.groupBy(split_label(cutoff).alias("side")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    weekday_groups = split_by_time(store_daily_df, cutoff)[0].groupBy(
        *STORE, weekday("date").alias("weekday")
    )
    means_df = weekday_groups.agg(
        try_divide(F.sum("units"), F.sum("n_values")).alias("mean_units")
    )
    split_df, profile_df = publish_all(
        {"split": split_stats_df, "weekday_means": means_df}, job_dir
    ).values()
    split_counts = {row.side: row.n_rows for row in split_df.collect()}

    def summarize_baseline(
        name: str, predictions_df: DataFrame, weight: Column
    ) -> DataFrame:
        n_scored = F.sum(when(isnotnull("y_true"), weight))
        return predictions_df.agg(
            lit(name).alias("baseline"),
            lit(split_counts.get("train", 0)).cast("bigint").alias("n_train"),
            lit(split_counts.get("test", 0)).cast("bigint").alias("n_valid"),
            coalesce(n_scored, lit(0)).alias("n_scored"),
            (F.sum(F.abs(error()) * weight) / n_scored).alias("mae"),
        )

    lag_predictions_df = baselines.booking_lag_baseline(
        sales_df, cutoff, store_days=store_daily_df
    )
    test_df = split_by_time(sales_df, cutoff)[1].withColumnRenamed(
        "unit_sales", "y_true"
    )
    weekday_predictions_df = baselines.join_profile(test_df, profile_df, STORE)
    return summarize_baseline(
        "store_lag_7", lag_predictions_df, col("weight")
    ).unionByName(
        summarize_baseline("store_weekday_mean", weekday_predictions_df, lit(1))
    )


def series_lag_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = HISTORY_CUTOFF,
    lag: int = HISTORY_ROWS,
) -> DataFrame:
    """Evaluate, per series, a naive forecast that predicts the units ``lag`` daily rows earlier."""
    predictions_df = baselines.lag_baseline(
        day_rows(read_sales(spark, data_dir)), SERIES_KEYS, cutoff, lag
    )
    return predictions_df.groupBy(*SERIES_KEYS).agg(
        *_count_aggregates(), mae().alias("mae")
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each series' weekday mean with monthly origins, aggregated by store and month."""
    predictions_df = baselines.monthly_weekday_baseline(
        day_rows(read_sales(spark, data_dir))
    )
    return predictions_df.groupBy(*STORE, "cutoff").agg(
        *_count_aggregates(), mae().alias("mae"), rmse().alias("rmse")
    )


def compare_aggregation_levels(
    spark: SparkSession, data_dir: str, *, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """Compare the weekday baseline's error across aggregation levels, relative to mean actuals."""
    totals_df = build_series(read_sales(spark, data_dir), read_items(spark, data_dir))
    predictions_df = baselines.series_weekday_baseline(totals_df, LEVEL_SERIES, cutoff)
    return predictions_df.groupBy("series_level").agg(
        count_distinct(*LEVEL_SERIES).alias("n_series"),
        count("*").alias("n_scored"),
        mae().alias("mae"),
        rmse().alias("rmse"),
        try_divide(mae(), avg("y_true")).alias("relative_mae"),
    )


def log_baseline_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = HISTORY_CUTOFF,
    experiment: str = "baselines",
) -> DataFrame:
    """Log both item-level baselines as runs and return their metrics from the run store.

    The ``runs`` store is seeded from ``model_runs``. Run IDs are derived from the run parameters
    and the sales table fingerprint, so retries are idempotent and new sales data creates a new run.
    """
    run_store = RunStore(
        spark, f"{resolve_output_dir(spark, output_dir, 'log_baseline_runs')}/runs"
    )
    run_store.import_runs(read_table(spark, data_dir, "model_runs"))
    lagged_df = add_lags(
        day_rows(read_sales(spark, data_dir)), SERIES_KEYS, [HISTORY_ROWS]
    )
    daily_df = materialize(lagged_df.drop("onpromotion"))
    predictions_by_run = {
        "series_lag_7": baselines.lag_baseline(daily_df, SERIES_KEYS, cutoff),
        "store_weekday_mean": baselines.weekday_baseline(daily_df, STORE, cutoff),
    }
    sales_fingerprint = table_fingerprint(spark, data_dir, "daily_sales")
    runs = [
        Run(
            experiment,
            name,
            stable_run_id(experiment, name, str(cutoff), sales_fingerprint),
        )
        for name in predictions_by_run
    ]
    predictions_df = union_predictions(predictions_by_run, "run_name")
    metrics_by_run = {
        row.run_name: row
        for row in compute_regression_metrics(predictions_df, ["run_name"]).collect()
    }
    for run in runs:
        params = {"method": run.name, "cutoff": cutoff}
        run_store.log_run(run, params, metrics_to_dict(metrics_by_run.get(run.name)))
    logged_runs_df = run_store.runs().filter(
        col("run_id").isin([run.run_id for run in runs])
    )
    return logged_runs_df.select(
        "run_name", inline("metrics").alias("metric", "amount")
    )


def croston_forecast(
    spark: SparkSession, data_dir: str, *, weight: float = 0.1
) -> DataFrame:
    """Forecast the daily demand rate of every intermittent series with Croston's method."""
    return baselines.croston(day_rows(read_sales(spark, data_dir)), SERIES_KEYS, weight)


def croston_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    holdout_days: int = 28,
    min_interval: float = 1.32,
    weight: float = 0.1,
) -> DataFrame:
    """Compare Croston's method with two baselines on each intermittent series' holdout period.

    Each series is zero-filled over its own date range and is intermittent if its average demand
    interval in training is at least ``min_interval`` days. Writes and returns ``errors`` per series
    and method, and writes each method's MAE and RMSE across all series to ``methods``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "croston_backtest")
    vectors_df = build_series_vectors(
        day_rows(read_sales(spark, data_dir)), SERIES_KEYS
    )
    predictions_df = baselines.intermittent_holdout(
        vectors_df, holdout_days, min_interval, weight
    )
    errors_df = predictions_df.groupBy(
        *SERIES_KEYS, "method", "n_train", "n_demands"
    ).agg(
        F.sum("y_true").alias("actual_units"),
        F.sum("y_pred").alias("forecast_units"),
        mae().alias("mae"),
        rmse().alias("rmse"),
    )
    published_df = publish(errors_df, f"{job_dir}/errors")
    method_metrics_df = published_df.groupBy("method").agg(
        count("*").alias("n_series"),
        avg("mae").alias("mae"),
        sqrt(avg(F.pow("rmse", 2))).alias("rmse"),
    )
    publish(method_metrics_df, f"{job_dir}/methods")
    return published_df


def _count_aggregates() -> list[Column]:
    return [count("*").alias("n_scored"), count_if("unmatched").alias("n_unmatched")]
