"""Jobs that evaluate logged forecasts against actual sales.

Days without sales have an actual of 0, and forecasts exported more than once are deduplicated.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from shelfcast.defaults import (
    HORIZON,
    LOGGED_WINDOW_START,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfcast.functions.errors import error
from shelfcast.models.run_store import best_runs
from shelfcast.operators import forecasts, metrics
from shelfcast.operators.filters import (
    get_distinct_dates,
    filter_dates,
    filter_on_dates,
)
from shelfcast.operators.lookups import filter_known_families
from shelfcast.sources.csv_files import export_forecast_csv
from shelfcast.sources.published import publish
from shelfcast.sources.storage import materialize, resolve_output_dir
from shelfcast.sources.tables import read_forecasts, read_items, read_sales, read_table

RUN = ("run_id",)
RUN_SERIES = (*RUN, *SERIES_KEYS)


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each experiment's best finished run, whose model should be used for scoring."""
    return best_runs(read_table(spark, data_dir, "model_runs"))


def forecast_row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed, absolute, squared and percentage error of every logged forecast."""
    scored_df = _read_forecasts_with_actuals(spark, data_dir).select(
        *RUN, *SERIES_DAY_KEYS, "y_true", "y_pred"
    )
    return metrics.add_errors(scored_df)


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six error metrics for every run with logged forecasts."""
    return metrics.compute_regression_metrics(
        _read_forecasts_with_actuals(spark, data_dir), RUN
    )


def approx_median_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's median-based error metrics, for when exact medians are too costly."""
    return metrics.compute_approx_median_metrics(
        _read_forecasts_with_actuals(spark, data_dir), RUN
    )


def daily_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean signed error and MAE per run and date."""
    return metrics.compute_daily_errors(
        _read_forecasts_with_actuals(spark, data_dir), RUN
    )


def actual_vs_predicted(
    spark: SparkSession, data_dir: str, *, n: int = forecasts.FORECAST_PREVIEW_ROWS
) -> DataFrame:
    """Return each run's first ``n`` forecasts in series order, with actuals, for reporting."""
    preview_df = materialize(
        forecasts.preview_forecasts(read_table(spark, data_dir, "forecast_log"), RUN, n)
    )
    sales_df = _read_sales_for_forecasts(preview_df, data_dir).join(
        preview_df, list(SERIES_DAY_KEYS), "semi"
    )
    scored_df = forecasts.add_actuals(preview_df, sales_df)
    return scored_df.select(*RUN, "row_no", *SERIES_DAY_KEYS, "y_true", "y_pred")


def export_forecast_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    start: date = LOGGED_WINDOW_START,
    horizon: int = HORIZON,
    show_actuals: bool = True,
) -> DataFrame:
    """Export the forecast window per run and series as CSV to ``forecast_csv`` and read it back.

    Days without sales have a null actual here, since their sales may not have been recorded yet.
    """
    job_dir = resolve_output_dir(spark, output_dir, "export_forecast_windows")
    forecasts_df = filter_dates(read_forecasts(spark, data_dir), start)
    windows_df = forecasts.select_forecast_window(
        forecasts_df, RUN_SERIES, start, horizon
    )
    if show_actuals:
        windows_df = forecasts.add_actuals(
            windows_df, _read_sales_for_forecasts(forecasts_df, data_dir), default=None
        )
    return export_forecast_csv(windows_df, RUN_SERIES, f"{job_dir}/forecast_csv")


def forecast_window_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = LOGGED_WINDOW_START,
    horizon: int = HORIZON,
) -> DataFrame:
    """Report the forecast window's total, daily mean and length per run and series for planners."""
    windows_df = forecasts.select_forecast_window(
        read_forecasts(spark, data_dir), RUN_SERIES, start, horizon
    )
    return forecasts.summarize_forecast_windows(windows_df, RUN_SERIES)


def forecast_skill_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with a weekly seasonal naive forecast, per family.

    A ``mae_ratio`` below 1 means the run outperforms the naive forecast.
    """
    forecasts_df = read_forecasts(spark, data_dir)
    sales_df = _read_sales_for_forecasts(forecasts_df, data_dir, days_earlier=(0, 7))
    scored_df = forecasts.add_actuals(forecasts_df, sales_df)
    scored_df = forecasts.add_actuals(scored_df, sales_df, "last_week", days_earlier=7)
    item_errors_df = scored_df.groupBy(*RUN, "item_nbr").agg(
        count("*").alias("n_scored"),
        F.sum(F.abs(error())).alias("missed"),
        F.sum(F.abs(col("last_week") - col("y_true"))).alias("naive_missed"),
    )
    n_scored, abs_error_sum, naive_abs_error_sum = map(
        F.sum, ("n_scored", "missed", "naive_missed")
    )
    skill_df = (
        filter_known_families(item_errors_df, read_items(spark, data_dir))
        .groupBy(*RUN, "family")
        .agg(
            n_scored.alias("n_scored"),
            (abs_error_sum / n_scored).alias("mae"),
            (naive_abs_error_sum / n_scored).alias("naive_mae"),
            try_divide(abs_error_sum, naive_abs_error_sum).alias("mae_ratio"),
        )
    )
    run_status_df = read_table(spark, data_dir, "model_runs").select(*RUN, "status")
    return skill_df.join(run_status_df, list(RUN), "left").select(
        *RUN, "family", "status", "n_scored", "mae", "naive_mae", "mae_ratio"
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    history_days: int = 14,
    coverage: float = 0.8,
    min_history: int = 10,
) -> DataFrame:
    """Add prediction intervals to logged forecasts, using recent residuals per run and store.

    Writes the intervals to ``bands`` and returns them. Also writes each run's empirical coverage
    and mean interval width to ``coverage``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "forecast_intervals")
    scored_df = materialize(
        _read_forecasts_with_actuals(spark, data_dir).select(
            *RUN, *SERIES_DAY_KEYS, "y_true", "y_pred"
        )
    )
    intervals_df = forecasts.add_prediction_intervals(
        scored_df, [*RUN, "store_nbr"], history_days, coverage, min_history
    )
    published_df = publish(intervals_df, f"{job_dir}/bands")
    coverage_df = published_df.groupBy(*RUN).agg(
        count("covered").alias("n_bands"),
        avg(col("covered").cast("int")).alias("covered_share"),
        avg(col("y_high") - col("y_low")).alias("mean_width"),
    )
    publish(coverage_df, f"{job_dir}/coverage")
    return published_df


def _read_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts_df = read_forecasts(spark, data_dir)
    return forecasts.add_actuals(
        forecasts_df, _read_sales_for_forecasts(forecasts_df, data_dir)
    )


def _read_sales_for_forecasts(
    forecasts_df: DataFrame, data_dir: str, days_earlier: Sequence[int] = (0,)
) -> DataFrame:
    """Read sales only for the forecast dates, offset by ``days_earlier``, to avoid a full scan."""
    dates = [
        day - timedelta(offset)
        for day in get_distinct_dates(forecasts_df)
        for offset in days_earlier
    ]
    return filter_on_dates(read_sales(forecasts_df.sparkSession, data_dir), dates)
