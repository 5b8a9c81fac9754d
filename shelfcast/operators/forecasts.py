"""Join issued forecasts to actual sales and select the planner's forecast window."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    date_add,
    dense_rank,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from shelfcast.defaults import HORIZON, MAX_HORIZON, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.operators.filters import filter_dates
from shelfcast.operators.ordering import top_n_per_group
from shelfcast.operators.quantiles import rolling_nearest_rank_quantiles
from shelfcast.operators.series import daily_totals
from shelfcast.sources.storage import materialize

# Number of rows in the forecast preview saved with a run.
FORECAST_PREVIEW_ROWS = 200

# An actual value within this distance of its prediction interval still counts as covered.
INTERVAL_TOLERANCE = 1e-9


def add_actuals(
    forecasts: DataFrame,
    sales: DataFrame,
    output: str = "y_true",
    days_earlier: int = 0,
    default: float | None = 0.0,
) -> DataFrame:
    """Add the units sold for each forecast's store and item on its date minus ``days_earlier``.

    All of ``sales`` is aggregated and shuffled, so filter it to the relevant dates first.
    """
    actuals = daily_totals(sales, SERIES_KEYS).select(
        *SERIES_KEYS,
        date_add("date", days_earlier).alias("date"),
        col("units").alias(output),
    )
    joined = forecasts.join(actuals, list(SERIES_DAY_KEYS), "left")
    return joined.select(
        *forecasts.columns, coalesce(output, lit(default)).alias(output)
    )


def validate_horizon(horizon: int) -> None:
    """Raise ``ValueError`` unless ``horizon`` is between 1 and `MAX_HORIZON`."""
    if not 1 <= horizon <= MAX_HORIZON:
        raise ValueError(f"horizon must be from 1 to {MAX_HORIZON}, not {horizon}")


def select_forecast_window(
    scored: DataFrame, keys: Sequence[str], start: date, horizon: int = HORIZON
) -> DataFrame:
    """Return each series' first ``horizon`` rows (not calendar days) on or after ``start``."""
    validate_horizon(horizon)
    return top_n_per_group(filter_dates(scored, start), keys, ["date"], horizon).drop(
        "row_no"
    )


def summarize_forecast_windows(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each window's date range, length, total (whole units) and mean (two decimals)."""
    return windows.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("n_days"),
        F.sum("y_pred").try_cast("bigint").alias("total_forecast"),
        bround(avg("y_pred"), 2).alias("mean_forecast"),
    )


def preview_forecasts(
    scored: DataFrame, by: Sequence[str] = (), n: int = FORECAST_PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` distinct rows by store, item and date, numbered in ``row_no``.

    Each task keeps only its first ``n`` store-item-date keys before deduplication.
    """
    rank = dense_rank().over(Window.partitionBy(*by).orderBy(*SERIES_DAY_KEYS))
    return scored.withColumn("row_no", rank).filter(col("row_no") <= n).distinct()


def add_prediction_intervals(
    scored: DataFrame, by: Sequence[str], n_days: int, coverage: float, min_history: int
) -> DataFrame:
    """Add ``n_history``, the interval bounds ``y_low`` and ``y_high``, and a ``covered`` flag.

    The interval spans the central ``coverage`` fraction of the group's residuals over the previous
    ``n_days``, each divided by ``max(y_pred, 1)``. Bounds are clipped at 0 and are null with fewer
    than ``min_history`` residuals. Quantiles are exact regardless of the number of residuals.
    ``scored`` is read several times, so it should be materialized.
    """
    group_date_keys = [*by, "date"]
    scale = greatest("y_pred", lit(1.0))
    following_dates = explode(sequence(date_add("date", 1), date_add("date", n_days)))
    residual = (col("y_true") - col("y_pred")) / scale
    residuals = scored.select(*group_date_keys, residual.alias("residual"))
    tail = (1 - Fraction(str(coverage))) / 2
    quantiles = rolling_nearest_rank_quantiles(
        residuals, by, "residual", {"low": tail, "high": 1 - tail}, n_days
    )
    daily_counts = (
        scored.groupBy(*group_date_keys).count().withColumn("date", following_dates)
    )
    history_counts = daily_counts.groupBy(*group_date_keys).agg(
        F.sum("count").alias("n_history")
    )
    low, high = (
        when(
            col("n_history") >= min_history,
            greatest(col("y_pred") + scale * col(bound), lit(0.0)),
        )
        for bound in ("low", "high")
    )
    return scored.join(
        materialize(quantiles.join(history_counts, group_date_keys)),
        group_date_keys,
        "left",
    ).select(
        *scored.columns,
        coalesce("n_history", lit(0)).alias("n_history"),
        low.alias("y_low"),
        high.alias("y_high"),
        col("y_true")
        .between(low - INTERVAL_TOLERANCE, high + INTERVAL_TOLERANCE)
        .alias("covered"),
    )
