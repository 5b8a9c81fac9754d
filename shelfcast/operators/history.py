"""Lag and rolling-window features. Inputs have one row per series and date.

To avoid target leakage, a row's features never use units from its own date or later.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from math import inf
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    element_at,
    first,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode_outer,
    row_number,
    shiftright,
    size,
    sort_array,
    transform,
    try_element_at,
    unix_date,
    when,
)

from shelfcast.defaults import SEQUENCE_DAYS, SERIES_KEYS
from shelfcast.operators.columns import fill_missing, with_costly_column
from shelfcast.operators.filters import split_by_time
from shelfcast.operators.series import date_ordered_window

# The standard history features and their lookback in rows.
HISTORY_FEATURES = ("lag_1", "lag_7", "roll_mean_7")
HISTORY_ROWS = 7

# A value is an outlier if it exceeds its threshold by more than this tolerance.
OUTLIER_TOLERANCE = 1e-9


def add_lags(
    daily: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    lags: Sequence[int] = (1, HISTORY_ROWS),
) -> DataFrame:
    """Add ``lag_<k>``, the units k rows earlier, or null if there is no such row."""
    window = date_ordered_window(keys)
    return daily.withColumns({f"lag_{k}": lag("units", k).over(window) for k in lags})


def add_rolling_mean(
    daily: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = HISTORY_ROWS
) -> DataFrame:
    """Add ``roll_mean_<n>``, the mean units of the previous n rows; null until all n exist."""
    window = date_ordered_window(keys)
    lags = [lag("units", k).over(window) for k in range(n, 0, -1)]
    return daily.withColumn(f"roll_mean_{n}", reduce(add, lags) / n)


def add_history_features(
    daily: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add row-based `HISTORY_FEATURES`, filling with 0 where the history is too short."""
    return fill_missing(add_rolling_mean(add_lags(daily, keys), keys), HISTORY_FEATURES)


def add_calendar_history_features(
    daily: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add `HISTORY_FEATURES` based on calendar days, treating missing days as zero sales.

    Equivalent to `add_history_features` on the densified series, without generating missing rows.
    """
    day = col("day_no")
    window = Window.partitionBy(*keys).orderBy(day)

    def sum_units_between(start: int, end: int) -> Column:
        return coalesce(F.sum("units").over(window.rangeBetween(start, end)), lit(0.0))

    has_full_week = day - first(day).over(window) >= HISTORY_ROWS
    week_mean = sum_units_between(-HISTORY_ROWS, -1) / HISTORY_ROWS
    features = {
        "lag_1": sum_units_between(-1, -1),
        "lag_7": sum_units_between(-HISTORY_ROWS, -HISTORY_ROWS),
        "roll_mean_7": when(has_full_week, week_mean).otherwise(0.0),
    }
    return (
        daily.withColumn("day_no", unix_date("date"))
        .withColumns(features)
        .drop("day_no")
    )


def next_step_history_features(recent_units: Column) -> dict[str, Column]:
    """Return the next time step's `HISTORY_FEATURES` from an array of units, oldest first."""
    has_full_week = size(recent_units) >= HISTORY_ROWS
    last_week = [element_at(recent_units, -k) for k in range(HISTORY_ROWS, 0, -1)]
    return {
        "lag_1": coalesce(try_element_at(recent_units, lit(-1)), lit(0.0)),
        "lag_7": when(has_full_week, last_week[0]).otherwise(0.0),
        "roll_mean_7": when(
            has_full_week, reduce(add, last_week) / HISTORY_ROWS
        ).otherwise(0.0),
    }


def cap_outliers(
    daily: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    n_rows: int = 28,
    n_mads: float = 5.0,
) -> DataFrame:
    """Flag and cap high outliers using a rolling median and median absolute deviation (MAD).

    ``usual_units`` is the median of the previous ``n_rows`` rows, and ``peak_limit`` is that
    median plus ``n_mads * max(MAD, 1)``. Both are null until there are seven preceding rows.
    ``is_peak`` flags units above the limit. ``damped_units`` caps them at the limit unless the
    row is on promotion.
    """
    window = date_ordered_window(keys)
    n_known = col("n_known")
    rolling_median = col("usual_units")
    threshold = col("peak_limit")

    def pad_and_sort(values: Column) -> Column:
        # Spark avoids boxing only when sorting ascending on an array with non-nullable elements.
        return sort_array(concat(values, array_repeat(lit(inf), n_rows - size(values))))

    def median(sorted_values: Column) -> Column:
        lower, upper = (
            get(sorted_values, shiftright(n, 1)) for n in (n_known - 1, n_known)
        )
        return (lower + upper) / 2

    n_preceding = least(row_number().over(window) - 1, lit(n_rows))
    preceding_units = collect_list("units").over(window.rowsBetween(-n_rows, -1))
    with_stats = (
        daily.withColumns({"earlier": preceding_units, "n_known": n_preceding})
        .withColumn("n_known", when(n_known >= HISTORY_ROWS, n_known))
        .transform(with_costly_column, "ranked", pad_and_sort(col("earlier")))
        .withColumn("usual_units", median(col("ranked")))
        .transform(_add_median_abs_deviation, n_rows)
    )
    # Binary search cannot find the values nearest an infinite median, so sort the deviations.
    deviations = pad_and_sort(
        transform("earlier", lambda units: F.abs(units - rolling_median))
    )
    mad = when(F.abs(rolling_median) == inf, median(deviations)).otherwise(
        col("median_distance")
    )
    with_threshold = with_stats.withColumn(
        "peak_limit", rolling_median + n_mads * greatest(mad, lit(1.0))
    )
    is_outlier = (col("units") - threshold > OUTLIER_TOLERANCE).eqNullSafe(True)
    capped_units = when(is_outlier & ~col("onpromotion"), threshold).otherwise(
        col("units")
    )
    return with_threshold.select(
        *daily.columns,
        rolling_median,
        threshold,
        is_outlier.alias("is_peak"),
        capped_units.alias("damped_units"),
    )


def difference(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``units_change``, the first difference of units; null on a series' first row."""
    previous = lag("units").over(date_ordered_window(keys))
    return daily.withColumn("units_change", col("units") - previous)


def make_sequences(
    vectors: DataFrame, keys: Sequence[str] = SERIES_KEYS, window: int = SEQUENCE_DAYS
) -> DataFrame:
    """Build sliding-window sequences from the output of `build_series_vectors`.

    Each row has a ``target_date``, the previous ``window`` days as ``inputs`` (oldest first), and
    the ``target`` value.
    """
    position = col("position")
    exploded = vectors.select(
        "*", posexplode_outer("values").alias("position", "target")
    )
    return exploded.filter(position >= window).select(
        *keys,
        date_add("first_date", position).alias("target_date"),
        F.slice("values", position - window + 1, window).alias("inputs"),
        "target",
    )


def split_sequences(sequences: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split by target date. The inputs of a test sequence may precede the cutoff."""
    return split_by_time(sequences, cutoff, "target_date")


def _add_median_abs_deviation(df: DataFrame, n_rows: int) -> DataFrame:
    """Add ``median_distance``, the MAD of the first ``n_known`` values in ``ranked``.

    The half of the values closest to the median (``usual_units``) is contiguous in the sorted
    array, so a binary search finds its ``start`` index without sorting the deviations.
    """
    median = col("usual_units")
    start = col("start")
    half = col("half")

    def distance_below(index: Column) -> Column:
        return median - get("ranked", index)

    def distance_above(index: Column) -> Column:
        return get("ranked", index) - median

    df = df.withColumns({"start": lit(0), "half": shiftright(col("n_known") + 1, 1)})
    for power in reversed(range((n_rows // 2).bit_length())):
        candidate = start + (2**power - 1)
        is_too_low = distance_below(candidate) > distance_above(candidate + half)
        df = df.withColumn("start", when(is_too_low, start + 2**power).otherwise(start))
    max_inside = greatest(distance_below(start), distance_above(start + half - 1))
    min_outside = least(distance_below(start - 1), distance_above(start + half))
    upper = when(2 * half == col("n_known"), min_outside).otherwise(max_inside)
    return df.withColumn("median_distance", (max_inside + upper) / 2)
