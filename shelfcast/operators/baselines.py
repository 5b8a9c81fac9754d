"""Baseline forecasts for benchmarking models. Scored rows have ``y_true`` and ``y_pred``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    create_map,
    datediff,
    desc,
    explode,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from shelfcast.defaults import SERIES_KEYS
from shelfcast.functions.dates import month_start
from shelfcast.operators.columns import with_costly_column
from shelfcast.operators.filters import (
    get_distinct_dates,
    filter_dates,
    filter_on_dates,
    split_by_time,
    split_label,
)
from shelfcast.operators.history import HISTORY_ROWS, add_lags
from shelfcast.operators.ordering import top_n_per_group, add_distributed_lag
from shelfcast.sources.storage import materialize


def weekday_profile(
    train: DataFrame, keys: Sequence[str], value_col: str = "units"
) -> DataFrame:
    """Aggregate ``value_col`` by keys and weekday into ``mean_units`` and ``n_values``."""
    return train.groupBy(*keys, F.weekday("date").alias("weekday")).agg(
        count(value_col).alias("n_values"), avg(value_col).alias("mean_units")
    )


def join_profile(
    df: DataFrame, profile: DataFrame, keys: Sequence[str], default: float = 0.0
) -> DataFrame:
    """Add ``y_pred``: the profile's mean for each row's keys and weekday, or ``default``."""
    joined = df.withColumn("weekday", F.weekday("date")).join(
        profile, [*keys, "weekday"], "left"
    )
    return joined.select(
        *df.columns, coalesce("mean_units", lit(default)).alias("y_pred")
    )


def weekday_baseline(
    df: DataFrame, keys: Sequence[str], cutoff: date, value_col: str = "units"
) -> DataFrame:
    """Predict rows on or after ``cutoff`` using the historical mean for their keys and weekday.

    The profile is materialized first so that Spark knows its size. For low-cardinality keys such
    as stores, Spark then broadcasts it, avoiding a skewed shuffle that would send all of a large
    store's rows to just seven tasks.
    """
    train, test = split_by_time(df, cutoff)
    profile = materialize(weekday_profile(train, keys, value_col))
    return join_profile(test, profile, keys).withColumnRenamed(value_col, "y_true")


def series_weekday_baseline(
    daily: DataFrame, keys: Sequence[str], cutoff: date
) -> DataFrame:
    """Compute `weekday_baseline` in one pass without a join, given one row per keys and date."""
    train_units = when(split_label(cutoff) == "train", col("units"))
    mean = avg(train_units).over(Window.partitionBy(*keys, F.weekday("date")))
    return _with_error_columns(
        filter_dates(daily.withColumn("mean", mean), cutoff), "mean"
    )


def monthly_weekday_baseline(
    daily: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Predict each daily row using `weekday_baseline` with the start of its month as ``cutoff``.

    A single expanding-window mean covers all cutoffs. ``unmatched`` flags rows without history.
    """
    calendar_df = daily.withColumns(
        {"weekday": F.weekday("date"), "cutoff": month_start("date")}
    )
    month_window = Window.partitionBy(*keys, "weekday").orderBy(unix_date("cutoff"))
    mean = avg("units").over(month_window.rangeBetween(Window.unboundedPreceding, -1))
    return _with_error_columns(calendar_df.withColumn("mean", mean), "mean")


def lag_baseline(
    daily: DataFrame, keys: Sequence[str], cutoff: date, lag: int = HISTORY_ROWS
) -> DataFrame:
    """Predict daily rows on or after ``cutoff`` using the series' units ``lag`` rows earlier.

    Rows without a lagged value are predicted as 0 and flagged as ``unmatched``. An existing lag
    column from `add_lags` is reused.
    """
    lagged = daily if f"lag_{lag}" in daily.columns else add_lags(daily, keys, [lag])
    return _with_error_columns(filter_dates(lagged, cutoff), f"lag_{lag}")


def booking_lag_baseline(
    sales: DataFrame,
    cutoff: date,
    lag: int = HISTORY_ROWS,
    store_days: DataFrame | None = None,
) -> DataFrame:
    """Predict each sales record on or after ``cutoff`` by its store's record ``lag`` rows earlier.

    Records are ordered by date, item and id within each store, so only the last ``lag`` before the
    cutoff are needed. Duplicates of a record beyond the first ``lag`` all predict their own value
    and are collapsed into one row; ``weight`` is the number of records a row represents. Pass
    ``store_days`` (one row per store and date with sales) to avoid scanning the history for each
    store's latest dates.
    """
    keys = ["store_nbr"]
    sort_cols = ["date", "item_nbr", "id"]
    train, test = split_by_time(sales.select(*keys, *sort_cols, "unit_sales"), cutoff)
    days = sales.select(*keys, "date").distinct() if store_days is None else store_days
    last_dates = top_n_per_group(
        split_by_time(days, cutoff)[0], keys, [desc("date")], lag
    )
    recent = filter_on_dates(train, get_distinct_dates(last_dates))
    lookback = top_n_per_group(recent, keys, [desc(c) for c in sort_cols], lag).drop(
        "row_no"
    )
    copies = col("copies")
    copy_no = col("copy_no")
    capped_df = (
        lookback.unionByName(test)
        .groupBy(*test.columns)
        .agg(count("*").alias("copies"))
        .withColumn("copy_no", explode(sequence(lit(1), least(copies, lit(lag + 1)))))
    )
    lagged = add_distributed_lag(
        capped_df, keys, [*sort_cols, "copy_no"], "unit_sales", lag, "earlier"
    )
    return filter_dates(lagged, cutoff).select(
        *keys,
        *sort_cols,
        col("unit_sales").alias("y_true"),
        coalesce("earlier", lit(0.0)).alias("y_pred"),
        when(copy_no > lag, copies - lag).otherwise(1).alias("weight"),
    )


def croston(
    daily: DataFrame, keys: Sequence[str] = SERIES_KEYS, alpha: float = 0.1
) -> DataFrame:
    """Apply Croston's method, smoothing demand sizes and inter-demand intervals separately.

    ``daily_forecast`` is the smoothed size divided by the smoothed interval, which is initialized
    to 1. Series with no demand are omitted. Exponential smoothing is computed as a weighted sum in
    which each value decays by ``1 - alpha`` per later observation, so no iteration is needed.
    """
    newest_first = Window.partitionBy(*keys).orderBy(desc("date"))
    demands = daily.filter(col("units") > 0).withColumns(
        {
            "waited": datediff("date", lead("date").over(newest_first)),
            "n_later": row_number().over(newest_first) - 1,
        }
    )
    weight = when(isnull("waited"), 1.0).otherwise(alpha) * F.pow(
        1.0 - alpha, "n_later"
    )
    size = F.sum(weight * col("units"))
    interval = F.sum(weight * coalesce("waited", lit(1)))
    return demands.groupBy(*keys).agg(
        count("*").alias("n_demands"),
        F.max("date").alias("last_demand"),
        size.alias("demand_size"),
        interval.alias("demand_interval"),
        (size / interval).alias("daily_forecast"),
    )


def intermittent_holdout(
    vectors: DataFrame, n_days: int, min_interval: float, alpha: float = 0.1
) -> DataFrame:
    """Backtest three methods on the last ``n_days`` of each intermittent series.

    ``vectors`` is the output of `build_series_vectors`. A series qualifies if it has at least seven
    training days (``n_train``), at least one of them with demand (``n_demands``), and an average
    demand interval of at least ``min_interval`` days. Returns one row per holdout day and
    ``method``: "croston", "weekday_mean" and "lag_7". No shuffle is needed.
    """
    values = col("values")
    n_train = col("n_train")
    day_index = col("place")
    train = F.slice(values, 1, n_train)

    def weekday_mean(weekday: Column) -> Column:
        days = sequence(weekday, n_train - 1, lit(7))
        return aggregate(days, lit(0.0), lambda acc, day: acc + values[day]) / F.size(
            days
        )

    def build_state(day: Column, size: Column, interval: Column) -> Column:
        return struct(day.alias("day"), size.alias("size"), interval.alias("interval"))

    def update_state(state: Column, day: Column) -> Column:
        size = (1 - alpha) * state["size"] + alpha * values[day]
        return build_state(
            day, size, (1 - alpha) * state["interval"] + alpha * (day - state["day"])
        )

    first_demand_day = col("demands")[0]
    n_demands = F.size("demands")
    rate = aggregate(
        F.slice("demands", 2, n_demands),
        build_state(first_demand_day, values[first_demand_day], lit(1.0)),
        update_state,
        lambda state: state["size"] / state["interval"],
    )
    eligible_df = vectors.withColumn("n_train", F.size(values) - n_days).filter(
        n_train >= 7
    )
    demand_days = F.filter(sequence(lit(0), n_train - 1), lambda day: values[day] > 0)
    fitted = (
        with_costly_column(eligible_df, "demands", demand_days)
        .filter(try_divide(n_train, n_demands) >= min_interval)
        .withColumns(
            {"rate": rate, "means": transform(lit(list(range(7))), weekday_mean)}
        )
        .withColumn("place", explode(sequence(n_train, n_train + n_days - 1)))
    )
    predictions_by_method = create_map(
        *(lit("croston"), "rate"),
        *(lit("weekday_mean"), col("means")[day_index % 7]),
        *(lit("lag_7"), values[day_index - 7]),
    )
    return fitted.select(
        *SERIES_KEYS,
        n_train.cast("bigint"),
        n_demands.cast("bigint").alias("n_demands"),
        values[day_index].alias("y_true"),
        explode(predictions_by_method).alias("method", "y_pred"),
    )


def _with_error_columns(df: DataFrame, pred_col: str) -> DataFrame:
    output_cols = {
        "y_pred": coalesce(pred_col, lit(0.0)),
        "unmatched": isnull(pred_col),
    }
    return (
        df.withColumns(output_cols).withColumnRenamed("units", "y_true").drop(pred_col)
    )
