"""Demand patterns: weekly seasonality, promotions, intermittency and autocorrelation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    posexplode,
    size,
    sqrt,
    stddev_samp,
    transform,
    try_divide,
    weekday,
    when,
)

from shelfcast.defaults import MAX_LAG, SERIES_KEYS
from shelfcast.functions.dates import weekday_label
from shelfcast.functions.sales import demand
from shelfcast.operators.cleaning import clean
from shelfcast.operators.history import difference
from shelfcast.operators.series import collect_days

# Two-sided 95% critical value of the standard normal distribution.
Z_95 = 1.959964

# Autocorrelations this close to zero are floating-point noise and are reported as 0.
NEGLIGIBLE_ACF = 1e-9


def sum_units_by_weekday(sales: DataFrame) -> DataFrame:
    """Compute total ``units`` and ``n_rows`` per weekday. Returns and null units count as 0."""
    totals = sales.groupBy(weekday("date").alias("weekday")).agg(
        F.sum(demand()).alias("units"), count("*").alias("n_rows")
    )
    weekday_name = weekday_label(col("weekday")).alias("weekday_name")
    return totals.select("weekday", weekday_name, "units", "n_rows")


def compute_promotion_means(
    sales: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute the mean units per cleaned sales record, with and without promotion.

    These are raw means, not a causal uplift estimate: promoted items differ from other items.
    """
    return (
        clean(sales)
        .groupBy(*by, "onpromotion")
        .agg(
            count("*").alias("n_rows"),
            count("unit_sales").alias("n_values"),
            avg("unit_sales").alias("mean_units"),
        )
    )


def rollup_promotion_means(means: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up `compute_promotion_means` output to the coarser ``by`` grain with weighted means."""
    return means.groupBy(*by, "onpromotion").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_values").alias("n_values"),
        (F.sum(col("mean_units") * col("n_values")) / F.sum("n_values")).alias(
            "mean_units"
        ),
    )


def compute_series_uplift(
    daily: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute each series' ``promo_days`` and its mean units on promotion and regular days.

    Series that lack either promotion days or regular days are dropped.
    """
    units = col("units")
    on_promotion = col("onpromotion")
    means = daily.groupBy(*keys).agg(
        count_if(on_promotion).alias("promo_days"),
        avg(when(on_promotion, units)).alias("promo_mean"),
        avg(when(~on_promotion, units)).alias("regular_mean"),
    )
    return means.dropna(subset=["promo_mean", "regular_mean"])


def compute_intermittency(
    daily: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute each series' demand frequency and the size and variability of its nonzero demand."""
    demand_size = when(col("units") > 0, col("units"))
    demand_date = when(col("units") > 0, col("date"))
    span_days = (datediff(F.max("date"), F.min("date")) + 1).cast("bigint")
    demand_span = datediff(F.max(demand_date), F.min(demand_date))
    return daily.groupBy(*keys).agg(
        span_days.alias("span_days"),
        count(demand_size).alias("demand_days"),
        (1 - count(demand_size) / span_days).alias("zero_share"),
        try_divide(demand_span, count(demand_size) - 1).alias("mean_interval"),
        avg(demand_size).alias("mean_size"),
        F.max(demand_size).alias("peak_size"),
        (stddev_samp(demand_size) / avg(demand_size)).alias("size_cv"),
    )


def compute_autocorrelation(
    daily: DataFrame,
    keys: Sequence[str],
    value: str,
    max_lag: int = MAX_LAG,
    min_values: int = 1,
) -> DataFrame:
    """Compute each series' ``acf`` at every ``lag_no``, with Bartlett's 95% confidence ``band``.

    Lags count rows, not days. Series with fewer than ``min_values`` values are dropped, and a
    constant series yields nulls. Uses the standard sample estimator: the sum of lagged products of
    deviations from the series mean, divided by the total sum of squares.
    """
    values = col("values")
    n_values = col("n_values")
    series = (
        collect_days(daily.dropna(subset=value), keys, [value])
        .select(
            *keys, col("days")[value].alias("values"), size("days").alias("n_values")
        )
        .filter(n_values >= min_values)
        .withColumn(
            "mean", aggregate(values, lit(0.0), lambda acc, x: acc + x) / n_values
        )
        .withColumn("varies", array_min(values) < array_max(values))
    )
    lagged_products = [
        expr(f"sum((current - mean) * (get(`values`, position - {lag}) - mean))")
        for lag in range(max_lag + 1)
    ]
    sums = (
        series.select("*", posexplode(values).alias("position", "current"))
        .groupBy(*keys, "n_values", "varies")
        .agg(array(*lagged_products).alias("sums"))
    )
    sum_of_squares = when(col("varies"), col("sums")[0])
    acfs = transform(
        F.slice("sums", 1, n_values), lambda total: try_divide(total, sum_of_squares)
    )
    lags = sums.withColumn("acfs", acfs).select(
        "*", posexplode("acfs").alias("lag_no", "acf")
    )
    acf, lag_no = col("acf"), col("lag_no")
    prior_acf_sum_sq = aggregate(
        F.slice("acfs", 2, lag_no - 1), lit(0.0), lambda acc, r: acc + r * r
    )
    band = when(lag_no == 0, 0.0).otherwise(
        Z_95 * sqrt((1 + 2 * prior_acf_sum_sq) / n_values)
    )
    return lags.select(
        *keys,
        lag_no,
        n_values.cast("bigint"),
        when(F.abs(acf) <= NEGLIGIBLE_ACF, 0.0).otherwise(acf).alias("acf"),
        when(acf.isNotNull(), band).alias("band"),
    )


def compute_differenced_autocorrelation(
    daily: DataFrame, keys: Sequence[str], max_lag: int = MAX_LAG, min_changes: int = 1
) -> DataFrame:
    """Compute the autocorrelation of each series' first differences, counted in ``n_diffs``.

    Differencing prevents a trend from inflating the autocorrelation.
    """
    acf = compute_autocorrelation(
        difference(daily, keys), keys, "units_change", max_lag, min_changes
    )
    return acf.withColumnRenamed("n_values", "n_diffs")
