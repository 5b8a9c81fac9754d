"""Jobs that build sales time series and analyse seasonality, promotions and autocorrelation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from shelfcast.defaults import MAX_LAG, SERIES_KEYS
from shelfcast.operators import patterns, series
from shelfcast.operators.cleaning import clean
from shelfcast.operators.filters import get_date_range
from shelfcast.operators.history import difference
from shelfcast.operators.lookups import filter_known_families
from shelfcast.operators.profiling import approx_quartiles
from shelfcast.sources.tables import read_items, read_sales


def build_level_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily series at the store, store-family and store-item levels."""
    return series.build_series(read_sales(spark, data_dir), read_items(spark, data_dir))


def dense_family_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily sales per family, zero-filled over the full date range of the sales table."""
    sales_df = read_sales(spark, data_dir)
    totals_df = series.aggregate_family_totals(sales_df, read_items(spark, data_dir))
    return series.densify_calendar(
        totals_df, ["family"], {"units": 0.0}, *get_date_range(sales_df)
    )


def densify_item_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing dates with zero sales within each series' own date range."""
    daily_df = series.day_rows(read_sales(spark, data_dir))
    return series.densify_calendar(
        daily_df, SERIES_KEYS, {"units": 0.0, "onpromotion": False}
    )


def daily_total_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales per date and add the change from the previous trading day."""
    return difference(
        series.daily_totals(read_sales(spark, data_dir)).drop("promo_rows")
    )


def weekday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cleaned sales per weekday to show weekly seasonality."""
    return patterns.sum_units_by_weekday(read_sales(spark, data_dir))


def promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean sales with and without promotion."""
    return patterns.compute_promotion_means(read_sales(spark, data_dir))


def promo_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean sales with and without promotion on each weekday."""
    weekday = F.weekday("date").alias("weekday")
    return patterns.compute_promotion_means(read_sales(spark, data_dir), [weekday])


def promo_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean sales with and without promotion in each family.

    Sales are pre-aggregated by item to avoid shuffling raw records for the catalogue join.
    """
    item_means_df = patterns.compute_promotion_means(
        read_sales(spark, data_dir), ["item_nbr"]
    )
    with_family_df = filter_known_families(item_means_df, read_items(spark, data_dir))
    return patterns.rollup_promotion_means(with_family_df, ["family"])


def promo_uplift_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uplift in units per promotion day within each series, aggregated by family.

    Raw means overstate uplift if best sellers are promoted most often, so each promotion day is
    compared with the non-promotion mean of the same store and item.
    """
    daily_df = series.day_rows(read_sales(spark, data_dir), series.BY_ITEM)
    series_uplift_df = patterns.compute_series_uplift(daily_df)
    n_promo_days = F.sum("promo_days")
    promo_mean = F.sum(col("promo_days") * col("promo_mean")) / n_promo_days
    regular_mean = F.sum(col("promo_days") * col("regular_mean")) / n_promo_days
    return (
        filter_known_families(series_uplift_df, read_items(spark, data_dir))
        .groupBy("family")
        .agg(
            count("*").alias("n_series"),
            n_promo_days.alias("promo_days"),
            regular_mean.alias("regular_units"),
            (promo_mean - regular_mean).alias("uplift_units"),
            try_divide(promo_mean, regular_mean).alias("uplift_ratio"),
        )
    )


def approx_family_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of cleaned unit sales per family and promotion flag, in one pass."""
    non_null_df = read_sales(spark, data_dir).dropna(subset="unit_sales")
    sales_df = filter_known_families(clean(non_null_df), read_items(spark, data_dir))
    group_cols = ["family", "onpromotion"]
    stat_cols = [f"units_{stat}" for stat in ("min", "p25", "p50", "p75", "max")]
    return approx_quartiles(sales_df, "unit_sales", group_cols).toDF(
        *group_cols, "n_values", *stat_cols
    )


def intermittency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series' intermittency and variability to choose a forecast level and method."""
    return patterns.compute_intermittency(series.day_rows(read_sales(spark, data_dir)))


def daily_total_autocorrelation(
    spark: SparkSession, data_dir: str, *, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute the autocorrelation of the differenced daily total to identify significant lags."""
    totals_df = series.daily_totals(read_sales(spark, data_dir))
    return patterns.compute_differenced_autocorrelation(totals_df, [], max_lag)


def item_series_autocorrelation(
    spark: SparkSession, data_dir: str, *, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute the autocorrelation of every differenced series that is long enough for all lags."""
    daily_df = series.day_rows(read_sales(spark, data_dir))
    return patterns.compute_differenced_autocorrelation(
        daily_df, SERIES_KEYS, max_lag, min_changes=max_lag + 1
    )
