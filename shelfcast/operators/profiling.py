"""Summaries for a first look at a table."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnan,
    isnull,
    lit,
    percentile_approx,
    size,
    sort_array,
    stddev,
    stddev_samp,
    struct,
    try_divide,
)

from shelfcast.defaults import SERIES_KEYS
from shelfcast.operators.columns import column_names, named
from shelfcast.operators.filters import combine_summaries, split_label
from shelfcast.operators.quantiles import (
    QUARTILES,
    SKETCH_ACCURACY,
    Quantile,
    exact_quantiles,
)
from shelfcast.sources.storage import materialize

# How column types are called in reports. Any other type is text.
TYPE_CATEGORIES = {
    "bigint": "integer",
    "int": "integer",
    "double": "decimal",
    "date": "date",
}


def profile_table(df: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """The row count and the first and last date, of the table or of each group."""
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def compute_split_sizes(df: DataFrame, cutoff: date) -> DataFrame:
    """The `table_profile` of each ``side`` of a chronological split."""
    return profile_table(df, [split_label(cutoff).alias("side")])


def profile_split(sales: DataFrame, cutoff: date) -> DataFrame:
    """`split_sizes` plus each side's stores, items, series, and series the other side lacks."""
    series = profile_table(sales, [split_label(cutoff).alias("side"), *SERIES_KEYS])
    sides = series.withColumn(
        "n_sides", count("*").over(Window.partitionBy(*SERIES_KEYS))
    )
    return sides.groupBy("side").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        count_distinct("store_nbr").alias("n_stores"),
        count_distinct("item_nbr").alias("n_items"),
        count("*").alias("n_series"),
        count_if(col("n_sides") == 1).alias("n_own_series"),
    )


def unpivot_columns(df: DataFrame, label: str, amount: str) -> DataFrame:
    """Turn a one-row table on its side: a row per column, with its name and its value."""
    return df.unpivot([], [named(name) for name in df.columns], label, amount)


def count_nulls(df: DataFrame) -> list[Column]:
    """Aggregates that count each column's missing values under its own name. NaN is missing."""

    def missing(name: str, type_name: str) -> Column:
        is_null = named(name).isNull()
        return (
            is_null | isnan(named(name))
            if type_name in ("double", "float")
            else is_null
        )

    return [
        count_if(missing(name, type_name)).alias(name) for name, type_name in df.dtypes
    ]


def null_counts(df: DataFrame) -> DataFrame:
    """The missing values of each column, as ``column_name`` and ``n_null``."""
    return unpivot_columns(df.agg(*count_nulls(df)), "column_name", "n_null")


def profile_columns(df: DataFrame) -> DataFrame:
    """Each column's place, kind, and numbers of rows, nulls and distinct values."""
    columns = [
        struct(
            lit(name).alias("column_name"),
            lit(number).alias("column_no"),
            lit(TYPE_CATEGORIES.get(type_name, "text")).alias("kind"),
            count("*").alias("n_rows"),
            count_if(named(name).isNull()).alias("n_null"),
            count_distinct(named(name)).alias("n_distinct"),
        )
        for number, (name, type_name) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*columns).alias("columns")).select(inline("columns"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """How often each non-null value occurs, as ``n_rows``, most frequent first."""
    counts = df.dropna(subset=column).groupBy(column).agg(count("*").alias("n_rows"))
    return counts.orderBy(desc("n_rows"), column)


def collect_distinct_values(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Each group's sorted non-null ``values`` of a category column, and ``n_values``."""
    pairs = df.select(*by, column).distinct()
    lists = pairs.groupBy(*by).agg(sort_array(collect_list(column)).alias("values"))
    return lists.withColumn("n_values", size("values"))


def describe_numeric(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """``n_null``, ``count``, ``mean``, sample ``std``, ``min``, exact quartiles and ``max``."""
    moments = df.groupBy(*by).agg(
        count_if(isnull(column)).alias("n_null"),
        count(column).alias("count"),
        avg(column).alias("mean"),
        stddev_samp(column).alias("std"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    )
    counts = materialize(df.groupBy(*by, column).agg(count("*").alias("copies")))
    wanted = {name: Quantile(column, share) for name, share in QUARTILES.items()}
    quartiles = exact_quantiles(counts, by, wanted, copies=col("copies"))
    described = combine_summaries([moments, quartiles], by)
    return described.select(
        *by, "n_null", "count", "mean", "std", "min", *QUARTILES, "max"
    )


def approx_quartiles(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ``count``, ``min`` and ``max`` with quartiles from a small sketch, in one pass."""
    sketch = percentile_approx(column, list(QUARTILES.values()), SKETCH_ACCURACY)
    return df.groupBy(*by).agg(
        count(column).alias("count"),
        F.min(column).alias("min"),
        *[sketch[place].alias(name) for place, name in enumerate(QUARTILES)],
        F.max(column).alias("max"),
    )


def compute_feature_drift(
    train: DataFrame, test: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Each feature's mean on both sides, and their distance in training deviations as ``drift``."""

    def measure(df: DataFrame, **statistics: Callable[[Column], Column]) -> DataFrame:
        rows = [
            struct(
                lit(number).alias("feature_no"),
                lit(feature).alias("feature"),
                *[
                    statistic(named(column)).alias(name)
                    for name, statistic in statistics.items()
                ],
            )
            for number, (feature, column) in enumerate(
                zip(features, column_names(features)), 1
            )
        ]
        return df.agg(array(*rows).alias("rows")).select(inline("rows"))

    sides = measure(train, train_mean=avg, train_std=stddev), measure(
        test, test_mean=avg
    )
    drift = try_divide(col("test_mean") - col("train_mean"), "train_std")
    return combine_summaries(sides, ["feature_no", "feature"]).withColumn(
        "drift", drift
    )
