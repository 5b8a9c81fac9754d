"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, so it is used only
after a row count confirms that the input is small. Larger inputs are reduced to value counts and
range-partitioned, and only the partitions that contain a target rank are sorted.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    log1p,
    percentile,
    posexplode,
    sequence,
    signum,
    when,
)

from shelfcast.operators.filters import combine_summaries
from shelfcast.operators.ordering import preceding_weight, add_partition_offsets
from shelfcast.sources.storage import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Maximum input row count for which values may be held in a single task's memory.
MOST_ROWS_IN_MEMORY = 500_000

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000

# Histogram buckets per unit of ln(1 + |value|). Bucket width affects performance, not results.
BUCKETS_PER_UNIT = 32


class Quantile(NamedTuple):
    """The value at position ``share`` * (n - 1) among a column's n sorted non-null values.

    Fractional positions use linear interpolation.
    """

    column: str
    share: float


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    extra_aggs: Sequence[Column] = (),
    copies: Column | None = None,
) -> DataFrame:
    """Compute ``extra_aggs`` per group, followed by one column for each of the ``quantiles``.

    ``copies`` is each row's frequency weight and defaults to 1. ``df`` is scanned several times, so
    it should be materialized.
    """
    copies = lit(1) if copies is None else copies
    if df.count() <= MOST_ROWS_IN_MEMORY:
        percentile_aggs = [
            percentile(*quantile, copies).alias(name)
            for name, quantile in quantiles.items()
        ]
        return df.groupBy(*by).agg(*extra_aggs, *percentile_aggs)
    positions = {
        name: (column, prob * (col("total") - 1))
        for name, (column, prob) in quantiles.items()
    }
    quantiles_df = _select_by_rank(df, by, positions, copies)
    return (
        combine_summaries([df.groupBy(*by).agg(*extra_aggs), quantiles_df], by)
        if extra_aggs
        else quantiles_df
    )


def rolling_nearest_rank_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    probs: Mapping[str, Fraction],
    n_days: int,
) -> DataFrame:
    """Compute nearest-rank quantiles per group and ``date`` over the preceding ``n_days``.

    Each quantile is the value at 1-based rank ceil(probability * count). Only histogram bucket
    counts are exploded across the window. They identify the bucket containing each target rank, and
    only that bucket is ranked. ``df`` is scanned twice, so it should be materialized.
    """
    value = col("value")
    day_keys = [*by, "date"]
    bucket_keys = [*by, "date", "band"]
    bucket = signum(value) * floor(log1p(F.abs(value)) * BUCKETS_PER_UNIT)
    values_df = df.select(*day_keys, col(column).alias("value")).filter(
        isnotnull(value)
    )
    values_df = values_df.withColumn("band", bucket)
    offset = explode(sequence(lit(1), lit(n_days)))
    histogram_df = (
        values_df.groupBy(*bucket_keys)
        .count()
        .withColumn("offset", offset)
        .groupBy(*by, date_add("date", "offset").alias("target"), "band")
        .agg(F.sum("count").alias("size"))
    )
    target_window = Window.partitionBy(*by, "target")
    bucket_size = col("size")
    positions = [
        expr(f"({prob.numerator} * total - 1) div {prob.denominator} - before")
        for prob in probs.values()
    ]
    targets_df = materialize(
        histogram_df.withColumn("total", F.sum(bucket_size).over(target_window))
        .withColumn(
            "before",
            F.sum(bucket_size).over(target_window.orderBy("band")) - bucket_size,
        )
        .select("*", posexplode(array(*positions)).alias("share_no", "place"))
        .filter(col("place").between(0, bucket_size - 1))
        .withColumn("offset", offset)
        .withColumn("date", date_sub("target", "offset"))
        .select(*bucket_keys, "target", "share_no", "place")
    )
    counts_df = (
        values_df.join(targets_df, bucket_keys, "semi")
        .groupBy(*bucket_keys, "value")
        .count()
    )
    keys = [*by, "target", "share_no", "place"]
    candidates_df = materialize(
        counts_df.join(targets_df, bucket_keys).select(*keys, "value", "count")
    )
    rank_specs = {"found": ("value", col("place"))}
    ranked_df = _select_by_rank(candidates_df, keys, rank_specs, col("count"))
    pivot_aggs = [
        F.max(when(col("share_no") == index, col("found"))).alias(name)
        for index, name in enumerate(probs)
    ]
    return ranked_df.groupBy(*by, col("target").alias("date")).agg(*pivot_aggs)


def _select_by_rank(
    df: DataFrame,
    by: Sequence[str],
    rank_specs: Mapping[str, tuple[str, Column]],
    copies: Column,
) -> DataFrame:
    """Select the values at the given ranks in each group, interpolating fractional ranks.

    ``rank_specs`` maps each output name to a source column and a 0-based position expression, which
    may reference the ``total`` column.
    """
    columns = sorted({column for column, _ in rank_specs.values()})
    values = array(*[col(column).cast("double") for column in columns])
    keys = [*by, "column_no"]
    order_by = ["value"]
    weight = col("copies")
    counts_df = (
        df.select(
            *by, copies.alias("copies"), posexplode(values).alias("column_no", "value")
        )
        .filter(isnotnull("value"))
        .groupBy(*keys, "value")
        .agg(F.sum(weight).alias("copies"))
    )
    # Each position is null for rows from other source columns, so those rows never match it.
    positions = {
        name: when(col("column_no") == columns.index(column), position)
        for name, (column, position) in rank_specs.items()
    }
    partition_filters = [
        (ceil(position) >= col("slice_start")) & (floor(position) < col("slice_end"))
        for position in positions.values()
    ]

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(col("before") <= rank, col("value")))

    def interpolate(position: Column) -> Column:
        lower = value_at_rank(floor(position))
        upper = value_at_rank(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return (
        add_partition_offsets(counts_df, keys, order_by, weight)
        .filter(reduce(or_, partition_filters))
        .withColumn("before", preceding_weight(keys, order_by, weight))
        .groupBy(*by)
        .agg(
            *[interpolate(position).alias(name) for name, position in positions.items()]
        )
    )
