"""Ordered computations that scale to groups of any size.

A plain window function processes each group in a single task. That is fine for a daily series,
which has at most one row per date, but not for all rows of a store or a run. These operators
range-partition the data by sort order into roughly equal partitions, compute within each
partition, and combine the results using only a few rows per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from shelfcast.sources.storage import materialize

SortOrder = Sequence[Column | str]

RANGE_PARTITION_COL = "slice_no"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, output: str = "row_no"
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output``.

    Spark limits each input partition to ``n`` rows per group before the shuffle, as long as
    ``n`` is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output, row_number).filter(col(output) <= n)


def preview(
    df: DataFrame, order: Sequence[str], n: int, tail: bool = False
) -> DataFrame:
    """Return the first ``n`` rows, or the last ``n`` if ``tail`` is set, in ascending order."""
    direction = desc if tail else asc
    return df.orderBy(*map(direction, order)).limit(n).orderBy(*order)


def head_and_tail_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first and last ``n`` rows of each group, with ``row_no`` and ``n_rows``.

    Rows in both the head and the tail appear only once.
    """
    group_counts = df.groupBy(*keys).agg(count("*").alias("n_rows"))
    position = col("row_no")
    head = top_n_per_group(df, keys, order, n)
    tail = top_n_per_group(df, keys, [desc(name) for name in order], n).withColumn(
        "row_no", -position
    )
    row_no = when(position > 0, position).otherwise(col("n_rows") + position + 1)
    head_and_tail = head.unionByName(tail).join(group_counts, list(keys))
    return head_and_tail.filter((position > 0) | (row_no > n)).withColumn(
        "row_no", row_no
    )


def add_partition_offsets(
    df: DataFrame, keys: Sequence[str], order: SortOrder, weight: Column
) -> DataFrame:
    """Range-partition the rows and add each partition's weight offsets within its group.

    Adds the group's ``total`` weight and the cumulative weight at the partition boundaries as
    ``slice_start`` and ``slice_end``. Whole partitions may be filtered out before applying
    `preceding_weight`.
    """
    partitioned = _range_partition(df, keys, order)
    group_window = Window.partitionBy(*keys)
    end_offset = F.sum("weight").over(group_window.orderBy(RANGE_PARTITION_COL))
    offsets = (
        partitioned.groupBy(*keys, RANGE_PARTITION_COL)
        .agg(F.sum(weight).alias("weight"))
        .select(
            struct(*keys, RANGE_PARTITION_COL).alias("slice_key"),
            (end_offset - col("weight")).alias("slice_start"),
            end_offset.alias("slice_end"),
            F.sum("weight").over(group_window).alias("total"),
        )
    )
    return partitioned.join(
        offsets, struct(*keys, RANGE_PARTITION_COL) == col("slice_key")
    ).drop("slice_key")


def preceding_weight(keys: Sequence[str], order: SortOrder, weight: Column) -> Column:
    """Return the total weight of the group's preceding rows. Requires `add_partition_offsets`."""
    window = Window.partitionBy(RANGE_PARTITION_COL, *keys).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return col("slice_start") + F.sum(weight).over(window) - weight


def add_running_total(
    df: DataFrame, keys: Sequence[str], order: SortOrder, weight: Column
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``weight``, and the group's ``total``."""
    with_offsets = add_partition_offsets(df, keys, order, weight)
    totals = with_offsets.withColumn("before", preceding_weight(keys, order, weight))
    return totals.drop(RANGE_PARTITION_COL, "slice_start", "slice_end")


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output: str = "row_no"
) -> DataFrame:
    """Add row numbers within each group, starting at 1."""
    running_counts = add_running_total(df, keys, order, lit(1))
    return running_counts.withColumn(output, col("before") + 1).drop("before", "total")


def order_series(
    df: DataFrame, keys: Sequence[str], tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Sort by series and date, and add a per-series ``row_no``. Scales to series of any size."""
    return add_row_numbers(df, keys, ["date", *tiebreakers]).orderBy(*keys, "row_no")


def add_distributed_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: str,
    offset: int,
    output: str,
) -> DataFrame:
    """Add ``value`` lagged by ``offset`` rows within the group, or null if there is no such row.

    Most lags resolve within their own partition. A partition's first ``offset`` rows need only the
    boundary rows, because every row up to ``offset`` positions before them is also a boundary row.
    """
    partition_window = Window.partitionBy(RANGE_PARTITION_COL, *keys).orderBy(*order)
    lagged = _range_partition(df, keys, order).withColumns(
        {
            output: lag(value, offset).over(partition_window),
            "place": F.row_number().over(partition_window),
            "at_end": lead(RANGE_PARTITION_COL, offset).over(partition_window).isNull(),
        }
    )
    at_start = col("place") <= offset
    group_window = Window.partitionBy(*keys).orderBy(RANGE_PARTITION_COL, "place")
    boundary_rows = lagged.filter(at_start | col("at_end"))
    start_rows = boundary_rows.withColumn(
        output, lag(value, offset).over(group_window)
    ).filter(at_start)
    return lagged.filter(~at_start).unionByName(start_rows).select(*df.columns, output)


def _range_partition(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep partition IDs stable across reads.
    partitioned = df.repartitionByRange(*keys, *order)
    return materialize(
        partitioned.withColumn(RANGE_PARTITION_COL, spark_partition_id())
    )
