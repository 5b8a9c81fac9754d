"""Repartitioning that scales the number of shuffle tasks with the input size.

Sales data compresses so well that a typical shuffle partition expands to many millions of rows,
and with a fixed partition count every task grows with the table.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    isnull,
    lit,
    spark_partition_id,
    xxhash64,
)

from shelfcast.defaults import SEED
from shelfcast.sources.storage import estimate_input_bytes

# Target task size, in sales records and in the roughly equivalent Parquet bytes.
ROWS_PER_TASK = 800_000
INPUT_BYTES_PER_TASK = 4 << 20

# By default, Spark writes shuffle output directly to disk only for up to this many partitions.
UNBUFFERED_TASKS_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
UNBUFFERED_TASKS = 200

# Maximum input split size for tasks that must buffer their rows for a shuffle.
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 16 << 20

# Maximum number of rows a map task may buffer, at about 80 bytes each.
MOST_BUFFERED_ROWS = 8_000_000

# Fraction of rows sampled to size the tasks. Affects performance only, never the result.
PROBE_SHARE = 0.001

# A key is hot if it has more rows than this, about half the target task size.
HOT_KEY_ROWS = 400_000

# Column in which `repartition_by_period` stores each row's target partition ID.
TASK = "task_no"


def spread(df: DataFrame, keys: Sequence[str], in_ranges: bool = False) -> DataFrame:
    """Repartition on ``keys`` into bounded-size partitions, by hash or, if ``in_ranges``, by range.

    If the input needs at most one task per core, Spark chooses the number of partitions.
    A very large input lowers the session's `SPLIT_SETTING`, unless it is already set.
    """
    return _shuffled(df, keys, in_ranges, _task_count(df))


def repartition_by_period(
    df: DataFrame,
    keys: Sequence[str],
    period: Column,
    estimate_rows: Callable[[], Mapping[int, float]],
) -> DataFrame:
    """Range-partition by time like `spread`, but skip Spark's sampling pass over a large input.

    ``period`` maps the first key to a period number, such as a month, and ``estimate_rows``
    returns the estimated row count per period. A hash of the remaining keys splits a large period
    across partitions. Grouping by ``keys`` and the added `TASK` column needs no further shuffle.
    """
    n_tasks = _task_count(df)
    rows_per_period = estimate_rows() if n_tasks and len(keys) > 1 else None
    if not rows_per_period:
        return spread(df, keys, in_ranges=True).withColumn(TASK, lit(0))
    spans = []
    start = 0.0
    rows_per_task = sum(rows_per_period.values()) / n_tasks
    for period_id in sorted(rows_per_period):
        width = rows_per_period[period_id] / rows_per_task
        spans += [lit(period_id), lit([start, width])]
        start += width
    span = create_map(*spans)[period]
    hash_fraction = F.hash(*keys[1:]) / 2**32 + 0.5
    partition_id = (span[0] + span[1] * hash_fraction).cast("int")
    _limit_input_split_size(df.sparkSession, n_tasks)
    return df.withColumn(TASK, partition_id).repartitionById(n_tasks, TASK)


def aggregate_and_repartition(
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    in_ranges: bool = False,
    n_streamed: int = 0,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``aggregate``, which must group by at least ``keys``, and partition as in `spread`.

    Spark sizes the map and reduce tasks of an aggregation by compressed bytes, so their hash tables
    can reach gigabytes. Large inputs are therefore repartitioned first and aggregated afterwards.
    Only hot keys are aggregated before the shuffle, so that they cannot overload a single task.

    A key may also be hot because it has many groups, such as an item sold in thousands of stores.
    ``split_by`` names additional grouping columns to partition by for the aggregation in that case.

    A streaming micro-batch has no input files to estimate its size from. ``n_streamed`` is the
    number of rows in ``df`` that come from one.
    """
    n_tasks = _task_count(df, n_streamed)
    if n_tasks is None:
        return _shuffled(aggregate(df), keys, in_ranges, None)
    _limit_input_split_size(df.sparkSession, n_tasks)
    hot_key_hashes, partition_row_counts = _estimate_skew(df, keys)
    max_partition_rows = max(partition_row_counts, default=0)
    # Sorted or well-encoded files hold several times more rows than their size suggests.
    n_tasks = max(n_tasks, math.ceil(sum(partition_row_counts) / ROWS_PER_TASK))
    if not hot_key_hashes:
        return aggregate(
            _repartition_bounded(df, keys, in_ranges, n_tasks, max_partition_rows)
        )
    if split_by:
        totals = aggregate_and_repartition(
            df, aggregate, [*keys, *split_by], n_streamed=n_streamed
        )
    else:
        is_hot = xxhash64(*keys).isin(hot_key_hashes)
        non_hot_totals = aggregate(
            _repartition_bounded(
                df.filter(~is_hot), keys, False, n_tasks, max_partition_rows
            )
        )
        totals = non_hot_totals.unionByName(aggregate(df.filter(is_hot)))
    return _shuffled(totals, keys, in_ranges, n_tasks)


def _estimate_skew(df: DataFrame, keys: Sequence[str]) -> tuple[list[int], list[float]]:
    """Return the hot key hashes and the row count per input partition, estimated from a sample."""
    sample = df.select(*keys).sample(PROBE_SHARE, SEED)
    hashed = sample.select(
        xxhash64(*keys).alias("key"), spark_partition_id().alias("reader")
    )
    groups = hashed.groupingSets([["key"], ["reader"]], "key", "reader")
    estimated_counts = groups.agg((count("*") / PROBE_SHARE).alias("n_rows"))
    rows = estimated_counts.filter(
        isnull("key") | (col("n_rows") > HOT_KEY_ROWS)
    ).collect()
    hot_key_hashes = [row.key for row in rows if row.key is not None]
    return hot_key_hashes, [row.n_rows for row in rows if row.key is None]


def _repartition_bounded(
    df: DataFrame,
    keys: Sequence[str],
    in_ranges: bool,
    n_tasks: int,
    max_partition_rows: float,
) -> DataFrame:
    """Repartition with bounded buffering, given input partitions of up to ``max_partition_rows``.

    No setting can split a large Parquet row group. Oversized partitions first go through a shuffle
    with few enough partitions to write directly to disk, and adaptive query execution then splits
    its output to the advisory partition size.
    """
    bypass_threshold = _get_unbuffered_task_count(df.sparkSession)
    if max_partition_rows > MOST_BUFFERED_ROWS and 0 < bypass_threshold < n_tasks:
        df = df.hint("rebalance", bypass_threshold, *keys)
    return _shuffled(df, keys, in_ranges, n_tasks)


def _task_count(df: DataFrame, n_streamed: int = 0) -> int | None:
    spark = df.sparkSession
    n_tasks = math.ceil(
        estimate_input_bytes(df) / INPUT_BYTES_PER_TASK + n_streamed / ROWS_PER_TASK
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_tasks <= min(spark.sparkContext.defaultParallelism, shuffle_partitions):
        return None
    return max(n_tasks, shuffle_partitions)


def _shuffled(
    df: DataFrame, keys: Sequence[str], in_ranges: bool, n_tasks: int | None
) -> DataFrame:
    repartition = df.repartitionByRange if in_ranges else df.repartition
    if not n_tasks:
        return repartition(*keys)
    _limit_input_split_size(df.sparkSession, n_tasks)
    return repartition(n_tasks, *keys)


def _limit_input_split_size(spark: SparkSession, n_tasks: int) -> None:
    """Cap the input split size for a wide shuffle, whose map tasks buffer every row they read.

    A default-sized split decompresses to gigabytes. Files are split only when an action runs,
    so the setting must remain on the session.
    """
    if (
        n_tasks > _get_unbuffered_task_count(spark)
        and spark.conf.get(SPLIT_SETTING, None) is None
    ):
        spark.conf.set(SPLIT_SETTING, SPLIT_BYTES)


def _get_unbuffered_task_count(spark: SparkSession) -> int:
    return int(spark.conf.get(UNBUFFERED_TASKS_SETTING, str(UNBUFFERED_TASKS)))
