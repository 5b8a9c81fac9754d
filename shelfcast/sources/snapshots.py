"""Snapshot tables partitioned by month, so that date-range reads benefit from partition pruning."""

import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from shelfcast.functions.dates import date_literal, month_start, parse_date
from shelfcast.operators.filters import filter_dates, filter_on_dates
from shelfcast.sources.published import get_current_version, publish, read_published
from shelfcast.sources.storage import list_directory, size_in_bytes

MONTH_PARTITION_COL = "sales_month"
MONTH_PARTITION_PATTERN = re.compile(rf"{MONTH_PARTITION_COL}=([0-9]+)-([0-9]+)-01")


def write_snapshot(
    df: DataFrame, path: str, regroup: bool = False, rows_per_file: int | None = None
) -> DataFrame:
    """Overwrite the snapshot at ``path`` and read it back.

    Sales records arrive roughly in date order, so each task writes few months and no shuffle is
    needed. With unordered input, every task would write a small file per month; ``regroup``
    rebalances by month first, splitting large months across tasks. A file is usually read by one
    task, so ``rows_per_file`` increases read parallelism within a single month.
    """
    monthly_df = df.withColumn("date", parse_date("date")).withColumn(
        MONTH_PARTITION_COL, month_start("date")
    )
    output_df = (
        monthly_df.hint("rebalance", MONTH_PARTITION_COL) if regroup else monthly_df
    )
    options = {"maxRecordsPerFile": str(rows_per_file)} if rows_per_file else None
    return publish(
        output_df, path, options=options, partition_by=[MONTH_PARTITION_COL]
    ).drop(MONTH_PARTITION_COL)


def write_snapshot_once(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    rows_per_file: int | None = None,
) -> DataFrame:
    """Return the snapshot at ``path``, building and rebalancing it unless already published."""
    if get_current_version(spark, path):
        return read_snapshot(spark, path)
    return write_snapshot(build(), path, regroup=True, rows_per_file=rows_per_file)


def read_snapshot(
    spark: SparkSession, path: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read a snapshot or other published table, optionally from ``start`` to ``end`` inclusive."""
    df = read_published(spark, path)
    if start and MONTH_PARTITION_COL in df.columns:
        df = df.filter(col(MONTH_PARTITION_COL) >= month_start(date_literal(start)))
    if end and MONTH_PARTITION_COL in df.columns:
        df = df.filter(col(MONTH_PARTITION_COL) <= date_literal(end))
    return filter_dates(df, start, end).drop(MONTH_PARTITION_COL)


def read_snapshot_days(
    spark: SparkSession, path: str, dates: Sequence[date]
) -> DataFrame:
    """Read the rows for the given dates from a snapshot or other published table."""
    df = read_published(spark, path)
    if MONTH_PARTITION_COL in df.columns:
        df = filter_on_dates(
            df, [day.replace(day=1) for day in dates], MONTH_PARTITION_COL
        )
    return filter_on_dates(df, dates).drop(MONTH_PARTITION_COL)


def month_index() -> Column:
    """Return a sequential month index (``year * 12 + month``) for the ``date`` column."""
    return year("date") * 12 + F.month("date")


def estimate_month_rows(spark: SparkSession, path: str) -> dict[int, float]:
    """Estimate a snapshot's row count per `month_index` from the size of its partitions.

    The rows-per-byte ratio comes from the Parquet footers of the largest partition.
    """
    version_dir = get_current_version(spark, path)
    matches = filter(
        None, map(MONTH_PARTITION_PATTERN.fullmatch, list_directory(spark, version_dir))
    )
    partition_dirs = {
        int(match[1]) * 12 + int(match[2]): f"{version_dir}/{match[0]}"
        for match in matches
    }
    sizes = {
        month: size_in_bytes(spark, partition_dir)
        for month, partition_dir in partition_dirs.items()
    }
    if not sizes:
        return {}
    largest_month = max(sizes, key=sizes.get)
    n_rows = (
        spark.read.schema("date date").parquet(partition_dirs[largest_month]).count()
    )
    return {
        month: n_rows * size / sizes[largest_month] for month, size in sizes.items()
    }
