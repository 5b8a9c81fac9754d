"""Filter, split and union DataFrames. All predicates here support pushdown to the scan."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, width_bucket

from shelfcast.functions.dates import date_literal


def filter_dates(
    df: DataFrame,
    start: date | None = None,
    end: date | None = None,
    inclusive_end: bool = True,
) -> DataFrame:
    """Filter to a date range. Omitting a bound leaves that end unbounded."""
    date_col = col("date")
    if start:
        df = df.filter(date_col >= date_literal(start))
    if end:
        df = df.filter(
            date_col <= date_literal(end)
            if inclusive_end
            else date_col < date_literal(end)
        )
    return df


def filter_on_dates(
    df: DataFrame, dates: Iterable[date], column: str = "date"
) -> DataFrame:
    """Filter to rows on the given dates."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(dates)))
    return df.filter(f"{column} IN ({date_literals})" if date_literals else "false")


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Filter to rows where every named column equals the given value."""
    for column, value in values.items():
        df = df.filter(col(column) == value)
    return df


def filter_families(df: DataFrame, families: Sequence[str]) -> DataFrame:
    """Filter to rows in the given product families."""
    return df.filter(col("family").isin(list(families)))


def filter_region(sales: DataFrame, stores: DataFrame, state: str) -> DataFrame:
    """Filter to sales from stores whose state exactly matches ``state``."""
    state_stores = filter_equals(stores, state=state)
    return sales.join(state_stores, "store_nbr", "semi").select(*sales.columns)


def split_by_time(
    df: DataFrame, cutoff: date, column: str = "date"
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``cutoff`` and rows on or after it."""
    date_col = col(column)
    test_start = date_literal(cutoff)
    return df.filter(date_col < test_start), df.filter(date_col >= test_start)


def split_label(cutoff: date, column: str = "date") -> Column:
    """Return a column that labels rows ``train`` or ``test``, matching `split_by_time`."""
    return when(col(column) < date_literal(cutoff), "train").otherwise("test")


def get_date_range(df: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest dates."""
    min_date, max_date = df.agg(F.min("date"), F.max("date")).first()
    return min_date, max_date


def get_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the sorted distinct dates. The result has at most one entry per calendar day.

    Unlike a join, passing these to `filter_on_dates` enables file skipping on another table.
    """
    return sorted(row.date for row in df.select("date").distinct().collect())


def build_range_predicate(df: DataFrame, column: str, n_ranges: int = 32) -> Column:
    """Build a predicate of at most ``n_ranges`` ranges covering all values of ``column`` in ``df``.

    Unlike a join, this lets a scan skip most of a table that is sorted by the column.
    """
    value = col(column)
    min_value, max_value = (
        df.agg(agg_fn(value.cast("double"))).scalar() for agg_fn in (F.min, F.max)
    )
    bucketed = df.select(
        value, width_bucket(value, min_value, max_value, n_ranges - 1).alias("range")
    )
    ranges = bucketed.groupBy("range").agg(F.min(value), F.max(value)).collect()
    return reduce(
        or_, (value.between(low, high) for _, low, high in ranges), lit(False)
    )


def split_into_batches(
    df: DataFrame,
    id_column: str,
    n_batches: int,
    bounds: tuple[int | None, int | None] | None = None,
) -> list[DataFrame]:
    """Split into consecutive batches by equal-width ranges of the sequential ``id_column``.

    Pass the column's minimum and maximum as ``bounds`` to avoid a scan.
    """
    if n_batches < 1:
        raise ValueError(f"n_batches must be at least 1, not {n_batches}")
    min_id, max_id = bounds or df.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return [df]
    width = (max_id - min_id) // n_batches + 1
    return [
        df.filter(col(id_column).between(start_id, min(start_id + width - 1, max_id)))
        for start_id in range(min_id, max_id + 1, width)
    ]


def union_batches(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), frames)


def combine_summaries(
    summaries: Sequence[DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries that each have at most one row per group.

    Group keys may be null, and a group may be missing from some summaries.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    aggregations = [
        F.max(name).alias(name) for name in unioned.columns if name not in by
    ]
    return unioned.groupBy(*by).agg(*aggregations)
