"""Aggregate sales transactions into daily time series.

The number of transactions is unbounded, but an aggregated series has at most one row per date. All
operations that sort or collect a series therefore start from the daily aggregates, which bounds
their input size by the date range.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    flatten,
    get,
    getbit,
    grouping,
    isnotnull,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from shelfcast.defaults import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.dates import date_literal
from shelfcast.functions.sales import demand, promoted
from shelfcast.operators.columns import UNKNOWN_FAMILY
from shelfcast.operators.lookups import join_items, filter_known_families
from shelfcast.operators.partitioning import spread, aggregate_and_repartition

# Series key columns for each level of the demand planning hierarchy.
LEVEL_KEYS = {
    "store": ("store_nbr",),
    "store_family": ("store_nbr", "family"),
    "store_item": SERIES_KEYS,
}

# Columns that identify a series in a table containing all hierarchy levels.
LEVEL_SERIES = ("series_level", "store_nbr", "family", "item_nbr")

# Sentinel item number for series that aggregate multiple items.
ALL_ITEMS = -1

# Number of consecutive days packed into one wide row for shuffles.
PACKED_DAYS = 8
SLOTS = tuple(f"value_{slot_index}" for slot_index in range(PACKED_DAYS))

# Daily rows partitioned by item can also be joined to a large item table without another shuffle.
# Skew is bounded because even a hot item has at most one daily row per store and date.
BY_ITEM = ("item_nbr",)


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("date")


def daily_totals(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``units``, transaction count (``n_rows``) and ``promo_rows`` by keys and date."""
    return sales.groupBy(*keys, "date").agg(
        F.sum(demand()).alias("units"),
        count("*").alias("n_rows"),
        count_if("onpromotion").alias("promo_rows"),
    )


def aggregate_by_day(
    sales: DataFrame,
    function: str,
    value: Column,
    packed: Column,
    partition_by: Sequence[str],
    in_ranges: bool = False,
    n_streamed: int = 0,
) -> DataFrame:
    """Apply an SQL aggregate ``function`` to a non-null ``value`` per store, item and date.

    `aggregate_and_repartition` bounds task size even under heavy skew, and partitions the result by
    series or `BY_ITEM`, so per-series windows and aggregations need no further shuffle. Several
    days are packed into one row to reduce memory, shuffle and sort costs.

    ``packed`` is an additional aggregate computed over all days in a packed row. Both it and the
    result can reference ``slot``, the index of a day within that row.
    """
    valid_df = sales.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in SERIES_DAY_KEYS)
    )
    packed_df = _pack_days(
        valid_df, function, value, partition_by, in_ranges, n_streamed, packed=packed
    )
    return _unpack_days(packed_df, SERIES_KEYS).select(
        *SERIES_DAY_KEYS, "value", "packed", "slot"
    )


def day_rows(
    sales: DataFrame,
    partition_by: Sequence[str] = SERIES_KEYS,
    in_ranges: bool = False,
    n_streamed: int = 0,
) -> DataFrame:
    """Aggregate sales to one row per store, item and date, with total ``units``.

    ``onpromotion`` is true if any of the day's transactions was on promotion. See
    `aggregate_by_day` for the output partitioning.
    """
    promo_bitmask = bit_or(when(promoted(), F.expr("shiftleft(1, slot)")).otherwise(0))
    daily_df = aggregate_by_day(
        sales, "sum", demand(), promo_bitmask, partition_by, in_ranges, n_streamed
    )
    return daily_df.select(
        *SERIES_DAY_KEYS,
        col("value").alias("units"),
        (getbit("packed", "slot") == 1).alias("onpromotion"),
    )


def aggregate_family_totals(
    sales: DataFrame, items: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `daily_totals` by keys and family, excluding unknown families.

    Sales are pre-aggregated by item, so raw transactions are never shuffled for the join to a large
    item table, and a hot item contributes only one row per keys and date.
    """
    if "family" in sales.columns:
        return daily_totals(sales.filter(isnotnull("family")), [*keys, "family"])
    item_totals_df = filter_known_families(
        daily_totals(sales, [*keys, "item_nbr"]), items
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("units", "n_rows", "promo_rows")]
    return item_totals_df.groupBy(*keys, "family", "date").agg(*sum_aggs)


def build_series(
    sales: DataFrame, items: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Build daily series for all `LEVEL_KEYS` in a common schema, using one scan and one join.

    Items without a family are excluded from the family level unless ``keep_unknown`` is set, which
    groups them into one extra family. Days stay packed until rows are partitioned by
    `LEVEL_SERIES`.
    """
    count_aggs = {
        f"n_{index}": count_if(col("slot") == index) for index in range(PACKED_DAYS)
    }
    packed_df = _pack_days(sales, "sum", demand(), BY_ITEM, **count_aggs)
    item_totals_df = join_items(packed_df, items, ["family"])
    if keep_unknown:
        item_totals_df = item_totals_df.fillna({"family": UNKNOWN_FAMILY})
    keys = ["first_day", "store_nbr", "family", "item_nbr"]
    level = lit(list(LEVEL_KEYS))[2 - grouping("family") - grouping("item_nbr")]
    grouped = item_totals_df.groupingSets([keys[:2], keys[:3], keys], *keys)
    sum_aggs = [F.sum(name).alias(name) for name in (*SLOTS, *count_aggs)]
    totals_df = grouped.agg(level.alias("series_level"), *sum_aggs)
    series_df = totals_df.filter(
        isnotnull("family") | (col("series_level") != "store_family")
    ).fillna({"family": UNKNOWN_FAMILY, "item_nbr": ALL_ITEMS})
    return _unpack_days(spread(series_df, LEVEL_SERIES), LEVEL_SERIES).select(
        *LEVEL_SERIES,
        "date",
        col("value").alias("units"),
        get(array(*count_aggs), col("slot")).alias("n_rows"),
    )


def densify_calendar(
    daily_df: DataFrame,
    keys: Sequence[str],
    fill_values: Mapping[str, object],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Fill date gaps in each series, flagging the original rows as ``observed``.

    ``fill_values`` maps the columns to keep to their values on generated rows. The date range runs
    from ``start`` through ``end``, which must cover all input rows, and defaults to each series'
    own range. Each row generates the missing dates that follow it, avoiding a calendar table join.
    """
    window = date_ordered_window(keys)
    start_offset = datediff(date_literal(start), "date") if start else lit(0)
    end_offset = datediff(date_literal(end), "date") if end else lit(0)
    offsets_df = daily_df.withColumns(
        {
            "back": when(row_number().over(window) == 1, start_offset).otherwise(0),
            "ahead": coalesce(
                datediff(lead("date").over(window), "date") - 1, end_offset
            ),
        }
    )
    is_observed = col("offset") == 0
    filled_cols = [
        when(is_observed, col(name)).otherwise(fill_values[name]).alias(name)
        for name in fill_values
    ]
    return offsets_df.withColumn("offset", explode(sequence("back", "ahead"))).select(
        *keys,
        date_add("date", "offset").alias("date"),
        *filled_cols,
        is_observed.alias("observed"),
    )


def collect_days(
    daily_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collect each series into ``days``, a date-sorted array of ``date`` and ``columns``."""
    days = sort_array(collect_list(struct("date", *columns)))
    return daily_df.groupBy(*keys).agg(days.alias("days"))


def build_series_vectors(
    daily_df: DataFrame,
    keys: Sequence[str],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build a dense ``values`` array of units per series, from ``first_date`` to ``last_date``.

    Missing days are zero-filled. ``start`` and ``end`` behave as in `densify_calendar`.
    """
    days = col("days")
    last_observed = element_at(days, -1)["date"]
    first_date = date_literal(start) if start else days[0]["date"]
    last_date = date_literal(end) if end else last_observed

    def pad_preceding_gap(day: Column, index: Column) -> Column:
        previous_date = coalesce(get(days, index - 1)["date"], date_sub(first_date, 1))
        padding = array_repeat(lit(0.0), datediff(day["date"], previous_date) - 1)
        return concat(padding, array(day["units"]))

    values = concat(
        flatten(transform(days, pad_preceding_gap)),
        array_repeat(lit(0.0), datediff(last_date, last_observed)),
    )
    return collect_days(daily_df, keys, ["units"]).select(
        *keys,
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        values.alias("values"),
    )


def _pack_days(
    sales: DataFrame,
    function: str,
    value: Column,
    partition_by: Sequence[str],
    in_ranges: bool = False,
    n_streamed: int = 0,
    **others: Column,
) -> DataFrame:
    slot = pmod(unix_date("date"), PACKED_DAYS)
    derived_cols = {"first_day": date_sub("date", slot), "slot": slot, "value": value}
    # Defer derived columns to keep shuffled rows narrow, unless they are partition keys.
    input_df = sales.withColumns(
        {key: derived_cols.pop(key) for key in partition_by if key in derived_cols}
    )
    slot_aggs = {
        name: F.expr(f"{function}(if(slot = {index}, value, NULL))")
        for index, name in enumerate(SLOTS)
    }
    agg_exprs = [expr.alias(name) for name, expr in (others | slot_aggs).items()]

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(derived_cols)
            .groupBy(*SERIES_KEYS, "first_day")
            .agg(*agg_exprs)
        )

    split_by = [key for key in SERIES_KEYS if key not in partition_by]
    return aggregate_and_repartition(
        input_df, aggregate, partition_by, in_ranges, n_streamed, split_by
    )


def _unpack_days(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        packed.sortWithinPartitions(*keys, "first_day")
        .select("*", posexplode(array(*SLOTS)).alias("slot", "value"))
        .filter(isnotnull("value"))
        .withColumn("date", date_add("first_day", "slot"))
    )
