"""Date coverage and gap detection for series. A date is observed if it has at least one row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    getbit,
    isnull,
    lead,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from shelfcast.defaults import MIN_DAYS, SERIES_KEYS
from shelfcast.functions.dates import calendar_days
from shelfcast.operators.filters import get_date_range
from shelfcast.operators.ordering import top_n_per_group, add_row_numbers
from shelfcast.operators.series import date_ordered_window
from shelfcast.sources.storage import materialize

# Observed dates are packed into 64-bit bitmaps before the shuffle.
DAYS_PER_WORD = 64


def summarize_calendar_gaps(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return each series' date range and its expected, observed and missing day counts.

    If ``keys`` is empty, the whole table is treated as one series.
    """
    observed = coalesce(F.sum(bit_count("seen")), lit(0))
    span = datediff(F.max("last_date"), F.min("first_date")) + 1
    expected = coalesce(span, lit(0)).cast("bigint")
    return (
        _build_date_bitmaps(df, keys)
        .groupBy(*keys)
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            expected.alias("expected_days"),
            observed.alias("observed_days"),
            (expected - observed).alias("missing_days"),
        )
    )


def count_days_per_series(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Count the distinct observed dates per series as ``n_days``."""
    return summarize_calendar_gaps(df, keys).select(
        *keys, col("observed_days").alias("n_days")
    )


def find_missing_date_ranges(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return each contiguous range of missing days between two observed dates of a series."""
    # A gap lies between the end of one run of observed days and the start of the next, so only
    # the bits at run boundaries are unpacked.
    run_starts = expr("seen & ~(seen << 1)")
    run_ends = expr("seen & ~(seen >>> 1)")
    boundaries = (
        _build_date_bitmaps(df, keys)
        .repartition(*keys)
        .withColumn("bit", explode(sequence(lit(0), lit(DAYS_PER_WORD - 1))))
        .filter(getbit(run_starts.bitwiseOR(run_ends), "bit") == 1)
        .select(
            *keys,
            date_add("word_start", "bit").alias("date"),
            (getbit(run_ends, "bit") == 1).alias("is_end"),
        )
    )
    next_boundary = lead("date").over(date_ordered_window(keys))
    gaps = boundaries.withColumn("n_days", datediff(next_boundary, "date") - 1)
    return gaps.filter(col("is_end") & (col("n_days") > 0)).select(
        *keys,
        date_add("date", 1).alias("gap_start"),
        date_add("date", "n_days").alias("gap_end"),
        "n_days",
    )


def find_store_closures(sales: DataFrame) -> DataFrame:
    """Return each store's dates without sales, from its first sale to the chain's last sale.

    ``kind`` is "gap" if the store has later sales and "after_last_sale" otherwise.
    ``chain_wide`` is true if no store has sales on that date.
    """
    open_days = materialize(sales.select("store_nbr", "date").distinct())
    max_date = lit(get_date_range(open_days)[1]).cast("date")
    date_ranges = open_days.groupBy("store_nbr").agg(
        F.min("date").alias("first_sale"), F.max("date").alias("last_sale")
    )
    calendar = date_ranges.withColumn(
        "date", explode(calendar_days(col("first_sale"), max_date))
    )
    closed_days = calendar.join(open_days, ["store_nbr", "date"], "anti")
    open_store_counts = open_days.groupBy("date").agg(count("*").alias("n_open"))
    kind = when(col("date") < col("last_sale"), "gap").otherwise("after_last_sale")
    return closed_days.join(open_store_counts, "date", "left").select(
        "store_nbr", "date", kind.alias("kind"), isnull("n_open").alias("chain_wide")
    )


def filter_eligible_series(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, min_days: int = MIN_DAYS
) -> DataFrame:
    """Return the series with enough observed days to forecast, along with their ``n_days``."""
    return count_days_per_series(df, keys).filter(col("n_days") >= min_days)


def rank_by_coverage(day_counts: DataFrame, output_col: str) -> DataFrame:
    """Rank each store's items by ``n_days`` descending, breaking ties by item number."""
    return add_row_numbers(
        day_counts, ["store_nbr"], [desc("n_days"), "item_nbr"], output_col
    )


def sparsest_series(
    day_counts: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    within: Sequence[str] = (),
    k: int = 1,
) -> DataFrame:
    """Return the ``k`` series with the fewest days, overall or per ``within`` group.

    ``day_counts`` is the output of `count_days_per_series`.
    """
    sort_cols = ["n_days", *[key for key in keys if key not in within]]
    return top_n_per_group(day_counts, within, sort_cols, k).drop("row_no")


def get_sparsest_series_rows(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, within: Sequence[str] = ()
) -> DataFrame:
    """Return all rows of the series selected by `sparsest_series`, with ``n_days`` added."""
    sparsest_df = materialize(
        sparsest_series(count_days_per_series(df, keys), keys, within)
    )
    return df.join(sparsest_df, list(keys)).select(*df.columns, "n_days")


def _build_date_bitmaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    indexed_df = df.withColumn("bit", pmod(unix_date("date"), DAYS_PER_WORD))
    return indexed_df.groupBy(*keys, date_sub("date", "bit").alias("word_start")).agg(
        bit_or(expr("shiftleft(1L, bit)")).alias("seen"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
