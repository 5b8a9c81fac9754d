"""Data quality jobs that check the sales table for nulls, rule violations and calendar gaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    weekday,
    xxhash64,
)

from shelfcast import defaults
from shelfcast.defaults import SERIES_KEYS
from shelfcast.functions.dates import month_start
from shelfcast.functions.sales import promoted
from shelfcast.operators import coverage, profiling
from shelfcast.operators.dataset import prepare_dataset
from shelfcast.operators.filters import combine_summaries, union_batches
from shelfcast.operators.lookups import get_top_families
from shelfcast.operators.ordering import head_and_tail_per_group
from shelfcast.operators.patterns import compute_promotion_means, sum_units_by_weekday
from shelfcast.operators.series import daily_totals
from shelfcast.operators.validation import count_violations, find_violations
from shelfcast.sources.published import publish, publish_all
from shelfcast.sources.snapshots import read_snapshot
from shelfcast.sources.storage import materialize, resolve_output_dir
from shelfcast.sources.tables import read_items, read_sales, read_stores, read_table

STATISTICS = ("mean", "std", "min", "p25", "p50", "p75", "max")

# Maximum relative standard error for approximate distinct counts.
DISTINCT_COUNT_ERROR = 0.02


def raw_sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw inputs, returning one ``amount`` per ``section`` and ``label``.

    The sections are the row count, nulls per column, first and last date, rows by promotion, raw
    units per weekday, and oil price statistics.
    """

    def build_section(
        name: str, df: DataFrame, label: Column, amount: Column
    ) -> DataFrame:
        return df.select(
            lit(name).alias("section"),
            label.cast("string").alias("label"),
            amount.cast("double").alias("amount"),
        )

    def build_totals_section(name: str, label: Column, amount_col: str) -> DataFrame:
        totals = daily_stats.groupBy(label.alias("label")).agg(
            F.sum(amount_col).alias("amount")
        )
        return build_section(name, totals, col("label"), col("amount"))

    def build_unpivoted_section(name: str, summary: DataFrame) -> DataFrame:
        unpivoted = profiling.unpivot_columns(summary, "label", "amount")
        return build_section(name, unpivoted, col("label"), col("amount"))

    # Scan the sales once, pre-aggregating to at most two rows per date.
    sales = read_sales(spark, data_dir)
    daily_stats = materialize(
        sales.groupBy(col("date").alias("day"), promoted().alias("promoted")).agg(
            count("*").alias("n_rows"),
            coalesce(F.sum("unit_sales"), lit(0.0)).alias("units"),
            *profiling.count_nulls(sales),
        )
    )
    oil_stats = profiling.describe_numeric(
        read_table(spark, data_dir, "oil_prices"), "price"
    )
    sections = [
        build_section(
            "rows", daily_stats, lit("all"), coalesce(F.sum("n_rows"), lit(0))
        ),
        build_unpivoted_section(
            "nulls",
            daily_stats.agg(
                *[F.sum(name).alias(name) for name in sales.columns]
            ).fillna(0),
        ),
        build_section("first_date", daily_stats, F.min("day"), lit(None)),
        build_section("last_date", daily_stats, F.max("day"), lit(None)),
        build_totals_section("promotion", col("promoted"), "n_rows"),
        build_totals_section("weekday_units", weekday("day"), "units"),
        build_unpivoted_section("oil", oil_stats.drop("n_null")),
    ]
    return union_batches(sections)


def validate_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count the rows and series that violate each rule, and write the rows to ``findings``."""
    job_dir = resolve_output_dir(spark, output_dir, "validate_sales")
    stores = read_stores(spark, data_dir)
    items = read_items(spark, data_dir)
    violations = find_violations(read_sales(spark, data_dir), stores, items)
    return count_violations(publish(violations, f"{job_dir}/findings"))


def snapshot_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    snapshot_dir: str | None = None,
    state: str = defaults.STATE,
    n_families: int = defaults.N_FAMILIES,
) -> DataFrame:
    """Return a one-row completeness summary of a snapshot.

    Reads the snapshot at ``snapshot_dir`` if given, otherwise builds an unsampled one for
    ``state``. Also writes its null counts, totals per date and weekday, means by promotion
    (overall, per weekday and per family) and the history of its sparsest series.
    """
    job_dir = resolve_output_dir(spark, output_dir, "snapshot_quality_report")
    if snapshot_dir:
        snapshot = read_snapshot(spark, snapshot_dir)
    else:
        stores = read_stores(spark, data_dir)
        items = read_items(spark, data_dir)
        sales = read_sales(spark, data_dir)
        families = get_top_families(items, n_families)
        snapshot = materialize(prepare_dataset(sales, stores, items, state, families))
    day_counts = materialize(coverage.count_days_per_series(snapshot))
    sparsest = coverage.sparsest_series(day_counts)
    reports = {
        "null_counts": profiling.null_counts(snapshot),
        "daily_totals": daily_totals(snapshot),
        "weekday_totals": sum_units_by_weekday(snapshot),
        "promotion": compute_promotion_means(snapshot),
        "promotion_by_weekday": compute_promotion_means(
            snapshot, [weekday("date").alias("weekday")]
        ),
        "promotion_by_family": compute_promotion_means(snapshot, ["family"]),
        "sparsest_series": snapshot.join(broadcast(sparsest), list(SERIES_KEYS)),
    }
    totals_by_date = publish_all(reports, job_dir)["daily_totals"]
    day_count_stats = profiling.describe_numeric(day_counts, "n_days").select(
        col("count").alias("n_series"),
        *[col(name).alias(f"days_{name}") for name in STATISTICS],
    )
    return combine_summaries(
        [
            snapshot.agg(
                count("*").alias("n_rows"),
                count_if(isnull("unit_sales")).alias("null_units"),
            ),
            coverage.summarize_calendar_gaps(totals_by_date, []).drop("missing_days"),
            day_count_stats,
            sparsest.select(*SERIES_KEYS).toDF("sparsest_store", "sparsest_item"),
        ]
    )


def describe_store_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the distribution of raw unit sales in each store, with exact quartiles."""
    stats = profiling.describe_numeric(
        read_sales(spark, data_dir), "unit_sales", ["store_nbr"]
    )
    return stats.toDF(
        "store_nbr", "n_null", "n_values", *[f"units_{s}" for s in STATISTICS]
    )


def series_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expected, observed and missing days of every series."""
    return coverage.summarize_calendar_gaps(read_sales(spark, data_dir))


def missing_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges in each series, where row-based and day-based lags diverge."""
    return coverage.find_missing_date_ranges(read_sales(spark, data_dir))


def store_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates after each store's first sale on which it has no sales records.

    These are closures or missing data rather than zero demand, so zero-filling them biases a model.
    ``kind`` is "gap" between sales, or "after_last_sale" if the store closed permanently or its
    feed stopped. ``chain_wide`` is true if no other store has records for that date either.
    """
    return coverage.find_store_closures(read_sales(spark, data_dir))


def eligible_items(
    spark: SparkSession, data_dir: str, *, min_days: int = defaults.MIN_DAYS
) -> DataFrame:
    """Rank each store's items with enough observed days to forecast, by descending coverage."""
    eligible = coverage.filter_eligible_series(
        read_sales(spark, data_dir), SERIES_KEYS, min_days
    )
    return coverage.rank_by_coverage(eligible, "item_rank")


def sparsest_series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of each store's sparsest series, for inspection."""
    return coverage.get_sparsest_series_rows(
        read_sales(spark, data_dir), within=["store_nbr"]
    )


def series_first_last_rows(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the first and last ``n`` sales records of every series, ordered by date and id."""
    head_tail = head_and_tail_per_group(
        read_sales(spark, data_dir), SERIES_KEYS, ["date", "id"], n
    )
    return head_tail.select(
        *SERIES_KEYS, "row_no", "n_rows", "id", "date", "unit_sales", "onpromotion"
    )


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items and item-days per store and month.

    Only fixed-size sketches are shuffled. Duplicates and row order do not affect the estimates.
    """

    def approx_distinct(column: Column) -> Column:
        return approx_count_distinct(column, DISTINCT_COUNT_ERROR)

    by_store_month = read_sales(spark, data_dir).groupBy(
        "store_nbr", month_start("date").alias("month_start")
    )
    return by_store_month.agg(
        count("*").alias("n_rows"),
        approx_distinct(col("item_nbr")).alias("approx_items"),
        approx_distinct(xxhash64("item_nbr", "date")).alias("approx_item_days"),
    )
