"""Data quality checks that validate raw sales against the forecasting jobs' assumptions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_contains,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelfcast.defaults import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.operators.series import BY_ITEM, aggregate_by_day
from shelfcast.sources.storage import materialize

VALIDATION_RULES = (
    "null_units",
    "negative_units",
    "null_promotion",
    "unknown_store",
    "unknown_item",
    "repeated_row",
    "repeated_day",
    "late_row",
)


def find_violations(sales: DataFrame, stores: DataFrame, items: DataFrame) -> DataFrame:
    """Return each distinct invalid row with its number of ``copies`` and the ``rules`` it violates.

    ``repeated_row`` flags exact duplicates. ``repeated_day`` means an earlier transaction has the
    same store, item and date. ``late_row`` means an earlier one in the series has a later date.
    """
    suspect_days_df = materialize(_find_suspect_days(sales, stores, items))
    joined_df = sales.join(suspect_days_df, list(SERIES_DAY_KEYS), "left")
    row_rules = {
        "null_units": isnull("unit_sales"),
        "negative_units": col("unit_sales") < 0,
        "null_promotion": isnull("onpromotion"),
        "unknown_store": col("unknown_store"),
        "unknown_item": col("unknown_item"),
        "repeated_day": col("id") > col("first_id"),
        "late_row": col("id") > col("first_later_id"),
    }
    is_suspect = greatest(*row_rules) | isnotnull("first_id")
    # Grouping by id alone does not rely on the join's partitioning, so Spark can split skewed days.
    passthrough_aggs = [
        any_value(name).alias(name)
        for name in [*sales.columns, *row_rules]
        if name != "id"
    ]
    deduped_df = (
        joined_df.withColumns(row_rules)
        .filter(is_suspect)
        .groupBy("id")
        .agg(*passthrough_aggs, count("*").alias("copies"))
        .withColumn("repeated_row", col("copies") > 1)
    )
    failed_rules = array_compact(
        array(*[when(col(rule), rule) for rule in VALIDATION_RULES])
    )
    return deduped_df.filter(greatest(*VALIDATION_RULES)).select(
        *sales.columns, "copies", failed_rules.alias("rules")
    )


def count_violations(violations_df: DataFrame) -> DataFrame:
    """Count the rows and series per rule in `find_violations` output, including zero counts."""

    def count_violating_rows(rule: str) -> Column:
        copies = col("copies") - 1 if rule == "repeated_row" else col("copies")
        return F.sum(when(array_contains("rules", rule), copies)).alias(rule)

    rule_totals = [
        struct(
            lit(rule).alias("rule_name"),
            coalesce(F.sum(rule), lit(0)).alias("n_rows"),
            count(rule).alias("n_series"),
        )
        for rule in VALIDATION_RULES
    ]
    series_df = violations_df.groupBy(*SERIES_KEYS).agg(
        *map(count_violating_rows, VALIDATION_RULES)
    )
    return series_df.agg(array(*rule_totals).alias("totals")).select(inline("totals"))


def _find_suspect_days(
    sales: DataFrame, stores: DataFrame, items: DataFrame
) -> DataFrame:
    """Find the days that have an unknown key or may have multiple or late-arriving transactions.

    The result is expected to be small. It includes the ids needed for row-level checks: the day's
    minimum id (``first_id``) and the minimum id across all later days (``first_later_id``).
    """
    has_duplicate_days = count("*") > bit_count(bit_or(expr("shiftleft(1, slot)")))
    later_days_window = Window.partitionBy(*SERIES_KEYS).orderBy(desc("date"))
    later_days_window = later_days_window.rowsBetween(Window.unboundedPreceding, -1)
    is_late = col("first_id") > col("first_later_id")
    return (
        aggregate_by_day(sales, "min", col("id"), has_duplicate_days, BY_ITEM)
        .withColumnsRenamed({"value": "first_id", "packed": "near_a_repeat"})
        .withColumn("first_later_id", F.min("first_id").over(later_days_window))
        .transform(_flag_unknown_keys, stores, "store_nbr", "unknown_store")
        .transform(_flag_unknown_keys, items, "item_nbr", "unknown_item")
        .filter(
            col("near_a_repeat") | is_late | col("unknown_store") | col("unknown_item")
        )
        .select(
            *SERIES_DAY_KEYS,
            "first_id",
            "first_later_id",
            "unknown_store",
            "unknown_item"
        )
    )


def _flag_unknown_keys(
    df: DataFrame, lookup: DataFrame, key: str, output: str
) -> DataFrame:
    known_keys_df = lookup.select(key, lit(False).alias(output))
    return df.join(known_keys_df, key, "left").fillna({output: True})
