"""Hierarchical forecast reconciliation across the store, family and item levels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, try_divide, when

from shelfcast.sources.storage import materialize

STORE_DAY_KEYS = ("store_nbr", "date")
FAMILY_DAY_KEYS = (*STORE_DAY_KEYS, "family")
# Relative tolerance for comparing sums. Acts as an absolute tolerance for magnitudes below 1.
SUM_TOLERANCE = 1e-6


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Reconcile ``base_pred`` across all three levels, adding ``y_pred`` and ``adjustment``.

    Uses weighted least squares with structural scaling: each squared adjustment is divided by the
    number of items its row covers. All items in a family then get the same adjustment, so the
    solution needs only sums. Let ``f`` and ``s`` be the family and store forecasts minus the sum of
    their item forecasts, per item. The mean item adjustment is ``m = (mean f + s) / 3``, and each
    item in that family is adjusted by ``(f + s - m) / 2``.

    ``forecasts`` is scanned twice, so it should be materialized.
    """
    family_df = _aggregate_by_family(forecasts, "base_pred")
    window = Window.partitionBy(*STORE_DAY_KEYS)
    n_items, item_total, family_total, store_total = (
        F.sum(name).over(window)
        for name in ("n_items", "store_item", "store_family", "store")
    )
    store_residual = try_divide(store_total - item_total, n_items)
    mean_adjustment = (
        try_divide(family_total - item_total, n_items) + store_residual
    ) / 3
    family_residual = try_divide(col("store_family") - col("store_item"), "n_items")
    item_adjustment = (family_residual + store_residual - mean_adjustment) / 2
    solution_df = family_df.select(
        *FAMILY_DAY_KEYS,
        item_adjustment.alias("item_move"),
        (col("store_item") + col("n_items") * item_adjustment).alias("family_sum"),
        (item_total + n_items * mean_adjustment).alias("store_sum"),
    )
    y_pred = coalesce(
        _value_at_level("store", col("store_sum")),
        _value_at_level("store_family", col("family_sum")),
        col("base_pred") + col("item_move"),
    )
    return forecasts.join(materialize(solution_df), list(FAMILY_DAY_KEYS)).select(
        *forecasts.columns,
        y_pred.alias("y_pred"),
        (y_pred - col("base_pred")).alias("adjustment"),
    )


def validate_coherence(forecasts: DataFrame) -> None:
    """Raise unless items sum to their family and families sum to their store on every date."""

    def exceeds_tolerance(expected: Column, actual: Column) -> Column:
        return F.abs(expected - actual) > SUM_TOLERANCE * greatest(
            F.abs(expected), lit(1.0)
        )

    window = Window.partitionBy(*STORE_DAY_KEYS)
    store_mismatch = exceeds_tolerance(
        F.sum("store").over(window), F.sum("store_family").over(window)
    )
    is_incoherent = (
        exceeds_tolerance(col("store_family"), col("store_item")) | store_mismatch
    )
    if (
        row := _aggregate_by_family(forecasts, "y_pred")
        .withColumn("off", is_incoherent)
        .filter("off")
        .first()
    ):
        raise ArithmeticError(
            f"The levels of store {row.store_nbr} do not add up on {row.date}"
        )


def _aggregate_by_family(forecasts: DataFrame, value_col: str) -> DataFrame:
    """Return ``n_items`` and one sum column per hierarchy level for each store, date and family."""
    levels = ("store", "store_family", "store_item")
    level_sums = [
        F.sum(_value_at_level(level, col(value_col))).alias(level) for level in levels
    ]
    n_items = count(_value_at_level("store_item", lit(1))).alias("n_items")
    return forecasts.groupBy(*FAMILY_DAY_KEYS).agg(n_items, *level_sums)


def _value_at_level(level: str, value: Column) -> Column:
    return when(col("series_level") == level, value)
