"""Feature tables for model training and scoring. Both stages use the same builders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, row_number

from shelfcast.defaults import SERIES_KEYS
from shelfcast.operators.cleaning import with_calendar_columns
from shelfcast.operators.columns import FAMILY_PREFIX, fill_missing
from shelfcast.operators.coverage import count_days_per_series
from shelfcast.operators.filters import filter_families, split_label
from shelfcast.operators.history import HISTORY_FEATURES, add_history_features
from shelfcast.operators.lookups import join_items, join_stores
from shelfcast.operators.ordering import add_running_total
from shelfcast.operators.series import BY_ITEM, day_rows, date_ordered_window

CALENDAR_FEATURES = ("weekday", "month", "is_weekend")

# Features for models whose series aggregate several items within a store.
STORE_FEATURES = ("store_nbr", *CALENDAR_FEATURES, *HISTORY_FEATURES)

# Features derived from the sales table alone.
SALES_FEATURES = (*SERIES_KEYS, "onpromotion", *CALENDAR_FEATURES, *HISTORY_FEATURES)

# Features for the standard item model, in manifest order. Family indicators come after these.
ITEM_FEATURES = (
    *SERIES_KEYS,
    "onpromotion",
    *CALENDAR_FEATURES,
    "perishable",
    *HISTORY_FEATURES,
)

# Features for the model that uses store and item attributes, in manifest order.
METADATA_FEATURES = (
    *SERIES_KEYS,
    "onpromotion",
    "weekday",
    "is_weekend",
    "month",
    *HISTORY_FEATURES,
    "perishable",
    "class",
    "cluster",
)


def family_feature_names(families: Sequence[str]) -> list[str]:
    """Return the sorted manifest feature names for the given families' indicators."""
    return [FAMILY_PREFIX + family for family in sorted(families)]


def make_series_features(
    daily: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add calendar and history features to daily series at any aggregation level."""
    return with_calendar_columns(add_history_features(daily, keys)).drop("year")


def make_features(
    sales: DataFrame, items: DataFrame, families: Sequence[str] | None = None
) -> DataFrame:
    """Build daily rows from ``sales`` with `ITEM_FEATURES`, plus ``family`` for the indicators.

    If ``families`` is given, other items are filtered out before history features are computed.
    """
    daily = day_rows(sales, BY_ITEM)
    attributes = ["perishable", "family"]
    if families is not None:
        daily = filter_families(join_items(daily, items, attributes), families)
    return fill_missing(
        join_items(make_series_features(daily), items, attributes), ["perishable"]
    )


def make_metadata_features(
    sales: DataFrame, stores: DataFrame, items: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Build daily rows from ``sales`` with `METADATA_FEATURES`. Unknown attributes stay null.

    If ``cutoff`` is given, ``side`` labels each row as train or test and history is computed
    separately for each split, so no test row depends on a training row.
    """
    daily = day_rows(sales, BY_ITEM)
    keys = SERIES_KEYS
    if cutoff:
        daily = daily.withColumn("side", split_label(cutoff))
        keys = (*SERIES_KEYS, "side")
    features = join_items(
        make_series_features(daily, keys), items, ["perishable", "class"]
    )
    return join_stores(features, stores, ["cluster"])


def assign_series_folds(
    df: DataFrame, n_folds: int, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Assign whole series, in key order, to contiguous folds with roughly equal day counts."""
    return _compute_series_offsets(df, keys).select(
        *keys,
        "n_days",
        col("before").alias("days_before"),
        expr(f"{int(n_folds)} * before div total").cast("int").alias("fold"),
    )


def assign_row_folds(
    daily: DataFrame, n_folds: int, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``fold``, splitting daily rows by key and date into contiguous, equal-sized folds."""
    numbered = daily.withColumn("day_no", row_number().over(date_ordered_window(keys)))
    fold = expr(f"{int(n_folds)} * (before + day_no - 1) div total").cast("int")
    with_offsets = numbered.join(_compute_series_offsets(daily, keys), list(keys))
    return with_offsets.select(*daily.columns, fold.alias("fold"))


def _compute_series_offsets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return add_running_total(count_days_per_series(df, keys), [], keys, col("n_days"))
