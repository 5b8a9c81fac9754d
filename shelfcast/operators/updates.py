"""Sales corrections. Each update replaces or voids all sales for one store, item and date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from shelfcast.defaults import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.sales import demand, promoted
from shelfcast.operators.history import HISTORY_FEATURES, add_history_features
from shelfcast.operators.ordering import top_n_per_group
from shelfcast.operators.partitioning import spread

# A recomputed value counts as changed if the absolute difference exceeds this tolerance.
CHANGE_TOLERANCE = 1e-9


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per store, item and date, breaking ties by highest ``update_id``."""
    newest_first = [desc("changed_at"), desc("update_id")]
    return top_n_per_group(updates, SERIES_DAY_KEYS, newest_first, 1).drop("row_no")


def filter_newer_updates(updates: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the latest updates that supersede the target, with its row in a ``stored`` struct.

    Target rows carry the ``changed_at`` and ``update_id`` of their source update, or nulls. Stale
    and duplicate updates are dropped, so the outcome is independent of arrival order and batching.
    """
    existing_df = target_df.select(*SERIES_DAY_KEYS, struct("*").alias("stored"))
    joined_df = get_latest_updates(updates).join(
        existing_df, list(SERIES_DAY_KEYS), "left"
    )
    existing_version = struct("stored.changed_at", "stored.update_id")
    is_newer = struct("changed_at", "update_id") > existing_version
    return joined_df.filter(isnull("stored.changed_at") | is_newer)


def build_upsert_rows(updates: DataFrame, target_df: DataFrame) -> DataFrame:
    """Build the daily rows to upsert from `filter_newer_updates`, labeled with their ``origin``.

    A voided day is kept as a tombstone marked ``voided``, so a stale update cannot restore it.
    """
    had_base_row = col("stored.origin").isin("base", "updated")
    return filter_newer_updates(updates, target_df).select(
        *SERIES_DAY_KEYS,
        demand().alias("units"),
        promoted().alias("onpromotion"),
        when(had_base_row, "updated").otherwise("inserted").alias("origin"),
        "changed_at",
        "update_id",
        "voided",
    )


def compute_feature_changes(features_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows of a history feature table that the updates add, change or remove.

    ``features_df`` must contain every row of the updated series; other series are optional. The
    result has the ``change_kind`` and the new values, which are null for removed rows.
    """
    value_cols = ("units", *HISTORY_FEATURES)
    existing_df = features_df.select(*SERIES_DAY_KEYS, struct(*value_cols).alias("old"))
    latest_df = get_latest_updates(updates).select(
        *SERIES_DAY_KEYS, demand().alias("stated"), "voided"
    )
    # Each update sorts directly after the existing row for its date and inherits its old values.
    # Matching them with a window instead of a join lets the history features reuse the shuffle.
    window = Window.partitionBy(*SERIES_KEYS).orderBy("date", asc_nulls_first("voided"))
    old_values = when(lag("date").over(window) == col("date"), lag("old").over(window))
    is_latest = ~lead("date").over(window).eqNullSafe(col("date"))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_updates = count("voided").over(unbounded_window) > 0
    is_new = isnull("old")
    is_removed = col("removed")
    merged_df = (
        spread(
            existing_df.unionByName(latest_df, allowMissingColumns=True), SERIES_KEYS
        )
        .withColumns(
            {"old": coalesce("old", old_values), "is_valid": is_latest & has_updates}
        )
        .filter("is_valid")
        .select(
            *SERIES_DAY_KEYS,
            "old",
            coalesce("stated", "old.units").alias("units"),
            col("voided").eqNullSafe(True).alias("removed"),
        )
    )
    # Treat removed rows as a separate series so they are reported without counting as history.
    recomputed_df = add_history_features(merged_df, [*SERIES_KEYS, "removed"])

    def has_changed(name: str) -> Column:
        return F.abs(col(name) - col("old")[name]) > CHANGE_TOLERANCE

    change_kind = (
        when(is_removed, when(~is_new, "removed"))
        .when(is_new, "added")
        .when(greatest(*map(has_changed, value_cols)), "changed")
    )
    new_values = [when(~is_removed, col(name)).alias(name) for name in value_cols]
    return recomputed_df.select(
        *SERIES_DAY_KEYS, change_kind.alias("change_kind"), *new_values
    ).dropna(subset="change_kind")
