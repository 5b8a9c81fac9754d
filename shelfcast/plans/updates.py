"""Incremental jobs that apply late-arriving sales, corrections and cancellations to tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.defaults import N_BATCHES, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.operators.filters import split_into_batches
from shelfcast.operators.history import add_history_features
from shelfcast.operators.series import BY_ITEM, day_rows
from shelfcast.operators.updates import (
    compute_feature_changes,
    get_latest_updates,
    build_upsert_rows,
)
from shelfcast.sources.bookmark import unapplied_rows
from shelfcast.sources.keyed_table import DELETED, KeyedTable
from shelfcast.sources.published import publish
from shelfcast.sources.storage import materialize, resolve_output_dir
from shelfcast.sources.tables import read_sales, read_table

# Above this many updates, their keys are assumed to be too large to broadcast.
BULK_UPDATES = 200_000

DAY_ROWS = """
    store_nbr bigint, item_nbr bigint, date date, units double, onpromotion boolean,
    origin string, changed_at timestamp, update_id bigint, voided boolean
"""
LAG_FEATURES = """
    store_nbr bigint, item_nbr bigint, date date,
    units double, lag_1 double, lag_7 double, roll_mean_7 double
"""


def merge_sales_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Upsert the update feed into the ``day_rows`` table in batches.

    The table is initialized from the sales if it does not exist. Affected rows are looked up once.
    Each batch writes only changed rows, so replaying any part of the feed is idempotent.
    Later runs process only new updates. After the merge, the batches are compacted into the table
    unless they are small enough for readers to broadcast.

    Returns the non-voided daily rows with their ``origin``: base, updated or inserted.
    """
    job_dir = resolve_output_dir(spark, output_dir, "merge_sales_updates")
    table = KeyedTable(
        spark, f"{job_dir}/day_rows", DAY_ROWS, SERIES_DAY_KEYS, by_month=True
    )
    if not table.exists():
        initial_metadata = {
            "origin": lit("base"),
            "changed_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("bigint"),
            "voided": lit(False),
        }
        daily_sales = day_rows(
            read_sales(spark, data_dir), ["first_day", *SERIES_KEYS], in_ranges=True
        )
        table.replace(daily_sales.withColumns(initial_metadata), arranged=True)
    feed = read_table(spark, data_dir, "sales_updates")
    with unapplied_rows(feed, "update_id", f"{job_dir}/applied") as pending:
        if pending is not None:
            is_bulk = pending.n_rows > BULK_UPDATES
            existing_rows = materialize(
                table.lookup(pending.rows, SERIES_DAY_KEYS, is_bulk)
            )
            for batch in split_into_batches(
                pending.rows, "update_id", n_batches, pending.bounds
            ):
                table.upsert(
                    build_upsert_rows(batch, get_latest_updates(existing_rows))
                )
                existing_rows = existing_rows.unionByName(table.last_batch())
            table.settle()
    merged = table.read().filter(~col("voided"))
    return merged.select(*SERIES_DAY_KEYS, "units", "onpromotion", "origin")


def refresh_changed_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the lag ``features`` table and return the rows that changed.

    The table is initialized from the sales if it does not exist. Only series with updates since
    the last refresh are recomputed, and only changed rows are written to ``changes``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "refresh_changed_features")
    table = KeyedTable(
        spark,
        f"{job_dir}/features",
        LAG_FEATURES,
        SERIES_DAY_KEYS,
        sorted_by="item_nbr",
    )
    if not table.exists():
        daily_sales = day_rows(read_sales(spark, data_dir), BY_ITEM, in_ranges=True)
        table.replace(add_history_features(daily_sales), arranged=True)
    feed = read_table(spark, data_dir, "sales_updates")
    with unapplied_rows(feed, "update_id", f"{job_dir}/applied") as pending:
        if pending is None:
            empty_changes = compute_feature_changes(
                table.read().limit(0), feed.limit(0)
            )
            return publish(empty_changes, f"{job_dir}/changes")
        # Updates can arrive out of order, so consider every update for each affected key.
        candidate_updates = feed.join(pending.rows, list(SERIES_DAY_KEYS), "semi")
        # For bulk updates, skip the lookup join: the recompute shuffle selects the affected series.
        stored_features = (
            table.read()
            if pending.n_rows > BULK_UPDATES
            else table.lookup(pending.rows, SERIES_KEYS)
        )
        changes = compute_feature_changes(stored_features, candidate_updates)
        changes = publish(changes, f"{job_dir}/changes")
        table.upsert(changes.withColumn(DELETED, col("change_kind") == "removed"))
        return changes
