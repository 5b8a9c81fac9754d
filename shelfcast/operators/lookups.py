"""Lookups for store attributes, item attributes and product families.

No join here forces a broadcast, because the item catalogue grows with the business. Spark
broadcasts it while it is under ``spark.sql.autoBroadcastJoinThreshold``. Above that it uses a
shuffle join, and adaptive query execution splits partitions skewed by hot items.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number

from shelfcast.defaults import N_FAMILIES
from shelfcast.operators.filters import filter_families


def join_items(
    df: DataFrame,
    items: DataFrame,
    columns: Sequence[str] = ("family", "class", "perishable"),
) -> DataFrame:
    """Left join the item attributes missing from ``df``. Unmatched items get nulls."""
    return _join_lookup(df, items, "item_nbr", columns)


def join_stores(
    df: DataFrame,
    stores: DataFrame,
    columns: Sequence[str] = ("city", "type", "cluster"),
) -> DataFrame:
    """Left join the store attributes missing from ``df``. Unmatched stores get nulls."""
    return _join_lookup(df, stores, "store_nbr", columns)


def filter_known_families(df: DataFrame, items: DataFrame) -> DataFrame:
    """Join ``family`` and drop rows where it is null."""
    return join_items(df, items, ["family"]).filter(col("family").isNotNull())


def join_and_filter_families(
    df: DataFrame, items: DataFrame, families: Sequence[str]
) -> DataFrame:
    """Join ``family`` and filter to the given families."""
    return filter_families(filter_known_families(df, items), families)


def rank_families(items: DataFrame) -> DataFrame:
    """Return each family's ``n_items`` and ``family_rank``, largest first, ties broken by name.

    The unpartitioned window sees only one row per family, regardless of catalogue size.
    """
    items_with_family = items.filter(col("family").isNotNull())
    item_counts = items_with_family.groupBy("family").agg(count("*").alias("n_items"))
    rank_window = Window.orderBy(desc("n_items"), "family")
    return item_counts.withColumn("family_rank", row_number().over(rank_window))


def get_top_families(items: DataFrame, k: int = N_FAMILIES) -> list[str]:
    """Collect the ``k`` families with the most catalogue items, sorted by name."""
    return sorted(
        row.family
        for row in rank_families(items).filter(f"family_rank <= {k}").collect()
    )


def get_sold_families(sales: DataFrame, items: DataFrame) -> list[str]:
    """Collect the families that appear in ``sales``, sorted by name."""
    sold_items = filter_known_families(sales.select("item_nbr").distinct(), items)
    return get_family_names(sold_items)


def get_family_names(df: DataFrame) -> list[str]:
    """Collect the sorted, distinct, non-null ``family`` values for use in a manifest."""
    return sorted(
        row.family for row in df.select("family").dropna().distinct().collect()
    )


def _join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, columns: Sequence[str]
) -> DataFrame:
    missing_columns = [name for name in columns if name not in df.columns]
    if not missing_columns:
        return df
    return df.join(lookup.select(join_key, *missing_columns), join_key, "left").select(
        *df.columns, *missing_columns
    )
