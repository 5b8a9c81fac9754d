"""DuckDB reference queries for the train and test rows of the `training` jobs."""

from shelfcast.plans.shared_sql import (
    DAILY_ITEM_SALES,
    FULL_HISTORY_TARGET_AND_SPLIT,
    IN_QUARTER,
    LEVEL_SERIES,
    QUARTER_TARGET_AND_SPLIT,
    TOP_FAMILIES,
)

SCORE_FULL_HISTORY_DAYS = f"""
    SELECT store_nbr, item_nbr, date, {QUARTER_TARGET_AND_SPLIT} FROM ({DAILY_ITEM_SALES}) WHERE date >= '2014-01-01'
"""

TRAIN_METADATA_MODEL_DAYS = f"{SCORE_FULL_HISTORY_DAYS} AND {IN_QUARTER}"

TRAIN_AND_LOG_MODEL_DAYS = f"""
    {TRAIN_METADATA_MODEL_DAYS}
    AND item_nbr IN (SELECT item_nbr FROM item_catalog WHERE family IN ({TOP_FAMILIES}))
"""

LOG_TARGET_MODEL_DAYS = f"SELECT store_nbr, item_nbr, date, {FULL_HISTORY_TARGET_AND_SPLIT} FROM ({DAILY_ITEM_SALES})"

EXTERNAL_FEATURES_MODEL_DAYS = f"""
    SELECT store_nbr, family, date, {FULL_HISTORY_TARGET_AND_SPLIT} FROM ({LEVEL_SERIES})
    WHERE series_level = 'store_family'
"""
