"""DuckDB reference queries for the `updates` jobs."""

from shelfcast.plans.shared_sql import (
    DAILY_ITEM_SALES,
    DEMAND,
    HISTORY_FEATURE_EXPRS,
    LATEST_UPDATES,
    SERIES_WINDOW,
)

MERGE_SALES_UPDATES = f"""
    WITH days AS ({DAILY_ITEM_SALES}), latest AS ({LATEST_UPDATES})
    SELECT *, 'base' AS origin FROM days ANTI JOIN latest USING (store_nbr, item_nbr, date)
    UNION ALL
    SELECT store_nbr, item_nbr, date, {DEMAND}, coalesce(latest.onpromotion, false),
           if(days.units IS NULL, 'inserted', 'updated')
    FROM latest LEFT JOIN days USING (store_nbr, item_nbr, date) WHERE NOT voided
"""

REBUILT_FEATURES = f"""
    SELECT store_nbr, item_nbr, date, units, {HISTORY_FEATURE_EXPRS} FROM ({MERGE_SALES_UPDATES}) {SERIES_WINDOW}
"""

REFRESH_CHANGED_FEATURES = f"""
    WITH stale AS (SELECT *, {HISTORY_FEATURE_EXPRS} FROM ({DAILY_ITEM_SALES}) {SERIES_WINDOW}),
    fresh AS ({REBUILT_FEATURES})
    SELECT store_nbr, item_nbr, date,
           CASE WHEN stale.units IS NULL THEN 'added' WHEN fresh.units IS NULL THEN 'removed'
                WHEN greatest(abs(fresh.units - stale.units), abs(fresh.lag_1 - stale.lag_1),
                              abs(fresh.lag_7 - stale.lag_7),
                              abs(fresh.roll_mean_7 - stale.roll_mean_7)) > 1e-9 THEN 'changed'
           END AS change_kind,
           fresh.units, fresh.lag_1, fresh.lag_7, fresh.roll_mean_7
    FROM stale FULL JOIN fresh USING (store_nbr, item_nbr, date) WHERE change_kind IS NOT NULL
"""
