"""DuckDB reference queries that compute the final output of the streaming `jobs` in one batch."""

from shelfcast.plans.shared_sql import (
    CLEANED_SALES,
    DAILY_ITEM_SALES,
    DEMAND,
    FULL_HISTORY_TARGET_AND_SPLIT,
    IN_REGION,
    LATEST_UPDATES,
)

STREAM_REGION_EXTRACT = f"""
    SELECT DISTINCT sales.*, family FROM ({CLEANED_SALES}) sales LEFT JOIN item_catalog USING (item_nbr)
    WHERE {IN_REGION}
"""

STREAM_FAMILY_DAILY_TOTALS = f"""
    SELECT store_nbr, family, date, sum({DEMAND}) AS units, count(*) AS n_rows,
           count(*) FILTER (onpromotion) AS promo_rows
    FROM daily_sales JOIN item_catalog USING (item_nbr) WHERE family IS NOT NULL GROUP BY ALL
"""

STREAM_LATEST_UPDATES = f"""
    SELECT store_nbr, item_nbr, date, update_id, changed_at, unit_sales, onpromotion, voided
    FROM ({LATEST_UPDATES})
"""

STREAM_NEXT_DAY_FEATURES = f"""
    SELECT store_nbr, item_nbr, last_date, newest[1] AS lag_1, coalesce(newest[7], 0) AS lag_7,
           if(len(newest) >= 7, list_avg(newest[1:7]), 0) AS roll_mean_7
    FROM (SELECT store_nbr, item_nbr, max(date) AS last_date,
                 list(units ORDER BY date DESC) AS newest
          FROM ({DAILY_ITEM_SALES}) GROUP BY ALL)
"""

STREAM_FORECAST_TRACKING = f"""
    SELECT run_id, store_nbr, date, count(*) AS n_matched, sum(y_pred) AS forecast_units,
           sum(units) AS actual_units, avg(abs(y_pred - units)) AS mae
    FROM (SELECT DISTINCT * FROM forecast_log) JOIN ({DAILY_ITEM_SALES}) USING (store_nbr, item_nbr, date)
    GROUP BY ALL
"""

# Predictions cannot be expressed in SQL, but the model's training and scoring rows can.
STREAM_SCORED_SALES_DAYS = f"SELECT store_nbr, item_nbr, date, {FULL_HISTORY_TARGET_AND_SPLIT} FROM ({DAILY_ITEM_SALES})"
