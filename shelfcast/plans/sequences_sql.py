"""DuckDB reference queries for the train and test rows of the `sequences` jobs."""

from shelfcast.plans.shared_sql import (
    DAILY_ITEM_SALES,
    DEMAND,
    IN_QUARTER,
    QUARTER_TARGET_AND_SPLIT,
)

FAMILY_SEQUENCE_FORECAST_DAYS = f"""
    WITH totals AS (
        SELECT family, date, sum({DEMAND}) AS sold
        FROM daily_sales JOIN item_catalog USING (item_nbr)
        WHERE family IS NOT NULL AND {IN_QUARTER} GROUP BY ALL),
    calendar AS (
        SELECT family, DATE '2014-01-01' + unnest(range(90))::INTEGER AS date
        FROM (SELECT DISTINCT family FROM totals)),
    filled AS (
        SELECT *, coalesce(sold, 0) AS units FROM calendar LEFT JOIN totals USING (family, date))
    SELECT family, date, {QUARTER_TARGET_AND_SPLIT} FROM filled
"""

RECURSIVE_WEEK_FORECAST_DAYS = f"""
    WITH calendar AS (
        SELECT store_nbr, item_nbr, DATE '2014-01-01' + unnest(range(59 + 7))::INTEGER AS date
        FROM (SELECT DISTINCT store_nbr, item_nbr FROM daily_sales
              WHERE date BETWEEN '2014-01-01' AND '2014-02-28')),
    filled AS (
        SELECT * REPLACE (coalesce(units, 0) AS units)
        FROM calendar LEFT JOIN ({DAILY_ITEM_SALES}) USING (store_nbr, item_nbr, date))
    SELECT store_nbr, item_nbr, date, {QUARTER_TARGET_AND_SPLIT} FROM filled
"""
