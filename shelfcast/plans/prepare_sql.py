"""DuckDB reference queries for the `prepare` jobs."""

from shelfcast.plans.shared_sql import (
    CLEANED_SALES,
    IN_REGION,
    IS_WEEKEND,
    MONTH,
    TOP_FAMILIES,
    WEEKDAY,
    WEEKDAY_NAME,
)

CLEAN_SALES = f"""
    SELECT *, year(date)::INTEGER AS year, {MONTH} AS month, {WEEKDAY} AS weekday,
           {IS_WEEKEND} AS is_weekend, {WEEKDAY_NAME} AS weekday_name
    FROM ({CLEANED_SALES})
"""

ENRICH_SALES = """
    SELECT daily_sales.*, city, type, cluster, family, class, perishable
    FROM daily_sales
    LEFT JOIN store_master USING (store_nbr) LEFT JOIN item_catalog USING (item_nbr)
"""

PREPARE_REGION_SNAPSHOT = f"""
    WITH drawn AS (
        SELECT * FROM ({CLEANED_SALES}) WHERE {IN_REGION} ORDER BY md5('42:' || id), id LIMIT 300000)
    SELECT drawn.*, family FROM drawn JOIN item_catalog USING (item_nbr)
    WHERE family IN ({TOP_FAMILIES})
"""

CUT_QUARTER_SNAPSHOT = f"""
    SELECT date, store_nbr, item_nbr, unit_sales, onpromotion, family
    FROM ({CLEANED_SALES}) JOIN item_catalog USING (item_nbr)
    WHERE family IN ({TOP_FAMILIES}) AND date BETWEEN '2014-01-01' AND '2014-03-31'
"""

TIME_SPLIT_PROFILE = """
    WITH sided AS (SELECT *, if(date < '2017-07-01', 'train', 'test') AS side FROM daily_sales),
    marked AS (SELECT *, count(DISTINCT side) OVER (PARTITION BY store_nbr, item_nbr) AS n_sides
               FROM sided)
    SELECT side, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
           count(DISTINCT store_nbr) AS n_stores, count(DISTINCT item_nbr) AS n_items,
           count(DISTINCT (store_nbr, item_nbr)) AS n_series,
           count(DISTINCT (store_nbr, item_nbr)) FILTER (n_sides = 1) AS n_own_series
    FROM marked GROUP BY side
"""

FAMILY_RANKING = """
    WITH sizes AS (
        SELECT family, count(DISTINCT item_nbr) AS n_items, count(id) AS n_sales_rows
        FROM item_catalog LEFT JOIN daily_sales USING (item_nbr)
        WHERE family IS NOT NULL GROUP BY family)
    SELECT family, n_items,
           row_number() OVER (ORDER BY n_items DESC, family)::INTEGER AS family_rank,
           family_rank <= 3 AS is_top, n_sales_rows
    FROM sizes
"""

STORE_FAMILY_CHOICES = """
    SELECT store_nbr, list_sort(list_distinct(list(family))) AS families,
           count(DISTINCT family)::INTEGER AS n_families
    FROM daily_sales LEFT JOIN item_catalog USING (item_nbr) GROUP BY store_nbr
"""
