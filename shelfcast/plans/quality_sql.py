"""DuckDB reference queries for the `quality` jobs."""

from shelfcast.plans.shared_sql import IN_REGION, SERIES_WINDOW, TOP_FAMILIES, WEEKDAY

_DAYS_PER_SERIES = """
    SELECT store_nbr, item_nbr, count(DISTINCT date) AS n_days FROM daily_sales GROUP BY ALL
"""

RAW_SALES_OVERVIEW = f"""
    SELECT 'rows' AS section, 'all' AS label, count(*)::DOUBLE AS amount FROM daily_sales
    UNION ALL
    SELECT 'nulls', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\\0' FROM daily_sales) ON COLUMNS(*))
    UNION ALL SELECT 'first_date', min(date)::VARCHAR, NULL FROM daily_sales
    UNION ALL SELECT 'last_date', max(date)::VARCHAR, NULL FROM daily_sales
    UNION ALL
    SELECT 'promotion', coalesce(onpromotion, false)::VARCHAR, count(*) FROM daily_sales GROUP BY 2
    UNION ALL
    SELECT 'weekday_units', {WEEKDAY}::VARCHAR, sum(coalesce(unit_sales, 0))
    FROM daily_sales GROUP BY 2
    UNION ALL
    SELECT 'oil', unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
           unnest([count(price), avg(price), stddev_samp(price), min(price),
                   quantile_cont(price, 0.25), median(price), quantile_cont(price, 0.75),
                   max(price)])
    FROM oil_prices
"""

VALIDATE_SALES = """
    WITH judged AS (
        SELECT store_nbr, item_nbr,
               unit_sales IS NULL AS null_units,
               unit_sales < 0 AS negative_units,
               onpromotion IS NULL AS null_promotion,
               store_nbr NOT IN (SELECT store_nbr FROM store_master) AS unknown_store,
               item_nbr NOT IN (SELECT item_nbr FROM item_catalog) AS unknown_item,
               row_number() OVER (PARTITION BY id) > 1 AS repeated_row,
               id > min(id) OVER (PARTITION BY store_nbr, item_nbr, date) AS repeated_day,
               date < max(date) OVER (PARTITION BY store_nbr, item_nbr ORDER BY id) AS late_row
        FROM daily_sales),
    broken AS (
        SELECT * FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (store_nbr, item_nbr))
                       INTO NAME rule_name VALUE is_broken)
        WHERE is_broken),
    rules AS (
        SELECT unnest(['null_units', 'negative_units', 'null_promotion', 'unknown_store',
                       'unknown_item', 'repeated_row', 'repeated_day', 'late_row']) AS rule_name)
    SELECT rule_name, count(is_broken) AS n_rows,
           count(DISTINCT (store_nbr, item_nbr)) FILTER (is_broken) AS n_series
    FROM rules LEFT JOIN broken USING (rule_name) GROUP BY rule_name
"""

SNAPSHOT_QUALITY_REPORT = f"""
    WITH snapshot AS (
        SELECT * FROM daily_sales JOIN item_catalog USING (item_nbr)
        WHERE {IN_REGION} AND family IN ({TOP_FAMILIES})),
    series AS (SELECT store_nbr, item_nbr, count(DISTINCT date) AS n FROM snapshot GROUP BY ALL)
    SELECT * FROM (
        SELECT count(*) AS n_rows, count(*) - count(unit_sales) AS null_units,
               min(date) AS first_date, max(date) AS last_date,
               coalesce(max(date) - min(date) + 1, 0) AS expected_days,
               count(DISTINCT date) AS observed_days
        FROM snapshot
    ) POSITIONAL JOIN (
        SELECT count(*) AS n_series, avg(n) AS days_mean, stddev_samp(n) AS days_std,
               min(n) AS days_min, quantile_cont(n, 0.25) AS days_p25, median(n) AS days_p50,
               quantile_cont(n, 0.75) AS days_p75, max(n) AS days_max,
               first(store_nbr ORDER BY n, store_nbr, item_nbr) AS sparsest_store,
               first(item_nbr ORDER BY n, store_nbr, item_nbr) AS sparsest_item
        FROM series)
"""

DESCRIBE_STORE_UNITS = """
    SELECT store_nbr, count(*) - count(unit_sales) AS n_null, count(unit_sales) AS n_values,
           avg(unit_sales) AS units_mean, stddev_samp(unit_sales) AS units_std,
           min(unit_sales) AS units_min, quantile_cont(unit_sales, 0.25) AS units_p25,
           median(unit_sales) AS units_p50, quantile_cont(unit_sales, 0.75) AS units_p75,
           max(unit_sales) AS units_max
    FROM daily_sales GROUP BY store_nbr
"""

SERIES_CALENDAR_GAPS = """
    SELECT store_nbr, item_nbr, min(date) AS first_date, max(date) AS last_date,
           last_date - first_date + 1 AS expected_days, count(DISTINCT date) AS observed_days,
           expected_days - observed_days AS missing_days
    FROM daily_sales GROUP BY store_nbr, item_nbr
"""

MISSING_DAY_RUNS = f"""
    SELECT store_nbr, item_nbr, date + 1 AS gap_start, lead(date) OVER w - 1 AS gap_end,
           (gap_end - date)::INTEGER AS n_days
    FROM (SELECT DISTINCT store_nbr, item_nbr, date FROM daily_sales)
    {SERIES_WINDOW} QUALIFY n_days > 0
"""

STORE_CLOSURES = """
    WITH calendar AS (
        SELECT store_nbr, max(date) AS last_sale, unnest(generate_series(
            min(date), (SELECT max(date) FROM daily_sales), INTERVAL 1 DAY))::DATE AS date
        FROM daily_sales GROUP BY store_nbr)
    SELECT store_nbr, date, if(date < last_sale, 'gap', 'after_last_sale') AS kind,
           date NOT IN (SELECT date FROM daily_sales) AS chain_wide
    FROM calendar ANTI JOIN daily_sales USING (store_nbr, date)
"""

ELIGIBLE_ITEMS = f"""
    SELECT *, row_number() OVER (PARTITION BY store_nbr ORDER BY n_days DESC, item_nbr) AS item_rank
    FROM ({_DAYS_PER_SERIES}) WHERE n_days >= 20
"""

SPARSEST_SERIES_HISTORY = f"""
    WITH sparsest AS (
        SELECT * FROM ({_DAYS_PER_SERIES})
        QUALIFY row_number() OVER (PARTITION BY store_nbr ORDER BY n_days, item_nbr) = 1)
    SELECT daily_sales.*, n_days FROM daily_sales JOIN sparsest USING (store_nbr, item_nbr)
"""

SERIES_FIRST_LAST_ROWS = """
    SELECT store_nbr, item_nbr, row_number() OVER (series ORDER BY date, id) AS row_no,
           count(*) OVER series AS n_rows, id, date, unit_sales, onpromotion
    FROM daily_sales WINDOW series AS (PARTITION BY store_nbr, item_nbr)
    QUALIFY row_no <= 10 OR row_no > n_rows - 10
"""

EXACT_COVERAGE_COUNTS = """
    SELECT store_nbr, date_trunc('month', date)::DATE AS month_start, count(*) AS n_rows,
           count(DISTINCT item_nbr) AS items, count(DISTINCT (item_nbr, date)) AS item_days
    FROM daily_sales GROUP BY ALL
"""
