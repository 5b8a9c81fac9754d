"""DuckDB SQL reference queries for the `explore` jobs."""

from shelfcast.plans.shared_sql import (
    CLEANED_SALES,
    DAILY_ITEM_SALES,
    DEMAND,
    LEVEL_SERIES,
    SERIES_WINDOW,
    WEEKDAY,
    WEEKDAY_NAME,
)

_DATE_SPINE = "unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE"

_PROMOTION_MEANS = """
    onpromotion, count(*) AS n_rows, count(unit_sales) AS n_values, avg(unit_sales) AS mean_units
"""

BUILD_LEVEL_SERIES = LEVEL_SERIES

DENSE_FAMILY_TOTALS = f"""
    WITH totals AS (
        SELECT family, date, sum({DEMAND}) AS units
        FROM daily_sales JOIN item_catalog USING (item_nbr) WHERE family IS NOT NULL GROUP BY ALL),
    dates AS (SELECT {_DATE_SPINE} AS date FROM daily_sales),
    calendar AS (
        SELECT family, unnest((SELECT list(date) FROM dates)) AS date
        FROM (SELECT DISTINCT family FROM totals))
    SELECT family, date, coalesce(totals.units, 0) AS units, totals.units IS NOT NULL AS observed
    FROM calendar LEFT JOIN totals USING (family, date)
"""

DENSIFY_ITEM_SERIES = f"""
    WITH days AS ({DAILY_ITEM_SALES}),
    calendar AS (
        SELECT store_nbr, item_nbr, {_DATE_SPINE} AS date FROM days GROUP BY store_nbr, item_nbr)
    SELECT store_nbr, item_nbr, date, coalesce(days.units, 0) AS units,
           coalesce(onpromotion, false) AS onpromotion, days.units IS NOT NULL AS observed
    FROM calendar LEFT JOIN days USING (store_nbr, item_nbr, date)
"""

DAILY_TOTAL_CHANGES = f"""
    SELECT date, sum({DEMAND}) AS units, count(*) AS n_rows,
           units - lag(units) OVER (ORDER BY date) AS units_change
    FROM daily_sales GROUP BY date
"""

WEEKDAY_TOTALS = f"""
    SELECT {WEEKDAY} AS weekday, {WEEKDAY_NAME} AS weekday_name,
           sum({DEMAND}) AS units, count(*) AS n_rows
    FROM daily_sales GROUP BY ALL
"""

PROMO_EFFECT = f"SELECT {_PROMOTION_MEANS} FROM ({CLEANED_SALES}) GROUP BY ALL"

PROMO_BY_WEEKDAY = f"SELECT {WEEKDAY} AS weekday, {_PROMOTION_MEANS} FROM ({CLEANED_SALES}) GROUP BY ALL"

PROMO_BY_FAMILY = f"""
    SELECT family, {_PROMOTION_MEANS} FROM ({CLEANED_SALES}) JOIN item_catalog USING (item_nbr)
    WHERE family IS NOT NULL GROUP BY ALL
"""

FAMILY_UNIT_SALES = f"""
    SELECT family, onpromotion, unit_sales FROM ({CLEANED_SALES}) JOIN item_catalog USING (item_nbr)
    WHERE family IS NOT NULL AND unit_sales IS NOT NULL
"""

PROMO_UPLIFT_BY_FAMILY = f"""
    WITH compared AS (
        SELECT *, avg(units) FILTER (NOT onpromotion) OVER series AS regular
        FROM ({DAILY_ITEM_SALES}) WINDOW series AS (PARTITION BY store_nbr, item_nbr))
    SELECT family, count(DISTINCT (store_nbr, item_nbr)) AS n_series, count(*) AS promo_days,
           avg(regular) AS regular_units, avg(units - regular) AS uplift_units,
           sum(units) / nullif(sum(regular), 0) AS uplift_ratio
    FROM compared JOIN item_catalog USING (item_nbr)
    WHERE onpromotion AND regular IS NOT NULL AND family IS NOT NULL GROUP BY family
"""

INTERMITTENCY_PROFILE = f"""
    WITH days AS ({DAILY_ITEM_SALES}),
    demands AS (
        SELECT store_nbr, item_nbr, date, units AS size, date - lag(date) OVER w AS waited
        FROM days WHERE units > 0 {SERIES_WINDOW})
    SELECT store_nbr, item_nbr, max(date) - min(date) + 1 AS span_days, count(size) AS demand_days,
           1 - demand_days / span_days AS zero_share, avg(waited) AS mean_interval,
           avg(size) AS mean_size, max(size) AS peak_size, stddev_samp(size) / mean_size AS size_cv
    FROM days LEFT JOIN demands USING (store_nbr, item_nbr, date) GROUP BY store_nbr, item_nbr
"""

_AUTOCORRELATION_CTES = f"""
    changes AS (
        SELECT store_nbr, item_nbr, row_number() OVER w AS t, units - lag(units) OVER w AS change
        FROM days {SERIES_WINDOW} QUALIFY t > 1),
    centred AS (
        SELECT *, change - avg(change) OVER series AS z, count(*) OVER series AS n_diffs,
               min(change) OVER series < max(change) OVER series AS varies
        FROM changes WINDOW series AS (PARTITION BY store_nbr, item_nbr)),
    products AS (
        SELECT store_nbr, item_nbr, lag_no::INTEGER AS lag_no, later.n_diffs, later.varies,
               sum(earlier.z * later.z) AS total
        FROM (SELECT store_nbr, item_nbr, z, lag_no, t + lag_no AS t
              FROM (SELECT *, unnest(range(31)) AS lag_no FROM centred)) earlier
        JOIN centred later USING (store_nbr, item_nbr, t) GROUP BY ALL),
    ratios AS (
        SELECT *, CASE WHEN varies THEN total / first(total) OVER lags END AS r
        FROM products WINDOW lags AS (PARTITION BY store_nbr, item_nbr ORDER BY lag_no)),
    autocorrelation AS (
        SELECT store_nbr, item_nbr, lag_no, n_diffs, if(abs(r) <= 1e-9, 0, r) AS acf,
               CASE WHEN NOT varies THEN NULL WHEN lag_no = 0 THEN 0 ELSE
                   1.959964 * sqrt((1 + 2 * (sum(r * r) OVER lags - 1 - r * r)) / n_diffs)
               END AS band
        FROM ratios WINDOW lags AS (PARTITION BY store_nbr, item_nbr ORDER BY lag_no))
"""

DAILY_TOTAL_AUTOCORRELATION = f"""
    WITH days AS (
        SELECT 0 AS store_nbr, 0 AS item_nbr, date, sum({DEMAND}) AS units
        FROM daily_sales GROUP BY date),
    {_AUTOCORRELATION_CTES}
    SELECT lag_no, n_diffs, acf, band FROM autocorrelation
"""

ITEM_SERIES_AUTOCORRELATION = f"""
    WITH days AS ({DAILY_ITEM_SALES}), {_AUTOCORRELATION_CTES}
    SELECT * FROM autocorrelation WHERE n_diffs > 30
"""
