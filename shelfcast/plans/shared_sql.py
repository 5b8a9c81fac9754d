"""DuckDB SQL fragments shared by the reference queries."""

DEMAND = "CASE WHEN unit_sales > 0 THEN unit_sales ELSE 0 END"

CLEANED_SALES = """
    SELECT * REPLACE (CASE WHEN unit_sales < 0 THEN 0 ELSE unit_sales END AS unit_sales,
                      coalesce(onpromotion, false) AS onpromotion)
    FROM daily_sales
"""

DAILY_ITEM_SALES = f"""
    SELECT store_nbr, item_nbr, date, sum({DEMAND}) AS units,
           coalesce(bool_or(onpromotion), false) AS onpromotion
    FROM daily_sales GROUP BY store_nbr, item_nbr, date
"""

WEEKDAY = "(isodow(date) - 1)::INTEGER"
MONTH = "month(date)::INTEGER"
IS_WEEKEND = "(isodow(date) >= 6)::INTEGER"
WEEKDAY_NAME = "['Mo', 'Di', 'Mi', 'Do', 'Fr', 'Sa', 'So'][isodow(date)]"
WEEK_START = "date_trunc('week', date)::DATE"

SERIES_WINDOW = "WINDOW w AS (PARTITION BY store_nbr, item_nbr ORDER BY date)"

HISTORY_FEATURE_EXPRS = """
    coalesce(lag(units, 1) OVER w, 0) AS lag_1,
    coalesce(lag(units, 7) OVER w, 0) AS lag_7,
    CASE WHEN row_number() OVER w > 7
         THEN avg(units) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) ELSE 0 END AS roll_mean_7
"""

TOP_FAMILIES = """
    SELECT family FROM item_catalog WHERE family IS NOT NULL
    GROUP BY family ORDER BY count(DISTINCT item_nbr) DESC, family LIMIT 3
"""

IN_REGION = "store_nbr IN (SELECT store_nbr FROM store_master WHERE state = 'Maravel')"

LEVEL_SERIES = f"""
    WITH sales AS (SELECT * FROM daily_sales LEFT JOIN item_catalog USING (item_nbr))
    SELECT 'store' AS series_level, store_nbr, 'UNKNOWN' AS family, -1::BIGINT AS item_nbr, date,
           sum({DEMAND}) AS units, count(*) AS n_rows
    FROM sales GROUP BY store_nbr, date
    UNION ALL
    SELECT 'store_family', store_nbr, family, -1, date, sum({DEMAND}), count(*)
    FROM sales WHERE family IS NOT NULL GROUP BY store_nbr, family, date
    UNION ALL
    SELECT 'store_item', store_nbr, coalesce(family, 'UNKNOWN'), item_nbr, date,
           sum({DEMAND}), count(*)
    FROM sales GROUP BY store_nbr, family, item_nbr, date
"""

LATEST_UPDATES = """
    SELECT * FROM sales_updates
    QUALIFY row_number() OVER (
        PARTITION BY store_nbr, item_nbr, date ORDER BY changed_at DESC, update_id DESC) = 1
"""

MAE = "avg(abs(y_pred - y_true))"
RMSE = "sqrt(avg(power(y_pred - y_true, 2)))"

REGRESSION_METRIC_EXPRS = f"""
    {MAE} AS mae, {RMSE} AS rmse, avg(y_pred - y_true) AS bias,
    median(abs(y_pred - y_true)) AS mad,
    median(abs(y_pred - y_true)) / (median(y_true) + 1e-9) AS rmad,
    100 * avg(abs(y_pred - y_true) / (y_true + 1e-9)) AS mape
"""

IN_QUARTER = "date BETWEEN '2014-01-01' AND '2014-03-31'"

# Target and train/test split columns for the modelling quarter and for the full history.
QUARTER_TARGET_AND_SPLIT = (
    "units AS y_true, if(date < '2014-03-01', 'train', 'test') AS side"
)
FULL_HISTORY_TARGET_AND_SPLIT = (
    "units AS y_true, if(date < '2017-07-01', 'train', 'test') AS side"
)
