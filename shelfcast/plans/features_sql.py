"""DuckDB SQL reference queries for the jobs in `features`."""

from shelfcast.plans.explore_sql import DENSIFY_ITEM_SERIES
from shelfcast.plans.shared_sql import (
    DAILY_ITEM_SALES,
    DEMAND,
    HISTORY_FEATURE_EXPRS,
    IS_WEEKEND,
    MONTH,
    SERIES_WINDOW,
    TOP_FAMILIES,
    WEEK_START,
    WEEKDAY,
)

_SORTED_TOP_FAMILIES = f"(SELECT list(family ORDER BY family) FROM ({TOP_FAMILIES}))"

MODEL_FEATURES = f"""
    SELECT store_nbr, item_nbr, date, units, onpromotion, {WEEKDAY} AS weekday, {MONTH} AS month,
           {IS_WEEKEND} AS is_weekend, coalesce(perishable, 0) AS perishable, {HISTORY_FEATURE_EXPRS},
           if(family = {_SORTED_TOP_FAMILIES}[1], 1, 0) AS family_1,
           if(family = {_SORTED_TOP_FAMILIES}[2], 1, 0) AS family_2,
           if(family = {_SORTED_TOP_FAMILIES}[3], 1, 0) AS family_3
    FROM ({DAILY_ITEM_SALES}) LEFT JOIN item_catalog USING (item_nbr) {SERIES_WINDOW}
"""

METADATA_FEATURES = f"""
    WITH days AS (SELECT *, if(date < '2014-03-01', 'train', 'test') AS side FROM ({DAILY_ITEM_SALES}))
    SELECT store_nbr, item_nbr, date, side, units, onpromotion, {WEEKDAY} AS weekday,
           {IS_WEEKEND} AS is_weekend, {MONTH} AS month, {HISTORY_FEATURE_EXPRS}, perishable, class, cluster
    FROM days LEFT JOIN item_catalog USING (item_nbr) LEFT JOIN store_master USING (store_nbr)
    WINDOW w AS (PARTITION BY store_nbr, item_nbr, side ORDER BY date)
"""

FEATURE_MANIFEST = """
    WITH manifest AS (
        SELECT list_concat(
            ['store_nbr', 'item_nbr', 'onpromotion', 'weekday', 'month', 'is_weekend', 'perishable',
             'lag_1', 'lag_7', 'roll_mean_7'],
            list_sort(list(DISTINCT 'family_' || family))) AS features
        FROM daily_sales JOIN item_catalog USING (item_nbr) WHERE family IS NOT NULL)
    SELECT generate_subscripts(features, 1)::INTEGER AS feature_no, unnest(features) AS feature
    FROM manifest
"""

ALIGN_TO_MANIFEST = f"""
    WITH known AS (
        SELECT *, {HISTORY_FEATURE_EXPRS},
               (SELECT feature_cols FROM model_runs
                WHERE status = 'FINISHED' AND len(feature_cols) > 0
                ORDER BY started_at DESC, run_id LIMIT 1) AS manifest
        FROM ({DAILY_ITEM_SALES}) LEFT JOIN item_catalog USING (item_nbr) {SERIES_WINDOW})
    SELECT store_nbr, item_nbr, date, list_transform(manifest, lambda name: coalesce(CASE name
        WHEN 'store_nbr' THEN store_nbr WHEN 'item_nbr' THEN item_nbr
        WHEN 'onpromotion' THEN onpromotion::INTEGER WHEN 'weekday' THEN {WEEKDAY}
        WHEN 'month' THEN {MONTH} WHEN 'is_weekend' THEN {IS_WEEKEND}
        WHEN 'perishable' THEN perishable WHEN 'lag_1' THEN lag_1 WHEN 'lag_7' THEN lag_7
        WHEN 'roll_mean_7' THEN roll_mean_7 WHEN 'family_' || family THEN 1 END, 0)) AS features
    FROM known WHERE manifest IS NOT NULL
"""

_MATRIX_COLUMNS = """
    store_nbr item_nbr onpromotion weekday month is_weekend perishable lag_1 lag_7 roll_mean_7
    family_1 family_2 family_3
""".split()

EXPORT_TRAINING_MATRICES = f"""
    WITH cells AS (
        SELECT date < '2017-07-01' AS is_train, unnest(range(1, 14))::INTEGER AS feature_no,
               unnest([{", ".join(f"{name}::DOUBLE" for name in _MATRIX_COLUMNS)}]) AS cell
        FROM ({MODEL_FEATURES})),
    indicators AS (
        SELECT 10 + row_number() OVER (ORDER BY family) AS feature_no, family
        FROM ({TOP_FAMILIES})),
    manifest AS (
        SELECT unnest(range(1, 11)) AS feature_no, unnest({_MATRIX_COLUMNS[:10]}) AS feature
        UNION ALL
        SELECT feature_no, 'family_' || family FROM indicators)
    SELECT feature_no::INTEGER AS feature_no, feature, avg(cell) FILTER (is_train) AS train_mean,
           stddev_samp(cell) FILTER (is_train) AS train_std,
           avg(cell) FILTER (NOT is_train) AS test_mean,
           (test_mean - train_mean) / nullif(train_std, 0) AS drift
    FROM manifest LEFT JOIN cells USING (feature_no) GROUP BY 1, 2
"""

CALENDAR_LAG_FEATURES = f"""
    SELECT store_nbr, item_nbr, date, units, {HISTORY_FEATURE_EXPRS}
    FROM ({DENSIFY_ITEM_SERIES}) {SERIES_WINDOW} QUALIFY observed
"""

ITEM_SEQUENCES = f"""
    SELECT store_nbr, item_nbr, date AS target_date,
           list(units) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS inputs,
           units AS target, if(date < '2014-03-01', 'train', 'test') AS side
    FROM ({DENSIFY_ITEM_SERIES}) {SERIES_WINDOW} QUALIFY row_number() OVER w > 14
"""

SERIES_BLOCK_FOLDS = """
    SELECT *, (sum(n_days) OVER (ORDER BY store_nbr, item_nbr) - n_days)::BIGINT AS days_before,
           (3 * days_before // sum(n_days) OVER ())::INTEGER AS fold
    FROM (SELECT store_nbr, item_nbr, count(DISTINCT date) AS n_days FROM daily_sales GROUP BY ALL)
"""

HOLIDAY_FEATURES = f"""
    WITH applying AS (
        SELECT DISTINCT store_nbr, date AS holiday
        FROM (SELECT DISTINCT store_nbr FROM daily_sales) LEFT JOIN store_master USING (store_nbr)
        JOIN holiday_calendar ON reach = 'national' OR (reach = 'state' AND place = state)
                                 OR (reach = 'city' AND place = city)
        WHERE moved IS NOT TRUE)
    SELECT days.store_nbr, item_nbr, date, units,
           past.holiday IS NOT DISTINCT FROM date AS is_holiday,
           (date - past.holiday)::INTEGER AS days_since_holiday,
           (coming.holiday - date)::INTEGER AS days_to_holiday
    FROM ({DAILY_ITEM_SALES}) days
    ASOF LEFT JOIN applying past ON past.store_nbr = days.store_nbr AND date >= past.holiday
    ASOF LEFT JOIN applying coming ON coming.store_nbr = days.store_nbr AND date <= coming.holiday
"""

OIL_PRICE_FEATURES = """
    SELECT id, sales.date, store_nbr, item_nbr, oil.date AS price_date, price AS oil_price
    FROM daily_sales sales
    ASOF LEFT JOIN (SELECT * FROM oil_prices WHERE price IS NOT NULL) oil ON sales.date > oil.date
"""

WEEKLY_PROMO_SHARE = f"""
    WITH weeks AS (
        SELECT store_nbr, item_nbr, {WEEK_START} AS week_start, count(*) AS n_days,
               count(*) FILTER (onpromotion) AS promo_days, promo_days / n_days AS promo_share,
               sum(units) AS units
        FROM ({DAILY_ITEM_SALES}) GROUP BY 1, 2, 3)
    SELECT * FROM weeks LEFT JOIN (
        SELECT store_nbr, item_nbr, week_start + 7 AS week_start, promo_share AS prev_promo_share
        FROM weeks) USING (store_nbr, item_nbr, week_start)
"""

STORE_TRAFFIC_FEATURES = f"""
    WITH weeks AS (
        SELECT store_nbr, {WEEK_START} AS week_start, sum({DEMAND}) AS units
        FROM daily_sales GROUP BY ALL),
    traffic AS (SELECT DISTINCT * FROM store_traffic)
    SELECT *, units / nullif(receipts, 0) AS units_per_receipt
    FROM weeks LEFT JOIN traffic USING (store_nbr, week_start)
    LEFT JOIN (
        SELECT store_nbr, week_start + 7 AS week_start, receipts AS prev_receipts FROM traffic
    ) USING (store_nbr, week_start)
"""

DAMP_SALES_PEAKS = f"""
    WITH recent AS (
        SELECT *, list(units) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS history
        FROM ({DAILY_ITEM_SALES}) {SERIES_WINDOW}),
    usual AS (
        SELECT *, if(len(history) >= 7, list_median(history), NULL) AS usual_units FROM recent),
    limits AS (
        SELECT * EXCLUDE (history), usual_units + 5 * greatest(
            list_median(list_transform(history, lambda x: abs(x - usual_units))), 1) AS peak_limit
        FROM usual)
    SELECT *, coalesce(units - peak_limit > 1e-9, false) AS is_peak,
           if(is_peak AND NOT onpromotion, peak_limit, units) AS damped_units
    FROM limits
"""
