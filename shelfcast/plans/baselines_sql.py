"""DuckDB SQL reference queries for the `baselines` jobs."""

from shelfcast.plans.explore_sql import DENSIFY_ITEM_SERIES
from shelfcast.plans.shared_sql import (
    CLEANED_SALES,
    DAILY_ITEM_SALES,
    LEVEL_SERIES,
    MAE,
    RMSE,
    SERIES_WINDOW,
    REGRESSION_METRIC_EXPRS,
    WEEKDAY,
)

_IS_TRAINING = "date < '2017-07-01'"

_STORE_WEEKDAY_MEAN = f"""
    coalesce(avg(y_true) FILTER ({_IS_TRAINING}) OVER (PARTITION BY store_nbr, isodow(date)), 0)
"""

_LABELLED_SALES = f"SELECT *, unit_sales AS y_true FROM ({CLEANED_SALES})"

STORE_WEEKDAY_PROFILE = f"""
    SELECT store_nbr, {WEEKDAY} AS weekday, count(unit_sales) AS n_values,
           avg(unit_sales) AS mean_units
    FROM ({CLEANED_SALES}) WHERE {_IS_TRAINING} GROUP BY ALL
"""

WEEKDAY_BASELINE_BY_STORE = f"""
    SELECT store_nbr, count(*) AS n_scored, {REGRESSION_METRIC_EXPRS}
    FROM (SELECT *, {_STORE_WEEKDAY_MEAN} AS y_pred FROM ({_LABELLED_SALES}) WHERE y_true IS NOT NULL)
    WHERE NOT {_IS_TRAINING} GROUP BY store_nbr
"""

VALIDATE_BASELINES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS baseline, count(*) FILTER ({_IS_TRAINING}) AS n_train,
           count(*) - n_train AS n_valid, count(y_true) FILTER (NOT {_IS_TRAINING}) AS n_scored,
           {MAE} FILTER (NOT {_IS_TRAINING}) AS mae
    FROM (SELECT *, {prediction_expr} AS y_pred FROM ({_LABELLED_SALES}))
    """
    for name, prediction_expr in {
        "store_lag_7": """
            coalesce(lag(y_true, 7) OVER (PARTITION BY store_nbr ORDER BY date, item_nbr, id), 0)
        """,
        "store_weekday_mean": _STORE_WEEKDAY_MEAN,
    }.items()
)

SERIES_LAG_BASELINE = f"""
    WITH scored AS (
        SELECT *, units AS y_true, lag(units, 7) OVER w AS earlier, coalesce(earlier, 0) AS y_pred
        FROM ({DAILY_ITEM_SALES}) {SERIES_WINDOW})
    SELECT store_nbr, item_nbr, count(*) AS n_scored, count(*) - count(earlier) AS n_unmatched,
           {MAE} AS mae
    FROM scored WHERE NOT {_IS_TRAINING} GROUP BY ALL
"""

ROLLING_ORIGIN_BACKTEST = f"""
    WITH days AS (
        SELECT *, isodow(date) AS weekday, date_trunc('month', date)::DATE AS cutoff
        FROM ({DAILY_ITEM_SALES})),
    scored AS (
        SELECT store_nbr, cutoff, units AS y_true,
               (SELECT avg(units) FROM days past
                WHERE past.store_nbr = days.store_nbr AND past.item_nbr = days.item_nbr
                  AND past.weekday = days.weekday AND past.date < days.cutoff) AS mean
        FROM days)
    SELECT store_nbr, cutoff, count(*) AS n_scored, count(*) - count(mean) AS n_unmatched,
           {MAE} AS mae, {RMSE} AS rmse
    FROM (SELECT *, coalesce(mean, 0) AS y_pred FROM scored) GROUP BY ALL
"""

COMPARE_AGGREGATION_LEVELS = f"""
    WITH scored AS (
        SELECT *, units AS y_true, coalesce(avg(units) FILTER ({_IS_TRAINING}) OVER (
            PARTITION BY series_level, store_nbr, family, item_nbr, isodow(date)), 0) AS y_pred
        FROM ({LEVEL_SERIES}))
    SELECT series_level, count(DISTINCT (store_nbr, family, item_nbr)) AS n_series,
           count(*) AS n_scored, {MAE} AS mae, {RMSE} AS rmse,
           mae / nullif(avg(y_true), 0) AS relative_mae
    FROM scored WHERE NOT {_IS_TRAINING} GROUP BY series_level
"""

LOG_BASELINE_RUNS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS run_name, unnest(['MAE', 'RMSE', 'BIAS', 'MAD', 'rMAD', 'MAPE']) AS metric,
           unnest([mae, rmse, bias, mad, rmad, mape]) AS amount
    FROM (SELECT {REGRESSION_METRIC_EXPRS}
          FROM (SELECT *, {prediction_expr} AS y_pred
                FROM (SELECT *, units AS y_true FROM ({DAILY_ITEM_SALES})) {SERIES_WINDOW})
          WHERE NOT {_IS_TRAINING})
    """
    for name, prediction_expr in {
        "series_lag_7": "coalesce(lag(units, 7) OVER w, 0)",
        "store_weekday_mean": _STORE_WEEKDAY_MEAN,
    }.items()
)

_EXP_SMOOTHING_LAMBDA = "lambda so_far, latest: 0.9 * so_far + 0.1 * latest"

CROSTON_FORECAST = f"""
    WITH demands AS (
        SELECT *, coalesce(date - lag(date) OVER w, 1)::DOUBLE AS waited
        FROM ({DAILY_ITEM_SALES}) WHERE units > 0 {SERIES_WINDOW})
    SELECT store_nbr, item_nbr, count(*) AS n_demands, max(date) AS last_demand,
           list_reduce(list(units ORDER BY date), {_EXP_SMOOTHING_LAMBDA}) AS demand_size,
           list_reduce(list(waited ORDER BY date), {_EXP_SMOOTHING_LAMBDA}) AS demand_interval,
           demand_size / demand_interval AS daily_forecast
    FROM demands GROUP BY store_nbr, item_nbr
"""

CROSTON_BACKTEST = f"""
    WITH days AS (
        SELECT *, lead(date, 28) OVER w IS NOT NULL AS is_train, lag(units, 7) OVER w AS lag_7
        FROM ({DENSIFY_ITEM_SERIES}) {SERIES_WINDOW}),
    rates AS (
        SELECT store_nbr, item_nbr, count(*) AS n_demands,
               list_reduce(list(units ORDER BY date), {_EXP_SMOOTHING_LAMBDA})
               / list_reduce(list(waited ORDER BY date), {_EXP_SMOOTHING_LAMBDA}) AS croston
        FROM (SELECT *, coalesce(date - lag(date) OVER w, 1)::DOUBLE AS waited
              FROM days WHERE is_train AND units > 0 {SERIES_WINDOW})
        GROUP BY store_nbr, item_nbr),
    fitted AS (
        SELECT *, count(*) FILTER (is_train) OVER (PARTITION BY store_nbr, item_nbr) AS n_train,
               avg(units) FILTER (is_train) OVER (PARTITION BY store_nbr, item_nbr, isodow(date))
                   AS weekday_mean
        FROM days JOIN rates USING (store_nbr, item_nbr)),
    scored AS (
        SELECT *, units AS y_true, unnest(['croston', 'weekday_mean', 'lag_7']) AS method,
               unnest([croston, weekday_mean, lag_7]) AS y_pred
        FROM fitted WHERE NOT is_train AND n_train >= 7 AND 100 * n_train >= 132 * n_demands)
    SELECT store_nbr, item_nbr, method, n_train, n_demands, sum(y_true) AS actual_units,
           sum(y_pred) AS forecast_units, {MAE} AS mae, {RMSE} AS rmse
    FROM scored GROUP BY ALL
"""
