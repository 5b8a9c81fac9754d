"""DuckDB SQL reference queries for the `evaluation` jobs."""

from shelfcast.plans.shared_sql import DAILY_ITEM_SALES, MAE, REGRESSION_METRIC_EXPRS

_FORECASTS_WITH_ACTUALS = f"""
    SELECT run_id, store_nbr, item_nbr, date, coalesce(units, 0) AS y_true, y_pred
    FROM (SELECT DISTINCT * FROM forecast_log) LEFT JOIN ({DAILY_ITEM_SALES})
    USING (store_nbr, item_nbr, date)
"""

_FORECAST_WINDOWS = """
    SELECT * FROM (SELECT DISTINCT * FROM forecast_log) WHERE date >= '2016-11-15'
    QUALIFY row_number() OVER (PARTITION BY run_id, store_nbr, item_nbr ORDER BY date) <= 7
"""

BEST_RUN_PER_EXPERIMENT = """
    WITH measured AS (
        SELECT *,
            list_filter(metrics, lambda m: m.name = 'MAE' AND m.amount NOTNULL)[-1].amount AS mae,
            list_filter(metrics, lambda m: m.name = 'RMSE' AND m.amount NOTNULL)[-1].amount AS rmse
        FROM model_runs WHERE status = 'FINISHED' AND experiment IS NOT NULL)
    SELECT experiment, count(*) OVER (PARTITION BY experiment) AS n_runs,
           run_id, run_name, mae, rmse, params
    FROM measured WHERE mae IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY mae, started_at, run_id) = 1
"""

FORECAST_ROW_ERRORS = f"""
    SELECT *, y_pred - y_true AS error, abs(error) AS abs_error, error * error AS sq_error,
           100 * abs_error / (y_true + 1e-9) AS pct_error
    FROM ({_FORECASTS_WITH_ACTUALS})
"""

FORECAST_METRICS = f"""
    SELECT run_id, count(*) AS n_scored, {REGRESSION_METRIC_EXPRS} FROM ({_FORECASTS_WITH_ACTUALS}) GROUP BY run_id
"""

DAILY_FORECAST_ERROR = f"""
    SELECT run_id, date, count(*) AS n_scored, avg(y_pred - y_true) AS mean_error, {MAE} AS mae
    FROM ({_FORECASTS_WITH_ACTUALS}) GROUP BY ALL
"""

ACTUAL_VS_PREDICTED = f"""
    SELECT run_id,
           row_number() OVER (PARTITION BY run_id ORDER BY store_nbr, item_nbr, date)::INTEGER
               AS row_no,
           store_nbr, item_nbr, date, y_true, y_pred
    FROM ({_FORECASTS_WITH_ACTUALS}) QUALIFY row_no <= 200
"""

EXPORT_FORECAST_WINDOWS = f"""
    SELECT run_id, store_nbr, item_nbr, date, y_pred, units AS y_true
    FROM ({_FORECAST_WINDOWS}) LEFT JOIN ({DAILY_ITEM_SALES}) USING (store_nbr, item_nbr, date)
"""

FORECAST_WINDOW_SUMMARY = f"""
    SELECT run_id, store_nbr, item_nbr, min(date) AS first_date, max(date) AS last_date,
           count(*) AS n_days, trunc(sum(y_pred))::BIGINT AS total_forecast,
           round_even(avg(y_pred), 2) AS mean_forecast
    FROM ({_FORECAST_WINDOWS}) GROUP BY ALL
"""

FORECAST_SKILL_BY_FAMILY = f"""
    SELECT run_id, family, status, count(*) AS n_scored, {MAE} AS mae,
           avg(abs(coalesce(last_week, 0) - y_true)) AS naive_mae,
           mae / nullif(naive_mae, 0) AS mae_ratio
    FROM ({_FORECASTS_WITH_ACTUALS})
    LEFT JOIN (SELECT store_nbr, item_nbr, date + 7 AS date, units AS last_week FROM ({DAILY_ITEM_SALES}))
        USING (store_nbr, item_nbr, date)
    JOIN item_catalog USING (item_nbr) LEFT JOIN model_runs USING (run_id)
    WHERE family IS NOT NULL GROUP BY run_id, family, status
"""

FORECAST_INTERVALS = f"""
    WITH scored AS (SELECT *, greatest(y_pred, 1) AS scale FROM ({_FORECASTS_WITH_ACTUALS})),
    histories AS (
        SELECT days.*, list_sort(list((y_true - y_pred) / scale)) AS residuals, count(*) AS n
        FROM (SELECT DISTINCT run_id, store_nbr, date FROM scored) days
        JOIN scored past USING (run_id, store_nbr)
        WHERE days.date - past.date BETWEEN 1 AND 14 GROUP BY ALL)
    SELECT run_id, store_nbr, item_nbr, date, y_true, y_pred, coalesce(n, 0) AS n_history,
           if(n >= 10, greatest(y_pred + scale * residuals[(n + 9) // 10], 0), NULL) AS y_low,
           if(n >= 10, greatest(y_pred + scale * residuals[(9 * n + 9) // 10], 0), NULL) AS y_high,
           y_true BETWEEN y_low - 1e-9 AND y_high + 1e-9 AS covered
    FROM scored LEFT JOIN histories USING (run_id, store_nbr, date)
"""
