"""DuckDB reference SQL for the queries in :mod:`tripcast.plans.experiments`."""

_TRIAL_PARAMS_CTE = """
finished AS (SELECT DISTINCT * FROM search_trials WHERE isfinite(rmse)),
settings AS (
    SELECT * FROM (SELECT COLUMNS(* EXCLUDE trial_id)::DOUBLE FROM finished)
    UNPIVOT (param_value FOR param IN (COLUMNS(* EXCLUDE rmse)))
    WHERE isfinite(param_value))"""

PARAMETER_MEAN_SCORES = f"""
WITH {_TRIAL_PARAMS_CTE}
SELECT param, param_value, count(*) AS trials, avg(rmse) AS mean_rmse,
    (SELECT min(rmse) FROM finished) AS overall_min, (SELECT max(rmse) FROM finished) AS overall_max
FROM settings GROUP BY param, param_value"""

PARAMETER_BOX_STATS = f"""
WITH {_TRIAL_PARAMS_CTE},
quartiles AS (
    SELECT *, quantile_cont(rmse, 0.25) OVER same AS q1, quantile_cont(rmse, 0.5) OVER same AS q2,
        quantile_cont(rmse, 0.75) OVER same AS q3
    FROM settings WINDOW same AS (PARTITION BY param, param_value))
SELECT param, param_value, count(*) AS trials, q1, q2, q3,
    min(rmse) FILTER (inside) AS whisker_low, max(rmse) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, rmse BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM quartiles)
GROUP BY ALL"""

SCORE_CONSISTENCY = """
SELECT count(*) AS pairs, avg(lb - cv) AS mean_gap,
    CASE WHEN count(DISTINCT cv) > 1 THEN regr_slope(lb, cv) END AS slope,
    CASE WHEN count(DISTINCT cv) > 1 THEN regr_intercept(lb, cv) END AS intercept
FROM submission_scores WHERE isfinite(cv) AND isfinite(lb)"""
