"""DuckDB reference SQL for the queries in :mod:`tripcast.plans.profiles`."""

from tripcast.operators.features import ALL_FEATURES
from tripcast.plans.features_sql import BUILD_FULL_FEATURES
from tripcast.plans.inputs_sql import (
    BINS_CTE,
    IN_BIN,
    STATELESS_FEATURES_CTE,
    REQUESTS_CTE,
    expand_template,
)
from tripcast.schemas import STATELESS_FEATURES

_SPLITS = ("train", "test")
_COUNTS_BY_SPLIT = expand_template("count(*) FILTER (split = '#') AS #_trips", _SPLITS)
_HAS_CELL = "pickup_lat_bin IS NOT NULL AND pickup_long_bin IS NOT NULL"

DAILY_TRIP_COUNTS = f"""
WITH {STATELESS_FEATURES_CTE}
SELECT pickup_date, {_COUNTS_BY_SPLIT} FROM plain WHERE pickup_date IS NOT NULL GROUP BY ALL"""

PICKUP_DENSITY = f"""
WITH {STATELESS_FEATURES_CTE}
SELECT pickup_lat_bin, pickup_long_bin, {_COUNTS_BY_SPLIT} FROM plain WHERE {_HAS_CELL} GROUP BY ALL"""

LOG_DURATION_HISTOGRAM = f"""
WITH {STATELESS_FEATURES_CTE}, observed AS (SELECT log_trip_duration AS value FROM plain), {BINS_CTE}
SELECT *, (SELECT count(*) FROM observed WHERE {IN_BIN}) AS trips FROM bins"""

_SPEED_BY_GRAIN = """
SELECT '#' AS grain, pickup_# AS slot, count(*) AS trips, avg(avg_speed_h) AS avg_speed_h
FROM plain WHERE split = 'train' AND pickup_datetime IS NOT NULL GROUP BY pickup_#"""

SPEED_BY_TIME = f"WITH {STATELESS_FEATURES_CTE} {expand_template(_SPEED_BY_GRAIN, ['hour', 'weekday', 'week_hour'], ' UNION ALL ')}"

SPEED_BY_PICKUP_CELL = f"""
WITH {STATELESS_FEATURES_CTE}
SELECT pickup_lat_bin, pickup_long_bin, count(*) AS trips, avg(avg_speed_h) AS avg_speed_h
FROM plain WHERE split = 'train' AND {_HAS_CELL} GROUP BY ALL HAVING count(*) > 100"""

FEATURE_DRIFT = f"""
WITH features AS (
    SELECT split, COLUMNS(* EXCLUDE (split, id, trip_duration))::DOUBLE
    FROM ({BUILD_FULL_FEATURES})),
stacked AS (FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE split))))
SELECT feature,
    {expand_template("round_even(avg(value) FILTER (split = '#'), 4) AS #_mean", _SPLITS)},
    {expand_template("round_even(stddev_pop(value) FILTER (split = '#'), 4) AS #_std", _SPLITS)},
    {expand_template("round_even(avg((value IS NULL)::INT) FILTER (split = '#'), 3) AS #_nan", _SPLITS)},
    2 * abs(train_mean - test_mean) / nullif(train_std + test_std, 0) AS train_test_mean_diff,
    abs(train_nan - test_nan) AS train_test_nan_diff
FROM (SELECT unnest({list(ALL_FEATURES)}) AS feature) LEFT JOIN stacked USING (feature)
GROUP BY feature"""

TOP_DRIFTING_FEATURES = f"""
WITH scores AS (
    SELECT metric, feature, round(value, 9) AS score
    FROM ({FEATURE_DRIFT})
    UNPIVOT (value FOR metric IN (train_test_mean_diff, train_test_nan_diff)))
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY score DESC, feature) AS place,
    feature, score
FROM scores QUALIFY place <= 5"""

_REQUEST_COMPARISON = """
    SELECT '#' AS feature,
        (SELECT avg(#) FROM plain WHERE split = 'train') AS train_mean,
        (SELECT stddev_pop(#) FROM plain WHERE split = 'train') AS train_std,
        avg(#) AS request_mean, stddev_pop(#) AS request_std
    FROM requests WHERE status = 'valid'"""

REQUEST_FEATURE_DRIFT = f"""
WITH {STATELESS_FEATURES_CTE}, {REQUESTS_CTE}
SELECT *, 2 * abs(train_mean - request_mean) / nullif(train_std + request_std, 0) AS mean_diff
FROM ({expand_template(_REQUEST_COMPARISON, STATELESS_FEATURES, " UNION ALL ")})"""
