"""DuckDB SQL equivalents of the queries in :mod:`tripcast.plans.scoring`."""

from tripcast.plans.inputs_sql import (
    BINS_CTE,
    IN_BIN,
    STATELESS_FEATURES_CTE,
    REQUESTS_CTE,
    cell,
    build_scored_cte,
)
from tripcast.schemas import BASE_FEATURES

_TRAIN = "plain WHERE split = 'train'"
_TEST = "plain WHERE split = 'test'"
_LABELLED = "plain WHERE log_trip_duration IS NOT NULL"

VALIDATE_REQUESTS = (
    f"WITH {REQUESTS_CTE} SELECT request_id, status, failing_fields FROM requests"
)

ANSWERS = f"""
WITH RECURSIVE {REQUESTS_CTE}, {build_scored_cte("requests WHERE status = 'valid'")}
SELECT request_id, r.received_at,
    CASE WHEN r.status = 'valid' THEN 'scored' ELSE 'rejected' END AS status, prediction
FROM requests r LEFT JOIN scored USING (request_id)"""

SCORE_REQUESTS_BATCH = f"SELECT request_id, status, prediction FROM ({ANSWERS})"

WRITE_SUBMISSION = f"""
WITH RECURSIVE {STATELESS_FEATURES_CTE}, {build_scored_cte(_TEST)} SELECT id, prediction AS trip_duration FROM scored"""

PREDICTED_VS_ACTUAL = f"""
WITH RECURSIVE {STATELESS_FEATURES_CTE}, {build_scored_cte(_TRAIN)}
SELECT id, log_prediction, log_trip_duration AS log_actual, prediction AS predicted_seconds,
    trip_duration AS actual_seconds, prediction / 60 AS predicted_minutes,
    trip_duration / 60 AS actual_minutes
FROM scored"""

PREDICTION_TRUTH_DENSITY = f"""
WITH RECURSIVE {STATELESS_FEATURES_CTE}, {build_scored_cte(_LABELLED)}
SELECT {cell("log_prediction", 10)} AS prediction_bin,
    {cell("log_trip_duration", 10)} AS actual_bin, count(*) AS trips
FROM scored GROUP BY ALL"""

SERVED_ERROR_BY_SEGMENT = f"""
WITH RECURSIVE {STATELESS_FEATURES_CTE}, {build_scored_cte(_LABELLED)}
SELECT segment, segment_value, count(*) AS trips, sqrt(avg(miss * miss)) AS rmsle,
    avg(miss) AS mean_error
FROM (SELECT log_prediction - log_trip_duration AS miss,
          unnest(['week', 'weekday', 'hour', 'vendor', 'whole_km']) AS segment,
          unnest([date_trunc('week', pickup_datetime)::DATE::VARCHAR, pickup_weekday::VARCHAR,
                  pickup_hour::VARCHAR, vendor_id::VARCHAR,
                  floor(distance_haversine)::BIGINT::VARCHAR]) AS segment_value
      FROM scored)
GROUP BY ALL"""

PREDICTION_DISTRIBUTION = f"""
WITH RECURSIVE {STATELESS_FEATURES_CTE}, {build_scored_cte("plain")},
observed AS (SELECT split, log_prediction AS value FROM scored), {BINS_CTE},
splits AS (
    SELECT split, count(*) AS split_rows, avg(value) AS split_mean, unnest(range(100)) AS bin
    FROM observed GROUP BY split)
SELECT split, bin, lower_edge, upper_edge,
    (SELECT count(*) FROM observed o WHERE o.split = s.split AND {IN_BIN}) AS trips,
    split_rows, split_mean
FROM splits s JOIN bins USING (bin)"""

SAVED_MODEL_RMSLE = f"""
WITH RECURSIVE {STATELESS_FEATURES_CTE}, {build_scored_cte(_LABELLED, models="true")}
SELECT model_name, count(*) AS trips,
    sqrt(avg(pow(log_prediction - log_trip_duration, 2))) AS rmsle,
    avg(log_prediction - log_trip_duration) AS mean_error,
    stddev_pop(log_trip_duration) AS constant_rmsle
FROM scored GROUP BY model_name"""

SAVED_MODEL_ROUND_SCORES = f"""
WITH RECURSIVE {STATELESS_FEATURES_CTE}, {build_scored_cte(_LABELLED, models="true")},
errors AS (
    SELECT model_name, tree_no,
        sum(leaf_value) OVER (PARTITION BY row_no, model_name ORDER BY tree_no) - log_trip_duration
            AS miss
    FROM leaves JOIN numbered USING (row_no))
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY rmse, tree_no) = 1 AS is_best
FROM (SELECT model_name, tree_no, sqrt(avg(miss * miss)) AS rmse FROM errors GROUP BY ALL)"""

SUBMISSION_CORRELATION = f"""
WITH RECURSIVE {STATELESS_FEATURES_CTE}, {build_scored_cte(_TEST, models="true")}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS trips,
    nullif(corr(a.log_prediction, b.log_prediction), 'NaN'::DOUBLE) AS correlation,
    sqrt(avg(pow(a.log_prediction - b.log_prediction, 2))) AS rms_difference
FROM scored a JOIN scored b USING (row_no) WHERE a.model_name < b.model_name GROUP BY ALL"""

SPLIT_COUNT_IMPORTANCE = f"""
WITH counts AS (
    SELECT model_name, feature, count(node_id) AS importance
    FROM (SELECT DISTINCT model_name, unnest({list(BASE_FEATURES)}) AS feature FROM model_nodes)
    LEFT JOIN (SELECT * FROM model_nodes WHERE NOT is_leaf) USING (model_name, feature)
    GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature) AS place
FROM counts"""
