"""DuckDB SQL equivalents of the queries in :mod:`tripcast.plans.quality`."""

from tripcast.plans.inputs_sql import (
    STATELESS_FEATURES_CTE,
    ROUTES_CTE,
    TRIPS_CTE,
    expand_template,
)
from tripcast.schemas import LABELLED_TRIPS, UNLABELLED_TRIPS

_SPLITS = "(VALUES ('train'), ('test')) AS s(split)"
_COUNTS_BY_SPLIT = expand_template(
    "count(*) FILTER (split = '#') AS #_rows", ["train", "test"]
)

PREVIEW_TEST_TRIPS = f"""
WITH {TRIPS_CTE}
SELECT id, pickup_datetime, pickup_longitude, pickup_latitude
FROM trips WHERE split = 'test' ORDER BY id LIMIT 10"""

CHECK_RAW_TRIPS = f"""
WITH {STATELESS_FEATURES_CTE}
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'train_ids_unique' AS check_name, count(*) - count(DISTINCT id) AS violations
    FROM trips_train
    UNION ALL SELECT 'test_ids_unique', count(*) - count(DISTINCT id) FROM trips_test
    UNION ALL SELECT 'ids_disjoint', count(*)
    FROM (SELECT id FROM trips_train INTERSECT SELECT id FROM trips_test)
    UNION ALL SELECT 'train_complete', count(*) FROM trips
    WHERE split = 'train' AND ({expand_template("# IS NULL", LABELLED_TRIPS.names, " OR ")})
    UNION ALL SELECT 'test_complete', count(*) FROM trips
    WHERE split = 'test' AND ({expand_template("# IS NULL", UNLABELLED_TRIPS.names, " OR ")})
    UNION ALL SELECT 'flag_values', count(*) FROM trips WHERE store_and_fwd_flag NOT IN ('Y', 'N')
    UNION ALL SELECT 'durations_agree', count(*) FROM plain
    WHERE abs(check_trip_duration - trip_duration) > 1)"""

AUDIT_DURATIONS = f"""
WITH {STATELESS_FEATURES_CTE}
SELECT id, pickup_datetime, dropoff_datetime, trip_duration, check_trip_duration
FROM plain WHERE abs(check_trip_duration - trip_duration) > 1"""

PROFILE_COLUMNS = f"WITH {TRIPS_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{split}' AS split, '{name}' AS column_name, count(*) AS row_count,
    {len(schema)}::BIGINT AS column_count, count({name}) AS filled_count,
    CASE WHEN '{name}' = 'trip_duration' THEN floor(max(trip_duration) / 3600)::BIGINT END
        AS longest_hours
FROM trips WHERE trips.split = '{split}'"""
    for split, schema in (("train", LABELLED_TRIPS), ("test", UNLABELLED_TRIPS))
    for name in schema.names
)

DISTINCT_TRIP_IDS = f"""
WITH {TRIPS_CTE}, ids AS (SELECT split, id, count(*) AS copies FROM trips GROUP BY ALL)
SELECT split, coalesce(sum(copies), 0)::BIGINT AS row_count, count(id) AS distinct_ids,
    count(*) FILTER (copies > 1) AS repeated_ids, row_count = distinct_ids AS is_unique
FROM {_SPLITS} LEFT JOIN ids USING (split) GROUP BY split"""

TRAIN_TEST_ID_OVERLAP = f"""
WITH {TRIPS_CTE} SELECT id, {_COUNTS_BY_SPLIT} FROM trips GROUP BY id HAVING count(DISTINCT split) = 2"""

FLAG_VALUE_DOMAIN = f"""
WITH {TRIPS_CTE} SELECT store_and_fwd_flag, {_COUNTS_BY_SPLIT} FROM trips GROUP BY store_and_fwd_flag"""

ROUTE_COVERAGE = f"""
WITH {TRIPS_CTE}, {ROUTES_CTE}
SELECT split,
    (SELECT count(DISTINCT id) FROM trips t WHERE t.split = s.split) AS trips,
    (SELECT count(*) FROM (SELECT split, id FROM trips EXCEPT SELECT split, id FROM routes) t
     WHERE t.split = s.split) AS trips_without_route,
    (SELECT count(*) FROM (SELECT split, id FROM routes EXCEPT SELECT split, id FROM trips) t
     WHERE t.split = s.split) AS routes_without_trip,
    (SELECT count(*)
     FROM (SELECT split, id FROM (SELECT DISTINCT * FROM routes) GROUP BY ALL HAVING count(*) > 1) t
     WHERE t.split = s.split) AS conflicting_ids
FROM {_SPLITS}"""
