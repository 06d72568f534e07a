"""DuckDB reference SQL for the queries in :mod:`tripcast.plans.aggregates`."""

from tripcast.plans.inputs_sql import (
    CLUSTERED_CTE,
    HOLDOUT_FOLD,
    STATELESS_FEATURES_CTE,
    ROUTES_CTE,
    TRIPS_CTE,
    expand_template,
)
from tripcast.schemas import ROLES

_VALUES = ("avg_speed_h", "avg_speed_m", "log_trip_duration")
_KEYS = (
    "pickup_hour",
    "pickup_date",
    "pickup_dt_bin",
    "pickup_week_hour",
    "pickup_cluster",
    "dropoff_cluster",
)
_KEY_SETS = (
    ("center_lat_bin", "center_long_bin"),
    ("pickup_hour", "center_lat_bin", "center_long_bin"),
    ("pickup_hour", "pickup_cluster"),
    ("pickup_hour", "dropoff_cluster"),
    ("pickup_cluster", "dropoff_cluster"),
)

# SELECT list fragments that expect ``clustered`` to be aliased as ``t``.
MEAN_COLUMNS = ", ".join(
    f"""(SELECT avg(g.{value_col}) FROM clustered g WHERE g.split = 'train' AND g.{key} = t.{key})
        AS {value_col}_gby_{key}"""
    for key in _KEYS
    for value_col in _VALUES
)
MIN_SUPPORT_COLUMNS = ", ".join(
    f"""(SELECT CASE WHEN count(*) > 100 THEN {agg_expr} END FROM clustered g
         WHERE g.split = 'train' AND {expand_template("g.# = t.#", keys, " AND ")})
        AS {prefix}_{"_".join(keys)}"""
    for keys in _KEY_SETS
    for prefix, agg_expr in (("avg_speed_h", "avg(g.avg_speed_h)"), ("cnt", "count(*)"))
)
TRAILING_COLUMN = """CASE WHEN pickup_datetime IS NOT NULL THEN count(*) OVER (
    ORDER BY pickup_second RANGE BETWEEN INTERVAL 3599 SECONDS PRECEDING AND CURRENT ROW)
    END AS count_60min"""
FLOW_COLUMN = """coalesce((
    SELECT avg(trips) FROM hourly h
    WHERE role = '#' AND cluster_id = t.#_cluster AND hour_start BETWEEN
        t.pickup_datetime_group - INTERVAL 1 HOUR AND t.pickup_datetime_group + INTERVAL 2 HOURS
    HAVING max(hour_start) = t.pickup_datetime_group + INTERVAL 2 HOURS), 0) AS #_cluster_count"""

_ROLE_COUNTS = """
    SELECT '#' AS role, #_cluster AS cluster_id, date_trunc('hour', pickup_datetime) AS hour_start,
        count(*) AS trips
    FROM clustered WHERE #_cluster IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL"""
HOURLY_CTE = f"hourly AS ({expand_template(_ROLE_COUNTS, ROLES, ' UNION ALL ')})"

GROUP_MEAN_LOOKUPS = f"WITH {CLUSTERED_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{key}' AS key_name, {key}::VARCHAR AS key_value, count(*) AS trips,
    {expand_template("avg(#) AS #", _VALUES)}
FROM clustered WHERE split = 'train' AND {key} IS NOT NULL GROUP BY {key}"""
    for key in _KEYS
)

GROUP_MEAN_FEATURES = (
    f"WITH {CLUSTERED_CTE} SELECT split, id, {MEAN_COLUMNS} FROM clustered t"
)

SUPPORTED_GROUP_LOOKUPS = f"WITH {CLUSTERED_CTE}" + " UNION ALL ".join(f"""
SELECT '{"_".join(keys)}' AS key_set, concat_ws(',', {expand_template("#", keys)}) AS key_value,
    count(*) AS trips, avg(avg_speed_h) AS avg_speed_h
FROM clustered WHERE split = 'train' AND {expand_template("# IS NOT NULL", keys, " AND ")}
GROUP BY {expand_template("#", keys)} HAVING count(*) > 100""" for keys in _KEY_SETS)

SUPPORTED_GROUP_FEATURES = f"""
WITH {CLUSTERED_CTE} SELECT split, id, {MIN_SUPPORT_COLUMNS} FROM clustered t"""

_FOLD_MEAN = """(SELECT avg(g.log_trip_duration) FROM folded g WHERE g.fold = 'train' AND g.# = t.#)
    AS log_trip_duration_gby_#"""

HOLDOUT_GROUP_MEANS = f"""
WITH {CLUSTERED_CTE},
folded AS (
    SELECT *, CASE WHEN split = 'test' THEN 'test' ELSE {HOLDOUT_FOLD} END AS fold FROM clustered)
SELECT fold, id, {expand_template(_FOLD_MEAN, _KEYS)} FROM folded t"""

TRAILING_HOUR_COUNTS = f"""
WITH {STATELESS_FEATURES_CTE}
SELECT split, id, count_60min,
    count_60min + 1 - row_number() OVER (PARTITION BY pickup_second ORDER BY id DESC, split)
        AS count_60min_ordered
FROM (SELECT *, {TRAILING_COLUMN} FROM plain)"""

HOURLY_CLUSTER_COUNTS = f"WITH {CLUSTERED_CTE}, {HOURLY_CTE} SELECT * FROM hourly"

ROLLING_CLUSTER_FLOW = f"""
WITH {CLUSTERED_CTE}, {HOURLY_CTE}
SELECT role, cluster_id, h.hour_start - INTERVAL 2 HOURS AS pickup_datetime_group,
    avg(recent.trips) AS mean_trips
FROM hourly h JOIN hourly recent USING (role, cluster_id)
WHERE recent.hour_start BETWEEN h.hour_start - INTERVAL 3 HOURS AND h.hour_start
GROUP BY ALL"""

CLUSTER_FLOW_FEATURES = f"""
WITH {CLUSTERED_CTE}, {HOURLY_CTE} SELECT split, id, {expand_template(FLOW_COLUMN, ROLES)} FROM clustered t"""

JOIN_ROUTES = f"""
WITH {TRIPS_CTE}, {ROUTES_CTE}
SELECT split, id, total_distance, total_travel_time, number_of_steps
FROM trips LEFT JOIN fastest USING (split, id)"""
