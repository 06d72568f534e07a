"""DuckDB SQL equivalents of the final outputs of the queries in :mod:`tripcast.plans.streams`."""

from tripcast.plans.aggregates_sql import HOURLY_CLUSTER_COUNTS
from tripcast.plans.deliveries_sql import PARSED
from tripcast.plans.inputs_sql import (
    CLUSTERED_CTE,
    DERIVED_COLUMNS_CTE,
    STATELESS_FEATURES_CTE,
    ROUTES_CTE,
    TRIPS_CTE,
    build_scored_cte,
)
from tripcast.plans.scoring_sql import ANSWERS

SCORE_REQUESTS_STREAM = ANSWERS

STREAM_SCORE_TRIPS = f"""
WITH RECURSIVE {STATELESS_FEATURES_CTE}, {build_scored_cte("(SELECT DISTINCT * FROM plain WHERE split = 'test')")}
SELECT id, pickup_datetime, prediction FROM scored"""

STREAM_SCORE_DELIVERED_FILES = f"""
WITH RECURSIVE {PARSED}, trips AS (SELECT * FROM latest WHERE split = 'test'), {DERIVED_COLUMNS_CTE},
{build_scored_cte("plain")}
SELECT id, line_id, prediction FROM scored"""

STREAM_HOURLY_CLUSTER_COUNTS = HOURLY_CLUSTER_COUNTS

STREAM_TRAILING_HOUR_COUNTS = f"""
WITH {TRIPS_CTE}
SELECT as_of, count(*) AS count_60min
FROM (SELECT pickup_datetime,
          date_trunc('minute', pickup_datetime) + to_minutes(unnest(range(61))) AS as_of
      FROM trips)
WHERE pickup_datetime > as_of - INTERVAL 60 MINUTES AND pickup_datetime <= as_of
GROUP BY as_of"""

STREAM_SPEED_LOOKUP = f"""
WITH {CLUSTERED_CTE}
SELECT pickup_hour, pickup_cluster, count(*) AS trips, avg(avg_speed_h) AS avg_speed_h,
    count(*) > 100 AS supported
FROM (SELECT DISTINCT * FROM clustered WHERE split = 'train')
WHERE pickup_hour IS NOT NULL AND pickup_cluster IS NOT NULL GROUP BY ALL"""

STREAM_JOIN_ROUTES = f"""
WITH {TRIPS_CTE}, {ROUTES_CTE}
SELECT DISTINCT id, pickup_datetime, total_distance, total_travel_time, number_of_steps
FROM trips LEFT JOIN fastest USING (split, id) WHERE split = 'test'"""
