"""DuckDB reference SQL for the queries in :mod:`tripcast.plans.features`."""

from tripcast.plans import aggregates_sql
from tripcast.plans.inputs_sql import (
    CLUSTERED_CTE,
    STATELESS_FEATURES_CTE,
    ROUTES_CTE,
    TIME_OFFSETS_CTE,
    expand_template,
    build_rotated_cte,
)
from tripcast.schemas import BASE_FEATURES, LABELLED_TRIPS

UNION_TRIPS = f"WITH {STATELESS_FEATURES_CTE} SELECT split, {expand_template('#', LABELLED_TRIPS.names)} FROM plain"

CALENDAR_FEATURES = f"""
WITH {STATELESS_FEATURES_CTE}
SELECT split, id, pickup_date, pickup_weekday, pickup_hour_weekofyear, pickup_hour, pickup_minute,
    pickup_week_hour
FROM plain"""

TIME_OFFSET_FEATURES = f"""
WITH {TIME_OFFSETS_CTE} SELECT split, id, pickup_dt, pickup_dt_bin, pickup_datetime_group FROM binned"""

DISTANCE_FEATURES = f"""
WITH {STATELESS_FEATURES_CTE}
SELECT split, id, distance_haversine, distance_dummy_manhattan, direction, center_latitude,
    center_longitude
FROM plain"""

GRID_CELL_FEATURES = f"""
WITH {STATELESS_FEATURES_CTE}
SELECT split, id, pickup_lat_bin, pickup_long_bin, center_lat_bin, center_long_bin FROM plain"""

SPEED_AND_TARGET_FEATURES = f"""
WITH {STATELESS_FEATURES_CTE}
SELECT split, id, check_trip_duration, log_trip_duration, avg_speed_h, avg_speed_m FROM plain"""

BUILD_FULL_FEATURES = f"""
WITH {CLUSTERED_CTE}, {build_rotated_cte("clustered")}, {aggregates_sql.HOURLY_CTE}, {ROUTES_CTE}
SELECT split, id, {expand_template("#", BASE_FEATURES)},
    {aggregates_sql.MEAN_COLUMNS},
    {aggregates_sql.MIN_SUPPORT_COLUMNS},
    {aggregates_sql.TRAILING_COLUMN},
    {expand_template(aggregates_sql.FLOW_COLUMN, ["dropoff", "pickup"])},
    total_distance, total_travel_time, number_of_steps, trip_duration
FROM rotated t LEFT JOIN fastest USING (split, id)"""

PACK_TRAINING_MATRIX = f"""
WITH {CLUSTERED_CTE}, {build_rotated_cte("clustered")}
SELECT split, id, [{expand_template("#::DOUBLE", BASE_FEATURES)}] AS features, log_trip_duration AS label
FROM rotated"""
