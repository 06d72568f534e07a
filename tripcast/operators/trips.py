"""Row-level trip features. These transformations do not require a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    hour,
    inline,
    lit,
    minute,
    struct,
    weekday,
    weekofyear,
)

from tripcast.functions import geo, target, temporal
from tripcast.functions.geo import BoundingBox, Point
from tripcast.functions.values import encode_flag
from tripcast.schemas import LABELLED_TRIPS, OUTCOME_COLUMNS, ROLES


def find_missing_columns(df: DataFrame, reference_df: DataFrame) -> list[str]:
    """Return the columns of ``reference_df`` that are missing from ``df``."""
    return [name for name in reference_df.columns if name not in df.columns]


def with_outcome_columns(trips: DataFrame) -> DataFrame:
    """Add null dropoff time and duration columns to unlabelled trips."""
    missing_cols = [name for name in OUTCOME_COLUMNS if name not in trips.columns]
    return trips.withColumns(
        {c: lit(None).cast(LABELLED_TRIPS[c].dataType) for c in missing_cols}
    )


def with_encoded_flag(trips: DataFrame) -> DataFrame:
    """Encode the raw store-and-forward flag as 1 or 0."""
    return trips.withColumn(
        "store_and_fwd_flag", encode_flag(F.col("store_and_fwd_flag"))
    )


def with_calendar_features(trips: DataFrame) -> DataFrame:
    """Add the pickup date, weekday (Monday is 0), ISO week, hour, minute and hour of the week."""
    pickup_ts = F.col("pickup_datetime")
    date_parts = {
        "pickup_weekday": weekday(pickup_ts),
        "pickup_hour_weekofyear": weekofyear(pickup_ts),
        "pickup_hour": hour(pickup_ts),
        "pickup_minute": minute(pickup_ts),
        "pickup_week_hour": temporal.week_hour(pickup_ts),
    }
    return trips.withColumns(
        {
            "pickup_date": pickup_ts.cast("date"),
            **{name: col.cast("long") for name, col in date_parts.items()},
        }
    )


def get_earliest_pickup(trips: DataFrame) -> int | None:
    """Return the earliest pickup time in epoch seconds, or None if there are no pickup times.

    This is typically used as the origin for time offsets.
    """
    return trips.agg(temporal.epoch_seconds(F.min("pickup_datetime"))).first()[0]


def with_time_offsets(
    trips: DataFrame, origin: int | None, bin_seconds: int = 3 * temporal.HOUR
) -> DataFrame:
    """Add the pickup offset from ``origin`` in seconds, its bin, and the rounded pickup hour."""
    pickup_ts = F.col("pickup_datetime")
    offset = temporal.epoch_seconds(pickup_ts) - lit(origin).cast("long")
    return trips.withColumns(
        {
            "pickup_dt": offset,
            "pickup_dt_bin": temporal.time_bin(offset, bin_seconds),
            "pickup_datetime_group": temporal.round_to_hour(pickup_ts),
        }
    )


def with_distances(trips: DataFrame) -> DataFrame:
    """Add the haversine and Manhattan distances in km, the bearing and the midpoint."""
    pickup, dropoff = map(Point.of, ROLES)
    center = geo.midpoint(pickup, dropoff)
    return trips.withColumns(
        {
            "distance_haversine": geo.haversine_km(pickup, dropoff),
            "distance_dummy_manhattan": geo.manhattan_km(pickup, dropoff),
            "direction": geo.bearing_degrees(pickup, dropoff),
            "center_latitude": center.lat,
            "center_longitude": center.lon,
        }
    )


def with_grid_cells(
    trips: DataFrame, pickup_digits: int = 3, center_digits: int = 2
) -> DataFrame:
    """Add the pickup and midpoint grid cells as integers, so they can serve as exact join keys."""
    pickup, dropoff = map(Point.of, ROLES)
    center = geo.midpoint(pickup, dropoff)
    return trips.withColumns(
        {
            "pickup_lat_bin": geo.grid_cell(pickup.lat, pickup_digits),
            "pickup_long_bin": geo.grid_cell(pickup.lon, pickup_digits),
            "center_lat_bin": geo.grid_cell(center.lat, center_digits),
            "center_long_bin": geo.grid_cell(center.lon, center_digits),
        }
    )


def with_elapsed_time(trips: DataFrame) -> DataFrame:
    """Add ``check_trip_duration``, the seconds between the pickup and dropoff timestamps."""
    elapsed = temporal.elapsed_seconds(
        F.col("pickup_datetime"), F.col("dropoff_datetime")
    )
    return with_outcome_columns(trips).withColumn("check_trip_duration", elapsed)


def with_targets(trips: DataFrame) -> DataFrame:
    """Add the log duration and the average haversine and Manhattan speeds.

    Requires the distance columns. All three values are null for unlabelled trips.
    """
    duration = F.col("trip_duration")
    return with_outcome_columns(trips).withColumns(
        {
            "log_trip_duration": target.log_duration(duration),
            "avg_speed_h": target.speed(F.col("distance_haversine"), duration),
            "avg_speed_m": target.speed(F.col("distance_dummy_manhattan"), duration),
        }
    )


def with_stateless_features(trips: DataFrame) -> DataFrame:
    """Derive the 17 model features that require no fitted state from raw trips."""
    return with_distances(with_calendar_features(with_encoded_flag(trips)))


def with_label(trips: DataFrame) -> DataFrame:
    """Add the log duration as ``label``; null where the duration is null or negative."""
    return trips.withColumn("label", target.log_duration(F.col("trip_duration")))


def filter_labelled(trips: DataFrame) -> DataFrame:
    """Keep trips with a non-negative duration and add ``label`` for training or evaluation."""
    return with_label(trips.filter(F.col("trip_duration") >= 0))


def stack_endpoints(trips: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot trips into pickup and dropoff rows with ``role``, coordinates and ``keep_cols``."""
    endpoints = [
        struct(
            lit(role).alias("role"),
            Point.of(role).lat.alias("latitude"),
            Point.of(role).lon.alias("longitude"),
        )
        for role in ROLES
    ]
    return trips.select(*keep_cols, inline(array(*endpoints)))


def stack_points(trips: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot trips with :func:`stack_endpoints` and drop rows with incomplete coordinates."""
    return stack_endpoints(trips, *keep_cols).filter(Point.of().is_complete())


def filter_pickups_in_box(
    trips: DataFrame, bbox: BoundingBox = geo.CITY_BOUNDS
) -> DataFrame:
    """Keep trips that start within ``bbox``; ``dropoff_inside`` flags those that also end in it."""
    dropoff_inside = coalesce(bbox.contains(Point.of("dropoff")), lit(False))
    return trips.filter(bbox.contains(Point.of("pickup"))).withColumn(
        "dropoff_inside", dropoff_inside
    )
