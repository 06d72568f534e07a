"""Per-trip features for train and test. One output row per input row, including duplicates."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tripcast.jobs.features import run_feature_job
from tripcast.operators import trips as per_trip
from tripcast.operators.features import ALL_FEATURES, FeatureState, pack_features
from tripcast.plans import inputs
from tripcast.schemas import BASE_FEATURES, TRIP_TABLES
from tripcast.sources.tables import read_table, read_trips, train_split, union_splits
from tripcast.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)


def union_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labelled and unlabelled trips, encoding the store-and-forward flag as 1 or 0.

    Columns missing from the unlabelled table are logged and recorded in the metadata of ``split``.
    """
    train_df, test_df = (read_table(spark, data_dir, name) for name in TRIP_TABLES)
    missing_cols = per_trip.find_missing_columns(test_df, train_df)
    log.info("unlabelled trips lack %s", ", ".join(missing_cols))
    trips = per_trip.with_encoded_flag(union_splits(train_df, test_df))
    return trips.withMetadata("split", {"absent_from_test": missing_cols})


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract calendar and time-of-day features from each pickup timestamp."""
    return per_trip.with_calendar_features(read_trips(spark, data_dir)).select(
        "split",
        "id",
        "pickup_date",
        "pickup_weekday",
        "pickup_hour_weekofyear",
        "pickup_hour",
        "pickup_minute",
        "pickup_week_hour",
    )


def time_offset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickup time offsets relative to the earliest labelled pickup."""
    trips = read_trips(spark, data_dir)
    offsets_df = per_trip.with_time_offsets(
        trips, per_trip.get_earliest_pickup(train_split(trips))
    )
    return offsets_df.select(
        "split", "id", "pickup_dt", "pickup_dt_bin", "pickup_datetime_group"
    )


def distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's haversine and Manhattan distances, bearing and midpoint."""
    return per_trip.with_distances(read_trips(spark, data_dir)).select(
        "split",
        "id",
        "distance_haversine",
        "distance_dummy_manhattan",
        "direction",
        "center_latitude",
        "center_longitude",
    )


def grid_cell_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin pickups into a fine grid and midpoints into a coarse grid."""
    return per_trip.with_grid_cells(read_trips(spark, data_dir)).select(
        "split",
        "id",
        "pickup_lat_bin",
        "pickup_long_bin",
        "center_lat_bin",
        "center_long_bin",
    )


def speed_and_target_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elapsed time, log duration and average speeds; all are null for unlabelled trips."""
    trips = per_trip.with_distances(
        per_trip.with_elapsed_time(read_trips(spark, data_dir))
    )
    return per_trip.with_targets(trips).select(
        "split",
        "id",
        "check_trip_duration",
        "log_trip_duration",
        "avg_speed_h",
        "avg_speed_m",
    )


def build_base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job, which fits its own centroids, and return the 25 features it writes."""
    return run_feature_job(spark, data_dir, new_scratch_path(spark, "processed"))


def build_full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 59 base, aggregate and route features using the saved centroids."""
    features_df = inputs.load_all_features(spark, data_dir, routes=True)
    return features_df.select("split", "id", *ALL_FEATURES, "trip_duration")


def pack_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the 25 base features into an array in request field order, with the log label."""
    trips = read_trips(spark, data_dir)
    state = FeatureState.fit(trips, inputs.load_centers(spark, data_dir))
    assembled_df = pack_features(
        per_trip.with_label(state.with_base_features(trips)), BASE_FEATURES
    )
    return assembled_df.select("split", "id", "features", "label")
