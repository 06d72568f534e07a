"""Profiling queries for trip times, locations, speeds and train/test drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripcast.operators import drift, profiles, sketches
from tripcast.operators import trips as per_trip
from tripcast.operators.features import AGGREGATE_FEATURES
from tripcast.operators.quality import count_by_split
from tripcast.plans import inputs
from tripcast.plans.aggregates import join_routes
from tripcast.schemas import STATELESS_FEATURES, ROUTE_FEATURES
from tripcast.sources.requests import valid_requests, validate_requests
from tripcast.sources.tables import read_table, read_trips, union_splits

_PICKUP_CELL = ["pickup_lat_bin", "pickup_long_bin"]


def _load_trips_with_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_table(spark, data_dir, "trips_train")
    return per_trip.with_targets(per_trip.with_stateless_features(trips))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day in each split to check that both cover the same period."""
    trips = read_trips(spark, data_dir).filter(col("pickup_datetime").isNotNull())
    return count_by_split(
        per_trip.with_calendar_features(trips), "pickup_date", unit="trips"
    )


def pickup_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per grid cell in each split to check that both cover the same area."""
    trips = per_trip.with_grid_cells(read_trips(spark, data_dir)).dropna(
        subset=_PICKUP_CELL
    )
    return count_by_split(trips, *_PICKUP_CELL, unit="trips")


def approx_busy_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells with at least 0.4% of all pickups; false positives have at least 0.35%."""
    trips = per_trip.with_grid_cells(read_trips(spark, data_dir))
    heavy_hitters_df = sketches.heavy_hitters(
        trips, _PICKUP_CELL, share=0.004, slack=0.0005
    )
    return heavy_hitters_df.withColumnsRenamed(
        {"estimate": "trips_estimate", "total": "total_trips"}
    )


def log_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the log duration with 100 equal-width bins."""
    labelled_df = per_trip.filter_labelled(read_table(spark, data_dir, "trips_train"))
    return profiles.compute_histogram(labelled_df, "label").select(
        "bin", "lower_edge", "upper_edge", "trips"
    )


def speed_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast traffic moves by hour of the day, weekday and hour of the week."""
    return profiles.speed_by_time(_load_trips_with_speeds(spark, data_dir))


def speed_by_pickup_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed for each pickup cell with more than 100 labelled trips."""
    trips = per_trip.with_grid_cells(_load_trips_with_speeds(spark, data_dir))
    return profiles.speed_by_group(trips, _PICKUP_CELL, more_than=100)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the stateless features and duration as an outlier-robust summary."""
    train_df = inputs.load_stateless_features(spark, data_dir, "trips_train")
    test_df = inputs.load_stateless_features(spark, data_dir, "trips_test")
    return union_splits(
        sketches.column_quantiles(
            train_df.select(*STATELESS_FEATURES, "trip_duration")
        ),
        sketches.column_quantiles(test_df.select(*STATELESS_FEATURES)),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean, standard deviation and null rate of all 59 features in train and test."""
    # Compare route features separately, joining them to ids only, to avoid shuffling the others.
    features_df = inputs.load_all_features(spark, data_dir, routes=False)
    return drift.train_test_drift(features_df, AGGREGATE_FEATURES).unionByName(
        drift.train_test_drift(join_routes(spark, data_dir), ROUTE_FEATURES)
    )


def top_drifting_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five features for each train/test drift metric (mean and null rate)."""
    return drift.top_features(
        feature_drift(spark, data_dir), drift.DRIFT_METRICS, count=5
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training/serving skew in the stateless features to detect unit mismatches."""
    train_df = inputs.load_stateless_features(spark, data_dir, "trips_train")
    requests = valid_requests(
        validate_requests(read_table(spark, data_dir, "score_requests"))
    )
    serving_df = requests.select("request_id", *STATELESS_FEATURES).dropDuplicates(
        ["request_id"]
    )
    combined_df = train_df.select(
        lit("train").alias("split"), *STATELESS_FEATURES
    ).unionByName(serving_df.select(lit("request").alias("split"), *STATELESS_FEATURES))
    return drift.compare_features(
        combined_df, STATELESS_FEATURES, ("train", "request")
    ).select(
        "feature",
        "train_mean",
        "train_std",
        "request_mean",
        "request_std",
        drift.mean_difference("train", "request").alias("mean_diff"),
    )
