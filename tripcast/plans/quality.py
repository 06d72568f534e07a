"""Exploratory queries and data quality checks for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tripcast.jobs.ingest import check_raw_tables
from tripcast.operators import quality, routes, sketches
from tripcast.operators.ranking import first_rows
from tripcast.schemas import TRIP_TABLES
from tripcast.sources.tables import read_routes, read_table, read_trips, union_splits


def preview_test_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup time and location of the first ten unlabelled trips, ordered by id."""
    trips = read_table(spark, data_dir, "trips_test")
    pickups = trips.select(
        "id", "pickup_datetime", "pickup_longitude", "pickup_latitude"
    )
    return first_rows(pickups, 10, order=["id"])


def check_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run seven checks on ids, completeness, flags and durations, and log schema differences."""
    checks, _ = check_raw_tables(spark, data_dir)
    return checks


def audit_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled trips whose duration and timestamps disagree by more than one second."""
    return quality.inconsistent_durations(
        read_table(spark, data_dir, "trips_train")
    ).select(
        "id",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_duration",
        "check_trip_duration",
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's row count, non-null count per column and maximum trip duration."""
    tables = (read_table(spark, data_dir, name) for name in TRIP_TABLES)
    return union_splits(*map(quality.profile_columns, tables))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw column."""
    tables = (read_table(spark, data_dir, name) for name in TRIP_TABLES)
    return union_splits(*map(sketches.column_cardinality, tables))


def distinct_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether ``id`` is a unique key in each table, using exact counts."""
    return quality.distinct_ids(read_trips(spark, data_dir))


def train_test_id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip ids present in both train and test, which would cause label leakage."""
    return quality.shared_ids(read_trips(spark, data_dir))


def flag_value_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw value of the store-and-forward flag per split, including null."""
    return quality.count_by_split(read_trips(spark, data_dir), "store_and_fwd_flag")


def route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with no matching route, as well as extra or conflicting route records."""
    return routes.route_coverage(
        read_trips(spark, data_dir), read_routes(spark, data_dir)
    )
