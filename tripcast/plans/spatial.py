"""Spatial queries: pickup and dropoff points, PCA rotation and clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tripcast.functions.geo import grid_cell
from tripcast.functions.temporal import week_start
from tripcast.operators import clusters, rotation
from tripcast.operators import trips as per_trip
from tripcast.operators.features import ClusterParams
from tripcast.operators.sampling import sample_exactly
from tripcast.plans import inputs
from tripcast.schemas import TRIP_TABLES
from tripcast.sources import storage
from tripcast.sources.tables import (
    read_raw,
    read_table,
    read_trips,
    train_split,
    union_splits,
)
from tripcast.sources.workspace import materialize, new_scratch_path


def _load_rotated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_trips(spark, data_dir)
    return rotation.with_rotated_coordinates(
        trips, rotation.fit_rotation(per_trip.stack_points(trips))
    )


def stack_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack pickups and dropoffs with complete coordinates as points for PCA and clustering."""
    return per_trip.stack_points(read_trips(spark, data_dir), "split", "id")


def sample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample 500,000 trip endpoints, independently of partitioning and row order."""
    params = ClusterParams()
    return sample_exactly(
        stack_points(spark, data_dir), params.sample_size, params.seed
    )


def filter_city_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start in the city bounding box, flagging those that also end in it."""
    # The bounds already exclude non-finite values, and raw columns allow predicate pushdown.
    trips = union_splits(*(read_raw(spark, data_dir, name) for name in TRIP_TABLES))
    return per_trip.filter_pickups_in_box(trips).select(
        "split", "id", "pickup_latitude", "pickup_longitude", "dropoff_inside"
    )


def principal_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and the two principal axes of all trip endpoints."""
    return rotation.describe_rotation(
        spark, rotation.fit_rotation(stack_points(spark, data_dir))
    )


def rotated_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup and dropoff PCA coordinates and their Manhattan distance."""
    return _load_rotated_trips(spark, data_dir).select(
        "split",
        "id",
        "pickup_pca0",
        "pickup_pca1",
        "dropoff_pca0",
        "dropoff_pca1",
        "pca_manhattan",
    )


def rotated_pickup_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled pickups per grid cell in PCA space."""
    bins = {
        f"pca{axis}_bin": grid_cell(col(f"pickup_pca{axis}"), 3) for axis in range(2)
    }
    pickups = train_split(_load_rotated_trips(spark, data_dir)).withColumns(bins)
    return (
        pickups.dropna(subset=list(bins)).groupBy(*bins).agg(count("*").alias("trips"))
    )


def fit_point_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 clusters and save their centres, sizes and squared errors as ``cluster_centers``."""
    points = stack_points(spark, data_dir)
    cluster_stats = clusters.describe_clusters(points, clusters.fit_centers(points))
    return materialize(
        cluster_stats.select(
            "cluster_id", "latitude", "longitude", "points", "squared_error"
        ),
        storage.join(new_scratch_path(spark, "clusters"), "cluster_centers.parquet"),
    )


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip's pickup and dropoff to the nearest saved cluster centre."""
    trips = inputs.load_clustered_trips(spark, data_dir)
    return trips.select("split", "id", "pickup_cluster", "dropoff_cluster")


def cluster_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean location and bounding box of labelled pickups per saved cluster."""
    pickups = read_table(spark, data_dir, "trips_train").select(
        col("pickup_latitude").alias("latitude"),
        col("pickup_longitude").alias("longitude"),
    )
    cluster_stats = clusters.describe_clusters(
        pickups, inputs.load_centers(spark, data_dir)
    )
    footprints = cluster_stats.drop("latitude", "longitude", "squared_error")
    return footprints.withColumnRenamed("points", "pickups")


def refine_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the saved centres with ten k-means iterations on all points, preserving their ids."""
    points = stack_points(spark, data_dir)
    return clusters.refine_centers(
        points, inputs.load_centers(spark, data_dir), iterations=10
    )


def update_centers_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved centres with weekly batches of trips and track how they move."""
    trips = read_trips(spark, data_dir)
    trips_with_week = trips.withColumn("week_start", week_start(col("pickup_datetime")))
    points = per_trip.stack_points(trips_with_week, "week_start")
    centers = inputs.load_centers(spark, data_dir)
    return clusters.update_centers_in_batches(points, centers, "week_start")
