"""Backfills that replay stored tables through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tripcast.models.bundle import TripModel
from tripcast.plans import inputs
from tripcast.schemas import TRIP_TABLES
from tripcast.sources.tables import union_splits
from tripcast.sources.workspace import new_scratch_path
from tripcast.streaming import deliveries, routes, scoring, traffic
from tripcast.streaming.feeds import replay_table


def _replay_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_splits(*(replay_table(spark, data_dir, name) for name in TRIP_TABLES))


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request, even for late or duplicate requests."""
    requests = replay_table(spark, data_dir, "score_requests")
    model = TripModel.load(spark, data_dir).trees
    return scoring.score_requests(
        requests, model, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per unlabelled trip, computing its features in the stream."""
    trips = replay_table(spark, data_dir, "trips_test")
    model = TripModel.load(spark, data_dir)
    return scoring.score_trips(
        trips, model, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_score_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest delivered version of each unlabelled trip."""
    lines = replay_table(spark, data_dir, "trip_lines")
    model = TripModel.load(spark, data_dir)
    job = deliveries.score_deliveries(lines, model, new_scratch_path(spark, "stream"))
    return job.catch_up().select("id", "line_id", "prediction")


def stream_hourly_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outbound and inbound trips per cluster and hour, including late records."""
    trips = _replay_trips(spark, data_dir)
    centers = inputs.load_centers(spark, data_dir)
    return traffic.count_hourly_by_cluster(
        trips, centers, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_trailing_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups in a trailing one-hour window that slides every minute."""
    trips = _replay_trips(spark, data_dir)
    return traffic.count_trailing_hour(
        trips, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_speed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed by hour of day and pickup cluster, deduplicating redelivered records."""
    trips = replay_table(spark, data_dir, "trips_train")
    centers = inputs.load_centers(spark, data_dir)
    return traffic.maintain_speed_lookup(
        trips, centers, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_join_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each unlabelled trip to its fastest route, regardless of arrival order."""
    trips, route_stream = (
        replay_table(spark, data_dir, name) for name in ("trips_test", "routes_test")
    )
    return routes.join_routes(
        trips, route_stream, new_scratch_path(spark, "stream")
    ).catch_up()
