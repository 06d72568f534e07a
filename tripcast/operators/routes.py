"""Road routes from an external routing engine, joined to trips by id."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, nullif, struct

from tripcast.operators.joins import salted_left_join
from tripcast.operators.reports import fill_missing_counts
from tripcast.schemas import ROUTE_FEATURES, SPLITS


def route_sort_key() -> Column:
    """Return a struct that orders routes by time, distance, then steps, each with nulls last."""
    return struct(
        coalesce("total_travel_time", lit(math.inf)).alias("time"),
        coalesce("total_distance", lit(math.inf)).alias("distance"),
        col("number_of_steps").isNull().alias("no_steps"),
        col("number_of_steps").alias("steps"),
    )


def unpack_route_metrics(sort_key: Column) -> list[Column]:
    """Extract the three route metric columns from a :func:`route_sort_key` struct."""
    return [
        nullif(sort_key["distance"], lit(math.inf)).alias("total_distance"),
        nullif(sort_key["time"], lit(math.inf)).alias("total_travel_time"),
        sort_key["steps"].alias("number_of_steps"),
    ]


def select_fastest_routes(routes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to the fastest route per key, breaking ties by distance, then step count."""
    fastest = routes.groupBy(*keys).agg(F.min(route_sort_key()).alias("best"))
    return fastest.select(*keys, *unpack_route_metrics(col("best")))


def with_routes(
    trips: DataFrame,
    routes: DataFrame,
    keys: Sequence[str] = ("id", "split"),
    raw_trips: DataFrame | None = None,
) -> DataFrame:
    """Left-join each trip's fastest route, with nulls if unmatched. Never adds or drops a trip.

    Both sides grow with the data, so both are shuffled. If ``trips`` is expensive to compute, pass
    its upstream ``raw_trips``, which is then scanned for skewed ids instead.
    """
    return salted_left_join(
        trips, select_fastest_routes(routes, keys), keys, same_keys=raw_trips
    )


def route_coverage(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Count distinct ids per split: with a trip, without a route, without a trip and in conflict.

    An id's routes conflict if any metric has multiple distinct values, or both a value and a null.
    """
    is_trip = col("is_trip")
    records = trips.select("split", "id", lit(True).alias("is_trip")).unionByName(
        routes.withColumn("is_trip", lit(False)), allowMissingColumns=True
    )
    has_conflict = lit(False)
    for metric in ROUTE_FEATURES:
        has_null = bool_or(~is_trip & col(metric).isNull())
        has_conflict |= (F.min(metric) != F.max(metric)) | (
            has_null & F.min(metric).isNotNull()
        )
    id_flags = records.groupBy("split", "id").agg(
        bool_or(is_trip).alias("has_trip"),
        bool_or(~is_trip).alias("has_route"),
        has_conflict.alias("in_conflict"),
    )
    counts = id_flags.groupBy("split").agg(
        count_if("has_trip").alias("trips"),
        count_if(~col("has_route")).alias("trips_without_route"),
        count_if(~col("has_trip")).alias("routes_without_trip"),
        count_if("in_conflict").alias("conflicting_ids"),
    )
    return fill_missing_counts(counts, "split", SPLITS)
