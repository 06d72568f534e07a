"""Join trips with routes from a separate stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripcast.operators.routes import unpack_route_metrics, route_sort_key
from tripcast.streaming.job import StreamJob, upsert_aggregates


def join_routes(trips: DataFrame, routes: DataFrame, output_dir: str) -> StreamJob:
    """Upsert each trip with its fastest known route into ``routed_trips``.

    Either side may arrive first, with unbounded delay. A stream-stream join needs a bounded delay
    and cannot update emitted rows, so the streams are unioned and aggregated by id. Unmatched
    routes are buffered in state, and a trip is re-emitted whenever a route for it arrives.
    """
    unioned = trips.select(
        "id", lit(True).alias("has_trip"), "pickup_datetime"
    ).unionByName(
        routes.select("id", route_sort_key().alias("route")), allowMissingColumns=True
    )
    matched = (
        unioned.groupBy("id")
        .agg(
            F.max("has_trip").alias("has_trip"),
            F.max("pickup_datetime").alias("pickup_datetime"),
            F.min("route").alias("route"),
        )
        .filter("has_trip")
        .select("id", "pickup_datetime", *unpack_route_metrics(col("route")))
    )
    return upsert_aggregates(
        matched, ["id"], output_dir, "routed_trips", state_per_record=True
    )
