"""Streaming aggregations of traffic counts and speeds.

Cabs can report days late, so no event-time watermark is used: late trips update their own period.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, try_divide

from tripcast.functions.temporal import ceil_to_minute
from tripcast.operators import traffic
from tripcast.operators import trips as per_trip
from tripcast.operators.nearest import Center, with_clusters
from tripcast.schemas import BIGINT, TIMESTAMP_NTZ, struct_of
from tripcast.sources import storage
from tripcast.sources.batch_table import KeyedTable, add_up
from tripcast.streaming.job import StreamJob, deduplicate_stream, upsert_aggregates


def count_hourly_by_cluster(
    trips: DataFrame, centers: Sequence[Center], output_dir: str
) -> StreamJob:
    """Maintain trip counts by role, cluster and hour in ``hourly_counts``."""
    counts = traffic.hourly_cluster_counts(with_clusters(trips, centers))
    return upsert_aggregates(
        counts, ["role", "cluster_id", "hour_start"], output_dir, "hourly_counts"
    )


def count_trailing_hour(trips: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the trailing 60-minute pickup count for each minute (``as_of``) in ``gauge``.

    Each micro-batch is pre-aggregated by minute, then exploded into 60 windows. A sliding window
    would instead replicate every trip 60 times.
    """
    pickup_minutes = trips.dropna(subset="pickup_datetime").select(
        ceil_to_minute(col("pickup_datetime")).alias("minute")
    )
    schema = struct_of(as_of=TIMESTAMP_NTZ, count_60min=BIGINT)
    path = storage.join(output_dir, "gauge")
    table = KeyedTable(trips.sparkSession, path, schema, ["as_of"], add_up)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_ends = expr(
            "sequence(minute, minute + INTERVAL 59 MINUTES, INTERVAL 1 MINUTE)"
        )
        counts = batch_df.groupBy("minute").agg(count("*").alias("count_60min"))
        table.write_batch(counts.withColumn("as_of", explode(window_ends)), batch_id)

    return StreamJob(pickup_minutes, write_batch, table.read, output_dir)


def maintain_speed_lookup(
    trips: DataFrame,
    centers: Sequence[Center],
    output_dir: str,
    support_threshold: int = 100,
    state_ttl: str | None = None,
) -> StreamJob:
    """Maintain trip counts and speed sums by hour of day and pickup cluster in ``speed_totals``.

    Sums are stored because they are additive across batches. The job's reader derives the mean
    speed and flags groups with more than ``support_threshold`` trips as ``supported``. Trips are
    deduplicated by id, with state retained indefinitely unless ``state_ttl`` is set.
    """
    spark = trips.sparkSession
    keys = ["pickup_hour", "pickup_cluster"]
    clustered = with_clusters(trips, centers, roles=["pickup"])
    speeds = per_trip.with_targets(per_trip.with_stateless_features(clustered))
    increments = (
        deduplicate_stream(speeds.select("id", *keys, "avg_speed_h"), "id", state_ttl)
        .dropna(subset=keys)
        .select(
            *keys,
            lit(1).cast("long").alias("trips"),
            col("avg_speed_h").isNotNull().cast("long").alias("speeds"),
            col("avg_speed_h").alias("speed_sum"),
        )
    )
    path = storage.join(output_dir, "speed_totals")
    table = KeyedTable(spark, path, increments.schema, keys, add_up)

    def read() -> DataFrame:
        return table.read().select(
            *keys,
            "trips",
            try_divide("speed_sum", "speeds").alias("avg_speed_h"),
            (col("trips") > support_threshold).alias("supported"),
        )

    return StreamJob(
        increments, table.write_batch, read, output_dir, state_per_record=True
    )
