"""Citywide and per-cluster traffic volume features around each pickup time.

Trips are pre-aggregated to counts per second or hour before applying sliding windows, so the
window cost depends on the time range and not on the number of trips.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from tripcast.functions import temporal
from tripcast.operators.joins import Lookup
from tripcast.operators.ranking import number_large_groups
from tripcast.schemas import ROLES
from tripcast.session import run_concurrently
from tripcast.sources.batch_table import add_up
from tripcast.sources.workspace import materialize

TRAFFIC_FEATURES = ("count_60min", "dropoff_cluster_count", "pickup_cluster_count")


def _with_epoch_second(trips: DataFrame) -> DataFrame:
    return trips.withColumn("_second", temporal.epoch_seconds(col("pickup_datetime")))


def counts_per_second(trips: DataFrame) -> DataFrame:
    timestamped = _with_epoch_second(trips.filter(col("pickup_datetime").isNotNull()))
    return timestamped.groupBy("_second").agg(count("*").alias("_tied"))


def _trailing_counts(per_second: DataFrame, seconds: int) -> DataFrame:
    """Add the trailing window count (``_trailing``) to the per-second counts (``_tied``).

    Time is partitioned into buckets of the window length. Each bucket also gets a copy of the
    previous bucket's rows, so that buckets can be summed independently.
    """
    second = col("_second")
    source_bucket = temporal.time_bin(second, seconds)
    window = Window.partitionBy("_bucket").orderBy(second)

    def cumulative_count(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum("_tied").over(frame), lit(0))

    # Spark updates an expanding frame incrementally, but recomputes a sliding frame for each row.
    return (
        per_second.withColumn(
            "_bucket", explode(array(source_bucket, source_bucket + 1))
        )
        .withColumn("_trailing", cumulative_count(0) - cumulative_count(-seconds))
        .filter(col("_bucket") == source_bucket)
        .drop("_bucket")
    )


def _with_block(df: DataFrame) -> DataFrame:
    return df.withColumn("_block", shiftright("_second", 6))


def _bit_in_block() -> Column:
    return expr("shiftleft(1L, int(_second & 63))")


def _build_trailing_lookup(per_second: DataFrame, seconds: int, name: str) -> Lookup:
    """Build a lookup of 64-second blocks: a bitmap of pickup seconds and their counts in order.

    With one row per second, a few months of data would need a hash table of hundreds of megabytes.
    """
    sorted_counts = sort_array(collect_list(struct("_second", "_trailing")))
    materialized = materialize(
        _with_block(_trailing_counts(per_second, seconds))
        .groupBy("_block")
        .agg(
            bit_or(_bit_in_block()).alias("_counted"),
            sorted_counts["_trailing"].alias(name),
        )
    )
    num_blocks, num_entries = materialized.agg(
        count("*"), F.sum(bit_count("_counted"))
    ).first()
    return Lookup(
        materialized,
        ["_block"],
        num_blocks,
        array_bytes=16 * num_blocks + 8 * (num_entries or 0),
    )


def fit_trailing_counts(
    trips: DataFrame, seconds: int = temporal.HOUR, name: str = "count_60min"
) -> Lookup:
    """Build a lookup of the pickup count in the trailing window ending at each pickup second."""
    return _build_trailing_lookup(counts_per_second(trips), seconds, name)


def with_trailing_count(trips: DataFrame, lookup: Lookup) -> DataFrame:
    """Add the trailing count to trips that were included when the lookup was built."""
    name = lookup.table.columns[-1]
    bitmap = col("_counted")
    array_index = bit_count(
        bitmap.bitwiseAND(expr("~shiftleft(-1L, int(_second & 63))"))
    )
    trailing_count = when(
        bitmap.bitwiseAND(_bit_in_block()) != 0, get(name, array_index)
    )
    joined = lookup.attach(_with_block(_with_epoch_second(trips)))
    return joined.withColumn(name, trailing_count).drop("_block", "_second", "_counted")


def with_ordered_trailing_count(
    trips: DataFrame,
    order_by: tuple[str, ...] = ("id",),
    seconds: int = temporal.HOUR,
    name: str = "count_60min",
    rows_per_task: int = 50_000,
) -> DataFrame:
    """Add the trailing count and ``<name>_ordered``, which breaks same-second ties by ``order_by``.

    Seconds with more than ``rows_per_task`` trips are ranked across multiple tasks.
    """
    counts = materialize(_trailing_counts(counts_per_second(trips), seconds))
    size, max_tie_count = counts.agg(count("*"), F.max("_tied")).first()
    has_time = col("pickup_datetime").isNotNull()
    tie_count = col("_tied")
    joined = Lookup(counts, ["_second"], size).attach(
        _with_epoch_second(trips.filter(has_time))
    )

    row_number = F.row_number().over(Window.partitionBy("_second").orderBy(*order_by))
    if max_tie_count is None or max_tie_count <= rows_per_task:
        ranked = joined.withColumn("_place", row_number)
    else:
        ranked_skewed = number_large_groups(
            joined.filter(tie_count > rows_per_task), "_second", order_by, "_place"
        )
        ranked = joined.filter(tie_count <= rows_per_task).withColumn(
            "_place", row_number
        )
        ranked = ranked.unionByName(ranked_skewed)

    ordered_count = col("_trailing") - tie_count + col("_place")
    return ranked.select(
        *trips.columns,
        col("_trailing").alias(name),
        ordered_count.alias(f"{name}_ordered"),
    ).unionByName(trips.filter(~has_time), allowMissingColumns=True)


def hourly_cluster_counts(trips: DataFrame) -> DataFrame:
    """Count trips per ``role``, cluster and pickup hour. Also supports streaming DataFrames."""
    endpoints = [
        struct(lit(role).alias("role"), col(f"{role}_cluster").alias("cluster_id"))
        for role in ROLES
    ]
    hour = temporal.time_bin(
        temporal.epoch_seconds(col("pickup_datetime")), temporal.HOUR
    )
    hour_start = temporal.from_epoch_seconds(col("hour") * temporal.HOUR)
    return (
        trips.filter(col("pickup_datetime").isNotNull())
        .withColumn("hour", hour)
        .select("hour", inline(array(*endpoints)))
        .filter(col("cluster_id").isNotNull())
        .groupBy("role", "cluster_id", "hour")
        .agg(count("*").alias("trips"))
        .select("role", "cluster_id", hour_start.alias("hour_start"), "trips")
    )


def rolling_flow(
    hourly_counts: DataFrame, window_hours: int = 4, shift_hours: int = -2
) -> DataFrame:
    """Compute the rolling mean trip count over the last ``window_hours``, skipping empty hours.

    Timestamps are shifted by ``shift_hours``, which by default centres the window on its timestamp.
    """
    start_seconds = temporal.epoch_seconds(col("hour_start"))
    window = (
        Window.partitionBy("role", "cluster_id")
        .orderBy(start_seconds)
        .rangeBetween(-(window_hours - 1) * temporal.HOUR, 0)
    )
    shifted_hour = temporal.from_epoch_seconds(
        start_seconds + shift_hours * temporal.HOUR
    )
    return hourly_counts.select(
        "role",
        "cluster_id",
        shifted_hour.alias("pickup_datetime_group"),
        avg("trips").over(window).alias("mean_trips"),
    )


def fit_cluster_flow(trips: DataFrame) -> list[Lookup]:
    """Build the pickup and dropoff rolling flow lookups from clustered trips."""
    return _build_flow_lookups(hourly_cluster_counts(trips))


def _build_flow_lookups(hourly_counts: DataFrame) -> list[Lookup]:
    flow = materialize(rolling_flow(hourly_counts))
    size = flow.count()

    def build_lookup(role: str) -> Lookup:
        keys = ["pickup_datetime_group", f"{role}_cluster"]
        role_flow = flow.filter(col("role") == role).select(
            keys[0], "cluster_id", "mean_trips"
        )
        return Lookup(role_flow.toDF(*keys, f"{role}_cluster_count"), keys, size)

    return [build_lookup(role) for role in ROLES]


def with_cluster_flow(trips: DataFrame, flow_lookups: Sequence[Lookup]) -> DataFrame:
    """Add each endpoint's rolling flow at the hour nearest the pickup, defaulting to 0."""
    hour = temporal.round_to_hour(col("pickup_datetime"))
    trips = trips.withColumn("pickup_datetime_group", hour)
    for lookup in flow_lookups:
        trips = lookup.attach(trips)
    return trips.fillna({f"{role}_cluster_count": 0.0 for role in ROLES})


class TrafficCounts(NamedTuple):
    """Additive per-second and hourly counts of clustered trips, used for traffic features."""

    per_second: DataFrame
    hourly: DataFrame

    @classmethod
    def of(cls, trips: DataFrame) -> "TrafficCounts":
        return cls(counts_per_second(trips), hourly_cluster_counts(trips))

    def plus(self, other: "TrafficCounts") -> "TrafficCounts":
        unioned = map(DataFrame.unionByName, self, other)
        return TrafficCounts(
            *(add_up(counts, counts.columns[:-1]) for counts in unioned)
        )

    def fit(self) -> tuple[Lookup, list[Lookup]]:
        """Build the lookups for :func:`with_trailing_count` and :func:`with_cluster_flow`."""
        trailing_lookup, flow_lookups = run_concurrently(
            lambda: _build_trailing_lookup(
                self.per_second, temporal.HOUR, "count_60min"
            ),
            lambda: _build_flow_lookups(self.hourly),
        )
        return trailing_lookup, flow_lookups
