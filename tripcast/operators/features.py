"""The model's feature sets: 25 base features, 56 with aggregates and 59 with routes."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from tripcast.functions.temporal import epoch_seconds
from tripcast.functions.values import as_double
from tripcast.operators import lookups, traffic
from tripcast.operators import trips as per_trip
from tripcast.operators.clusters import fit_centers
from tripcast.operators.joins import Lookup, join_lookups, allocate_broadcast_budget
from tripcast.operators.nearest import Center, with_clusters
from tripcast.operators.rotation import (
    Rotation,
    point_moments,
    rotation_from_moments,
    with_rotated_coordinates,
)
from tripcast.operators.routes import with_routes
from tripcast.schemas import BASE_FEATURES, ROUTE_FEATURES
from tripcast.session import map_concurrently, run_concurrently
from tripcast.sources import storage
from tripcast.sources.tables import train_split
from tripcast.sources.workspace import materialize

GROUPINGS = lookups.MEAN_GROUPINGS + lookups.MIN_SUPPORT_GROUPINGS
AGGREGATE_FEATURES = (
    BASE_FEATURES + lookups.feature_names(GROUPINGS) + traffic.TRAFFIC_FEATURES
)
ALL_FEATURES = AGGREGATE_FEATURES + ROUTE_FEATURES

_STATE_FILE = "feature_state.json"
_HISTORY_TABLES = ("lookups", "trips_per_second", "trips_per_cluster_hour")


@dataclass(frozen=True)
class ClusterParams:
    """Parameters for fitting location clusters."""

    clusters: int = 100
    sample_size: int = 500_000
    seed: int = 42


@dataclass(frozen=True)
class FeatureState:
    """State needed to compute the base features, fitted once and reused for new trips."""

    origin: int | None
    rotation: Rotation | None
    centers: Sequence[Center]

    @classmethod
    def fit(
        cls,
        trips: DataFrame,
        centers: Sequence[Center] | ClusterParams = ClusterParams(),
    ) -> "FeatureState":
        """Fit the time origin on the ``train`` split and the principal axes on both splits.

        ``centers`` is either the centres to use or the parameters to fit them with.
        """
        first_pickup = F.min(when(col("split") == "train", col("pickup_datetime")))
        endpoints = per_trip.stack_endpoints(trips, "split", "pickup_datetime")
        origin, moments = endpoints.agg(
            epoch_seconds(first_pickup), point_moments()
        ).first()
        if isinstance(centers, ClusterParams):
            centers = fit_centers(
                per_trip.stack_points(trips), **asdict(centers), total=moments[0]
            )
        return cls(origin, rotation_from_moments(moments), centers)

    def with_times_and_places(self, trips: DataFrame) -> DataFrame:
        """Add time bins, grid bins and all base features except cluster ids to raw trips."""
        df = per_trip.with_time_offsets(
            per_trip.with_stateless_features(trips), self.origin
        )
        return with_rotated_coordinates(per_trip.with_grid_cells(df), self.rotation)

    def with_base_features(self, trips: DataFrame) -> DataFrame:
        """Add the 25 base features to raw trips without a shuffle."""
        return self.with_times_and_places(with_clusters(trips, self.centers))

    def save(self, spark: SparkSession, directory: str) -> None:
        storage.write_json(spark, storage.join(directory, _STATE_FILE), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "FeatureState | None":
        """Load the state saved in a directory, or return None if there is none."""
        content = storage.read_json(spark, storage.join(directory, _STATE_FILE))
        return cls.from_json(content) if content else None

    @classmethod
    def from_json(cls, content: dict) -> "FeatureState":
        rotation = Rotation(**content["rotation"]) if content["rotation"] else None
        return cls(
            content["origin"], rotation, [Center(*row) for row in content["centers"]]
        )


def _with_aggregates(
    clustered: DataFrame,
    state: FeatureState,
    group_stats: lookups.GroupLookups,
    traffic_lookups: tuple[Lookup, list[Lookup]],
    routes: DataFrame | None,
) -> DataFrame:
    """Add the remaining features, running joins that may shuffle first, while rows are narrow."""
    trailing_lookup, flow_lookups = traffic_lookups
    trailing_lookup, *other_lookups = allocate_broadcast_budget(
        [trailing_lookup, *flow_lookups, *map(group_stats.lookup, GROUPINGS)]
    )
    flow_lookups, group_lookups = (
        other_lookups[: len(flow_lookups)],
        other_lookups[len(flow_lookups) :],
    )
    df = traffic.with_trailing_count(clustered, trailing_lookup)
    if routes is not None:
        join_keys = [
            key
            for key in ("id", "split")
            if key in df.columns and key in routes.columns
        ]
        df = with_routes(df, routes, join_keys, raw_trips=clustered)
    df = traffic.with_cluster_flow(state.with_times_and_places(df), flow_lookups)
    # The coalesce merges no partitions; it splits the joins into separate codegen stages. As one
    # stage, the generated code is too large for the JVM to compile and runs several times slower.
    df = join_lookups(df, group_lookups[:4]).coalesce(2**31 - 1)
    return join_lookups(df, group_lookups[4:])


@dataclass(frozen=True)
class TripHistory:
    """Group statistics and traffic counts of the training trips, used for aggregate features."""

    groups: lookups.GroupLookups
    counts: traffic.TrafficCounts

    def with_features(
        self,
        trips: DataFrame,
        state: FeatureState,
        routes: DataFrame | None = None,
        new_trips: DataFrame | None = None,
    ) -> DataFrame:
        """Add the 56 features (59 with routes) to raw trips without refitting.

        Traffic counts cover the training trips plus ``new_trips``, which defaults to ``trips``.
        """
        clustered = materialize(with_clusters(trips, state.centers))
        new_clustered = (
            clustered if new_trips is None else with_clusters(new_trips, state.centers)
        )
        traffic_lookups = self.counts.plus(
            traffic.TrafficCounts.of(new_clustered)
        ).fit()
        return _with_aggregates(clustered, state, self.groups, traffic_lookups, routes)

    def counts_exactly(self, trips: DataFrame) -> bool:
        """Return whether ``trips`` has the same per-second counts as the training trips."""
        actual = traffic.counts_per_second(trips)
        expected = self.counts.per_second
        return (
            expected.union(actual)
            .groupBy(*expected.columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        )

    def save(self, directory: str) -> None:
        tables = dict(zip(_HISTORY_TABLES, (self.groups.table, *self.counts)))
        map_concurrently(
            lambda name: materialize(tables[name], storage.join(directory, name)),
            tables,
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "TripHistory":
        group_stats, *counts = (
            spark.read.parquet(storage.join(directory, name))
            for name in _HISTORY_TABLES
        )
        return cls(
            lookups.GroupLookups(group_stats, GROUPINGS), traffic.TrafficCounts(*counts)
        )


def fit_all_features(
    trips: DataFrame, state: FeatureState, routes: DataFrame | None = None
) -> tuple[DataFrame, TripHistory]:
    """Return both splits' trips with 56 features (59 with routes), and the fitted history.

    Group statistics come from the ``train`` split and traffic counts from both. Trips are read
    and assigned to clusters once; all later steps use the materialized result.
    """
    clustered = materialize(with_clusters(trips, state.centers))
    labelled = per_trip.with_targets(
        state.with_times_and_places(train_split(clustered))
    )
    group_stats, traffic_lookups = run_concurrently(
        lambda: lookups.GroupLookups.fit(labelled, GROUPINGS),
        lambda: traffic.TrafficCounts.of(clustered).fit(),
    )
    history = TripHistory(group_stats, traffic.TrafficCounts.of(train_split(clustered)))
    return (
        _with_aggregates(clustered, state, group_stats, traffic_lookups, routes),
        history,
    )


def with_all_features(
    trips: DataFrame, state: FeatureState, routes: DataFrame | None = None
) -> DataFrame:
    """Run :func:`fit_all_features` and return only the feature DataFrame."""
    return fit_all_features(trips, state, routes)[0]


def pack_features(df: DataFrame, features: Sequence[str] = BASE_FEATURES) -> DataFrame:
    """Add ``features``, an array of doubles whose metadata lists the ``names`` in order."""
    values = array(*map(as_double, features))
    return df.select("*", values.alias("features", metadata={"names": list(features)}))
