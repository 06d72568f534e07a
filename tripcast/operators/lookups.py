"""Group statistics of labelled trips, stored as lookup tables and joined to trips as features.

Fitting and joining are separate steps. Lookups fitted on all labelled trips include each
trip's own duration; fit them on the training fold only to avoid target leakage in validation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    grouping_id,
    when,
)

from tripcast.operators.joins import Lookup, join_lookups, allocate_broadcast_budget
from tripcast.sources.workspace import materialize

MEAN_VALUES = ("avg_speed_h", "avg_speed_m", "log_trip_duration")


@dataclass(frozen=True)
class GroupingSpec:
    """A lookup's grouping keys, feature name per statistic, and the size a group must exceed."""

    keys: tuple[str, ...]
    features: Mapping[str, str]
    more_than: int = 0

    @property
    def name(self) -> str:
        return "_".join(self.keys)


def mean_grouping(key: str, value_cols: Sequence[str] = MEAN_VALUES) -> GroupingSpec:
    """Build a spec for the mean of each column by one key, named ``<column>_gby_<key>``."""
    return GroupingSpec(
        (key,), {column: f"{column}_gby_{key}" for column in value_cols}
    )


def min_support_grouping(*keys: str, more_than: int = 100) -> GroupingSpec:
    """Build a spec for the mean speed and trip count of groups with over ``more_than`` trips."""
    name = "_".join(keys)
    return GroupingSpec(
        keys, {"avg_speed_h": f"avg_speed_h_{name}", "trips": f"cnt_{name}"}, more_than
    )


MEAN_GROUPINGS = (
    mean_grouping("pickup_hour"),
    mean_grouping("pickup_date"),
    mean_grouping("pickup_dt_bin"),
    mean_grouping("pickup_week_hour"),
    mean_grouping("pickup_cluster"),
    mean_grouping("dropoff_cluster"),
)

MIN_SUPPORT_GROUPINGS = (
    min_support_grouping("center_lat_bin", "center_long_bin"),
    min_support_grouping("pickup_hour", "center_lat_bin", "center_long_bin"),
    min_support_grouping("pickup_hour", "pickup_cluster"),
    min_support_grouping("pickup_hour", "dropoff_cluster"),
    min_support_grouping("pickup_cluster", "dropoff_cluster"),
)


def feature_names(groupings: Sequence[GroupingSpec]) -> tuple[str, ...]:
    return tuple(name for grouping in groupings for name in grouping.features.values())


def _compute_group_statistics(
    trips: DataFrame, groupings: Sequence[GroupingSpec]
) -> DataFrame:
    """Aggregate all groupings in one pass into ``key_set``, key columns, ``trips`` and means."""
    keys = list(dict.fromkeys(key for grouping in groupings for key in grouping.keys))
    value_cols = sorted(
        {column for grouping in groupings for column in grouping.features} - {"trips"}
    )
    group_stats = trips.groupingSets(
        [list(grouping.keys) for grouping in groupings], *keys
    ).agg(
        grouping_id().alias("_set"),
        count("*").alias("trips"),
        *[avg(column).alias(column) for column in value_cols],
    )
    key_set_cases = []
    for grouping in groupings:
        grouping_id_bits = "".join("0" if key in grouping.keys else "1" for key in keys)
        is_valid = (col("_set") == int(grouping_id_bits, 2)) & (
            col("trips") > grouping.more_than
        )
        for key in grouping.keys:
            is_valid &= col(key).isNotNull()
        key_set_cases.append(when(is_valid, grouping.name))
    tagged = group_stats.select(
        coalesce(*key_set_cases).alias("key_set"), *keys, "trips", *value_cols
    )
    return tagged.filter(col("key_set").isNotNull())


class GroupLookups:
    """Fitted lookups, stored in one table and identified by ``key_set``."""

    def __init__(self, table: DataFrame, groupings: Sequence[GroupingSpec]):
        self.table, self.groupings = table, groupings

    @classmethod
    def fit(
        cls,
        trips: DataFrame,
        groupings: Sequence[GroupingSpec],
        path: str | None = None,
    ) -> "GroupLookups":
        """Compute the lookups and save them to ``path``, or to the shared directory by default."""
        return cls(
            materialize(_compute_group_statistics(trips, groupings), path), groupings
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, groupings: Sequence[GroupingSpec]
    ) -> "GroupLookups":
        return cls(spark.read.parquet(path), groupings)

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The number of groups in each non-empty lookup."""
        return dict(self.table.groupBy("key_set").count().collect())

    def lookup(self, grouping: GroupingSpec) -> Lookup:
        """Return a lookup with one grouping's key and feature columns."""
        features = [
            col(column).alias(name) for column, name in grouping.features.items()
        ]
        group_stats = self.table.filter(col("key_set") == grouping.name)
        size = self.sizes.get(grouping.name, 0)
        return Lookup(
            group_stats.select(*grouping.keys, *features), grouping.keys, size
        )

    def attach(
        self, trips: DataFrame, subset: Sequence[GroupingSpec] | None = None
    ) -> DataFrame:
        """Left-join the lookup features; they are null for null or unmatched keys."""
        selected = self.groupings if subset is None else subset
        return join_lookups(
            trips,
            allocate_broadcast_budget([self.lookup(grouping) for grouping in selected]),
        )

    def listing(self) -> DataFrame:
        """Return the table for display, with each group's keys comma-separated in ``key_value``."""
        key_value_cases = [
            when(col("key_set") == grouping.name, concat_ws(",", *grouping.keys))
            for grouping in self.groupings
        ]
        return self.table.withColumn("key_value", coalesce(*key_value_cases))
