"""Lookup job: compute and save group statistics from labelled trips to enrich future trips."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators.features import GROUPINGS, FeatureState
from tripcast.operators.lookups import GroupingSpec, GroupLookups
from tripcast.operators.nearest import Center
from tripcast.operators.trips import get_earliest_pickup, with_targets
from tripcast.sources import storage

_TABLE, _MANIFEST = "lookups", "lookups.json"


@dataclass(frozen=True)
class SavedLookups:
    """Lookups, with the time origin and cluster centres needed to derive their join keys."""

    state: FeatureState
    lookups: GroupLookups

    @classmethod
    def load(cls, spark: SparkSession, lookup_dir: str) -> "SavedLookups":
        manifest = storage.read_json(spark, storage.join(lookup_dir, _MANIFEST))
        if manifest is None:
            raise FileNotFoundError(f"{lookup_dir} holds no completely saved lookups")
        specs = manifest["groupings"]
        groupings = [
            GroupingSpec(**spec | {"keys": tuple(spec["keys"])}) for spec in specs
        ]
        lookups = GroupLookups.load(spark, storage.join(lookup_dir, _TABLE), groupings)
        return cls(FeatureState.from_json(manifest["state"]), lookups)

    def attach(self, trips: DataFrame) -> DataFrame:
        """Derive join keys for raw trips and add the lookup features."""
        return self.lookups.attach(self.state.with_base_features(trips))


def build_key_state(
    trips: DataFrame, centers: Sequence[Center], groupings: Sequence[GroupingSpec]
) -> FeatureState:
    """Build minimal state for the grouping keys: centres and, if needed, the earliest pickup."""
    needs_origin = any("pickup_dt_bin" in grouping.keys for grouping in groupings)
    return FeatureState(
        get_earliest_pickup(trips) if needs_origin else None, None, centers
    )


def run_lookup_job(
    trips: DataFrame,
    centers: Sequence[Center],
    output_dir: str,
    groupings: Sequence[GroupingSpec] = GROUPINGS,
) -> SavedLookups:
    """Fit lookups on raw labelled trips, overwriting any already in ``output_dir``."""
    spark = trips.sparkSession
    manifest_path = storage.join(output_dir, _MANIFEST)
    state = build_key_state(trips, centers, groupings)
    storage.write_json(spark, manifest_path, None)
    features_df = with_targets(state.with_base_features(trips))
    lookups = GroupLookups.fit(features_df, groupings, storage.join(output_dir, _TABLE))
    manifest = {"state": asdict(state), "groupings": list(map(asdict, groupings))}
    storage.write_json(spark, manifest_path, manifest)
    return SavedLookups(state, lookups)
