"""A trained model together with everything needed to score raw trips."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tripcast.functions.target import duration_seconds
from tripcast.models.ensemble import TreeEnsemble, load_model
from tripcast.operators.features import FeatureState, TripHistory
from tripcast.operators.trips import with_stateless_features
from tripcast.schemas import STATELESS_FEATURES, ROUTE_FEATURES
from tripcast.sources import storage

_MANIFEST_FILE = "model.json"
_PROMOTED_DIR = "promoted"


def _list_versions(spark: SparkSession, model_dir: str) -> list[int]:
    names = storage.list_names(spark, storage.join(model_dir, _PROMOTED_DIR))
    return sorted(int(name) for name in names if name.isdecimal())


def _version_dir(model_dir: str, version: int) -> str:
    return storage.join(model_dir, _PROMOTED_DIR, str(version))


def resolve_current_model_dir(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the latest complete promoted version, falling back to ``model_dir``."""
    for version in reversed(_list_versions(spark, model_dir)):
        if storage.read_json(
            spark, storage.join(_version_dir(model_dir, version), _MANIFEST_FILE)
        ):
            return _version_dir(model_dir, version)
    return model_dir


@dataclass(frozen=True)
class TripModel:
    """A tree ensemble, its ordered training features, and the data needed to compute them.

    Stateless features need no ``state``, and only aggregate features need a ``history``.
    """

    trees: TreeEnsemble
    features: Sequence[str]
    state: FeatureState | None = None
    history: TripHistory | None = None

    @property
    def needs_routes(self) -> bool:
        return not set(self.features).isdisjoint(ROUTE_FEATURES)

    def with_features(
        self,
        trips: DataFrame,
        routes: DataFrame | None = None,
        new_trips: DataFrame | None = None,
    ) -> DataFrame:
        """Add the model's features to raw trips. See ``TripHistory.with_features`` for details."""
        if self.needs_routes and routes is None:
            raise ValueError("this model needs the trips' routes")
        if self.history:
            return self.history.with_features(trips, self.state, routes, new_trips)
        return (
            self.state.with_base_features(trips)
            if self.state
            else with_stateless_features(trips)
        )

    def with_prediction(
        self,
        trips: DataFrame,
        output_col: str = "prediction",
        routes: DataFrame | None = None,
    ) -> DataFrame:
        """Add the predicted duration in seconds to raw trips, preserving their input columns."""
        features_df = self.with_features(
            trips.selectExpr("*", "struct(*) AS _raw"), routes
        )
        return features_df.select(
            "_raw.*", duration_seconds(self.trees.log_prediction()).alias(output_col)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Overwrite the model in ``model_dir``. :meth:`load` rejects a partially written model.

        If the directory already has promoted versions, promote a new version instead.
        """
        if _list_versions(spark, model_dir):
            self.promote(spark, model_dir)
            return
        manifest_path = storage.join(model_dir, _MANIFEST_FILE)
        storage.write_json(spark, manifest_path, None)
        self.trees.save(spark, model_dir)
        if self.history:
            self.history.save(model_dir)
        state = asdict(self.state) if self.state else None
        manifest = {
            "features": list(self.features),
            "state": state,
            "history": bool(self.history),
        }
        storage.write_json(spark, manifest_path, manifest)

    def promote(self, spark: SparkSession, model_dir: str) -> None:
        """Publish a new version. The previous one is kept and stays live until the write ends."""
        self.save(
            spark,
            _version_dir(
                model_dir, max(_list_versions(spark, model_dir), default=0) + 1
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TripModel":
        """Load the current model. Assume stateless features for a node table with no manifest."""
        model_dir = resolve_current_model_dir(spark, model_dir)
        manifest_path = storage.join(model_dir, _MANIFEST_FILE)
        if not storage.exists(spark, manifest_path):
            return cls(load_model(spark, model_dir), STATELESS_FEATURES)
        manifest = storage.read_json(spark, manifest_path)
        if manifest is None:
            raise FileNotFoundError(f"{model_dir} holds no completely saved model")
        state = FeatureState.from_json(manifest["state"]) if manifest["state"] else None
        history = (
            TripHistory.load(spark, model_dir) if manifest.get("history") else None
        )
        return cls(load_model(spark, model_dir), manifest["features"], state, history)
