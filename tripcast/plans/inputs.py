"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tripcast.jobs.examination import featured_trips
from tripcast.models.bundle import TripModel, resolve_current_model_dir
from tripcast.models.ensemble import TreeEnsemble, collect_models
from tripcast.operators.features import FeatureState, with_all_features
from tripcast.operators.nearest import Center, collect_centers, with_clusters
from tripcast.operators.trips import with_stateless_features
from tripcast.sources.tables import read_raw, read_routes, read_table, read_trips


def load_centers(spark: SparkSession, data_dir: str) -> list[Center]:
    return collect_centers(read_raw(spark, data_dir, "cluster_centers"))


def load_models(spark: SparkSession, data_dir: str) -> dict[str, TreeEnsemble]:
    return collect_models(
        read_raw(spark, resolve_current_model_dir(spark, data_dir), "model_nodes")
    )


def load_served_model_and_trips(
    spark: SparkSession, data_dir: str, split: str | None = "train"
) -> tuple[TreeEnsemble, DataFrame]:
    """Load the served tree ensemble and the trips with its features, for one split or both."""
    model = TripModel.load(spark, data_dir)
    return model.trees, featured_trips(spark, data_dir, model, split)


def load_stateless_features(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return with_stateless_features(read_table(spark, data_dir, table_name))


def load_clustered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both splits and assign each pickup and dropoff to the nearest saved centroid."""
    return with_clusters(read_trips(spark, data_dir), load_centers(spark, data_dir))


def load_all_features(spark: SparkSession, data_dir: str, routes: bool) -> DataFrame:
    """Load both splits and build 56 features (59 with ``routes``) using the saved centroids."""
    trips = read_trips(spark, data_dir)
    state = FeatureState.fit(trips, load_centers(spark, data_dir))
    return with_all_features(
        trips, state, read_routes(spark, data_dir) if routes else None
    )
