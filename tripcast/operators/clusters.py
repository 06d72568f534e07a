"""K-means location clustering: fitting, refinement and summary statistics."""

from collections.abc import Iterable, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, var_pop
from pyspark.sql.types import DateType, StructType

from tripcast.functions.geo import Point
from tripcast.operators.nearest import Center, nearest_cluster
from tripcast.operators.sampling import sample_exactly
from tripcast.schemas import BIGINT, CENTERS, struct_of
from tripcast.sources.tables import create_small_dataframe
from tripcast.sources.workspace import Scratch, cached, materialize_for_fitting

_COORDINATE_COLUMNS = ("latitude", "longitude")
_WEIGHTED_CENTERS_SCHEMA = StructType([*CENTERS, *struct_of(points=BIGINT)])
_POINTS_PER_TASK = 62_500


def fit_centers(
    points: DataFrame,
    clusters: int = 100,
    sample_size: int = 500_000,
    seed: int = 42,
    total: int | None = None,
) -> list[Center]:
    """Fit distinct k-means centers, numbered from 0, on a random sample of the ``total`` points.

    Returns fewer than ``clusters`` centers only if the sample has fewer distinct points.
    """
    sample_df = sample_exactly(
        points.select(*_COORDINATE_COLUMNS), sample_size, seed, total
    )
    # Like the sample, partitioning and row order depend only on the points, so the fit is
    # reproducible on any Spark cluster.
    locations_df = (
        sample_df.repartition(
            max(sample_size // _POINTS_PER_TASK, 1), *_COORDINATE_COLUMNS
        )
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.count("*").alias("weight"))
        .sortWithinPartitions(*_COORDINATE_COLUMNS)
    )
    with cached(locations_df):
        if locations_df.count() <= clusters:
            return _assign_center_ids(
                locations_df.select(*_COORDINATE_COLUMNS).collect()
            )
        vectors_df = locations_df.withColumn(
            "features", array_to_vector(array(*_COORDINATE_COLUMNS))
        )
        model = KMeans(k=clusters, seed=seed, weightCol="weight").fit(vectors_df)
        positions = {tuple(center.tolist()) for center in model.clusterCenters()}
        if len(positions) < clusters:
            # K-means initialization finds too few candidates when there are extreme outliers.
            positions |= _find_farthest_points(
                locations_df, _assign_center_ids(positions), clusters - len(positions)
            )
        return _assign_center_ids(positions)


def _assign_center_ids(positions: Iterable[tuple]) -> list[Center]:
    return [
        Center(cluster_id, *position)
        for cluster_id, position in enumerate(sorted(positions))
    ]


def _assign_clusters(points: DataFrame, centers: Sequence[Center]) -> DataFrame:
    return points.select(
        *_COORDINATE_COLUMNS, nearest_cluster(Point.of(), centers).alias("cluster_id")
    )


def _squared_distance(first: Point, second: Point) -> Column:
    return F.pow(first.lat - second.lat, 2) + F.pow(first.lon - second.lon, 2)


def _find_farthest_points(
    points: DataFrame, centers: Sequence[Center], count: int
) -> set[tuple]:
    """Return the ``count`` points farthest from their nearest center."""
    centers_df = create_small_dataframe(points.sparkSession, centers, CENTERS)
    centers_df = centers_df.toDF("cluster_id", "center_latitude", "center_longitude")
    distance = _squared_distance(Point.of(), Point.of("center"))
    joined_df = _assign_clusters(points, centers).join(centers_df, "cluster_id")
    farthest = joined_df.orderBy(distance.desc(), *_COORDINATE_COLUMNS).take(count)
    return {(row.latitude, row.longitude) for row in farthest}


def _collect_cluster_stats(
    points: DataFrame, centers: Sequence[Center]
) -> dict[int, Row]:
    """Collect the count and mean coordinates of the assigned points, keyed by cluster id."""
    stats_df = (
        _assign_clusters(points, centers)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("points"),
            *[avg(name).alias(name) for name in _COORDINATE_COLUMNS],
        )
    )
    return {row.cluster_id: row for row in stats_df.collect()}


def _update_weighted_centers(
    points: DataFrame, centers: Sequence[Center], weights: Sequence[int]
) -> tuple[list[Center], list[int]]:
    """Update each center's running mean with new points. ``weights`` are the prior point counts."""
    stats_by_cluster = _collect_cluster_stats(points, centers)
    new_centers = list(centers)
    new_weights = list(weights)
    for index, center in enumerate(centers):
        if stats := stats_by_cluster.get(center.cluster_id):
            new_weights[index] += stats.points
            learning_rate = stats.points / new_weights[index]
            new_centers[index] = center._replace(
                latitude=(1 - learning_rate) * center.latitude
                + learning_rate * stats.latitude,
                longitude=(1 - learning_rate) * center.longitude
                + learning_rate * stats.longitude,
            )
    return new_centers, new_weights


def refine_centers(
    points: DataFrame, centers: Sequence[Center], iterations: int = 10
) -> DataFrame:
    """Run k-means on all points, starting from the given centers and preserving their ids.

    The ``points`` output column is the number of points assigned in the last iteration.
    """
    zero_weights = weights = [0] * len(centers)
    materialized_df = materialize_for_fitting(
        points.select(*_COORDINATE_COLUMNS), min_rows_per_task=_POINTS_PER_TASK
    )
    for _ in range(iterations):
        centers, weights = _update_weighted_centers(
            materialized_df, centers, zero_weights
        )
    rows = [(*center, weight) for center, weight in zip(centers, weights)]
    return create_small_dataframe(points.sparkSession, rows, _WEIGHTED_CENTERS_SCHEMA)


def update_centers_in_batches(
    points: DataFrame, centers: Sequence[Center], date_col: str
) -> DataFrame:
    """Run mini-batch k-means with one batch per value of ``date_col``, in date order.

    Returns every center after every batch, with its cumulative point count.
    Points are first written partitioned by date, so they are read only once across all batches.
    """
    spark = points.sparkSession
    dated_df = points.filter(col(date_col).isNotNull()).select(
        *_COORDINATE_COLUMNS, date_col
    )
    history, weights = [], [0] * len(centers)
    with Scratch(spark) as scratch_dir:
        dated_df.write.partitionBy(date_col).parquet(scratch_dir)
        partitioned_df = spark.read.schema(dated_df.schema).parquet(scratch_dir)
        for (date,) in sorted(partitioned_df.select(date_col).distinct().collect()):
            centers, weights = _update_weighted_centers(
                partitioned_df.filter(col(date_col) == date), centers, weights
            )
            history += [
                (date, *center, weight) for center, weight in zip(centers, weights)
            ]
    schema = StructType(
        [*struct_of(**{date_col: DateType()}), *_WEIGHTED_CENTERS_SCHEMA]
    )
    return create_small_dataframe(spark, history, schema)


def describe_clusters(points: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Return each center with its ``points`` count, ``squared_error`` and coordinate statistics."""
    coordinate_stats = [
        agg_func(name).alias(f"{prefix}_{name}")
        for name in _COORDINATE_COLUMNS
        for prefix, agg_func in (("min", F.min), ("mean", avg), ("max", F.max))
    ]
    variance = var_pop("latitude") + var_pop("longitude")
    stats_df = (
        _assign_clusters(points, centers)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("points"), variance.alias("variance"), *coordinate_stats
        )
    )
    mean_squared_error = col("variance") + _squared_distance(
        Point.of("mean"), Point.of()
    )
    return (
        create_small_dataframe(points.sparkSession, centers, CENTERS)
        .join(stats_df, "cluster_id", "left")
        .withColumn("squared_error", col("points") * mean_squared_error)
        .drop("variance")
        .fillna({"points": 0, "squared_error": 0.0})
    )
