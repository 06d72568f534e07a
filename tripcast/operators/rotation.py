"""PCA rotation of coordinates, so that tree splits can align with the street grid."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_samp, lit, struct, var_samp, when

from tripcast.functions.geo import Point
from tripcast.schemas import BIGINT, DOUBLE, ROLES, struct_of
from tripcast.sources.tables import create_small_dataframe

_AXES_SCHEMA = struct_of(
    axis=BIGINT,
    latitude_loading=DOUBLE,
    longitude_loading=DOUBLE,
    axis_variance=DOUBLE,
    mean_latitude=DOUBLE,
    mean_longitude=DOUBLE,
    points=BIGINT,
)

# Relative differences below this are treated as floating-point error.
_EPSILON = 1e-10


@dataclass(frozen=True)
class Rotation:
    """The mean and two principal axes, each as [latitude, longitude], and the variance per axis."""

    mean: list[float]
    axes: list[list[float]]
    variances: list[float]
    points: int

    def project(self, point: Point, axis: int) -> Column:
        """Project the mean-centred point onto an axis, in degrees."""
        lat_loading, lon_loading = self.axes[axis]
        return (point.lat - self.mean[0]) * lat_loading + (
            point.lon - self.mean[1]
        ) * lon_loading


def _normalize_axis_sign(lat: float, lon: float) -> list[float]:
    """Orient the axis so that its larger-magnitude loading is positive; ties go to latitude."""
    sign = math.copysign(1, lat if abs(lat) >= abs(lon) - _EPSILON else lon)
    return [sign * lat + 0.0, sign * lon + 0.0]


def point_moments() -> Column:
    """Aggregate the count, means, variances and covariance of points with both coordinates."""
    lat, lon = (when(Point.of().is_complete(), value) for value in Point.of())
    second_moments = var_samp(lat), var_samp(lon), covar_samp(lat, lon)
    return struct(F.count(lat), avg(lat), avg(lon), *second_moments)


def fit_rotation(points: DataFrame) -> Rotation | None:
    """Fit the principal axes in one aggregation; return None for fewer than two points."""
    return rotation_from_moments(points.agg(point_moments()).first()[0])


def rotation_from_moments(moments: Sequence) -> Rotation | None:
    """Compute the principal axes from the result of :func:`point_moments`.

    Uses the closed-form 2D solution. MLlib's PCA is unsuitable, as it projects without centring.
    """
    count, mean_lat, mean_lon, var_lat, var_lon, covariance = moments
    if count < 2:
        return None
    trace = var_lat + var_lon
    eigengap = math.hypot(var_lat - var_lon, 2 * covariance)
    angle = (
        math.atan2(2 * covariance, var_lat - var_lon) / 2
        if eigengap > _EPSILON * trace
        else 0.0
    )
    cos, sin = math.cos(angle), math.sin(angle)
    return Rotation(
        mean=[mean_lat, mean_lon],
        axes=[_normalize_axis_sign(cos, sin), _normalize_axis_sign(-sin, cos)],
        variances=[(trace + eigengap) / 2, max(trace - eigengap, 0.0) / 2],
        points=count,
    )


def describe_rotation(spark: SparkSession, rotation: Rotation | None) -> DataFrame:
    """Return one row per axis, or an empty DataFrame if ``rotation`` is None."""
    rows = [
        (
            axis,
            *rotation.axes[axis],
            rotation.variances[axis],
            *rotation.mean,
            rotation.points,
        )
        for axis in (range(2) if rotation else ())
    ]
    return create_small_dataframe(spark, rows, _AXES_SCHEMA)


def with_rotated_coordinates(trips: DataFrame, rotation: Rotation | None) -> DataFrame:
    """Add the pickup and dropoff PCA coordinates and the Manhattan distance between them."""
    null_double = lit(None).cast("double")
    projections = {
        f"{role}_pca{axis}": (
            rotation.project(Point.of(role), axis) if rotation else null_double
        )
        for role in ROLES
        for axis in range(2)
    }
    axis_distances = [
        F.abs(col(f"dropoff_pca{axis}") - col(f"pickup_pca{axis}")) for axis in range(2)
    ]
    return trips.withColumns(projections).withColumn(
        "pca_manhattan", axis_distances[0] + axis_distances[1]
    )
