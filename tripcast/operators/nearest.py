"""Nearest-centre cluster assignment by Euclidean distance on raw degrees; ties go to the lowest id.

Distances are computed with NumPy over Arrow batches. A single SQL expression over a hundred
centres is too large for the JVM to compile, and array functions over them are interpreted; both
are many times slower.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from tripcast.functions.geo import Point
from tripcast.schemas import CENTERS, ROLES

# Capped because the centres are sent to every task.
MAX_CENTERS = 100_000

# Points are processed in chunks so that the distance matrix fits in the CPU cache.
_DISTANCES_PER_CHUNK = 25_000


class Center(NamedTuple):
    cluster_id: int
    latitude: float
    longitude: float


def collect_centers(centers: DataFrame) -> list[Center]:
    """Collect the cluster centres to the driver, sorted by id."""
    rows = centers.select(*CENTERS.names).take(MAX_CENTERS + 1)
    if len(rows) > MAX_CENTERS:
        raise ValueError(f"more than {MAX_CENTERS} cluster centres")
    return sorted(Center(*row) for row in rows)


def nearest_cluster(point: Point, centers: Sequence[Center]) -> Column:
    """Return the nearest centre's id, or null if a coordinate is missing or no centres exist."""
    if not centers:
        return lit(None).cast("long")
    ids, center_lats, center_lons = map(np.array, zip(*sorted(centers)))
    chunk_size = max(_DISTANCES_PER_CHUNK // len(centers), 1)

    @arrow_udf("long")
    def nearest_center(latitudes: pa.Array, longitudes: pa.Array) -> pa.Array:
        lats, lons = (
            coords.to_numpy(zero_copy_only=False) for coords in (latitudes, longitudes)
        )
        nearest_indices = np.empty(len(lats), dtype=np.intp)
        for start in range(0, len(lats), chunk_size):
            chunk = slice(start, start + chunk_size)
            squared_distances = np.square(lats[chunk, None] - center_lats)
            squared_distances += np.square(lons[chunk, None] - center_lons)
            nearest_indices[chunk] = squared_distances.argmin(axis=1)
        return pa.array(
            ids[nearest_indices], mask=~(np.isfinite(lats) & np.isfinite(lons))
        )

    return nearest_center(*point)


def with_clusters(
    trips: DataFrame, centers: Sequence[Center], roles: Sequence[str] = ROLES
) -> DataFrame:
    """Add a ``<role>_cluster`` column for each trip endpoint in ``roles``."""
    return trips.withColumns(
        {f"{role}_cluster": nearest_cluster(Point.of(role), centers) for role in roles}
    )
