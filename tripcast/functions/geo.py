"""Geospatial expressions on coordinates in degrees. Null coordinates yield null results."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, atan2, col, cos, radians, rint, sin, sqrt, when

EARTH_RADIUS_KM = 6371


class Point(NamedTuple):
    """A pair of latitude and longitude columns, grouped to prevent accidental swaps."""

    lat: Column
    lon: Column

    @classmethod
    def of(cls, role: str | None = None) -> "Point":
        """Build a point from ``<role>_latitude``/``<role>_longitude``, unprefixed if no role."""
        prefix = f"{role}_" if role else ""
        return cls(col(f"{prefix}latitude"), col(f"{prefix}longitude"))

    def is_complete(self) -> Column:
        return self.lat.isNotNull() & self.lon.isNotNull()


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, point: Point) -> Column:
        return point.lat.between(self.south, self.north) & point.lon.between(
            self.west, self.east
        )


# Bounding box of the city limits.
CITY_BOUNDS = BoundingBox(south=40.63, north=40.85, west=-74.03, east=-73.75)


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)


def _arc_length_km(haversine: Column) -> Column:
    # Rounding can push the value just outside [0, 1]. Avoid least/greatest, which skip nulls.
    bounded = when(haversine > 1, 1.0).otherwise(F.abs(haversine))
    return asin(sqrt(bounded)) * (2 * EARTH_RADIUS_KM)


def haversine_km(start: Point, end: Point) -> Column:
    """Return the great-circle distance in kilometres."""
    lon_scale = cos(radians(start.lat)) * cos(radians(end.lat))
    return _arc_length_km(
        _haversine(end.lat - start.lat) + lon_scale * _haversine(end.lon - start.lon)
    )


def manhattan_km(start: Point, end: Point) -> Column:
    """Sum the east-west and north-south distances. Not symmetric, as both begin at ``start``."""
    lon_scale = F.pow(cos(radians(start.lat)), 2)
    east_west = _arc_length_km(lon_scale * _haversine(end.lon - start.lon))
    return east_west + _arc_length_km(_haversine(end.lat - start.lat))


def bearing_degrees(start: Point, end: Point) -> Column:
    """Return the initial great-circle bearing: north 0, east 90, south 180, west -90."""
    from_lat = radians(start.lat)
    to_lat = radians(end.lat)
    delta_lon = radians(end.lon - start.lon)
    east = sin(delta_lon) * cos(to_lat)
    north = cos(from_lat) * sin(to_lat) - sin(from_lat) * cos(to_lat) * cos(delta_lon)
    return F.degrees(atan2(east, north))


def midpoint(start: Point, end: Point) -> Point:
    """Return the point at the mean latitude and mean longitude."""
    return Point((start.lat + end.lat) / 2, (start.lon + end.lon) / 2)


def grid_cell(degrees: Column, decimals: int) -> Column:
    """Return the grid cell index at a resolution of ``decimals`` decimal places.

    The scaled double is rounded half to even. ``round`` and ``bround`` use the decimal
    representation instead, which assigns points on a boundary to the adjacent cell.
    """
    return rint(degrees * 10**decimals).try_cast("long")
