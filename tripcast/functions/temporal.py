"""Wall-clock (``TIMESTAMP_NTZ``) arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, floor, hour, rint, weekday

MINUTE = 60
HOUR = 3600

_SECONDS_FROM_YEAR_ONE_TO_EPOCH = 62_135_596_800


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00, rounded down to an integer."""
    # Measure from year 1 so that the cast, which truncates towards zero, always rounds down.
    since_year_one = timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return since_year_one.cast("long") - _SECONDS_FROM_YEAR_ONE_TO_EPOCH


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since 1970-01-01 00:00 to a ``TIMESTAMP_NTZ``."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds.cast("interval second")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start``, after rounding each down to whole seconds."""
    return epoch_seconds(end) - epoch_seconds(start)


def time_bin(seconds: Column, width: int) -> Column:
    """Return the index of the ``width``-second bin; second -1 falls in bin -1."""
    return floor(seconds / width)


def round_to_hour(timestamp: Column) -> Column:
    """Round to the nearest hour, with ties going to the even hour."""
    return from_epoch_seconds(rint(epoch_seconds(timestamp) / HOUR).cast("long") * HOUR)


def ceil_to_minute(timestamp: Column) -> Column:
    """Round up to a whole minute, leaving exact minutes unchanged."""
    adjusted_seconds = epoch_seconds(timestamp - expr("INTERVAL 1 MICROSECOND"))
    return from_epoch_seconds((time_bin(adjusted_seconds, MINUTE) + 1) * MINUTE)


def week_hour(timestamp: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167."""
    return weekday(timestamp) * 24 + hour(timestamp)


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the week."""
    return date_sub(timestamp.cast("date"), weekday(timestamp))
