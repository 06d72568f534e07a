"""Label transforms and derived metrics. Models predict ``ln(seconds + 1)``."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, expm1, log1p, sqrt, try_divide, when


def log_duration(seconds: Column) -> Column:
    """Return ``ln(seconds + 1)``, or null for a negative duration."""
    return when(seconds >= 0, log1p(seconds))


def duration_seconds(log_value: Column) -> Column:
    """Convert a log duration back to seconds; the inverse of :func:`log_duration`."""
    return expm1(log_value)


def speed(km: Column, seconds: Column) -> Column:
    """Return the speed in metres per second, or null if the duration is not positive."""
    return when(seconds > 0, try_divide(km * 1000, seconds))


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean square of ``error``."""
    return sqrt(avg(error * error))
