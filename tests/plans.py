"""Helpers for inspecting Spark query plans and overriding session configuration."""

from contextlib import contextmanager


def get_physical_plan(df):
    """Return the physical plan as text. Once ``df`` is collected, this is the final executed plan."""
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
