"""Column expressions for cleaning and encoding scalar values."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    concat_ws,
    explode_outer,
    expr,
    split,
    when,
)


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def encode_flag(flag: Column) -> Column:
    """Encode exactly ``Y`` as 1 and anything else, including null, as 0."""
    return flag.eqNullSafe("Y").cast("long")


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    joined_names = concat_ws(
        ",", *[when(cond, name) for name, cond in conditions.items()]
    )
    return array_remove(split(joined_names, ","), "")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a one-row generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot push a filter on a generator's output below the generator.
    """
    return explode_outer(array(value))


def as_double(name: str) -> Column:
    """Cast a column to double. For dozens of columns, SQL text builds far faster than ``cast``."""
    return expr(f"double(`{name}`)")
