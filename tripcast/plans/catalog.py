"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripcast.plans import (
    aggregates,
    deliveries,
    experiments,
    features,
    profiles,
    quality,
    scoring,
    spatial,
    streams,
    training,
)

_QUERY_MODULES = (
    quality,
    deliveries,
    profiles,
    features,
    spatial,
    aggregates,
    training,
    scoring,
    experiments,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
