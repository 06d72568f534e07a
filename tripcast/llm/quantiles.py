"""Mergeable quantile sketches stored as tables of bucket counts (DDSketch; Masson et al., 2019).

Bucket ``i`` counts the values in ``(GAMMA**(i - 1), GAMMA**i]``. Sketches merge by summing counts,
so Spark partially aggregates them before the shuffle, skewed groups cost no more than others, and
the result does not depend on partitioning.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    lit,
    log,
    when,
)

RELATIVE_ERROR = 0.005
GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Smaller values are treated as zero. The range from this value to 1e9 spans about 4,000 buckets.
MIN_POSITIVE_VALUE = 1e-9


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count non-negative values per key and ``bucket`` as ``n``. Zero maps to the null bucket."""
    bucket = when(
        col(value_col) >= MIN_POSITIVE_VALUE, ceil(log(value_col) / math.log(GAMMA))
    )
    non_null_df = df.filter(col(value_col).isNotNull())
    return non_null_df.groupBy(*keys, bucket.alias("bucket")).agg(count("*").alias("n"))


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by key. The result equals a sketch built from all of the key's values."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value count ``n`` and one column per named quantile for each key."""
    window = Window.partitionBy(*keys)
    cumulative_df = sketches_df.withColumns(
        {
            "reached": F.sum("n").over(window.orderBy(asc_nulls_first("bucket"))),
            "total": F.sum("n").over(window),
        }
    )
    bucket_value = coalesce(2 * F.pow(lit(GAMMA), "bucket") / (GAMMA + 1), lit(0.0))
    estimates = [
        F.min(when(col("reached") >= probability * col("total"), bucket_value)).alias(
            name
        )
        for name, probability in probabilities.items()
    ]
    return cumulative_df.groupBy(*keys).agg(F.sum("n").alias("n"), *estimates)
