"""Reshaping aggregated results into report tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def unpivot_summary(
    summary: DataFrame, row_specs: Sequence[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Unpivot each wide summary row into one row per spec; non-Column values become literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in spec.items()])
        for spec in row_specs
    ]
    return summary.select(inline(array(*structs)))


def fill_missing_counts(
    counts: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Return one row of counts per expected key value, filling missing counts with zero."""
    expected = counts.sparkSession.tvf.explode(lit(list(values))).toDF(key)
    return expected.join(counts, key, "left").fillna(0)
