"""Histograms and speed profiles for exploratory charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)


def compute_histogram(
    df: DataFrame, column: str, bins: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Count non-null values in equal-width bins, using the same edges for all groups.

    Every group gets all bins, with its ``group_rows`` and ``group_mean``. Bins include their lower
    edge; the last also includes its upper edge. A zero-width range is widened by 0.5 on each side.
    """
    value = col(column)
    non_null = df.filter(value.isNotNull())
    low, high = non_null.agg(F.min(value), F.max(value)).first()
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    width = (high - low) / bins

    def bin_edge(index: Column) -> Column:
        return when(index < bins, index * width + low).otherwise(float(high))

    # Rounding can put a value on an edge off by one bin, so correct it against the reported edges.
    estimate = floor((value - low) / width)
    bin_index = (
        estimate
        - (value < bin_edge(estimate)).cast("int")
        + (value >= bin_edge(estimate + 1)).cast("int")
    )
    group_stats = (
        non_null.groupBy(*by, least(bin_index, lit(bins - 1)).alias("bin"))
        .agg(count("*").alias("trips"), F.sum(value).alias("total"))
        .groupBy(*by)
        .agg(
            map_from_entries(collect_list(struct("bin", "trips"))).alias("counts"),
            F.sum("trips").alias("group_rows"),
            try_divide(F.sum("total"), F.sum("trips")).alias("group_mean"),
        )
        .filter(col("group_rows") > 0)
    )
    all_bins = explode(sequence(lit(0).cast("long"), lit(bins - 1)))
    return group_stats.withColumn("bin", all_bins).select(
        *by,
        "bin",
        bin_edge(col("bin")).alias("lower_edge"),
        bin_edge(col("bin") + 1).alias("upper_edge"),
        coalesce(try_element_at("counts", col("bin")), lit(0)).alias("trips"),
        "group_rows",
        "group_mean",
    )


def speed_by_time(trips: DataFrame) -> DataFrame:
    """Compute trip count and mean ``avg_speed_h`` per ``slot`` by hour, weekday and week hour.

    Trips are aggregated once, by hour of the week; the coarser grains roll up those 168 rows.
    """
    week_hour = col("pickup_week_hour")
    totals = (
        trips.filter(col("pickup_datetime").isNotNull())
        .groupBy(week_hour)
        .agg(
            count("*").alias("trips"),
            count("avg_speed_h").alias("speeds"),
            F.sum("avg_speed_h").alias("total"),
        )
    )
    grains = {
        "hour": week_hour % 24,
        "weekday": floor(week_hour / 24),
        "week_hour": week_hour,
    }
    return (
        totals.withColumns(grains)
        .unpivot(["trips", "speeds", "total"], list(grains), "grain", "slot")
        .groupBy("grain", "slot")
        .agg(
            F.sum("trips").alias("trips"),
            try_divide(F.sum("total"), F.sum("speeds")).alias("avg_speed_h"),
        )
    )


def speed_by_group(
    trips: DataFrame, keys: Sequence[str], more_than: int = 100
) -> DataFrame:
    """Compute trip count and mean ``avg_speed_h`` per non-null key with over ``more_than`` trips."""
    return (
        trips.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("trips"), avg("avg_speed_h").alias("avg_speed_h"))
        .filter(col("trips") > more_than)
    )
