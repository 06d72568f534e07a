"""Tests for group lookups, traffic counts and histograms on small hand-computed examples."""

import pytest
from pyspark.sql.functions import lit

from tests import handmade
from tests.compare import assert_same_rows
from tests.handmade import trip
from tripcast.operators import lookups, traffic
from tripcast.operators.lookups import GroupLookups
from tripcast.operators.profiles import compute_histogram


@pytest.fixture
def one_morning(spark):
    """Return 3, 2, 1 and 1 trips in hours 0, 1, 2 and 4 respectively, all in one cluster."""
    pickup_times = ["00:00", "00:30", "00:30", "01:00", "01:30", "02:10", "04:05"]
    rows = [
        trip(trip_id, f"2021-01-04 {time}")
        for trip_id, time in zip("abcdefg", pickup_times)
    ]
    cluster_columns = dict.fromkeys(["pickup_cluster", "dropoff_cluster"], lit(0))
    return handmade.table(spark, "trips_train", rows).withColumns(cluster_columns)


def collect_column_by_id(df, column):
    return [value for _, value in sorted(df.select("id", column).collect())]


def test_trailing_counts(one_morning):
    result = traffic.with_ordered_trailing_count(one_morning)
    assert collect_column_by_id(result, "count_60min") == [1, 3, 3, 3, 2, 2, 1]
    assert collect_column_by_id(result, "count_60min_ordered") == [1, 2, 3, 3, 2, 2, 1]


def test_trailing_counts_with_custom_window(one_morning):
    counts = traffic.fit_trailing_counts(one_morning, seconds=7200, name="recent")
    result = traffic.with_trailing_count(one_morning, counts)
    assert collect_column_by_id(result, "recent") == [1, 3, 3, 4, 5, 5, 2]


def test_cluster_flow_is_zero_when_hour_after_next_is_empty(one_morning):
    flow = traffic.with_cluster_flow(one_morning, traffic.fit_cluster_flow(one_morning))
    expected = [2, 2, 2, 0, 4 / 3, 4 / 3, 0]
    assert collect_column_by_id(flow, "pickup_cluster_count") == pytest.approx(expected)


def test_saved_lookups_only_match_groups_with_more_than_100_rows(spark, tmp_path):
    history = [(1, 2.0)] * 100 + [(2, 4.0)] * 100 + [(2, None)] + [(None, 9.0)] * 200
    trips = spark.createDataFrame(history, "zone long, avg_speed_h double")
    groupings = [lookups.min_support_grouping("zone")]
    path = str(tmp_path / "lookups")
    GroupLookups.fit(trips, groupings, path)

    new_trips = spark.createDataFrame([(1,), (2,), (3,), (None,)], "zone long")
    enriched_df = GroupLookups.load(spark, path, groupings).attach(new_trips)
    assert enriched_df.columns == ["zone", "avg_speed_h_zone", "cnt_zone"]
    unmatched_rows = [(zone, None, None) for zone in (1, 3, None)]
    assert_same_rows(enriched_df.collect(), [(2, 4.0, 101), *unmatched_rows])


def test_histogram_widens_range_for_constant_column(spark):
    bins = compute_histogram(spark.range(3).select(lit(2.0).alias("x")), "x", bins=2)
    assert sorted(row[:4] for row in bins.collect()) == [
        (0, 1.5, 2.0, 0),
        (1, 2.0, 2.5, 3),
    ]


def test_histogram_bins_boundary_values_by_reported_edges(spark):
    values = [i / 100 for i in range(101)]
    bins = compute_histogram(
        spark.createDataFrame([(value,) for value in values], "x double"), "x"
    )
    for bin_index, lower, upper, count, *_ in bins.collect():
        assert count == sum(
            lower <= x and (x < upper or bin_index == 99) for x in values
        )
