"""Approximate aggregates must stay within their documented error bounds."""

import bisect

import pytest

from tests.compare import run_sql
from tripcast.plans import profiles, profiles_sql, quality
from tripcast.plans.inputs_sql import STATELESS_FEATURES_CTE
from tripcast.schemas import STATELESS_FEATURES, SPLITS


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def sorted_values(table, data_dir):
    """Return a table's sorted non-null values, keyed by split and column."""
    columns, rows = run_sql(
        f"WITH {STATELESS_FEATURES_CTE} SELECT * FROM {table}", data_dir
    )
    return {
        (split, name): sorted(
            row[i] for row in rows if row[0] == split and row[i] is not None
        )
        for split in SPLITS
        for i, name in enumerate(columns)
    }


def test_approx_cardinality_within_tolerance(spark, data_dir):
    values = sorted_values("trips", data_dir)
    rows = quality.approx_column_cardinality(spark, data_dir).collect()
    assert len(rows) == 11 + 9
    for split, name, non_null_count, estimate in rows:
        assert non_null_count == len(values[split, name])
        assert estimate == pytest.approx(len(set(values[split, name])), rel=0.03, abs=1)


def test_approx_quantiles_within_rank_tolerance(spark, data_dir):
    values = sorted_values("plain", data_dir)
    rows = profiles.approx_feature_quantiles(spark, data_dir).collect()
    non_empty_keys = [
        key
        for key in values
        if values[key] and key[1] in (*STATELESS_FEATURES, "trip_duration")
    ]
    expected = [
        (*key, pct) for key in non_empty_keys for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for split, name, pct, count, estimate in rows:
        ordered = values[split, name]
        # Allow for floating-point differences between the two engines' trigonometric functions.
        min_rank = bisect.bisect(ordered, estimate - 1e-9) + 1
        max_rank = bisect.bisect(ordered, estimate + 1e-9)
        tolerance = 0.001 * count + 1
        assert count == len(ordered) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_approx_busy_cells_within_tolerance(spark, data_dir):
    _, density = run_sql(profiles_sql.PICKUP_DENSITY, data_dir)
    counts = {(lat, lon): train + test for lat, lon, train, test in density}
    total = sum(counts.values())
    busy_cells_df = profiles.approx_busy_pickup_cells(spark, data_dir)
    reported = {row[:2]: row for row in busy_cells_df.collect()}
    assert {cell for cell in counts if counts[cell] >= 0.004 * total} <= set(reported)
    for cell, row in reported.items():
        assert counts[cell] >= 0.0035 * total and row.total_trips == total
        assert abs(row.trips_estimate - counts[cell]) <= 0.0005 * total
