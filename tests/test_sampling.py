from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, element_at, floor, lit, when

from tests.compare import assert_matches_sql, run_sql
from tripcast.operators import sampling
from tripcast.operators.clusters import fit_centers
from tripcast.operators.sampling import sample_with_replacement, sample_exactly
from tripcast.plans import scoring, scoring_sql, spatial, spatial_sql


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 750,000 rows, a third of which have the value -1."""
    value = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(750_000).select(value.alias("value"))


def test_sample_has_exact_size_and_treats_duplicates_as_separate_rows(lopsided):
    counts = Counter(value for (value,) in sample_exactly(lopsided, 9000, 7).collect())
    assert counts.total() == 9000
    assert counts.pop(-1) == pytest.approx(3000, abs=200)
    assert set(counts.values()) == {1}
    assert sum(value < 375_000 for value in counts) == pytest.approx(3000, abs=200)


def test_sample_depends_on_seed_but_not_partitioning(lopsided):
    def collect_sample(df, seed):
        return sorted(sample_exactly(df, 500, seed).collect())

    assert (
        collect_sample(lopsided, 1)
        == collect_sample(lopsided.repartition(5), 1)
        != collect_sample(lopsided, 2)
    )


def test_sampling_is_uniform_regardless_of_duplicate_count(spark):
    duplicate_count = element_at(
        lit([1, 3, 12, 60]), (col("id") / 60_000).cast("int") + 1
    )
    df = spark.range(240_000).select(
        duplicate_count.alias("copies"), floor(col("id") / duplicate_count)
    )
    sample = sample_exactly(df.toDF("copies", "n"), 4000, seed=3)
    counts = Counter(row.copies for row in sample.collect())
    assert counts == pytest.approx(dict.fromkeys([1, 3, 12, 60], 1000), abs=100)


def test_sampling_shuffles_few_distinct_rows(lopsided, monkeypatch):
    distinct_counts = []
    original_numbered_copies = sampling._numbered_copies

    def record_distinct_count(df):
        distinct_counts.append(df.distinct().count())
        return original_numbered_copies(df)

    monkeypatch.setattr(sampling, "_numbered_copies", record_distinct_count)
    assert (
        sample_exactly(lopsided, 5, 1).count() == 5
        and distinct_counts[0] < 0.03 * 500_000
    )


def test_centers_fitted_on_sample_are_independent_of_partitioning(spark, small_dir):
    points = spatial.stack_points(spark, small_dir)
    centers_a, centers_b = (
        fit_centers(points.repartition(n), clusters=4, sample_size=300) for n in (2, 8)
    )
    assert np.allclose(centers_a, centers_b, rtol=0, atol=1e-12)


def test_sample_points_returns_all_rows_for_small_input(spark, awkward_dir):
    sample = spatial.sample_points(spark, awkward_dir)
    assert_matches_sql(sample, spatial_sql.STACK_POINTS, awkward_dir)


def test_sample_with_replacement_is_frequency_weighted_and_independent_of_partitioning(
    spark,
):
    df = spark.createDataFrame([("a",)] * 6 + [("b",)] * 3 + [(None,)], "name string")
    sampled_rows = sorted(sample_with_replacement(df, 2000, seed=5).collect())
    assert [row.draw for row in sampled_rows] == list(range(1, 2001))
    counts = Counter(row.name for row in sampled_rows)
    assert counts == pytest.approx({"a": 1200, "b": 600, None: 200}, abs=90)
    assert sampled_rows == sorted(
        sample_with_replacement(df.repartition(3), 2000, seed=5).collect()
    )


@pytest.mark.parametrize(
    "tables, draws", [("small_dir", 10), ("awkward_dir", 10), ("empty_dir", 0)]
)
def test_spot_check_predictions_match_reference_sql(spark, request, tables, draws):
    data_dir = request.getfixturevalue(tables)
    _, scored = run_sql(scoring_sql.PREDICTED_VS_ACTUAL, data_dir)
    expected_minutes = {
        trip_id: [predicted, actual] for trip_id, *_, predicted, actual in scored
    }
    sampled_rows = sorted(scoring.spot_check_predictions(spark, data_dir).collect())
    assert [row.draw for row in sampled_rows] == list(range(1, draws + 1))
    for row in sampled_rows:
        assert [row.predicted_minutes, row.actual_minutes] == pytest.approx(
            expected_minutes[row.id]
        )
