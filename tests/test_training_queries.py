"""Test training queries using holdout accuracy and model-independent invariants."""

from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_matches_sql, run_sql
from tripcast.plans import features, features_sql
from tripcast.plans.aggregates_sql import JOIN_ROUTES
from tripcast.plans.deliveries_sql import INGEST_TRIP_CSV, UPSERT_TRIP_DELIVERIES
from tripcast.schemas import ROLES


def column(sql, data_dir):
    return [value for (value,) in run_sql(sql, data_dir)[1]]


def read_train_durations(data_dir):
    return column(
        "SELECT trip_duration FROM trips_train WHERE trip_duration >= 0", data_dir
    )


def label_stddev(data_dir):
    return np.log1p(read_train_durations(data_dir)).std()


def rms(errors):
    return np.sqrt(np.mean(np.square(errors)))


def assert_plausible_submission(ids, durations, data_dir):
    _, route_times = run_sql(
        f"SELECT id, total_travel_time FROM ({JOIN_ROUTES}) WHERE split = 'test'",
        data_dir,
    )
    assert Counter(ids) == Counter(trip_id for trip_id, _ in route_times)
    assert np.isfinite(durations).all() and durations.groupby(ids).nunique().max() == 1
    assert np.log1p(durations).mean() == pytest.approx(
        np.log1p(read_train_durations(data_dir)).mean(), abs=0.05
    )
    assert np.log1p(durations).corr(np.log1p(ids.map(dict(route_times)))) > 0.8


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_base_features_match_sql_and_equal_points_share_a_cluster(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    features_df = features.build_base_features(spark, data_dir)
    comparable_df = features_df.drop("pickup_cluster", "dropoff_cluster")
    sql = f"SELECT {', '.join(comparable_df.columns)} FROM ({features_sql.BUILD_FULL_FEATURES})"
    assert_matches_sql(comparable_df, sql, data_dir)

    cluster_by_point = {}
    for row in features_df.collect():
        for role in ROLES:
            *point, cluster = (
                row[f"{role}_{c}"] for c in ("latitude", "longitude", "cluster")
            )
            assert cluster is None if None in point else cluster in range(100)
            assert cluster_by_point.setdefault(tuple(point), cluster) == cluster
