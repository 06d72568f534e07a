"""Test PCA rotation and clustering against NumPy reference results."""

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql
from tripcast.functions.geo import Point
from tripcast.operators.clusters import fit_centers
from tripcast.operators.nearest import Center, nearest_cluster
from tripcast.operators.rotation import fit_rotation
from tripcast.plans import inputs, spatial
from tripcast.plans.inputs_sql import POINTS_CTE, TRIPS_CTE
from tripcast.schemas import DOUBLE, struct_of
from tripcast.sources.tables import create_small_dataframe


def make_points_df(spark, coordinates):
    return create_small_dataframe(
        spark, coordinates, struct_of(latitude=DOUBLE, longitude=DOUBLE)
    )


def squared_distances(points, centers):
    return ((np.array(points)[:, None] - np.array(centers)) ** 2).sum(axis=2)


def center_coordinates(centers):
    return np.array([(center.latitude, center.longitude) for center in centers])


def test_principal_axes_match_singular_vectors(spark):
    transform = [[0.01, -0.05], [0.01, 0.0]]
    cloud = np.random.default_rng(1).normal(size=(500, 2)) @ transform + [40, -74]
    rotation = fit_rotation(make_points_df(spark, cloud))
    _, singular_values, axes = np.linalg.svd(cloud - cloud.mean(axis=0))
    assert np.allclose(
        rotation.axes, [axis * np.sign(max(axis, key=abs)) for axis in axes]
    )
    assert np.allclose(rotation.variances, singular_values**2 / 499)


@pytest.mark.parametrize(
    "cloud, axes",
    [
        ([(40.1, -74), (40.3, -74), (40.2, -73.9), (40.2, -74.1)], [[1, 0], [0, 1]]),
        ([(40.7, -74)] * 3, [[1, 0], [0, 1]]),
        ([(40.7, -74), (40.7, -73)], [[0, 1], [1, 0]]),
        ([(40, -73), (41, -74)], np.array([[1, -1], [1, 1]]) / 2**0.5),
    ],
)
def test_ties_between_axes_favour_latitude(spark, cloud, axes):
    assert np.allclose(fit_rotation(make_points_df(spark, cloud)).axes, axes)


def test_fit_rotation_returns_none_for_single_point(spark):
    assert fit_rotation(make_points_df(spark, [(40.7, -74.0)])) is None


def test_nearest_cluster_breaks_ties_by_lowest_id(spark):
    centers = [Center(9, 1.0, 0.0), Center(2**60 + 1, 5.0, 5.0), Center(4, -1.0, 0.0)]
    points = make_points_df(
        spark, [(0, 3), (0.1, 0), (None, 0), (float("nan"), 0), (50, 50)]
    )
    actual = points.select(nearest_cluster(Point.of(), centers)).collect()
    assert [cluster for (cluster,) in actual] == [4, 9, None, None, 2**60 + 1]


def test_fit_centers_recovers_true_centers_from_sample(spark):
    true_centers = np.array([(40.6, -74.0), (40.7, -73.8), (40.8, -73.9)])
    cloud = np.repeat(true_centers, 2000, axis=0) + np.random.default_rng(2).normal(
        0, 0.003, (6000, 2)
    )
    centers = fit_centers(make_points_df(spark, cloud), clusters=3, sample_size=900)
    assert np.allclose(center_coordinates(centers), true_centers, rtol=0, atol=0.002)


def test_fit_centers_returns_distinct_points_when_fewer_than_k(spark):
    points = make_points_df(spark, [(40.7, -74.0)] * 50 + [(40.6, -73.9)])
    assert fit_centers(points, clusters=5) == [(0, 40.6, -73.9), (1, 40.7, -74.0)]


def test_outliers_do_not_reduce_distinct_center_count(spark):
    inliers = np.random.default_rng(3).normal((40.7, -74), 1e-5, (300, 2)).tolist()
    centers = fit_centers(
        make_points_df(spark, [*inliers, (0, 0), (40.9, -74)]), clusters=20
    )
    assert len({center[1:] for center in centers}) == 20


def test_fitted_centers_report_squared_error_and_outperform_saved_centers(
    spark, small_dir
):
    fitted = sorted(spatial.fit_point_clusters(spark, small_dir).collect())
    points = center_coordinates(spatial.stack_points(spark, small_dir).collect())
    distances = squared_distances(points, center_coordinates(fitted))
    nearest = distances.argmin(axis=1)
    errors = distances.min(axis=1)
    saved = center_coordinates(inputs.load_centers(spark, small_dir))

    assert [row.cluster_id for row in fitted] == list(range(100))
    assert [row.points for row in fitted] == np.bincount(
        nearest, minlength=100
    ).tolist()
    assert np.allclose(
        [row.squared_error for row in fitted], np.bincount(nearest, errors, 100)
    )
    assert errors.sum() < squared_distances(points, saved).min(axis=1).sum()


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_weekly_updates_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, points = run_sql(
        f"""WITH {TRIPS_CTE}, {POINTS_CTE}
        SELECT date_trunc('week', pickup_datetime)::DATE, latitude, longitude
        FROM points WHERE pickup_datetime IS NOT NULL""",
        data_dir,
    )
    centers = inputs.load_centers(spark, data_dir)
    centroids = center_coordinates(centers)
    members = [[] for _ in centers]
    expected = []
    for week in sorted({point[0] for point in points}):
        batch = [point[1:] for point in points if point[0] == week]
        for point, idx in zip(
            batch, squared_distances(batch, centroids).argmin(axis=1)
        ):
            members[idx].append(point)
        for idx, center in enumerate(centers):
            if members[idx]:
                centroids[idx] = np.mean(members[idx], axis=0)
            expected.append(
                (week, center.cluster_id, *centroids[idx].tolist(), len(members[idx]))
            )
    assert_same_rows(
        spatial.update_centers_by_week(spark, data_dir).collect(), expected
    )
