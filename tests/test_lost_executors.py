"""Check that results are unchanged when cached partitions are lost, as on executor failure."""

import threading
from contextlib import contextmanager

import numpy as np
import pytest

from tests.compare import assert_matches_sql
from tripcast.operators.clusters import fit_centers
from tripcast.plans import deliveries_sql, scoring_sql, spatial, streams, streams_sql
from tripcast.plans.catalog import QUERIES


@contextmanager
def losing_cached_partitions(spark):
    """Simulate executor loss by repeatedly evicting all cached partitions in a background thread."""
    java_context = spark.sparkContext._jsc
    stop_event = threading.Event()
    was_cached = []
    block_manager = java_context.env().blockManager()

    def evict_partitions():
        while not stop_event.wait(0.02):
            for rdd_id in list(java_context.getPersistentRDDs()):
                first_block_id = spark._jvm.org.apache.spark.storage.RDDBlockId(
                    rdd_id, 0
                )
                was_cached.append(block_manager.getStatus(first_block_id).isDefined())
                block_manager.removeRdd(rdd_id)

    thread = threading.Thread(target=evict_partitions)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert any(was_cached)


def test_clustering_tolerates_cache_loss(spark, small_dir):
    points = spatial.stack_points(spark, small_dir)
    with losing_cached_partitions(spark):
        centers = fit_centers(points, clusters=5, sample_size=1000)
    assert np.allclose(
        centers, fit_centers(points, clusters=5, sample_size=1000), rtol=0
    )


@pytest.mark.parametrize(
    "name, statements",
    [("ingest_trip_csv", deliveries_sql), ("score_requests_batch", scoring_sql)],
)
def test_jobs_with_quarantine_do_not_cache(
    spark, small_dir, monkeypatch, name, statements
):
    for method in ("cache", "persist"):
        monkeypatch.setattr(
            type(spark.range(1)), method, lambda *_: pytest.fail("rows are cached")
        )
    result = QUERIES[name](spark, small_dir)
    assert_matches_sql(result, getattr(statements, name.upper()), small_dir)


def test_stream_scoring_tolerates_cache_loss(spark, small_dir):
    with losing_cached_partitions(spark):
        result = streams.score_requests_stream(spark, small_dir)
    assert_matches_sql(result, streams_sql.SCORE_REQUESTS_STREAM, small_dir)
