"""Streaming jobs must match their reference SQL after a crash, restart and late-arriving files."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests import handmade
from tests.compare import assert_same_rows, run_sql
from tripcast.models.bundle import TripModel
from tripcast.models.ensemble import load_model
from tripcast.plans import deliveries_sql, inputs, streams_sql
from tripcast.schemas import TABLES
from tripcast.sources.tables import read_table, union_splits
from tripcast.streaming import deliveries, routes, scoring, traffic
from tripcast.streaming.feeds import replay_table, read_parquet_stream
from tripcast.streaming.job import StreamJob


class StreamingHarness:
    """Delivers the edge-case tables in three interleaved parts so duplicates span batches."""

    def __init__(self, spark, data_dir, folder):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.output_dir = str(folder / "output")
        self.deliver(2)
        self.deliver(1)

    def deliver(self, part):
        for name, rows in handmade.EDGE_CASE_TABLES.items():
            handmade.write_rows(
                self.folder / name / f"{part}.parquet", name, rows[part::3]
            )

    def feed(self, name):
        return read_parquet_stream(
            self.spark, str(self.folder / name), TABLES[name], files_per_batch=1
        )

    def all_trips(self):
        return union_splits(self.feed("trips_train"), self.feed("trips_test"))

    def check(self, build_job, reference_sql):
        """Crash between the second batch's write and commit, then restart and verify the output."""
        job = build_job()

        def write_then_crash(batch_df, batch_id):
            job.write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("power cut")

        with pytest.raises(StreamingQueryException, match="power cut"):
            replace(job, write_batch=write_then_crash).catch_up()
        self.deliver(0)
        columns, expected = run_sql(reference_sql, self.data_dir)
        assert_same_rows(build_job().catch_up().select(*columns).collect(), expected)

    def quarantined(self):
        return self.spark.read.parquet(f"{self.output_dir}/quarantine/batch-*").count()


@pytest.fixture
def drill(spark, awkward_dir, tmp_path):
    return StreamingHarness(spark, awkward_dir, tmp_path)


def test_request_scoring(spark, awkward_dir, drill):
    model = load_model(spark, awkward_dir)
    drill.check(
        lambda: scoring.score_requests(
            drill.feed("score_requests"), model, drill.output_dir
        ),
        streams_sql.SCORE_REQUESTS_STREAM,
    )
    assert drill.quarantined() == 23


def test_trip_scoring(spark, awkward_dir, drill):
    model = TripModel.load(spark, awkward_dir)
    drill.check(
        lambda: scoring.score_trips(drill.feed("trips_test"), model, drill.output_dir),
        streams_sql.STREAM_SCORE_TRIPS,
    )


def test_delivery_scoring(spark, awkward_dir, drill):
    model = TripModel.load(spark, awkward_dir)
    drill.check(
        lambda: deliveries.score_deliveries(
            drill.feed("trip_lines"), model, drill.output_dir
        ),
        streams_sql.STREAM_SCORE_DELIVERED_FILES,
    )
    assert drill.quarantined() == 12


def test_trip_upserts(spark, awkward_dir, drill):
    trips = read_table(spark, awkward_dir, "trips_train")
    drill.check(
        lambda: deliveries.upsert_trips(
            drill.feed("trip_lines"), trips, drill.output_dir
        ),
        deliveries_sql.UPSERT_TRIP_DELIVERIES,
    )
    assert drill.quarantined() == 12


def test_hourly_counts(spark, awkward_dir, drill):
    centers = inputs.load_centers(spark, awkward_dir)
    drill.check(
        lambda: traffic.count_hourly_by_cluster(
            drill.all_trips(), centers, drill.output_dir
        ),
        streams_sql.STREAM_HOURLY_CLUSTER_COUNTS,
    )


def test_trailing_hour_counts(drill):
    drill.check(
        lambda: traffic.count_trailing_hour(drill.all_trips(), drill.output_dir),
        streams_sql.STREAM_TRAILING_HOUR_COUNTS,
    )


def test_speed_lookup(spark, awkward_dir, drill):
    centers = inputs.load_centers(spark, awkward_dir)
    drill.check(
        lambda: traffic.maintain_speed_lookup(
            drill.feed("trips_train"), centers, drill.output_dir
        ),
        streams_sql.STREAM_SPEED_LOOKUP,
    )


def test_route_join(drill):
    source_tables = ("trips_test", "routes_test")
    drill.check(
        lambda: routes.join_routes(*map(drill.feed, source_tables), drill.output_dir),
        streams_sql.STREAM_JOIN_ROUTES,
    )


@pytest.mark.parametrize(
    "remember_for, expected",
    [(None, "abcd"), ("1 day", "abcd"), ("1 millisecond", "aabcd")],
)
def test_deduplicates_within_retention_period_and_processes_old_files(
    spark, awkward_dir, tmp_path, remember_for, expected
):
    model = TripModel.load(spark, awkward_dir)
    for months_late, ids in enumerate(["a", "bc", "ad"]):
        path = tmp_path / "inbox" / f"{ids}.parquet"
        handmade.write_rows(path, "trips_test", map(handmade.trip, ids))
        os.utime(path, (0, path.stat().st_mtime - months_late * 30 * 86_400))
        trips = read_parquet_stream(spark, str(path.parent), TABLES["trips_test"])
        scored_df = scoring.score_trips(
            trips, model, f"{tmp_path}/out", remember_for
        ).catch_up()
    assert "".join(sorted(row.id for row in scored_df.collect())) == expected


@pytest.mark.parametrize("files", [1, 7])
def test_replay_emits_all_rows_across_multiple_batches(
    spark, small_dir, tmp_path, files
):
    trips = read_table(spark, small_dir, "trips_test")
    batch_sizes = []
    trips.repartition(files).write.parquet(str(tmp_path / "trips_test.parquet"))
    stream = replay_table(spark, str(tmp_path), "trips_test", batches=3)
    job = StreamJob(
        stream, lambda df, _: batch_sizes.append(df.count()), list, f"{tmp_path}/out"
    )
    job.catch_up()
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == trips.count()
