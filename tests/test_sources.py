"""Tests for CSV I/O, table storage and the shared checkpoint directory."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests import handmade
from tests.compare import assert_same_rows
from tests.plans import settings
from tripcast.schemas import BIGINT, LABELLED_TRIPS, STRING, struct_of
from tripcast.sources import storage, workspace
from tripcast.sources.batch_table import BatchTable, KeyedTable, add_up, keep_latest
from tripcast.sources.csv_files import read_csv, write_csv
from tripcast.sources.tables import read_table, create_small_dataframe

VERSIONS_SCHEMA = struct_of(key=STRING, version=BIGINT, value=STRING)


def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, awkward_dir, tmp_path
):
    trips = read_table(spark, awkward_dir, "trips_train")
    write_csv(trips, str(tmp_path / "train.csv"))
    reloaded_df = read_table(spark, str(tmp_path), "trips_train")
    assert_same_rows(reloaded_df.collect(), trips.replace("", None).collect())


def test_non_finite_numbers_in_csv_become_null(spark, tmp_path):
    raw_values = ["nan", "NaN", "inf", "-inf", "Infinity", ""]
    lines = [handmade.line("a", pickup_latitude=value) for value in raw_values]
    (tmp_path / "train.csv").write_text(
        "\n".join([",".join(LABELLED_TRIPS.names), *lines])
    )
    latitudes = read_table(spark, str(tmp_path), "trips_train").select(
        "pickup_latitude"
    )
    assert latitudes.collect() == [(None,)] * len(raw_values)


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "some.csv").write_text("id,count,share\na,1,0.5\nb,2,1\n")
    types = read_csv(spark, str(tmp_path / "some.csv")).dtypes
    assert types == [("id", "string"), ("count", "int"), ("share", "double")]


def test_inferred_timestamps_ignore_session_time_zone(spark, tmp_path):
    # This timestamp falls in a DST gap in the session time zone.
    (tmp_path / "some.csv").write_text("time\n2021-03-14 02:30:00\n")
    assert read_csv(spark, str(tmp_path / "some.csv")).first().time == datetime(
        2021, 3, 14, 2, 30
    )


def test_csv_round_trip_preserves_multiline_values(spark, tmp_path):
    trips = handmade.table(spark, "trips_test", [handmade.trip("two\nlines")])
    write_csv(trips, str(tmp_path / "test.csv"))
    assert read_table(spark, str(tmp_path), "trips_test").collect() == trips.collect()


@pytest.mark.parametrize(
    "header, line",
    [
        (sorted(LABELLED_TRIPS.names), "a,,,,,,,,,,"),
        (LABELLED_TRIPS.names, handmade.line("a", vendor_id="one")),
    ],
)
def test_csv_schema_mismatch_raises(spark, tmp_path, header, line):
    (tmp_path / "train.csv").write_text(",".join(header) + "\n" + line)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "trips_train").collect()


def test_missing_table_error_lists_candidate_files(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="trips_test.parquet, trips_test.csv, test.csv"
    ):
        read_table(spark, str(tmp_path), "trips_test")


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_non_table_paths_are_not_overwritten(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    for write in (write_csv, workspace.materialize):
        with pytest.raises(FileExistsError):
            write(spark.range(3), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_json_returns_none_for_truncated_or_missing_file(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"rows": 1')
    assert storage.read_json(spark, str(tmp_path / "cut.json")) is None
    assert storage.read_json(spark, str(tmp_path / "none.json")) is None


def test_intermediate_tables_use_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {workspace.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            stored_df = workspace.materialize(spark.range(3))
    assert all(str(tmp_path) in uri for uri in stored_df.inputFiles())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_cleanup_preserves_outputs_and_existing_tables(spark, tmp_path):
    existing_df = workspace.materialize(spark.range(3))
    with workspace.cleaning_up():
        intermediate_df = workspace.materialize(spark.range(4))
        output_df = workspace.materialize(intermediate_df, str(tmp_path / "output"))
    assert not any(path.exists() for path in files(intermediate_df))
    assert (existing_df.count(), output_df.count()) == (3, 4)


def test_working_table_deletes_only_its_own_versions(spark):
    input_df = workspace.materialize(spark.range(3))
    with workspace.WorkingTable(input_df) as table:
        table.replace(table.rows.selectExpr("id + 1 AS id"))
        v1_files = files(table.rows)
        table.replace(table.rows.selectExpr("id * 2 AS id"))
        v2_files = files(table.rows)
        assert sorted(table.rows.collect()) == [(2,), (4,), (6,)]
    assert not any(path.exists() for path in v1_files + v2_files)
    assert input_df.count() == 3


def test_batch_writes_are_idempotent_and_invisible_until_committed(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), spark.range(0).schema)
    assert table.read().count() == 0
    table.write_batch(spark.range(2), 0)
    table.write_batch(spark.range(50), 0)
    spark.range(70).write.parquet(str(tmp_path / "batch-000000001"))
    assert table.read().count() == 2
    table.write_batch(spark.range(3), 1)
    assert table.read().count() == 5


def test_out_of_order_upserts_keep_latest_version_across_snapshots(spark, tmp_path):
    def make_df(*rows):
        return create_small_dataframe(spark, rows, VERSIONS_SCHEMA)

    table = KeyedTable(
        spark, str(tmp_path), VERSIONS_SCHEMA, ["key"], keep_latest("version")
    )
    table.initialize(
        make_df(("a", None, "old"), ("b", None, "kept"), ("b", None, "kept"))
    )
    table.write_batch(make_df(("a", 5, None), ("a", 4, "stale"), ("c", 1, "new")), 0)
    table.take_snapshot()
    table.initialize(make_df(("z", None, "too late")))
    table.write_batch(make_df(("a", 3, "late"), ("c", 2, "newer")), 1)
    expected = [("a", 5, None), ("b", None, "kept"), ("c", 2, "newer")]
    assert_same_rows(table.read().collect(), expected)


def test_automatic_snapshots_do_not_double_count(spark, tmp_path):
    schema = struct_of(key=STRING, total=BIGINT)
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], add_up, snapshot_interval=2
    )
    for batch_id in (0, 1, 1, 2):
        table.write_batch(
            create_small_dataframe(spark, [("a", 1), ("a", 10**batch_id)], schema),
            batch_id,
        )
    assert (tmp_path / "snapshot-000000002").exists()
    assert table.read().collect() == [("a", 114)]
