"""Tests for batch job outputs and rerun behavior."""

import gzip
import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, struct, to_json, xxhash64

from tests import handmade
from tests.handmade import trip
from tests.plans import settings
from tripcast.cli import main
from tripcast.models.bundle import TripModel
from tripcast.operators.lookups import MEAN_GROUPINGS
from tripcast.plans import features, scoring
from tripcast.schemas import (
    BASE_FEATURES,
    LABELLED_TRIPS,
    STATELESS_FEATURES,
    SPLITS,
    SUBMISSION,
)
from tripcast.sources.csv_files import read_csv, write_csv
from tripcast.sources.tables import read_table
from tripcast.sources.workspace import cleaning_up


def run_cli(*args):
    main(list(map(str, args)))


def read_parquet(spark, path):
    return spark.read.parquet(str(path))


def read_json(path):
    return json.loads(path.with_suffix(".json").read_text())


def read_first_lines(directory, opener=open):
    lines = set()
    for part_file in Path(directory).glob("part-*"):
        with opener(part_file, "rt") as file:
            lines.add(file.readline().strip())
    return lines


@pytest.fixture(scope="module")
def project(spark, small_dir, tmp_path_factory):
    """Create a directory with raw CSV files and the features and model built from them by the CLI."""
    project_dir = tmp_path_factory.mktemp("project")
    for split in SPLITS:
        write_csv(
            read_table(spark, small_dir, f"trips_{split}"),
            f"{project_dir}/raw/{split}.csv",
        )
    run_cli("features", project_dir / "raw", project_dir / "processed", "--clusters", 6)
    run_cli(
        "train",
        project_dir / "processed",
        project_dir / "model",
        "--max-trees",
        3,
        "--max-depth",
        6,
    )
    return project_dir


def test_request_predictions_match_raw_trip_predictions(spark, project, tmp_path):
    model = TripModel.load(spark, str(project / "model"))
    assert model.features == list(BASE_FEATURES)
    assert set(model.trees.features) - set(STATELESS_FEATURES)
    trips = model.state.with_base_features(
        read_table(spark, str(project / "raw"), "trips_test")
    )
    trips.dropna(subset=model.features).select(
        xxhash64("id").alias("request_id"),
        col("pickup_datetime").alias("received_at"),
        to_json(struct(*reversed(model.features))).alias("body"),
    ).write.parquet(str(tmp_path / "inbox"))

    run_cli("predict", project / "raw", project / "model", tmp_path)
    run_cli("score", tmp_path / "inbox", project / "model", tmp_path / "batch")
    run_cli("serve", tmp_path / "inbox", project / "model", tmp_path / "stream")

    submission = read_csv(spark, str(tmp_path / "submission"), SUBMISSION)
    expected = dict(submission.select(xxhash64("id"), "trip_duration").collect())
    assert read_first_lines(tmp_path / "submission", gzip.open) == {"id,trip_duration"}
    for path in ("batch/answers", "stream/answers/batch-*"):
        predictions = dict(
            read_parquet(spark, tmp_path / path)
            .select("request_id", "prediction")
            .collect()
        )
        assert len(predictions) > 400 and predictions.items() <= expected.items()


def test_model_can_be_evaluated_immediately_after_training(spark, project, tmp_path):
    run_cli("examine", project / "raw", project / "model", tmp_path / "out")
    report = read_json(tmp_path / "out/examination")
    assert [row["draw"] for row in report["spot_checks"]] == list(range(1, 11))

    combined_dir = str(tmp_path / "together")
    for name in ("raw", "model"):
        shutil.copytree(project / name, combined_dir, dirs_exist_ok=True)
    metrics = scoring.saved_model_rmsle(spark, combined_dir).first()
    assert metrics.rmsle == pytest.approx(report["rmsle"])
    assert scoring.spot_check_predictions(spark, combined_dir).count() == 10
    assert (
        scoring.predicted_vs_actual(spark, combined_dir).count()
        >= report["trips"]
        > 1000
    )
    assert not scoring.served_error_by_segment(spark, combined_dir).isEmpty()


def test_cli_search_resumes_without_rerunning_completed_trials(
    spark, small_dir, tmp_path
):
    options = ("--clusters", 4, "--sample-size", 1000, "--max-trees", 2)

    def run_search(trials):
        run_cli("search", small_dir, tmp_path, "--trials", trials, *options)
        return {
            (path, path.stat().st_mtime_ns) for path in tmp_path.glob("*/result.json")
        }

    first_results = run_search(1)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        second_results = run_search(2)
    assert (
        len(first_results) == 1
        and len(second_results) == 2
        and first_results < second_results
    )


def test_load_rejects_partially_saved_model(spark, project, tmp_path, monkeypatch):
    model = TripModel.load(spark, str(project / "model"))
    model.save(spark, str(tmp_path))
    monkeypatch.setattr(model.trees, "save", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        model.save(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        TripModel.load(spark, str(tmp_path))


def test_schema_metadata_lists_padded_columns_and_feature_names(spark, awkward_dir):
    split_metadata = features.union_trips(spark, awkward_dir).schema["split"].metadata
    features_metadata = (
        features.pack_training_matrix(spark, awkward_dir).schema["features"].metadata
    )
    assert split_metadata == {"absent_from_test": ["dropoff_datetime", "trip_duration"]}
    assert features_metadata == {"names": list(BASE_FEATURES)}


def test_ingests_csv_files_from_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [
        ",".join(LABELLED_TRIPS.names),
        handmade.line("b"),
        "cut,1",
        handmade.line("a"),
    ]
    (tmp_path / "in/train_1.csv").write_text("\r\n".join(lines))
    (tmp_path / "in/test_1.csv").write_text(handmade.line("c", labelled=False))
    run_cli("ingest", tmp_path / "in", tmp_path / "out")
    trips = (
        read_parquet(spark, tmp_path / "out/trips")
        .orderBy("split", "line_id")
        .select("split", "id")
    )
    assert trips.collect() == [("test", "c"), ("train", "b"), ("train", "a")]
    quarantine = read_parquet(spark, tmp_path / "out/quarantine").select(
        "file_name", "line_text"
    )
    assert quarantine.collect() == [("train_1.csv", "cut,1")]


def test_queries_can_be_listed_and_run_by_name(spark, small_dir, tmp_path, capsys):
    run_cli("queries")
    assert "speed_by_time: How fast traffic moves" in capsys.readouterr().out
    run_cli("query", "distinct_trip_ids", small_dir, "--output", tmp_path / "result")
    assert read_parquet(spark, tmp_path / "result").count() == 2
    with pytest.raises(SystemExit, match="no query named"):
        run_cli("query", "unheard_of", small_dir)
