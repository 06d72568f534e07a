"""Queries for ingesting and exporting trips as CSV."""

from pyspark.sql import DataFrame, SparkSession

from tripcast.jobs.ingest import quarantine_lines, run_ingest_job
from tripcast.schemas import TRIP_TABLES
from tripcast.sources import storage
from tripcast.sources.csv_files import write_csv
from tripcast.sources.deliveries import infer_column_types, parse_lines
from tripcast.sources.tables import read_table, read_trips
from tripcast.sources.workspace import new_scratch_path
from tripcast.streaming.deliveries import upsert_trips
from tripcast.streaming.feeds import replay_table


def export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both trip tables to a raw CSV directory usable as job input, and read them back.

    CSV does not distinguish empty strings from nulls, so empty strings are read back as null.
    """
    output_dir = new_scratch_path(spark, "raw")
    for name in TRIP_TABLES:
        write_csv(
            read_table(spark, data_dir, name), storage.join(output_dir, f"{name}.csv")
        )
    return read_trips(spark, output_dir)


def ingest_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV lines into a single typed table, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "trip_lines")
    return run_ingest_job(lines, new_scratch_path(spark, "ingest")).drop("delivered_at")


def quarantine_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return them with the rejection reason and failing columns."""
    parsed_df = parse_lines(read_table(spark, data_dir, "trip_lines"))
    return quarantine_lines(parsed_df, new_scratch_path(spark, "ingest"))


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type that schema inference would assign to each column of each input file."""
    return infer_column_types(read_table(spark, data_dir, "trip_lines"))


def upsert_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the labelled trips; ``line_id`` is set on upserted rows."""
    lines = replay_table(spark, data_dir, "trip_lines")
    trips = read_table(spark, data_dir, "trips_train")
    return (
        upsert_trips(lines, trips, new_scratch_path(spark, "upsert"))
        .catch_up()
        .drop("delivered_at")
    )
