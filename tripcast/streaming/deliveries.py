"""Upsert new and corrected trips from CSV deliveries into tables keyed by trip id.

For each id, the latest delivery takes precedence, with ties broken by the highest line id. Both
version columns are stored with each row, so the result is independent of processing order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripcast.models.bundle import TripModel
from tripcast.schemas import DOUBLE, LABELLED_TRIPS, STRING, TRIP_LINES, struct_of
from tripcast.sources import deliveries, storage
from tripcast.sources.batch_table import BatchTable, KeyedTable, keep_latest
from tripcast.sources.tables import train_split, filter_test_split
from tripcast.sources.workspace import cached
from tripcast.streaming.job import StreamJob


def _versioned_table(
    spark: SparkSession, path: str, data_schema: StructType
) -> KeyedTable:
    schema = StructType(
        [*data_schema, *[TRIP_LINES[name] for name in deliveries.VERSION]]
    )
    return KeyedTable(spark, path, schema, ["id"], keep_latest(*deliveries.VERSION))


def _build_upsert_job(
    lines: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> StreamJob:
    """Build a job that transforms and upserts valid lines and quarantines invalid ones."""
    parsed = deliveries.parse_lines(lines)
    path = storage.join(output_dir, "quarantine")
    schema = deliveries.rejected_lines(parsed).schema
    quarantine = BatchTable(table.spark, path, schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine.write_batch(deliveries.rejected_lines(batch_df), batch_id)
            table.write_batch(transform(deliveries.accepted_lines(batch_df)), batch_id)

    return StreamJob(parsed, write_batch, table.read, output_dir)


def upsert_trips(
    lines: DataFrame, initial_trips: DataFrame, output_dir: str
) -> StreamJob:
    """Upsert labelled trips into ``trips``, seeding it with ``initial_trips`` on the first run."""
    table = _versioned_table(
        lines.sparkSession, storage.join(output_dir, "trips"), LABELLED_TRIPS
    )
    table.initialize(initial_trips)
    return _build_upsert_job(lines, table, train_split, output_dir)


def score_deliveries(lines: DataFrame, model: TripModel, output_dir: str) -> StreamJob:
    """Score new and corrected unlabelled trips and upsert the results into ``predictions``."""
    path = storage.join(output_dir, "predictions")
    table = _versioned_table(
        lines.sparkSession, path, struct_of(id=STRING, prediction=DOUBLE)
    )
    return _build_upsert_job(
        lines,
        table,
        lambda trips: model.with_prediction(filter_test_split(trips)),
        output_dir,
    )
