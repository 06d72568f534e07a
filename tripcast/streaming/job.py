"""Shared streaming utilities: query startup, checkpoint recovery and deduplication."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from tripcast.session import is_local, shuffle_partitions
from tripcast.sources import storage
from tripcast.sources.batch_table import KeyedTable, keep_latest

# Use RocksDB to keep per-trip and per-request state on disk instead of the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def _state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions: at least one per core.

    The count is fixed for the query's lifetime, so leave room for a cluster to scale up.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores if is_local(spark) else max(num_cores, shuffle_partitions(spark))


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to unset session config keys for the duration of the block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and a reader for its output.

    Progress is checkpointed in ``output_dir``. To resume, rebuild the job and start it: Spark
    replays the unfinished batch with the same batch id, and table writes are idempotent per id.
    """

    stream: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    output_dir: str
    output_mode: str = "append"
    state_per_record: bool = False

    def start(self, **trigger) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        spark = self.stream.sparkSession
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", storage.join(self.output_dir, "checkpoint"))
            .foreachBatch(self.write_batch)
        )
        defaults = {"spark.sql.shuffle.partitions": str(_state_partitions(spark))}
        if self.state_per_record:
            defaults |= _ROCKSDB_STATE_SETTINGS
        with _query_start_lock, _temporary_conf_defaults(spark, defaults):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the stored output."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def upsert_aggregates(
    aggregated: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    table_name: str,
    state_per_record: bool = False,
) -> StreamJob:
    """Build a job that upserts the aggregate rows updated by each micro-batch."""

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("long"))

    path = storage.join(output_dir, table_name)
    schema = with_batch_id(aggregated, 0).schema
    table = KeyedTable(
        aggregated.sparkSession, path, schema, keys, keep_latest("batch_id")
    )
    return StreamJob(
        aggregated,
        write_batch=lambda df, batch_id: table.write_batch(
            with_batch_id(df, batch_id), batch_id
        ),
        read=lambda: table.read().drop("batch_id"),
        output_dir=output_dir,
        output_mode="update",
        state_per_record=state_per_record,
    )


def deduplicate_stream(
    stream: DataFrame, key: str, state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate a stream, keeping the first row per key. Only the keys are stored in state.

    Keys are retained indefinitely, or for ``state_ttl`` after arrival (e.g. ``"30 days"``). A TTL
    bounds the state without dropping late rows, but duplicates arriving after expiry count as new.

    Spark shuffles all duplicates of a key to one task, so deduplicate locally first to limit skew.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    locally_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    if state_ttl is None:
        return locally_deduplicated.dropDuplicates([key])
    return (
        locally_deduplicated.withColumn("_arrived", current_timestamp())
        .withWatermark("_arrived", state_ttl)
        .dropDuplicatesWithinWatermark([key])
        .drop("_arrived")
    )
