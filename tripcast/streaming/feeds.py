"""Streaming sources: Parquet landing directories and replays of stored tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripcast.schemas import TABLES
from tripcast.sources.tables import null_non_finite, read_raw, resolve_table_path
from tripcast.sources.workspace import Scratch

_MAX_FILES_PER_BATCH = 2000


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int = _MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, at most ``files_per_batch`` per micro-batch."""
    # Raise maxFileAge: by default Spark skips files over a week older than the newest one.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return null_non_finite(reader.parquet(source_dir))


def replay_table(
    spark: SparkSession, data_dir: str, name: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table in several micro-batches to backfill a streaming job's output.

    Parquet tables with enough files are read in place. Others are first split into scratch files.
    """
    df = read_raw(spark, data_dir, name)
    path = resolve_table_path(spark, data_dir, name)
    num_files = len(df.inputFiles())
    if num_files < max(batches, 2) or not path.endswith(".parquet"):
        path = Scratch(spark).path
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    files_per_batch = min(max(num_files // batches, 1), _MAX_FILES_PER_BATCH)
    return read_parquet_stream(spark, path, TABLES[name], files_per_batch)
