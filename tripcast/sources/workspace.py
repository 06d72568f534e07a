"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tripcast.session import is_local
from tripcast.sources import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanups: list[list["Scratch"]] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made ready for Spark's own checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tripcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, namespaced by application id."""
    app_dir = f"tripcast-{spark.sparkContext.applicationId}"
    return storage.join(
        get_checkpoint_dir(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}"
    )


class Scratch:
    """A temporary directory for an intermediate table. Only these and checkpoints are deleted.

    It is removed when its own ``with`` block or an enclosing :func:`cleaning_up` block exits.
    """

    def __init__(self, spark: SparkSession):
        self.path = new_scratch_path(spark, "scratch")
        self._system, self._location = storage.get_fs_and_path(spark, self.path)
        for scratch_dirs in _cleanups:
            scratch_dirs.append(self)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self.remove()


@contextmanager
def cleaning_up() -> Iterator[None]:
    """On exit, delete the intermediate tables created by any thread during the block.

    Wrap the whole program in this, as DataFrames backed by those tables are unusable afterwards.
    """
    _cleanups.append([])
    try:
        yield
    finally:
        for scratch in _cleanups.pop():
            scratch.remove()


def materialize(
    rows: DataFrame, path: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed only once.

    This truncates the lineage, stabilizes row order and gives the planner accurate size statistics.
    The table at ``path`` is overwritten; by default a scratch directory is used. ``by`` lists
    optional partition columns, which enable partition pruning.
    """
    spark = rows.sparkSession
    path = path or Scratch(spark).path
    writer = storage.safe_overwrite_writer(rows, path)
    (writer.partitionBy(*by) if by else writer).parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    return materialized.select(*rows.columns) if by else materialized


class Checkpoint:
    """An RDD eagerly checkpointed to a new directory, with its partitioning preserved."""

    def __init__(self, rdd: RDD):
        self.rdd, spark = rdd, SparkSession.active()
        get_checkpoint_dir(spark)
        # Persist first: Spark writes the checkpoint in a second job, which would recompute the RDD.
        rdd.persist(StorageLevel.DISK_ONLY).checkpoint()
        try:
            rdd.count()
        finally:
            rdd.unpersist()
        self._system, self._location = storage.get_fs_and_path(
            spark, rdd.getCheckpointFile()
        )

    def remove(self) -> None:
        self._system.delete(self._location, True)


def materialize_for_fitting(rows: DataFrame, min_rows_per_task: int) -> DataFrame:
    """Materialize a DataFrame for repeated aggregation, without preserving row order.

    Small tables are repartitioned to use as many cores as ``min_rows_per_task`` allows.
    """
    materialized = materialize(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, materialized.count() // min_rows_per_task)
    if materialized.rdd.getNumPartitions() < num_tasks:
        return materialize(materialized.repartition(num_tasks))
    return materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class WorkingTable:
    """An intermediate table replaced on each iteration. Only the latest version is kept."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._version: Scratch | None = None

    def replace(self, rows: DataFrame) -> None:
        previous, self._version = self._version, Scratch(rows.sparkSession)
        self.rows = materialize(rows, self._version.path)
        if previous:
            previous.remove()

    def __enter__(self) -> "WorkingTable":
        return self

    def __exit__(self, *_) -> None:
        if self._version:
            self._version.remove()
