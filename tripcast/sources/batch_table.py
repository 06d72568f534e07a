"""Parquet tables written in numbered batches with atomic, idempotent commits.

Each batch is a directory with a commit marker that is written last. Readers ignore uncommitted
directories, and replaying a committed batch, such as after a restart, leaves it unchanged. Only
one writer per table is supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from tripcast.sources import storage
from tripcast.sources.tables import create_small_dataframe

# Reduces rows to one per key. Must be associative: merging partial results must give the same
# result as merging all rows at once.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

_COMMIT_MARKER = "_finished.json"
_BATCH, _SNAPSHOT = "batch", "snapshot"


def keep_latest(*order_by: str) -> MergeFunction:
    """Build a merge function that keeps each key's latest row by ``order_by``; nulls sort lowest."""

    def merge(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        values = struct(*[name for name in rows.columns if name not in keys])
        latest = rows.groupBy(*keys).agg(
            max_by(values, struct(*order_by)).alias("winner")
        )
        return latest.select(*keys, "winner.*").select(*rows.columns)

    return merge


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows by summing all non-key columns per key."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*sums).select(*rows.columns)


class BatchTable:
    """An append-only table written in batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self._is_finished(_BATCH, batch_id):
            # Streaming state advances only if every batch is evaluated, including replayed ones.
            rows.write.format("noop").mode("append").save()
        else:
            self._write(rows, _BATCH, batch_id)

    def read(self) -> DataFrame:
        return self._read(_BATCH, self._finished(_BATCH))

    def _folder(self, kind: str, version: int) -> str:
        return storage.join(self.path, f"{kind}-{version:09d}")

    def _is_finished(self, kind: str, version: int) -> bool:
        return storage.exists(
            self.spark, storage.join(self._folder(kind, version), _COMMIT_MARKER)
        )

    def _finished(self, kind: str, start: int = 0) -> list[int]:
        prefix = f"{kind}-"
        names = storage.list_names(self.spark, self.path)
        versions = [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]
        return [v for v in versions if v >= start and self._is_finished(kind, v)]

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        directory = self._folder(kind, version)
        storage.safe_overwrite_writer(rows.to(self.schema), directory).parquet(
            directory
        )
        storage.write_json(
            self.spark, storage.join(directory, _COMMIT_MARKER), {kind: version}
        )

    def _read(self, kind: str, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return create_small_dataframe(self.spark, [], self.schema)
        directories = [self._folder(kind, version) for version in versions]
        return self.spark.read.schema(self.schema).parquet(*directories)


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per non-null key, upserted in ascending batch id order.

    Each batch writes only its own rows, regardless of table size; reads merge them into the
    latest snapshot. Snapshot ``n`` contains all data before batch ``n``. Batches are compacted
    into a new snapshot once they total half the size of the latest one, which bounds write
    amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: MergeFunction,
        snapshot_interval: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.merge = merge
        self.snapshot_interval = snapshot_interval

    def initialize(self, rows: DataFrame) -> None:
        """Write ``rows`` as the initial snapshot, unless a snapshot already exists."""
        if not self._finished(_SNAPSHOT):
            self._write(self.merge(rows.to(self.schema), self.keys), _SNAPSHOT, 0)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        super().write_batch(self.merge(rows.to(self.schema), self.keys), batch_id)
        if (batch_id + 1) % self.snapshot_interval == 0 and self._snapshot_is_due():
            self.take_snapshot()

    def read(self) -> DataFrame:
        snapshot, batches = self._current_parts()
        if not batches:
            return self._read(_SNAPSHOT, snapshot)
        changes = self._read(_BATCH, batches)
        if not snapshot:
            return self.merge(changes, self.keys)
        # Merge only changed keys. If they are few enough to broadcast, the snapshot is not shuffled.
        existing = self._read(_SNAPSHOT, snapshot)
        changed_keys = changes.select(*self.keys)
        rows_to_merge = existing.join(changed_keys, self.keys, "left_semi").unionByName(
            changes
        )
        unchanged = existing.join(changed_keys, self.keys, "left_anti")
        return unchanged.unionByName(self.merge(rows_to_merge, self.keys)).select(
            *self.schema.names
        )

    def take_snapshot(self) -> None:
        """Compact committed batches into a new snapshot. Older directories are no longer read."""
        _, batches = self._current_parts()
        if batches:
            self._write(self.read(), _SNAPSHOT, batches[-1] + 1)

    def _current_parts(self) -> tuple[list[int], list[int]]:
        """Return the versions of the latest snapshot, if any, and the batches committed since."""
        snapshot = self._finished(_SNAPSHOT)[-1:]
        return snapshot, self._finished(_BATCH, start=max(snapshot, default=0))

    def _snapshot_is_due(self) -> bool:
        def total_bytes(kind: str, versions: Sequence[int]) -> int:
            return sum(
                storage.size_in_bytes(self.spark, self._folder(kind, v))
                for v in versions
            )

        snapshot, batches = self._current_parts()
        return 2 * total_bytes(_BATCH, batches) >= total_bytes(_SNAPSHOT, snapshot)
