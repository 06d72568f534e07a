"""Skew-resistant left joins to lookup tables with unique keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tripcast.session import shuffle_partitions

BROADCAST_LIMIT_KEY = "spark.tripcast.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 256 * 2**20

# A salt bucket holds a quarter of an average partition, but at least this many rows.
_MIN_PIECE_ROWS = 5000
_SAMPLES_PER_SALT_BUCKET = 30


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> list:
    """Return the hash and salt bucket count of each key that needs more than two buckets.

    Counts are estimated from a sample. There are at most twice as many keys as shuffle partitions.
    """
    row_count = df.count()
    rows_per_bucket = max(
        row_count / (4 * shuffle_partitions(df.sparkSession)), _MIN_PIECE_ROWS
    )
    if row_count <= 2 * rows_per_bucket:
        return []
    return (
        df.select(*keys)
        .sample(_SAMPLES_PER_SALT_BUCKET / rows_per_bucket, seed=0)
        .groupBy(xxhash64(*keys))
        .agg(ceil(F.count("*") / _SAMPLES_PER_SALT_BUCKET).alias("pieces"))
        .filter(col("pieces") > 2)
        .collect()
    )


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Left-join with a shuffle, salting skewed keys and replicating their matches per salt value.

    ``lookup_df`` must have unique keys. Adaptive query execution is not enough: it detects skew by
    compressed size, and duplicate rows compress to almost nothing. Skew detection takes an extra
    scan of the key columns; pass ``same_keys`` to read them from a cheaper source.
    """
    skewed_keys = find_skewed_keys(df if same_keys is None else same_keys, keys)
    if not skewed_keys:
        return df.join(lookup_df, list(keys), "left")
    hash_col, num_buckets_col, salt_col = (
        unique_column_name(df, name) for name in ("hash", "pieces", "salt")
    )
    values = ", ".join(f"({key_hash}L, {count}L)" for key_hash, count in skewed_keys)
    skew_df = broadcast(
        df.sparkSession.sql(f"VALUES {values}").toDF(hash_col, num_buckets_col)
    )
    typed_keys = [col(key).try_cast(df.schema[key].dataType) for key in keys]
    num_buckets = coalesce(num_buckets_col, lit(1))

    def with_bucket_count(side: DataFrame) -> DataFrame:
        return side.join(skew_df, xxhash64(*typed_keys) == col(hash_col), "left").drop(
            hash_col
        )

    # Salt by row position so that even exact duplicates are spread across buckets. Sorting by
    # content hash first keeps the assignment deterministic when a task is retried.
    content_hash = when(num_buckets > 1, xxhash64(struct("*").cast("string")))
    salted = (
        with_bucket_count(df)
        .withColumn(salt_col, content_hash)
        .sortWithinPartitions(salt_col)
        .withColumn(
            salt_col, pmod(xxhash64(monotonically_increasing_id()), num_buckets)
        )
    )
    replicated = with_bucket_count(lookup_df).withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    joined = salted.drop(num_buckets_col).join(
        replicated.drop(num_buckets_col), [*keys, salt_col], "left"
    )
    return joined.drop(salt_col)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the per-plan broadcast limit in bytes, from ``spark.tripcast.maxBroadcastBytes``."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT)))


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with unique keys and at most ``size`` rows.

    Columns are fixed-width, except for arrays, which total ``array_bytes``.
    ``reserved_bytes`` is the part of the broadcast limit reserved for other lookups in the plan.
    """

    table: DataFrame
    keys: Sequence[str]
    size: int
    reserved_bytes: int = 0
    array_bytes: int = 0

    @property
    def broadcast_bytes(self) -> int:
        # Per row: eight bytes each for every column, the null bitmap and the hash table entry.
        return self.size * 8 * (len(self.table.columns) + 2) + self.array_bytes

    def attach(self, df: DataFrame, same_keys: DataFrame | None = None) -> DataFrame:
        """Left-join the lookup table to ``df``.

        The table is broadcast if it fits within ``spark.tripcast.maxBroadcastBytes``, which avoids
        a shuffle. Otherwise this falls back to :func:`salted_left_join`.
        """
        if self.reserved_bytes + self.broadcast_bytes <= broadcast_limit(
            df.sparkSession
        ):
            return df.join(broadcast(self.table), list(self.keys), "left")
        return salted_left_join(df, self.table, self.keys, same_keys)


def allocate_broadcast_budget(lookups: Sequence[Lookup]) -> list[Lookup]:
    """Allocate the broadcast limit across one plan's lookups, smallest first."""
    allocated, reserved_bytes = list(lookups), 0
    for index, lookup in sorted(
        enumerate(lookups), key=lambda pair: pair[1].broadcast_bytes
    ):
        allocated[index] = replace(lookup, reserved_bytes=reserved_bytes)
        reserved_bytes += lookup.broadcast_bytes
    return allocated


def join_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left-join each lookup in order. ``df`` must already contain all the join keys."""
    joined = df
    for lookup in lookups:
        joined = lookup.attach(joined, same_keys=df)
    return joined
