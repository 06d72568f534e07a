"""Random samples of an exact size."""

import bisect
import itertools
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log1p,
    sequence,
    xxhash64,
)

from tripcast.functions.hashing import uniform_hash
from tripcast.operators.joins import Lookup
from tripcast.schemas import BIGINT, struct_of
from tripcast.sources.tables import create_small_dataframe
from tripcast.sources.workspace import materialize

_COPIES_PER_BLOCK = 100_000
_MAX_BUCKETS = 1_000_000
_TARGETS = struct_of(draw=BIGINT, _bucket=BIGINT, _offset=BIGINT)


def _numbered_copies(rows: DataFrame) -> DataFrame:
    """Add ``_copy``, a 1-based index that distinguishes duplicate rows.

    Duplicates are counted before the shuffle and exploded after it. Heavily duplicated rows are
    split into blocks and repartitioned before exploding to avoid skew.
    """
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    num_copies = col("_copies")
    block_start = col("_first")
    single_block = counts.filter(num_copies <= _COPIES_PER_BLOCK).withColumn(
        "_first", lit(1).cast("long")
    )
    multi_block = (
        counts.filter(num_copies > _COPIES_PER_BLOCK)
        .withColumn(
            "_first", explode(sequence(lit(1), num_copies, lit(_COPIES_PER_BLOCK)))
        )
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "_first", *rows.columns
        )
    )
    block_end = least(num_copies, block_start + (_COPIES_PER_BLOCK - 1))
    return single_block.unionByName(multi_block).select(
        *rows.columns, explode(sequence(block_start, block_end)).alias("_copy")
    )


def _find_frequent_hashes(rows: DataFrame, copy_threshold: int) -> Lookup:
    """Return a lookup with the ``_hash`` of every row occurring over ``copy_threshold`` times.

    It may include false positives. Only a sample of hashes is shuffled, sized so that such a row
    is expected 100 times. The probability of seeing it 20 times or fewer is below 1e-20.
    """
    fraction = min(100 / copy_threshold, 1.0)
    grouped = rows.sample(fraction, seed=0).groupBy(
        xxhash64(*rows.columns).alias("_hash")
    )
    frequent = grouped.agg(count("*").alias("_seen")).filter(
        col("_seen") > copy_threshold * fraction / 5
    )
    materialized = materialize(frequent)
    return Lookup(materialized, ["_hash"], materialized.count())


def sample_exactly(
    rows: DataFrame, size: int, seed: int, total: int | None = None
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    The sample depends only on the seed and the data. Each copy of a row becomes a candidate with
    equal probability, and a second draw selects from the candidates. A row's values determine the
    index of its first candidate copy, so it is filtered out before the shuffle unless it may have
    that many copies.

    Pass the ``total`` row count if it is known, to avoid an extra scan.
    """
    total = rows.count() if total is None else total
    if total <= size:
        return rows
    # Oversample by ten standard deviations: the probability of too few rows is below 1e-20.
    fraction = (size + 10 * math.sqrt(size) + 100) / total
    first_index, prefiltered = lit(1), rows
    if fraction < 1:
        first_index = (
            floor(log1p(-uniform_hash(seed, *rows.columns)) / math.log1p(-fraction)) + 1
        )
        # This threshold keeps about 2% of the rows or ten times the sample, whichever is larger.
        copy_threshold = max(math.ceil(0.02 / fraction), 10)
        hashed = rows.withColumn("_hash", xxhash64(*rows.columns))
        flagged = _find_frequent_hashes(rows, copy_threshold).attach(hashed)
        prefiltered = flagged.filter(
            (first_index <= copy_threshold) | col("_seen").isNotNull()
        ).select(*rows.columns)
    copy_index = col("_copy")
    is_later_candidate = (copy_index > first_index) & (
        uniform_hash(seed, copy_index, *rows.columns) < fraction
    )
    candidates = _numbered_copies(prefiltered).filter(
        (copy_index == first_index) | is_later_candidate
    )
    return (
        candidates.orderBy(uniform_hash(seed, -copy_index, *rows.columns))
        .limit(size)
        .select(*rows.columns)
    )


def sample_with_replacement(rows: DataFrame, num_draws: int, seed: int) -> DataFrame:
    """Draw a small uniform sample with replacement, numbered from 1 in the ``draw`` column.

    Rows are ordered by their hash, and each draw is a random position in that order. Row counts
    per hash bucket locate the positions, so only the selected buckets need to be sorted.
    """
    total = rows.count()
    num_buckets = min(math.isqrt(total), _MAX_BUCKETS)
    bucketed = rows.withColumn(
        "_bucket", floor(uniform_hash(seed, *rows.columns) * num_buckets)
    )
    bucket_sizes = sorted(bucketed.groupBy("_bucket").count().collect())
    bucket_starts = [0, *itertools.accumulate(size for _, size in bucket_sizes)]

    rng, targets = random.Random(seed), []
    for draw in range(1, num_draws + 1) if total else ():
        position = rng.randrange(total)
        index = bisect.bisect_right(bucket_starts, position) - 1
        targets.append(
            (draw, bucket_sizes[index]["_bucket"], position - bucket_starts[index])
        )

    cumulative_count = F.sum("_copies").over(
        Window.partitionBy("draw").orderBy(*rows.columns)
    )
    return (
        bucketed.join(
            broadcast(create_small_dataframe(rows.sparkSession, targets, _TARGETS)),
            "_bucket",
        )
        .groupBy("draw", "_offset", *rows.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_end", cumulative_count)
        .filter(col("_offset").between(col("_end") - col("_copies"), col("_end") - 1))
        .select("draw", *rows.columns)
    )
