"""Near-duplicate detection with SimHash (Charikar, 2002) and exact, tiled fingerprint comparison.

The Hamming distance between two fingerprints is at least the difference of their popcounts, and at
least the sum of those differences over their bit segments. Distinct fingerprints are therefore
tiled by per-segment popcount. Tile pairs whose popcounts differ by more than the radius are pruned
and the rest are compared exactly, so no match is missed.

Pruning leaves a few percent of all pairs, which is still quadratic, so millions of fingerprints are
bucketed before tiling. Two matching fingerprints agree on at least one of ``radius + 1`` bit
blocks, so each is assigned one bucket per block, using just enough bits to keep bucket sizes stable.

Null texts and texts without words have fingerprint zero and are matched like any other. Each row is
a separate document regardless of its id, texts are never truncated, and empty input produces empty
output.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from tripcast.llm.batches import iter_bounded_ranges, segment_sums
from tripcast.llm.components import connected_components, reduce_to_star_edges
from tripcast.llm.documents import (
    ROW_KEY,
    ascii_lower,
    indices,
    let,
    quoted_columns,
    row_key,
    text_or_empty,
    anti_join_by_row_key,
    extract_words,
)
from tripcast.operators.joins import Lookup, salted_left_join
from tripcast.sources.workspace import materialize

_FINGERPRINT_BITS = 64

# Number of values processed at a time, sized to fit in a CPU core's cache.
_BLOCK_SIZE = 2**16
_MAX_BUFFERED_EDGES = 2**18

# A cell id is the bucket id followed by one digit in this radix for each segment's popcount.
_CELL_RADIX = 256


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. Fingerprints match if their Hamming distance is at most ``radius``.

    The tiling and bucketing settings only affect performance. More ``segments`` (1, 2 or 4) prune
    more comparisons but replicate each tile to more neighbours. Sizes are fingerprint counts.
    """

    shingle_words: int = 3
    radius: int = 3
    segments: int = 4
    tile_size: int = 2**14
    bucket_size: int = 2**21

    def __post_init__(self) -> None:
        if self.segments not in (1, 2, 4):
            raise ValueError("segments must be 1, 2 or 4")


def _shingle_hashes(words: Column, size: int) -> Column:
    """Hash each shingle of ``size`` words with XXH64 (seed 42), or all words if there are fewer."""
    n_shingles = greatest(F.size(words) - size + 1, least(F.size(words), lit(1)))
    return transform(
        indices(n_shingles),
        lambda start: xxhash64(
            concat_ws(" ", *[get(words, start + i) for i in range(size)])
        ),
    )


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """For each list, return the bits that are set in more than half of its hashes."""
    values = hashes.values.to_numpy()
    offsets = hashes.offsets.to_numpy().astype(np.int64)
    fingerprints = np.zeros(len(hashes), np.int64)
    for start, stop in iter_bounded_ranges(offsets, _BLOCK_SIZE):
        block = values[offsets[start] : offsets[stop]]
        bounds = offsets[start : stop + 1]
        for bit in range(_FINGERPRINT_BITS):
            bit_counts = segment_sums(block >> bit & 1, bounds - bounds[0])
            fingerprints[start:stop] |= (2 * bit_counts > np.diff(bounds)).astype(
                np.int64
            ) << bit
    return fingerprints


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, row key and 64-bit ``fingerprint`` of its ASCII-lowercased text."""
    hashes = let(
        extract_words(ascii_lower(text_or_empty())),
        lambda words: _shingle_hashes(words, shingle_words),
    )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(_majority_bits(batch["hashes"]))
            yield batch.drop_columns("hashes").append_column(
                "fingerprint", fingerprints
            )

    hashes_df = docs.select(
        col("doc_id").cast("bigint"), *row_key(), hashes.alias("hashes")
    )
    return hashes_df.mapInArrow(
        fingerprint_batches, "doc_id long, row_id long, row_hash long, fingerprint long"
    )


def _assign_buckets(n_fingerprints: int, settings: SimHashSettings) -> Column:
    """Return a fingerprint's array of bucket ids. Uses one bucket unless more save comparisons."""
    n_blocks = settings.radius + 1
    block_bits = _FINGERPRINT_BITS // n_blocks
    buckets_per_block = 2 ** min(
        (n_fingerprints // settings.bucket_size).bit_length(), block_bits
    )
    if buckets_per_block <= n_blocks:
        return array(lit(0).cast("bigint"))
    keys = [
        shiftright("fingerprint", block_bits * i).bitwiseAND(buckets_per_block - 1)
        for i in range(n_blocks)
    ]
    return array(*[key * n_blocks + block for block, key in enumerate(keys)])


def _cell_id(n_segments: int) -> Column:
    width = _FINGERPRINT_BITS // n_segments
    cell = col("bucket")
    for segment in range(n_segments):
        bits = shiftrightunsigned(
            shiftleft("fingerprint", width * segment), _FINGERPRINT_BITS - width
        )
        cell = cell * _CELL_RADIX + bit_count(bits)
    return cell


def _neighbour_cell_offsets(settings: SimHashSettings) -> list[int]:
    """Return the id offsets from a cell to itself and to higher cells within the radius."""
    max_delta = min(settings.radius, _FINGERPRINT_BITS // settings.segments)
    deltas = itertools.product(
        range(-max_delta, max_delta + 1), repeat=settings.segments
    )
    within_radius = (
        delta for delta in deltas if sum(map(abs, delta)) <= settings.radius
    )
    offsets = (
        sum(d * _CELL_RADIX**i for i, d in enumerate(delta)) for delta in within_radius
    )
    return [offset for offset in offsets if offset >= 0]


def build_tile_pairs(distinct_df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return the fingerprint arrays ``one`` and ``other`` for each candidate pair of tiles."""
    bucketed_df = distinct_df.withColumn(
        "bucket", explode(_assign_buckets(distinct_df.count(), settings))
    )
    cells_df = bucketed_df.select(
        "fingerprint", _cell_id(settings.segments).alias("cell")
    )
    n_tiles = ceil(count("*") / settings.tile_size).alias("tiles")
    tile_counts_df = materialize(cells_df.groupBy("cell").agg(n_tiles))
    cell_lookup = Lookup(tile_counts_df, ["cell"], tile_counts_df.count())
    tiles_df = (
        cell_lookup.attach(cells_df)
        .groupBy("cell", pmod(xxhash64("fingerprint"), col("tiles")).alias("tile"))
        .agg(collect_list("fingerprint").alias("one"))
    )
    first_target_tile = when(col("step") == 0, col("tile")).otherwise(0)
    with_offsets_df = tiles_df.withColumn(
        "step", explode(lit(_neighbour_cell_offsets(settings)))
    )
    replicated_df = (
        cell_lookup.attach(
            with_offsets_df.withColumn("cell", col("cell") + col("step"))
        )
        .filter(col("tiles").isNotNull())
        .withColumn("tile", explode(sequence(first_target_tile, col("tiles") - 1)))
        .select("cell", "tile", col("one").alias("other"))
    )
    return (
        tiles_df.hint("shuffle_hash")
        .join(replicated_df, ["cell", "tile"])
        .select("one", "other")
    )


def _iter_close_pairs(batch: pa.RecordBatch, radius: int) -> Iterator[np.ndarray]:
    """Yield each tile pair's fingerprint pairs within the radius, as arrays of shape (2, n)."""
    tile_columns = (
        np.split(column.values.to_numpy().view(np.uint64), column.offsets.to_numpy())
        for column in batch
    )
    for left, right in zip(*(tiles[1:-1] for tiles in tile_columns)):
        block_rows = max(_BLOCK_SIZE // len(right), 1)
        for start in range(0, len(left), block_rows):
            distances = np.bitwise_count(left[start : start + block_rows, None] ^ right)
            if distances.min() <= radius:
                left_indices, right_indices = np.nonzero(distances <= radius)
                yield np.stack([left[start + left_indices], right[right_indices]]).view(
                    np.int64
                )


def find_near_duplicate_edges(
    distinct_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges that connect the same distinct fingerprints as all pairs within the radius.

    Each task reduces its pairs to star graphs, so a dense component produces few edges.
    """
    radius = settings.radius

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            for pairs in _iter_close_pairs(batch, radius):
                buffer.append(pairs)
                if (n_buffered := n_buffered + pairs.shape[1]) > _MAX_BUFFERED_EDGES:
                    yield pa.record_batch(
                        list(reduce_to_star_edges(*np.hstack(buffer))), ["one", "other"]
                    )
                    buffer, n_buffered = [], 0
        if buffer:
            yield pa.record_batch(
                list(reduce_to_star_edges(*np.hstack(buffer))), ["one", "other"]
            )

    return build_tile_pairs(distinct_df, settings).mapInArrow(
        compare_tiles, "one long, other long"
    )


def _group_fingerprints(
    docs: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and the ``first`` row key of each distinct fingerprint's group."""
    fingerprints_df = materialize(compute_fingerprints(docs, settings.shingle_words))
    sort_key = struct(isnull("doc_id").alias("no_id"), *ROW_KEY)
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, settings)
    ).toDF("fingerprint", "root")
    components_df = distinct_df.join(roots_df, "fingerprint", "left")
    components_df = materialize(
        components_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    return fingerprints_df, salted_left_join(
        components_df.drop("first"), canonical_df, ["root"]
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    ids in the component are null. Other columns are ignored.
    """
    fingerprints_df, groups_df = _group_fingerprints(docs, settings)
    component_id = when(~col("first.no_id"), col("first.row_id")).alias("component_id")
    joined_df = salted_left_join(
        fingerprints_df, groups_df.select("fingerprint", component_id), ["fingerprint"]
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate to exactly one row per near-duplicate group, with all columns unchanged.

    Keeps the row with the smallest id. Null ids sort last, and content hashes break ties. Full rows
    are aggregated only if some share both id and text, since the row key cannot distinguish those.
    """
    fingerprints_df, groups_df = _group_fingerprints(docs, settings)
    canonical_df = groups_df.filter(col("root") == col("fingerprint")).select("first.*")
    if fingerprints_df.groupBy(*ROW_KEY).count().filter(col("count") > 1).isEmpty():
        return anti_join_by_row_key(
            docs, fingerprints_df.join(canonical_df, list(ROW_KEY), "left_anti")
        )
    tiebreaker = xxhash64(struct(*quoted_columns(docs.drop("text"))).cast("string"))
    keyed_df = docs.select(
        *row_key(), struct("*").alias("row"), tiebreaker.alias("rest")
    )
    deduplicated_df = keyed_df.groupBy(*ROW_KEY).agg(min_by("row", "rest").alias("row"))
    return deduplicated_df.join(canonical_df, list(ROW_KEY), "left_semi").select(
        "row.*"
    )
