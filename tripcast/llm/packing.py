"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Bin packing depends only on piece lengths, so bins are planned from a length histogram, which has at
most ``capacity`` entries regardless of corpus size. Spark ranks the pieces and joins each rank to
its planned slot, producing the same bins as a sequential run over all pieces.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tripcast.llm.batches import (
    to_binary_array,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
)
from tripcast.llm.documents import select_id_and_text
from tripcast.llm.tokens import broadcast_encoder
from tripcast.schemas import BIGINT, struct_of
from tripcast.sources.tables import create_small_dataframe
from tripcast.sources.workspace import materialize

CAPACITY = 4096

# monotonically_increasing_id stores the row number in these low bits and the partition id above.
_ROW_BITS = 33

_SLOTS_SCHEMA = struct_of(
    length=BIGINT,
    first_rank=BIGINT,
    pieces=BIGINT,
    per_bin=BIGINT,
    first_bin=BIGINT,
    first_offset=BIGINT,
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split it into pieces every ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, the ``piece`` index, its ``start`` offset in the
    document, its ``length``, and its token ``ids`` as little-endian uint32 values. Null and empty
    texts yield only the EOS token. Each row is a separate document, regardless of id. Other columns
    are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            token_ids, offsets = encoder.get().encode(chunk["text"], eos_id)
            counts = -(-np.diff(offsets) // capacity)
            row = np.repeat(np.arange(len(chunk)), counts)
            piece = concat_ranges(0 * counts, counts)
            piece_offsets = np.append(offsets[row] + piece * capacity, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_batches, schema)


def _find_best_fit_pair(available: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the pair of available lengths that best fills ``free_space``, or () if none fits.

    Ties go to the most balanced pair, to save short pieces for later bins.
    """
    lengths = np.flatnonzero(available[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (available[shorter] > 1), shorter + longer, 0)
    return (
        (int(longer[sums.argmax()]), int(shorter[sums.argmax()])) if sums.any() else ()
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns in bin order, as (piece counts by length, number of bins).

    Each bin is filled greedily, longest piece first. If it has multiple pieces and free space, its
    shortest piece is replaced by the best-fitting pair of unpacked pieces when that wastes less.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    while counts.any():
        available, pattern, slack, replaced_length = (
            counts.copy(),
            Counter(),
            capacity,
            None,
        )
        while len(candidate_lengths := np.flatnonzero(available[: slack + 1])):
            length = int(candidate_lengths[-1])
            pattern[length] = int(min(available[length], slack // length))
            available[length] -= pattern[length]
            slack -= length * pattern[length]
        shortest = min(pattern)
        pair = (
            _find_best_fit_pair(available, slack + shortest)
            if slack and pattern.total() > 1
            else ()
        )
        if sum(pair) > shortest:
            pattern, replaced_length = (
                pattern - Counter([shortest]) + Counter(pair),
                shortest,
            )
        # The pattern repeats while enough pieces of each length remain, counting the replaced one.
        n_bins = min(
            (counts[n] - (n == replaced_length)) // per_bin
            for n, per_bin in pattern.items()
        )
        counts[list(pattern)] -= n_bins * np.array(list(pattern.values()))
        yield pattern, int(n_bins)


def _iter_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOTS_SCHEMA`` rows mapping rank ranges of length-sorted pieces to bin positions."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, lengths_to_offsets([histogram[n] for n in lengths]).tolist())
    )
    first_bin = 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            yield length, next_rank[
                length
            ], per_bin * n_bins, per_bin, first_bin, offset
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        first_bin += n_bins


def _with_global_rank(df: DataFrame) -> DataFrame:
    """Add a global ``rank`` ordered by all columns, collecting only partition sizes to the driver."""
    ordered = df.orderBy(*df.columns)
    indexed = materialize(ordered.withColumn("id", monotonically_increasing_id()))
    indexed = indexed.withColumn("range", shiftright("id", _ROW_BITS))
    partition_sizes = dict(sorted(indexed.groupBy("range").count().collect()))
    offset_rows = zip(
        partition_sizes, lengths_to_offsets(list(partition_sizes.values())).tolist()
    )
    offsets = create_small_dataframe(
        df.sparkSession, offset_rows, struct_of(range=BIGINT, before=BIGINT)
    )
    rank = col("before") + col("id").bitwiseAND(2**_ROW_BITS - 1)
    return indexed.join(broadcast(offsets), "range").select(
        *df.columns, rank.alias("rank")
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming for the fewest sequences.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Input columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are overwritten. Pieces
    of equal length are assigned in id order, nulls first, and duplicate rows each get their own
    slot. Empty input returns an empty DataFrame.
    """
    join_keys = ["file", "row_index"]
    staged = materialize(pieces.select(struct("*").alias("row"))).select(
        "row", xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
    )
    valid_length = when(col("row.length").between(1, capacity), col("row.length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    # Each pattern exhausts or nearly exhausts one length, so capacity bounds this table's size.
    slots = create_small_dataframe(
        pieces.sparkSession, _iter_slots(histogram, capacity), _SLOTS_SCHEMA
    )
    local_rank = col("rank") - col("first_rank")
    assignments = (
        _with_global_rank(
            staged.select("row.length", "row.doc_id", "row.piece", *join_keys)
        )
        .join(broadcast(slots), "length")
        .filter((local_rank >= 0) & (local_rank < col("pieces")))
        .select(
            *join_keys,
            expr("first_bin + (rank - first_rank) div per_bin").alias("sequence_id"),
            (col("first_offset") + local_rank % col("per_bin") * col("length")).alias(
                "offset"
            ),
        )
    )
    input_cols = [
        col("row")[c].alias(c) for c in pieces.drop("sequence_id", "offset").columns
    ]
    return staged.join(assignments, join_keys).select(
        *input_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's token ``ids`` and list its ``doc_ids`` and ``lengths`` in order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )
