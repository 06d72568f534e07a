"""Test sequence packing against the tokenizers library and a serial reference implementation."""

import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    read_parquet_rows,
    with_conflicting_columns,
)
from tripcast.llm import packing, queries
from tripcast.llm.tokens import vocabulary_path


def reference_best_two_fit(lengths, capacity):
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        available_space = capacity - sum(current_bin[:-1])
        pairs = itertools.combinations(unpacked, 2)
        candidate_pairs = [
            pair for pair in pairs if current_bin[-1] < sum(pair) <= available_space
        ]
        if len(current_bin) > 1 and candidate_pairs:
            pair = max(candidate_pairs, key=lambda pair: (sum(pair), min(pair)))
            for length in pair:
                unpacked.remove(length)
            unpacked = sorted([*unpacked, current_bin.pop()], reverse=True)
            current_bin += pair
        bins.append(Counter(current_bin))
    return bins


def expand_bin_plan(lengths, capacity):
    plan = packing.plan_bins(Counter(lengths), capacity)
    return [pattern for pattern, repeats in plan for _ in range(repeats)]


def expected_pieces(rows, capacity):
    encoded = reference_token_ids(
        queries.PACKING_VOCABULARY, [row[1] for row in rows], end_id=1
    )
    for row, ids in zip(rows, encoded):
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            yield row[0], piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def validated_sequence_lengths(pieces):
    """Assert that the pieces of each sequence are contiguous and return the sequence lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_swapping_shortest_piece_for_pair_saves_a_bin():
    assert expand_bin_plan([5, 4, 4, 3, 2, 2], 10) == [
        Counter([5, 3, 2]),
        Counter([4, 4, 2]),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=9))
def test_bin_plan_matches_reference(histogram):
    lengths = list(Counter(histogram).elements())
    assert expand_bin_plan(lengths, 30) == reference_best_two_fit(lengths, 30)


def test_bin_plan_stays_small_for_billions_of_pieces():
    histogram = {length: 10**9 // length + length**2 for length in range(1, 513)}
    plan = list(packing.plan_bins(histogram, 512))
    assert len(plan) < 4 * 512
    assert sum(pattern.total() * repeats for pattern, repeats in plan) == sum(
        histogram.values()
    )


def test_query_packs_all_tokens_near_optimally(spark, small_dir):
    packed_rows = queries.pack_documents(spark, small_dir).collect()
    pieces = expected_pieces(read_parquet_rows(small_dir), 4096)
    expected = [(*rest, zlib.crc32(ids)) for *rest, ids in pieces]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    lengths = validated_sequence_lengths(packed_rows)
    assert max(lengths) <= 4096 and len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


def test_edge_case_rows_are_packed_and_assembled(odd_docs):
    pieces_df = packing.tokenize_and_split(
        odd_docs, vocabulary_path(queries.PACKING_VOCABULARY), 1, 700
    )
    packed_df = packing.pack_pieces(
        with_conflicting_columns(pieces_df.selectExpr("*", "'old' AS offset")), 700
    )
    rows = packed_df.collect()
    assert_same_rows([row[:5] for row in rows], expected_pieces(EDGE_CASE_ROWS, 700))
    assert max(validated_sequence_lengths(rows)) == 700 and all(
        row["a.b"] == {"own": 1} for row in rows
    )
    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in rows
    )


def test_packing_is_independent_of_partitioning(spark):
    length_expr = "if(id % 3 = 0, 40, id % 97 + 1) AS length"
    pieces_df = spark.range(3000).selectExpr("id AS doc_id", "0 AS piece", length_expr)
    baseline, repartitioned = (
        sorted(packing.pack_pieces(pieces_df.repartition(n), 100).collect())
        for n in (1, 5)
    )
    assert (
        baseline == repartitioned and max(validated_sequence_lengths(baseline)) == 100
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        packing.pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 11 AS length"), 10
        )


def test_handles_empty_input(no_docs):
    pieces_df = packing.tokenize_and_split(
        no_docs, vocabulary_path(queries.PACKING_VOCABULARY), 1
    )
    assert packing.pack_pieces(pieces_df).collect() == []
