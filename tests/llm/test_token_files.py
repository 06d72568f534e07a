"""Exact round-trip tests for tokenization, grammar compression and token files."""

import json
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, reference_token_ids, read_parquet_rows
from tripcast.llm import queries
from tripcast.llm.batches import WordCache
from tripcast.llm.grammar import MIN_PAIR_COUNT, compress
from tripcast.llm.token_files import TokenFiles, write_token_files
from tripcast.llm.tokens import TokenEncoder, vocabulary_path

CHARACTERS = "ab Z.,'s1\n\t\r é漢😀 \u0085 ́ΣİßЙ"
FRAGMENTS = [*CHARACTERS, "  ", "'ll", "<|endoftext|>", "the"]


@pytest.fixture(scope="module", params=["stream", "packing", "prefix space"])
def encoders(request):
    name = (
        queries.PACKING_VOCABULARY
        if request.param == "packing"
        else queries.STREAM_VOCABULARY
    )
    config = json.loads(Path(vocabulary_path(name)).read_text("utf-8"))
    if request.param == "prefix space":
        config["pre_tokenizer"]["add_prefix_space"] = True
    return TokenEncoder(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], end_id=7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_full_cache_retains_frequent_words():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or words, capacity=4
    )
    for rare_bytes in (b"123", b"456", b"789"):
        words = pa.array([b"the", b"the", *[bytes([byte]) for byte in rare_bytes]])
        table, indices = cache.look_up(words)
        assert table.take(indices) == words
    assert cache_misses.count(b"the") == 1


def test_cache_does_not_retain_long_words():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or words, capacity=10
    )
    for _ in range(2):
        cache.look_up(pa.array([b"x" * 1000, b"short"]))
    assert list(map(len, cache_misses)) == [1000, 5, 1000]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 2, 2**32 - 1]), min_size=1, max_size=60),
    st.integers(1, 9),
    st.integers(0, 200),
    st.integers(0, 200),
)
@example([2, 0, 1, 2, 0, 0, 0, 0, 1], 3, 0, 0)
def test_grammar_expands_any_range_to_original_ids(phrase, repeats, start, stop):
    ids = phrase * repeats
    grammar = compress(np.array(ids, np.uint32))
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]
    pair_counts = Counter(zip(grammar.sequence, grammar.sequence[1:]))
    assert max(pair_counts.values(), default=0) < MIN_PAIR_COUNT


def test_compresses_runs_and_long_repeats():
    run_grammar = compress(np.zeros(100_000, np.uint32))
    repeat_grammar = compress(np.tile(np.arange(5000), 8))
    assert len(run_grammar.sequence) + len(run_grammar.left) < 60
    assert len(repeat_grammar.sequence) < 60 and repeat_grammar.lengths.max() >= 5000


def test_store_token_ids_round_trips_every_document(spark, small_dir):
    rows = sorted(read_parquet_rows(small_dir))
    expected = []
    start = 0
    for row, ids in zip(
        rows, reference_token_ids(queries.STREAM_VOCABULARY, [r[1] for r in rows], 0)
    ):
        expected.append((row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(queries.store_token_ids(spark, small_dir).collect()) == expected


def test_edge_case_rows_round_trip_and_support_random_access(spark, odd_docs, tmp_path):
    vocabulary = vocabulary_path(queries.STREAM_VOCABULARY)
    write_token_files(odd_docs, str(tmp_path), vocabulary, end_id=0, shard_tokens=500)
    files = TokenFiles.open(spark, str(tmp_path))
    stored = sorted(files.documents().collect(), key=lambda row: row.start)
    encoded = reference_token_ids(
        queries.STREAM_VOCABULARY, [row[1] for row in EDGE_CASE_ROWS], 0
    )
    expected = [
        (row[0], np.array(ids, "<u4").tobytes())
        for row, ids in zip(EDGE_CASE_ROWS, encoded)
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored], expected)
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in stored[1:]] == [
        row.start + row.n_tokens for row in stored[:-1]
    ]

    assert sorted(row.doc_id for row in files.documents(between=(7, 8)).collect()) == [
        7,
        8,
        8,
    ]
    stream = b"".join(row.ids for row in stored)
    start = files.n_tokens - 1500
    chunks = sorted(files.tokens(start, start + 1000).collect())
    assert (
        len(chunks) > 1
        and b"".join(row.ids for row in chunks) == stream[4 * start :][:4000]
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(odd_docs, str(tmp_path), vocabulary, end_id=0)


def test_open_rejects_incomplete_output_and_accepts_empty_table(
    spark, no_docs, tmp_path
):
    with pytest.raises(FileNotFoundError):
        TokenFiles.open(spark, str(tmp_path))
    write_token_files(
        no_docs, str(tmp_path), vocabulary_path(queries.STREAM_VOCABULARY), 0
    )
    assert TokenFiles.open(spark, str(tmp_path)).documents().collect() == []
