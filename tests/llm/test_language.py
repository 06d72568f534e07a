"""Test the lattice against brute-force segmentation and the language model on held-out data."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_parquet_rows,
)
from tripcast.llm import queries
from tripcast.llm.batches import extract_lowercase_words, text_bytes
from tripcast.llm.language import LanguageModel
from tripcast.llm.lattice import PieceTrie

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b"abab",
    b" a",
    b"bbb",
]


def iter_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_likelihoods_and_expected_counts_match_brute_force():
    words = [b" ababab", b"a", b"bbbbaba", "é".encode(), b"bb"]
    counts = np.array([1, 2, 3, 4, 5])
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES))) ** 0.1
    lattice = PieceTrie(PIECES).lattice(*text_bytes(pa.array(words)))
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(words, counts):
        likelihoods.append(
            sum(probs[piece_ids].prod() for piece_ids in iter_segmentations(word))
        )
        for piece_ids in iter_segmentations(word):
            np.add.at(
                expected_counts,
                piece_ids,
                count * probs[piece_ids].prod() / likelihoods[-1],
            )
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_uses(np.log(probs), counts) == pytest.approx(
        expected_counts
    )


def test_word_extraction_respects_text_boundaries():
    words, word_offsets = extract_lowercase_words(
        pa.array(["L'ÉTÉ, 42x", "", "?!", "a\n\nB "])
    )
    assert words.cast(pa.string()).to_pylist() == [" l'été", " x", " a", " b"]
    assert word_offsets.tolist() == [0, 2, 2, 2, 4]


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = {row[0]: row[2] for row in read_parquet_rows(medium_dir)}
    predictions = queries.identify_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(row.held_out == is_held_out(row.doc_id) for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, generate_text(n, letters="αβγδ"), "el") for n in range(20) if is_held_out(n)
    ]
    rows += [(n, generate_text(n), "en") for n in range(20) if not is_held_out(n)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    predictions = queries.identify_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in predictions} == {"en"}


def test_handles_edge_case_rows_and_tied_scores(spark, odd_docs):
    greek_text = generate_text(1, letters="αβγδ")
    extra_docs = documents(
        spark,
        [(30, greek_text, "el-b"), (31, greek_text, "el-a"), (32, "12 + 3", "digits")],
    )
    docs = odd_docs.unionByName(extra_docs, allowMissingColumns=True)
    predictions = LanguageModel.fit(docs, PIECES, iterations=2).predict(docs).collect()
    expected_counts = {"und": 5, "el-a": 2, "en": len(EDGE_CASE_ROWS) - 4}
    assert Counter(row.lang_pred for row in predictions) == expected_counts
    expected_scores = {"und": 0, "el-a": 0.5, "en": 1}
    assert all(
        math.isclose(row.score, expected_scores[row.lang_pred], rel_tol=1e-3)
        for row in predictions
    )


def test_handles_empty_input(odd_docs, no_docs):
    model = LanguageModel.fit(no_docs, PIECES)
    assert model.predict(no_docs).collect() == []
    assert {row[1:] for row in model.predict(odd_docs).collect()} == {("und", 0.0)}
