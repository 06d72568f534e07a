"""Licence scan tests on synthetic documents with embedded and deliberately modified licences."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_parquet_rows,
)
from tests.plans import get_physical_plan
from tripcast.llm import queries
from tripcast.llm.alignment import GRAM_BYTES, WINDOW, align, winnow
from tripcast.llm.license_texts import TEMPLATES, LicenseTemplate
from tripcast.llm.licenses import MIN_COVERAGE, LicenseIndex, scan_licenses

WORDS_STRATEGY = st.lists(st.sampled_from("abc"), max_size=12)


@pytest.fixture(scope="module")
def search():
    index = LicenseIndex(TEMPLATES, MIN_COVERAGE)
    return lambda *texts: index.search(pa.array(texts))


@settings(deadline=None, database=None)
@given(st.binary(min_size=GRAM_BYTES + WINDOW - 1), st.binary(), st.binary())
def test_winnowing_preserves_substring_fingerprints(substring, prefix, suffix):
    texts = (substring, prefix + substring + suffix)
    substring_hashes, text_hashes = (
        winnow(np.frombuffer(text, np.uint8))[1] for text in texts
    )
    assert len(substring_hashes) and set(substring_hashes) <= set(text_hashes)


@settings(deadline=None, database=None)
@given(WORDS_STRATEGY, WORDS_STRATEGY)
def test_wide_band_alignment_matches_full_smith_waterman(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        match_score = 2 if template[i] == words[j] else -1
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    score, matches = align(template, words, -12, 12)
    assert score == scores.max() and all(
        template[i] == words[j] for i, j in matches.items()
    )


def test_every_template_matches_with_correct_license_and_span(search):
    prefix = "Ünï 😀 " + generate_text(1) + "\n# "
    bodies = [
        template.text.upper().replace("\n", "\n# ").rstrip("./")
        for template in TEMPLATES
    ]
    results = search(*[f"{prefix}{body}.\n{generate_text(2)}" for body in bodies])
    for template, body, matches in zip(TEMPLATES, bodies, results):
        assert matches == [
            (template.license, 1.0, len(prefix), len(prefix) + len(body))
        ]


def test_modified_license_has_lower_coverage(search):
    words = TEMPLATES[0].text.split()
    modified_words = [
        *words[:40],
        *generate_text(3, 9).split(),
        *words[40:70],
        *words[82:],
    ]
    modified_words[::15] = ["changed"] * len(modified_words[::15])
    (match,), fragment_matches = search(" ".join(modified_words), " ".join(words[:50]))
    assert match[0] == "MIT" and 0.8 < match[1] < 0.9 and fragment_matches == []


@pytest.mark.parametrize(
    "name, last_words",
    [
        ("MIT", "portions of the Software"),
        ("ISC", "in all copies"),
        ("BSD-2-Clause", "with the distribution"),
        ("BSD-3-Clause", "written permission"),
        ("Apache-2.0", "LICENSE-2.0"),
        ("GPL-3.0", "any later version"),
        ("LGPL-2.1", "any later version"),
    ],
)
def test_detects_license_grant_without_disclaimer(search, name, last_words):
    full_text = " ".join(
        next(
            template.text for template in TEMPLATES if template.license == name
        ).split()
    )
    prefix = generate_text(1) + "\n"
    grant = full_text[: full_text.index(last_words)] + last_words
    (matches,) = search(f"{prefix}{grant}.\n{generate_text(2)}")
    assert matches == [(name, 1.0, len(prefix), len(prefix + grant))]


def test_notices_require_exact_names_and_can_repeat(search):
    texts = (
        "Released under the Foo License, licensed under CC BY-XY 4.0.",
        "licensed under the GNU General Public License, version 9",
        "all rights",
        "reserved",
        "All rights reserved. All rights reserved. Released under the MIT License.",
    )
    *near_miss_results, repeated_matches = search(*texts)
    assert not any(near_miss_results)
    assert [match[2:] for match in repeated_matches] == [(0, 19), (21, 40), (42, 72)]


def test_detects_thousands_of_consecutive_notices(search):
    (matches,) = search("All rights reserved. " * 3000)
    assert [match[2] for match in matches] == list(range(0, 21 * 3000, 21))


def test_query_detects_notices_in_corpus(spark, medium_dir):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        (doc_id, name)
        for doc_id, text, *_ in read_parquet_rows(medium_dir)
        for name in [
            name for phrase, name in license_by_phrase.items() if phrase in text
        ]
        or [None]
    }
    assert {
        row[:2] for row in queries.find_licenses(spark, medium_dir).collect()
    } == expected


def test_edge_case_rows_are_fully_scanned_without_shuffle(spark, odd_docs, no_docs):
    long_text = generate_text("end", 100_000) + " All rights reserved"
    docs = odd_docs.unionByName(
        documents(spark, [(40, long_text)]), allowMissingColumns=True
    )
    rows = (scanned_df := scan_licenses(docs)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and "Exchange" not in get_physical_plan(
        scanned_df
    )
    assert [(row.doc_id, match.end) for row in rows for match in row.matches] == [
        (40, len(long_text))
    ]
    assert scan_licenses(no_docs).collect() == []


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="fewer than 15"):
        LicenseIndex([LicenseTemplate("Short", "MIT License")], MIN_COVERAGE)
