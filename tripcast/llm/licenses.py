"""Detect licence texts and notices in documents.

The winnowed fingerprints of all templates are stored in an inverted index. A template becomes a
candidate when enough of its fingerprints match a document on nearby diagonals, and is then verified
by banded word alignment. Case, punctuation, line breaks and comment markers are ignored.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tripcast.llm.alignment import GRAM_BYTES, WINDOW, align, winnow
from tripcast.llm.batches import (
    WorkerSingleton,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)
from tripcast.llm.documents import select_id_and_text
from tripcast.llm.license_texts import TEMPLATES, LicenseTemplate

MIN_COVERAGE = 0.6

# Limit the index size, since every worker holds a copy.
MAX_TEMPLATE_CHARS = 2**24

# Maximum gap between diagonals in a band, and the padding on each side of it, both in words.
_BAND_GAP, _BAND_MARGIN = 24, 4
_FILTER_BITS = 22

# Words are runs of ASCII alphanumerics. The table lowercases those bytes and maps the rest to 0.
_WORD_RE = re.compile(rb"[a-z0-9]+")
_CASE_FOLD_TABLE = np.array(
    [ord(chr(b).lower()) * bytes([b]).isalnum() for b in range(256)], np.uint8
)

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


class _Words(NamedTuple):
    """A tokenised batch of texts: concatenated lowercase word bytes and their source offsets."""

    letters: np.ndarray
    bounds: np.ndarray
    source_starts: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "_Words":
        # Delimit each text with zero bytes so that words cannot span text boundaries.
        normalized = np.insert(_CASE_FOLD_TABLE.take(data), offsets, 0)
        in_word = normalized != 0
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        text_starts = offsets + np.arange(len(offsets))
        first_word = np.searchsorted(starts, text_starts)
        source_starts = starts - np.repeat(text_starts[:-1], np.diff(first_word))
        return cls(
            normalized[in_word],
            lengths_to_offsets(ends - starts),
            source_starts,
            first_word,
        )

    def word_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def spelled(self, start_word: int, end_word: int) -> list[bytes]:
        bounds = self.bounds[start_word : end_word + 1].tolist()
        return [
            self.letters[start:end].tobytes() for start, end in zip(bounds, bounds[1:])
        ]


class _CandidateMatch(NamedTuple):
    """An alignment spanning word indices ``first`` to ``last``. Better matches compare greater."""

    score: int
    coverage: float
    license: str
    first: int
    last: int


def _fingerprint_template(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a template's fingerprints and the index of the word in which each starts."""
    words = _Words.of(*text_bytes(pa.array([text])))
    positions, hashes = winnow(words.letters)
    if not len(positions):
        raise ValueError(
            f"{text!r} has fewer than {GRAM_BYTES + WINDOW - 1} letters and digits"
        )
    return hashes, words.word_at(positions)


def _find_phrase_positions(words: list[bytes], phrase: str) -> range:
    """Return the word indices of the first occurrence of ``phrase``."""
    phrase_words = _WORD_RE.findall(phrase.encode().lower())
    for start in range(len(words)):
        if words[start : start + len(phrase_words)] == phrase_words:
            return range(start, start + len(phrase_words))
    raise ValueError(f"a template lacks its required phrase {phrase!r}")


def _split_band(
    low: int, high: int, n_template_words: int
) -> Iterator[tuple[int, int]]:
    """Split a band into half-overlapping windows, since repeated notices can make it very wide."""
    step = max(n_template_words, _BAND_GAP)
    starts = range(low, max(high - step, low + 1), step)
    return ((start, min(start + 2 * step, high)) for start in starts)


class LicenseIndex:
    """Searchable inverted index of licence template fingerprints."""

    def __init__(self, templates: Sequence[tuple[str, str, str]], min_coverage: float):
        self._min_coverage = min_coverage
        self._licenses, texts, phrases = zip(*templates)
        self._words = [_WORD_RE.findall(text.encode().lower()) for text in texts]
        self._required = list(map(_find_phrase_positions, self._words, phrases))
        hashes, word_idx = zip(*map(_fingerprint_template, texts))
        self._sizes = np.array([len(template_hashes) for template_hashes in hashes])
        order = np.argsort(np.concatenate(hashes), kind="stable")
        self._hashes = np.concatenate(hashes)[order]
        self._rows = np.concatenate(word_idx)[order]
        self._templates = np.repeat(np.arange(len(texts)), self._sizes)[order]
        self._may_hold = np.zeros(2**_FILTER_BITS, bool)
        self._may_hold[self._hashes % 2**_FILTER_BITS] = True

    def _candidates(self, words: _Words) -> Iterator[tuple[int, int, int, int]]:
        """Return candidate bands as (text index, template index, low diagonal, high diagonal)."""
        positions, hashes = winnow(words.letters)
        in_filter = self._may_hold.take(hashes % 2**_FILTER_BITS)
        start, end = (
            np.searchsorted(self._hashes, hashes[in_filter], s)
            for s in ("left", "right")
        )
        postings = concat_ranges(start, end - start)
        word_idx = np.repeat(words.word_at(positions[in_filter]), end - start)
        text_idx = np.searchsorted(words.first_word, word_idx, "right") - 1
        hits = np.stack(
            [text_idx, self._templates[postings], word_idx - self._rows[postings]]
        )
        hits = hits[:, np.lexsort(hits[::-1])]
        deltas = np.diff(hits, prepend=-1, append=-1)
        bounds = np.flatnonzero(deltas[:2].any(axis=0) | (deltas[2] > _BAND_GAP))
        # An edited word also invalidates nearby fingerprints, so use a much lower threshold here.
        viable = (
            np.diff(bounds) >= self._min_coverage**3 * self._sizes[hits[1, bounds[:-1]]]
        )
        return zip(
            *hits[:, bounds[:-1][viable]].tolist(),
            hits[2, bounds[1:][viable] - 1].tolist(),
        )

    def _verify(
        self, words: _Words, text: int, template_idx: int, low: int, high: int
    ) -> Iterator[_CandidateMatch]:
        """Yield each match of the template within the band, where it may occur more than once."""
        template_words = self._words[template_idx]
        required = self._required[template_idx]
        low = low - _BAND_MARGIN
        high = high + _BAND_MARGIN
        offset = max(low, int(words.first_word[text]))
        window = words.spelled(
            offset, min(high + len(template_words), words.first_word[text + 1])
        )
        min_matched_words = self._min_coverage * len(template_words)
        while all(template_words[i] in window for i in required):
            if (Counter(template_words) & Counter(window)).total() < min_matched_words:
                return
            score, alignment = align(
                template_words, window, low - offset, high - offset
            )
            if len(alignment) < min_matched_words:
                return
            start = min(alignment.values())
            end = max(alignment.values())
            shifts = {alignment[i] - i if i in alignment else None for i in required}
            if len(shifts) <= 1 and None not in shifts:
                coverage = len(alignment) / len(template_words)
                yield _CandidateMatch(
                    score,
                    coverage,
                    self._licenses[template_idx],
                    offset + start,
                    offset + end,
                )
            window[start : end + 1] = [None] * (end + 1 - start)

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's matches sorted by position, keeping the best of any that overlap."""
        data, offsets = text_bytes(texts)
        words = _Words.of(data, offsets)
        candidates = {
            (candidate, text_idx)
            for text_idx, template_idx, low, high in self._candidates(words)
            for band in _split_band(low, high, len(self._words[template_idx]))
            for candidate in self._verify(words, text_idx, template_idx, *band)
        }
        matches = [[] for _ in range(len(texts))]
        is_matched = np.zeros(len(words.bounds), bool)
        utf8_continuations = np.flatnonzero(data & 0xC0 == 0x80)
        for candidate, text_idx in sorted(candidates, reverse=True):
            if is_matched[candidate.first : candidate.last + 1].any():
                continue
            is_matched[candidate.first : candidate.last + 1] = True
            last_word_length = (
                words.bounds[candidate.last + 1] - words.bounds[candidate.last]
            )
            span = words.source_starts[[candidate.first, candidate.last]] + (
                0,
                last_word_length,
            )
            span -= np.searchsorted(utf8_continuations, offsets[text_idx] + span)
            span += np.searchsorted(utf8_continuations, offsets[text_idx])
            matches[text_idx].append(
                (candidate.license, candidate.coverage, *span.tolist())
            )
        return [
            sorted(text_matches, key=lambda match: match[2]) for text_matches in matches
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id`` and the licence ``matches`` in each row's full text, without a shuffle.

    Each match has a ``license``, a ``coverage`` (the fraction of template words matched), and
    ``start`` and ``end`` offsets in code points. Overlaps are resolved by alignment score, then
    coverage, then licence name, all descending. Null and empty texts have no matches. Rows are
    scanned independently, regardless of id, and other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    index = WorkerSingleton(
        docs.sparkSession, LicenseIndex, list(map(tuple, templates)), min_coverage
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 2**19):
            yield pa.record_batch(
                [chunk["doc_id"], index.get().search(chunk["text"])], _RESULT_SCHEMA
            )

    return select_id_and_text(docs).mapInArrow(
        scan_batches, from_arrow_schema(_RESULT_SCHEMA)
    )
