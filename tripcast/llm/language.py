"""Language identification using unigram models over a shared public subword vocabulary.

Piece probabilities are fitted per language by expectation maximisation (EM; Kudo, 2018). The
likelihood of a text is the sum over all its segmentations. Pieces never cross word boundaries, so
the likelihood factorises over words and each distinct word only needs to be scored once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from tripcast.llm.batches import (
    WorkerSingleton,
    WordCache,
    iter_chunks,
    extract_lowercase_words,
    iter_bounded_ranges,
    segment_sums,
    text_bytes,
)
from tripcast.llm.documents import select_id_and_text
from tripcast.llm.lattice import Lattice, PieceTrie
from tripcast.sources.workspace import materialize_for_fitting

UNDETERMINED = "und"

# Limit the model size: it has one value per language and piece and is broadcast to every worker.
MAX_LANGUAGES = 500

_LATTICE_BYTES = 2**16
_CACHED_SCORES = 2**21

# Smoothing weights for the pooled (all-language) distribution and the uniform distribution.
_POOLED_SHARE, _UNIFORM_SHARE = 1e-2, 1e-4


def read_pieces(model_path: str) -> list[bytes]:
    """Return the SentencePiece pieces that can occur within a word, plus all single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (model.is_byte, model.is_control, model.is_unknown)
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    pieces = {piece.replace("\u2581", " ").encode() for piece in model.id_to_piece(ids)}
    return sorted(
        {p for p in pieces if b" " not in p[1:]} | {bytes([b]) for b in range(256)}
    )


def _iter_lattices(trie: PieceTrie, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
    for start, end in iter_bounded_ranges(text_bytes(words)[1], _LATTICE_BYTES):
        yield slice(start, end), trie.lattice(*text_bytes(words[start:end]))


def _count_words_by_language(docs: DataFrame) -> DataFrame:
    """Count word occurrences per language, pre-aggregating within each task."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, word_offsets = extract_lowercase_words(chunk["text"])
            words = words.dictionary_encode()
            langs = chunk["lang"].dictionary_encode()
            lang_ids = np.repeat(
                langs.indices.to_numpy().astype(np.int64), np.diff(word_offsets)
            )
            keys, counts = np.unique(
                lang_ids << 32 | words.indices.to_numpy(), return_counts=True
            )
            key_cols = [
                langs.dictionary.take(keys >> 32),
                words.dictionary.take(keys & 0xFFFFFFFF),
            ]
            yield pa.record_batch([*key_cols, counts], ["lang", "word", "n"])

    labelled_docs = docs.select(col("lang").cast("string"), "text").dropna()
    partial_counts = labelled_docs.mapInArrow(
        count_words, "lang string, word binary, n long"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    probs = counts / counts.sum(axis=0)
    smoothing = _POOLED_SHARE * probs.mean(
        axis=1, keepdims=True
    ) + _UNIFORM_SHARE / len(counts)
    return np.log((1 - _POOLED_SHARE - _UNIFORM_SHARE) * probs + smoothing)


class _LanguageScorer:
    """Computes per-language log likelihoods of texts, caching the scores of frequent words."""

    def __init__(self, pieces: Sequence[bytes], log_probs: np.ndarray):
        self._trie = PieceTrie(pieces)
        self._log_probs = log_probs
        self._width = log_probs.shape[1]
        self._cache = WordCache(
            self._score_words, _CACHED_SCORES // max(self._width, 8)
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        scores = np.zeros((len(words), self._width))
        for rows, lattice in _iter_lattices(self._trie, words):
            scores[rows] = lattice.log_likelihoods(self._log_probs)
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), self._width)

    def score(self, texts: pa.Array) -> np.ndarray:
        words, word_offsets = extract_lowercase_words(texts)
        word_scores, indices = self._cache.look_up(words)
        lang_scores = word_scores.values.to_numpy().reshape(-1, self._width).T
        return np.stack(
            [segment_sums(s.take(indices), word_offsets) for s in lang_scores], axis=1
        )


@dataclass(frozen=True)
class LanguageModel:
    """Unigram language identifier. ``log_probs`` has shape (pieces, languages)."""

    pieces: Sequence[bytes]
    languages: Sequence[str]
    log_probs: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, pieces: Sequence[bytes], iterations: int = 3
    ) -> "LanguageModel":
        """Fit the model on all words in rows with non-null ``text`` and ``lang``.

        The texts are scanned once; EM iterations run on the aggregated word counts. Rows are not
        deduplicated. If there are no training words, the model has no languages.
        """
        counts = materialize_for_fitting(
            _count_words_by_language(docs), min_rows_per_task=20_000
        )
        lang_rows = counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"column lang holds more than {MAX_LANGUAGES} languages")
        uniform_log_probs = np.full((len(pieces), len(lang_rows)), -np.log(len(pieces)))
        model = cls(pieces, sorted(row.lang for row in lang_rows), uniform_log_probs)
        trie = WorkerSingleton(docs.sparkSession, PieceTrie, pieces)
        for _ in range(iterations if lang_rows else 0):
            log_probs = _smoothed_log_probs(model._expected_uses(counts, trie))
            model = cls(pieces, model.languages, log_probs)
        return model

    def _expected_uses(
        self, word_counts: DataFrame, trie: WorkerSingleton
    ) -> np.ndarray:
        log_probs_broadcast = word_counts.sparkSession.sparkContext.broadcast(
            self.log_probs.T.copy()
        )

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros_like(log_probs := log_probs_broadcast.value)
            for batch in batches:
                for lang_id in np.unique(
                    batch_lang_ids := batch["language"].to_numpy()
                ):
                    lang_batch = batch.filter(batch_lang_ids == lang_id)
                    for rows, lattice in _iter_lattices(trie.get(), lang_batch["word"]):
                        weights = lang_batch["n"].to_numpy()[rows]
                        counts[lang_id] += lattice.expected_uses(
                            log_probs[lang_id], weights
                        )
            yield pa.record_batch(
                [*np.nonzero(counts), counts[counts != 0]], ["language", "piece", "n"]
            )

        lang_id_col = array_position(lit(list(self.languages)), col("lang")) - 1
        partials = word_counts.select(
            lang_id_col.alias("language"), "word", "n"
        ).mapInArrow(run_e_step, "language long, piece long, n double")
        piece_ids, lang_ids, sums = (
            partials.groupBy("piece", "language").sum("n").toArrow().columns
        )
        log_probs_broadcast.unpersist()
        expected_counts = np.zeros_like(self.log_probs)
        expected_counts[piece_ids.to_numpy(), lang_ids.to_numpy()] = sums.to_numpy()
        return expected_counts

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each full text; return ``doc_id``, ``lang_pred`` and ``score``.

        The score is the posterior probability of the predicted language under a uniform prior.
        Ties are broken alphabetically. Null texts, texts without letters and models without
        languages yield ``und`` with score 0. Only the text affects the prediction. Empty input
        returns an empty DataFrame.
        """
        texts = select_id_and_text(docs)
        if not self.languages:
            return texts.selectExpr(
                "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
            )
        scorer = WorkerSingleton(
            docs.sparkSession, _LanguageScorer, self.pieces, self.log_probs
        )
        labels = [*self.languages, UNDETERMINED]

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                scores = scorer.get().score(chunk["text"])
                has_letters = chunk["lettered"].to_numpy(zero_copy_only=False)
                label_ids = np.where(
                    has_letters, scores.argmax(axis=1), len(labels) - 1
                )
                likelihood_ratios = np.exp(scores - scores.max(axis=1, keepdims=True))
                posterior = has_letters / likelihood_ratios.sum(axis=1)
                columns = [chunk["doc_id"], pa.array(labels).take(label_ids), posterior]
                yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

        flagged = texts.withColumn("lettered", col("text").rlike(r"\p{L}"))
        return flagged.mapInArrow(
            predict_batches, "doc_id long, lang_pred string, score double"
        )
