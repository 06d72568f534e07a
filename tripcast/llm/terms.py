"""Term extraction: the lowercase words of a text and their prefix stems.

Stems end in an asterisk: ``idiot*`` matches every longer word that starts with ``idiot``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tripcast.llm.batches import (
    iter_chunks,
    extract_lowercase_words,
    lengths_to_offsets,
)

STEM_LENGTHS = range(3, 9)

_CHUNK_BYTES = 2 * 2**20


def find_term_indices(
    texts: pa.Array, vocabulary: pa.Array | None = None, max_repeats: int = 1
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return sorted (text index, term index) pairs as two arrays, followed by the vocabulary.

    Each pair appears once per occurrence, up to ``max_repeats`` times. If no vocabulary is given,
    it is built from the texts.
    """
    words, word_offsets = extract_lowercase_words(texts)
    words = words.dictionary_encode()
    unique_words = pc.utf8_slice_codeunits(words.dictionary.cast(pa.string()), 1)
    lengths = pc.utf8_length(unique_words)
    forms = [unique_words]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(unique_words, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater(lengths, length), stems, None))
    terms = pa.concat_arrays(forms)
    if vocabulary is None:
        encoded = terms.dictionary_encode()
        vocabulary = encoded.dictionary
        term_indices = encoded.indices
    else:
        term_indices = pc.index_in(terms, vocabulary)
    term_indices = term_indices.fill_null(-1).to_numpy().reshape(len(forms), -1)

    word_indices = words.indices.to_numpy()
    match_positions = np.flatnonzero((term_indices >= 0).any(axis=0).take(word_indices))
    text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))[
        match_positions
    ]
    pairs = (
        text_indices << 32 | term_indices[:, word_indices[match_positions]]
    ).ravel()
    pairs = np.sort(pairs[pairs >= 0])
    pairs = pairs[pairs != np.append(np.full(max_repeats, -1), pairs)[: len(pairs)]]
    return pairs >> 32, pairs & 0xFFFFFFFF, vocabulary


def count_terms(examples_df: DataFrame) -> DataFrame:
    """Return the document frequency ``n`` and the sum of ``label`` for each ``term``.

    If the input has a ``weight`` column, both sums are weighted by it.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            text_indices, term_indices, terms = find_term_indices(chunk["text"])
            weights, labels = chunk["weight"].to_numpy(), chunk["label"].to_numpy()
            sums = [
                np.bincount(term_indices, v[text_indices]).astype(float)
                for v in (weights, weights * labels)
            ]
            yield pa.record_batch([terms, *sums], ["term", "n", "label"])

    weight = "weight" if "weight" in examples_df.columns else lit(1.0).alias("weight")
    schema = "term string, n double, label double"
    partial_counts_df = examples_df.select("text", "label", weight).mapInArrow(
        count_batches, schema
    )
    return partial_counts_df.groupBy("term").agg(
        *[F.round(F.sum(c), 6).alias(c) for c in ("n", "label")]
    )


def encode_terms(
    df: DataFrame, vocabulary: Sequence[str], max_repeats: int = 1
) -> DataFrame:
    """Replace ``text`` with ``terms``, the vocabulary indices of its terms in ascending order."""
    vocabulary_array = pa.array(vocabulary, pa.string())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            text_indices, term_indices, _ = find_term_indices(
                chunk["text"], vocabulary_array, max_repeats
            )
            offsets = lengths_to_offsets(
                np.bincount(text_indices, minlength=len(chunk))
            ).astype(np.int32)
            term_lists = pa.ListArray.from_arrays(
                offsets, term_indices.astype(np.int32)
            )
            yield chunk.drop_columns("text").append_column("terms", term_lists)

    schema = StructType(list(df.drop("text").schema)).add(
        "terms", ArrayType(IntegerType())
    )
    return df.mapInArrow(encode_batches, schema)
