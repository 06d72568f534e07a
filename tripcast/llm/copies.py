"""Training weights that sum to about 1 across a text and its exact and near duplicates.

Near duplicates are detected with MinHash bands (Broder, 1997) over three-word shingles. Texts with
a Jaccard similarity of 0.9 almost always share a band, while those at 0.5 rarely do.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    struct,
    xxhash64,
)

from tripcast.llm.batches import (
    iter_chunks,
    extract_lowercase_words,
    lengths_to_offsets,
)
from tripcast.llm.documents import ROW_KEY, select_id_and_text, row_key
from tripcast.operators.joins import Lookup, salted_left_join
from tripcast.sources.workspace import materialize

_SHINGLE_WORDS = 3
_BANDS, _HASHES_PER_BAND = 8, 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 2**20


def _compute_band_keys(texts: pa.Array) -> pa.Array:
    """Return a list of MinHash band keys for each text, empty if the text has no words."""
    words, word_offsets = extract_lowercase_words(texts)
    words = words.dictionary_encode()
    lengths = np.diff(word_offsets)
    hashes = np.fromiter(map(zlib.crc32, words.dictionary.to_pylist()), np.uint64)
    shingles = hashes = hashes[words.indices.to_numpy()]
    position = np.arange(len(hashes)) - np.repeat(word_offsets[:-1], lengths)
    for lag in range(1, _SHINGLE_WORDS):
        shingles = shingles * _HASH_MULTIPLIER + np.roll(hashes, lag) * (
            position >= lag
        )
    shingles = (shingles * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)

    starts = word_offsets[:-1][lengths > 0]
    keys = np.zeros((len(starts), _BANDS), np.uint64)
    multipliers = np.random.default_rng(0).integers(
        0, 2**32, (_BANDS, _HASHES_PER_BAND), np.uint32
    )
    for (band, _), multiplier in np.ndenumerate(multipliers | 1):
        keys[:, band] = keys[:, band] * _HASH_MULTIPLIER + np.minimum.reduceat(
            shingles * multiplier, starts
        )
    offsets = lengths_to_offsets(_BANDS * (lengths > 0)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))


def deduplicate_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each distinct text's lowest row key, that row's ``repeats``, ``label`` and ``weight``.

    ``labels`` has one ``label``, 0 or 1, per ``doc_id``. A text gets the majority label of its ids,
    1 on a tie, and null if none is labelled. Its weight is 1 divided by the size of its largest LSH
    bucket, meaning the texts with the same band and label; all texts without words share one band.
    Only hashes are shuffled.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            yield chunk.drop_columns("text").append_column(
                "bands", _compute_band_keys(chunk["text"])
            )

    text_hash = xxhash64("text").alias("text_hash")
    keyed_df = select_id_and_text(docs).select("doc_id", *row_key(), text_hash, "text")
    schema = (
        "doc_id long, row_id long, row_hash long, text_hash long, bands array<long>"
    )
    sketches = keyed_df.mapInArrow(compute_sketches, schema)
    first_row = F.min(struct(*ROW_KEY, "repeats")).alias("first")
    distinct_rows = materialize(
        sketches.groupBy(*sketches.columns).agg(count("*").alias("repeats"))
    )
    distinct_texts = materialize(
        salted_left_join(distinct_rows, labels, ["doc_id"])
        .groupBy("text_hash", "bands")
        .agg(first_row, F.round(avg("label")).alias("label"))
        .select("first.*", "label", "bands")
    )
    bucket_members = distinct_texts.withColumn("band", explode_outer("bands")).drop(
        "bands"
    )
    bucket_members = bucket_members.withColumn("band", xxhash64("band", "label"))
    shared_buckets = materialize(
        bucket_members.groupBy("band").count().filter(col("count") > 1)
    )
    joined_df = Lookup(shared_buckets, ["band"], shared_buckets.count()).attach(
        bucket_members
    )
    weight = (1 / coalesce(F.max("count"), lit(1))).alias("weight")
    return materialize(joined_df.groupBy(*ROW_KEY, "repeats", "label").agg(weight))
