"""Utilities for processing Arrow text batches as flat arrays, in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 4 * 2**20

_BLANK = ord(" ")

# In scripts without spaces, a whole paragraph is one word. A full cache evicts such long words.
_MAX_CACHED_WORD_BYTES = 64

# Maps each byte to itself if it can be part of a lowercase word, and to a space otherwise.
_WORD_BYTE_TABLE = np.array(
    [
        b if b > 0x7F or chr(b).islower() or chr(b) == "'" else _BLANK
        for b in range(256)
    ],
    np.uint8,
)


class WorkerSingleton:
    """An object built lazily from broadcast arguments and cached once per Python worker."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``text``. A longer text gets its own slice."""
    for batch in batches:
        for start, end in iter_bounded_ranges(text_bytes(batch["text"])[1], max_bytes):
            yield batch.slice(start, end - start)


def iter_bounded_ranges(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield index ranges that span at most ``max_size``. A larger item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, and their offsets."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the segments of ``data`` between consecutive offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each masked byte. Return the parts and each text's offset into them."""
    is_start = np.append(split_mask, True)
    is_start[offsets] = True
    bounds = np.flatnonzero(is_start)
    return to_binary_array(data, bounds), np.searchsorted(bounds, offsets)


def extract_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words, each prefixed with a space, and each text's offset into them.

    ASCII characters other than letters and the apostrophe are treated as separators.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    data = np.insert(_WORD_BYTE_TABLE.take(data), offsets[:-1], _BLANK)
    in_word = data != _BLANK
    is_word_start = np.append(~in_word[:-1] & in_word[1:], False)
    word_offsets = np.searchsorted(
        np.flatnonzero(is_word_start), offsets + np.arange(len(offsets))
    )
    data = data[in_word | is_word_start]
    return (
        to_binary_array(data, np.append(np.flatnonzero(data == _BLANK), len(data))),
        word_offsets,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The last offset must equal ``len(values)``."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


class WordCache:
    """LFU cache for an expensive per-word function, holding up to ``capacity`` words."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 400_000
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.binary())
        self._values = compute(self._words)
        self._uses = np.zeros(0, np.int64)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return an array of values and each word's index into it, computing any cache misses."""
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        indices = encoded.indices.to_numpy()[n_cached:]
        values = pa.concat_arrays(
            [self._values, self._compute(encoded.dictionary[n_cached:])]
        )
        counts = np.bincount(indices, minlength=len(values))
        counts[:n_cached] += self._uses
        self._words, self._values, self._uses = encoded.dictionary, values, counts
        if (
            max(len(counts), self._words.nbytes // _MAX_CACHED_WORD_BYTES)
            > self._capacity
        ):
            cacheable = np.flatnonzero(
                pc.binary_length(self._words).to_numpy() <= _MAX_CACHED_WORD_BYTES
            )
            by_frequency = cacheable[np.argsort(-counts[cacheable], kind="stable")]
            retained = np.sort(by_frequency[: self._capacity * 3 // 4])
            self._words, self._values = self._words.take(retained), values.take(
                retained
            )
            self._uses = counts[retained]
        return values, indices
