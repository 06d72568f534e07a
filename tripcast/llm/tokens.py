"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripcast.llm.batches import (
    WorkerSingleton,
    WordCache,
    split_texts,
    lengths_to_offsets,
    text_bytes,
)

# Ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 2000

# Latin, Greek and Cyrillic letters, which never compose with each other under Unicode normalization.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))

# Synthetic text that covers every kind of word boundary used for splitting.
_PROBE_TEXT = "It's a test,  of\tcuts.\n\nA b, c.d ...\r\n e\n  f 12 é, Ünd. 漢字 x!\n "


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word boundaries.

    Marks spaces and newlines after a visible character, letters after such a newline, and commas
    and periods after a letter.
    """
    boundaries = np.zeros(len(data), bool)
    previous, current = data[:-1], data[1:]
    is_visible = (previous > 0x20) & (previous < 0x7F)
    # Include two-byte characters from U+00C0 onward, none of which are whitespace.
    is_visible[1:] |= data[:-2] >= 0xC3
    is_letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    boundaries[1:] = is_visible & ((current == ord(" ")) | (current == ord("\n")))
    boundaries[1:] |= boundaries[:-1] & (previous == ord("\n")) & is_letter[1:]
    boundaries[1:] |= is_letter[:-1] & ((current == ord(",")) | (current == ord(".")))
    return boundaries


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and word-internal letters to their normalized, pre-tokenized forms."""

    def normalize_in_context(prefix: str, character: str) -> str | None:
        text = f"{prefix}{character}a"
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else []
        )
        match = (
            re.fullmatch(f"{prefix}(.*)a", pre_tokens[0][0])
            if len(pre_tokens) == 1
            else None
        )
        return match and match[1]

    forms = {letter: normalize_in_context("a", letter) for letter in _PLAIN_LETTERS}
    forms[" "] = normalize_in_context("", " ")
    return {
        ord(character): form for character, form in forms.items() if form is not None
    }


class TokenEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    Most tokenizers never merge tokens across word boundaries, so texts are split into words and
    only those missing from the worker's cache are passed to the library. Falls back to encoding
    whole texts if splitting changes the ids of a probe text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _spelling(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        data, offsets = text_bytes(
            probe := pa.array([" ".join([_PROBE_TEXT, *added_tokens])])
        )
        words, _ = split_texts(data, offsets, _find_word_boundaries(data))
        can_split = self._encode_words(words).values.equals(
            self._encode_each(probe).values
        )
        self._cache = WordCache(self._encode_words) if can_split else None

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. Plain-letter words are normalized in bulk and passed directly to the model."""
        words = words.cast(pa.string())
        letters = "".join(filter(str.isalpha, map(chr, self._spelling)))
        if not letters or ord(" ") not in self._spelling:
            return self._encode_each(words)
        is_plain = pc.match_substring_regex(words, f"^ ?[{letters}]+$").to_numpy(
            zero_copy_only=False
        )
        joined = "\n".join(words.filter(is_plain).to_numpy(zero_copy_only=False))
        tokenize = self._tokenizer.model.tokenize
        ids, offsets = [], [0]
        for word in joined.translate(self._spelling).splitlines():
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        plain_ids = pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, ID_TYPE)
        )
        all_ids = pa.concat_arrays(
            [plain_ids, self._encode_each(words.filter(~is_plain))]
        )
        return all_ids.take(
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )

    def _encode_each(self, strings: pa.Array) -> pa.ListArray:
        ids = [np.zeros(0, ID_TYPE)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = strings.slice(start, _WORDS_PER_CALL).cast(pa.string())
            words = batch.to_numpy(zero_copy_only=False).tolist()
            encoded = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, ID_TYPE))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
            )
        offsets = lengths_to_offsets(np.concatenate(lengths)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        if self._cache is None:
            id_lists = self._encode_each(texts)
            word_offsets = np.arange(len(texts) + 1)
        else:
            data, offsets = text_bytes(texts)
            words, word_offsets = split_texts(
                data, offsets, _find_word_boundaries(data)
            )
            cached_ids, cache_indices = self._cache.look_up(words)
            id_lists = cached_ids.take(cache_indices)
        offsets = id_lists.offsets.to_numpy()[word_offsets].astype(np.int64)
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
        return ids.astype(ID_TYPE, copy=False), offsets + np.arange(len(offsets))


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> WorkerSingleton:
    """Create a per-worker :class:`TokenEncoder`. Executors do not need access to the file."""
    return WorkerSingleton(spark, TokenEncoder, Path(tokenizer_path).read_text("utf-8"))
