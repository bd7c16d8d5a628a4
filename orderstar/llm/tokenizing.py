"""Encode full texts as token ids using a vocabulary file from the `tokenizers` library."""

import hashlib
import os
import string
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from orderstar.llm.tasks import as_bytes, from_bytes

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Size limit for each Python worker's cache of words and their token ids.
MAX_CACHE_BYTES = 32 * 2**20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class Vocabulary:
    """A tokenizer file, read on the driver and broadcast to the executors.

    `folder` defaults to the environment variable `TOKENIZER_DIR`. `version` combines the file name
    with a content hash, so counts from different revisions of the file are never mixed.
    """

    def __init__(self, spark: SparkSession, file_name: str, folder: str | None = None):
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        content = path.read_bytes()
        self.version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        self._content = spark.sparkContext.broadcast(content)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. No special tokens are added."""
        return _get_encoder(self._content.value).encode(texts)


class _Encoder:
    """Encoder that caches token ids per word when that is equivalent to encoding the full text."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _never_merges_words(self._tokenizer)
        added = "".join(
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._is_stop = np.isin(
            np.arange(256), [*map(ord, set(string.punctuation) - set(added))]
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = as_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_ends(data, self._is_stop)] = True
        splits = np.flatnonzero(is_boundary)
        words = from_bytes(data, splits, pa.large_string()).dictionary_encode()
        ids, offsets = as_bytes(self._ids_of(words.dictionary).take(words.indices))
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(splits, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = pa.array(
            [self._tokenize(word) for word in misses.to_pylist()], pa.large_binary()
        )
        words = pa.concat_arrays([self._words, misses])
        ids = pa.concat_arrays([self._ids, new_ids])
        # Common words tend to be seen first, so evict the newest entries when the cache is full.
        is_full = words.nbytes + ids.nbytes > MAX_CACHE_BYTES
        num_retained = len(self._words) * 7 // 8 if is_full else len(words)
        self._words, self._ids = words[:num_retained], ids[:num_retained]
        return ids.take(cache_indices)

    def _tokenize(self, word: str) -> bytes:
        ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_encoder(content: bytes) -> _Encoder:
    return _Encoder(content)


def _never_merges_words(tokenizer: Tokenizer) -> bool:
    """Check that no token can span a `_find_word_ends` boundary, as in plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            t.rstrip or t.single_word or set(t.content) & set(" \n")
            for t in added_tokens
        )
    )


def _find_word_ends(data: np.ndarray, is_delimiter: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which words end.

    A word ends where a space or line feed follows a visible character, or where a delimiter byte
    follows an ASCII letter.
    """
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    previous = data[spaces - 1]
    maybe_space = (previous > 127) & np.isin(
        data[spaces - 2], _UNICODE_SPACE_PENULTIMATE_BYTES
    )
    delimiters = np.flatnonzero(is_delimiter[data[1:]]) + 1
    lowercased = data[delimiters - 1] | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    return np.concatenate(
        [spaces[(previous > ord(" ")) & ~maybe_space], delimiters[after_letter]]
    )
