"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderstar.llm.tasks import as_bytes, sizes_to_offsets, from_bytes

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_LETTER_OR_SPACE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else _SPACE
    for byte in range(256)
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text `i` has `vocabulary[codes[bounds[i] : bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split `texts` into dictionary-encoded words. `texts` must not contain nulls."""
    part_lists = pc.ascii_split_whitespace(texts)
    parts = part_lists.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    words = parts.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[part_lists.offsets.to_numpy()]
    return EncodedWords(words.dictionary, words.indices.to_numpy(), offsets)


def plain_letters(texts: pa.Array) -> pa.Array:
    """Lowercase `texts` and collapse each run of non-letter ASCII characters to a single space.

    A leading run is removed entirely.
    """
    data, offsets = as_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTER_OR_SPACE), np.uint8)
    is_space = data == _SPACE
    after_space = np.concatenate([[True], is_space])
    after_space[offsets] = True
    is_extra_space = is_space & after_space[:-1]
    dropped_before = np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    return from_bytes(
        data[~is_extra_space], offsets - dropped_before, pa.large_string()
    )
