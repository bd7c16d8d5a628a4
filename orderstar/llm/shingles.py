"""Word shingling, MinHash LSH banding and bitmap sketches for near-duplicate detection."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from orderstar.llm.hashing import random_uint64, mix64
from orderstar.llm.words import split_words

_SHINGLE_BATCH_SIZE = 2048
_BITS_PER_SHINGLE = 8
_MAX_BITMAP_WORDS = 2048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `width` words.

    ASCII letters are lowercased. A text shorter than `width` words yields one shingle, and a text
    with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    starts = words.bounds[:-1]
    lengths = np.diff(words.bounds)
    words_left = np.repeat(words.bounds[1:], lengths) - np.arange(len(hashes))
    shingles = np.zeros_like(hashes)
    for shift in range(width):
        shingles = mix64(shingles + np.roll(hashes, -shift) * (words_left > shift))
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    return [
        _distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


@dataclass(frozen=True)
class Banding:
    """Tensored LSH banding: `collections` groups of `rows` MinHashes, one table per pair of groups.

    The defaults produce 378 hash tables, each keyed on 8 MinHashes, from only 112 MinHashes.
    Independent bands would need 3,024 (Andoni and Indyk, 2006).
    """

    collections: int = 28
    rows: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (2 <= self.collections <= 63 and self.rows >= 1):
            raise ValueError("banding needs 2 to 63 collections of at least one row")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in no table."""
        p_match = similarity**self.rows
        count = self.collections
        return (1 - p_match) ** count + count * p_match * (1 - p_match) ** (count - 1)

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature and reduce it to one hash per collection."""
        multipliers, offsets = self._permutations
        signatures = np.full(
            (len(sets), len(offsets)), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(signatures, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                permuted += offsets
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return (
            mix64(signatures)
            .reshape(-1, self.collections, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        return (random_uint64(self.seed, 2 * self.collections * self.rows) | 1).reshape(
            2, -1, 1
        )


def parity_bitmap(shingles: np.ndarray, num_words: int) -> np.ndarray:
    """Build a bitmap of `num_words` 64-bit words in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes et al., 2020). Bitmaps can therefore prune pairs with no false negatives, at
    a fraction of the cost of comparing the sets.
    """
    flip_counts = np.bincount(
        (shingles % (64 * num_words)).astype(np.intp), minlength=64 * num_words
    )
    return np.packbits(flip_counts & 1).view(np.uint64)


def bitmap_word_count(num_shingles: int) -> int:
    """Return a power-of-two bitmap size, in words, that keeps bit collisions rare."""
    return min(
        1 << (num_shingles * _BITS_PER_SHINGLE // 64).bit_length(), _MAX_BITMAP_WORDS
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
