"""Vectorized, seeded hashing and permutation of integer arrays."""

from collections.abc import Sequence

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit `values`."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_uint64(seed: int | Sequence[int], count: int) -> np.ndarray:
    """Generate `count` pseudorandom unsigned 64-bit integers deterministically from `seed`."""
    return np.random.SeedSequence(seed).generate_state(count, np.uint64)


def permute(indices: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Map `indices` through a pseudorandom permutation of `range(size)` without materializing it.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    half_bits = max(1, -(-(size - 1).bit_length() // 2))
    mask = (1 << half_bits) - 1
    round_keys = random_uint64(seed, 6)
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        values[pending] = (left << half_bits) | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)
