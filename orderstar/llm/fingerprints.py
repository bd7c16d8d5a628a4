"""Document fingerprinting with a homomorphic multiset hash (Bellare and Micciancio, 1997).

Each paragraph (non-empty line) is hashed to a vector of 16-bit integers. A fingerprint is the
hex-encoded sum of those vectors modulo 2^16. Texts with the same multiset of paragraphs have the
same fingerprint regardless of order. Paragraphs can be added or removed incrementally, without
reading the rest of the text.

The first `UNIFORM_DIMS` dimensions are uniformly distributed and distinguish different multisets.
The remaining dimensions are 1 or -1, so their sums form a random projection that also estimates
similarity. The hash width protects against accidental collisions, not adversarial ones.

All public functions are row-wise column expressions. A null text or fingerprint is treated as the
empty text, whose fingerprint is all zeros.
"""

from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from orderstar.llm.tasks import make_arrow_udf, text_udf

UNIFORM_DIMS = 64
SIGN_DIMS = 192

_VECTOR_DTYPE = np.dtype("<i2")
_TOTAL_DIMS = UNIFORM_DIMS + SIGN_DIMS
_UNIFORM_BYTES = UNIFORM_DIMS * _VECTOR_DTYPE.itemsize
_DIGEST_BYTES = _UNIFORM_BYTES + SIGN_DIMS // 8
_EMPTY_FINGERPRINT = "00" * _TOTAL_DIMS * _VECTOR_DTYPE.itemsize
_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a document."""

    def compute(texts: pa.Array) -> pa.Array:
        return _to_hex(
            [
                _sum_paragraph_vectors(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )

    return text_udf(compute, "string")(text)


def add_paragraphs(base_fingerprint: Column | str, paragraphs: Column | str) -> Column:
    """Return `base_fingerprint` updated to include the text in `paragraphs`."""
    return make_arrow_udf(_add, "string")(base_fingerprint, fingerprint(paragraphs))


def remove_paragraphs(
    base_fingerprint: Column | str, paragraphs: Column | str
) -> Column:
    """Return `base_fingerprint` updated to exclude `paragraphs`, which must be in the document."""
    return make_arrow_udf(_subtract, "string")(
        base_fingerprint, fingerprint(paragraphs)
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the cosine similarity of paragraph counts from two fingerprints.

    The result ranges from 0 to 1, with an error of about 0.07. Equal fingerprints score exactly 1.
    The empty text scores 0 against any other text.
    """
    return make_arrow_udf(_cosine, "double")(first, second)


def _sum_paragraph_vectors(text: bytes) -> np.ndarray:
    paragraphs = [line for line in text.split(b"\n") if line]
    total = np.zeros(_TOTAL_DIMS, _VECTOR_DTYPE)
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        batch = paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
        digests = b"".join(
            [shake_128(paragraph).digest(_DIGEST_BYTES) for paragraph in batch]
        )
        rows = np.frombuffer(digests, np.uint8).reshape(len(batch), _DIGEST_BYTES)
        signs = np.unpackbits(rows[:, _UNIFORM_BYTES:], axis=1).view(np.int8) * 2 - 1
        total[:UNIFORM_DIMS] += (
            rows[:, :_UNIFORM_BYTES]
            .view(_VECTOR_DTYPE)
            .sum(axis=0, dtype=_VECTOR_DTYPE)
        )
        total[UNIFORM_DIMS:] += signs.sum(axis=0, dtype=_VECTOR_DTYPE)
    return total


def _add(first: pa.Array, second: pa.Array) -> pa.Array:
    return _to_hex(_from_hex(first) + _from_hex(second))


def _subtract(first: pa.Array, second: pa.Array) -> pa.Array:
    return _to_hex(_from_hex(first) - _from_hex(second))


def _cosine(first: pa.Array, second: pa.Array) -> pa.Array:
    left, right = _from_hex(first), _from_hex(second)
    x = left[:, UNIFORM_DIMS:].astype(float)
    y = right[:, UNIFORM_DIMS:].astype(float)
    norm_products = np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))
    cosine = np.clip(np.vecdot(x, y) / np.maximum(norm_products, 1), 0, 1)
    return pa.array(np.where((left == right).all(axis=1), 1.0, cosine))


def _to_hex(vectors) -> pa.Array:
    return pa.array([vector.tobytes().hex() for vector in vectors], pa.string())


def _from_hex(fingerprints: pa.Array) -> np.ndarray:
    data = bytes.fromhex(
        "".join(fingerprints.fill_null(_EMPTY_FINGERPRINT).to_pylist())
    )
    return np.frombuffer(data, _VECTOR_DTYPE).reshape(len(fingerprints), _TOTAL_DIMS)
