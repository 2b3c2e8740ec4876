"""Homomorphic multiset fingerprints of a text's paragraphs (based on Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo powers
of two. Fingerprints are therefore independent of paragraph order and can be updated incrementally on
insert or delete, without the original text. A paragraph is a non-empty line.

The vector has two parts. Four lanes modulo 2^64 ensure that equal fingerprints imply equal multisets
for non-adversarial input. Each paragraph also adds 1 or -1 to each of 256 lanes modulo 2^16, forming
an AMS sketch whose dot products estimate how many paragraphs two texts share (Alon, Matias and
Szegedy, 1996). All public functions are column expressions and require no shuffle.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.llm.batches import to_utf8_bytes

FINGERPRINT_DTYPE = np.dtype([("wide", "<u8", 4), ("signs", "<i2", 256)])
_DIGEST_DTYPE = np.dtype([("wide", "<u8", 4), ("bits", "u1", 32)])
_PARAGRAPHS_PER_BATCH = 1 << 13


def compute_fingerprint(text: Column) -> Column:
    """Compute the binary fingerprint of a text. Null or empty text yields all zeros."""
    return F.arrow_udf(_fingerprint_batch, "binary")(text)


def insert_paragraphs(old: Column, paragraphs: Column) -> Column:
    """Add a text's paragraphs to a fingerprint. A null fingerprint is treated as that of an empty text."""
    return F.arrow_udf(_add_paragraphs, "binary")(old, paragraphs)


def delete_paragraphs(old: Column, paragraphs: Column) -> Column:
    """Remove a text's paragraphs from a fingerprint. This is the inverse of ``insert_paragraphs``."""
    return F.arrow_udf(_subtract_paragraphs, "binary")(old, paragraphs)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the paragraph overlap of two texts from their fingerprints, on a scale of 0 to 1.

    The result estimates the Tanimoto coefficient (the Jaccard index if no paragraph is duplicated),
    with a standard error of about 0.03. Equal fingerprints return exactly 1.
    """
    return F.arrow_udf(_similarity_batch, "double")(left, right)


def _sum_paragraph_hashes(texts: pa.Array) -> np.ndarray:
    sums = np.zeros(len(texts), FINGERPRINT_DTYPE)
    for text, wide, signs in zip(
        texts.cast(pa.large_binary()), sums["wide"], sums["signs"]
    ):
        for paragraphs in batched(
            filter(None, (text.as_py() or b"").split(b"\n")), _PARAGRAPHS_PER_BATCH
        ):
            vectors = np.frombuffer(
                b"".join([blake2b(paragraph).digest() for paragraph in paragraphs]),
                _DIGEST_DTYPE,
            )
            wide += vectors["wide"].sum(axis=0)
            signs += 2 * np.unpackbits(vectors["bits"], axis=1).sum(
                axis=0, dtype=np.int16
            ) - len(vectors)
    return sums


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    return _encode_fingerprints(_sum_paragraph_hashes(texts))


def _add_paragraphs(old: pa.Array, texts: pa.Array) -> pa.Array:
    return _update_fingerprints(old, texts, np.add)


def _subtract_paragraphs(old: pa.Array, texts: pa.Array) -> pa.Array:
    return _update_fingerprints(old, texts, np.subtract)


def _update_fingerprints(
    old: pa.Array, texts: pa.Array, operation: np.ufunc
) -> pa.Array:
    previous = _decode_fingerprints(old)
    updated = _sum_paragraph_hashes(texts)
    for field in FINGERPRINT_DTYPE.names:
        updated[field] = operation(previous[field], updated[field])
    return _encode_fingerprints(updated)


def _similarity_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    left_signs, right_signs = (
        _decode_fingerprints(side)["signs"] for side in (left, right)
    )
    intersection = _rowwise_dot(left_signs, right_signs)
    union = (
        _rowwise_dot(left_signs, left_signs)
        + _rowwise_dot(right_signs, right_signs)
        - intersection
    )
    return pa.array(
        np.divide(
            intersection.clip(0), union, out=np.ones(len(intersection)), where=union > 0
        )
    )


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right, dtype=np.int64)


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(
            value or bytes(FINGERPRINT_DTYPE.itemsize)
            for value in to_utf8_bytes(fingerprints)
        ),
        FINGERPRINT_DTYPE,
    )


def _encode_fingerprints(lanes: np.ndarray) -> pa.Array:
    fixed_width = pa.Array.from_buffers(
        pa.binary(FINGERPRINT_DTYPE.itemsize),
        len(lanes),
        [None, pa.py_buffer(lanes.tobytes())],
    )
    return fixed_width.cast(pa.binary())
