"""Helpers for processing text as bytes within a task, in batches small enough to bound memory use."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, which bounds the number of empty texts in a slice.
_ROW_BYTES = 16


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES,
            dtype=np.int64,
        )
        starts = np.flatnonzero(np.diff(ends // target_bytes, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS at the end of a task, as the worker may sit idle while other stages need it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def concat_bytes(texts: pa.Array, lead: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each prefixed with ``lead``. Return the bytes and the offsets, including the final end."""
    prefix, separator = (pa.scalar(value, pa.large_binary()) for value in (lead, b""))
    joined = pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()), separator, null_handling="replace"
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(joined) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by the given spans, concatenated in order."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
