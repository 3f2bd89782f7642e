"""Ragged-array helpers for tasks: Arrow string or list columns as one flat NumPy array plus offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.functions.kernels import release_freed_memory


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary column and its ``len(values) + 1`` offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array, reversing :func:`flatten_bytes`. Offsets count elements of ``data``, of any width."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is less than ``budget``."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // budget
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_by_bytes(values: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Split a string or binary column into slices of about ``n_bytes`` to bound a task's working memory."""
    yield from slice_by_budget(
        pc.binary_length(values).fill_null(0).to_numpy(), n_bytes
    )
    release_freed_memory()
