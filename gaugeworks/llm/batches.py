"""Small NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive runs that exceed ``limit`` by less than their last item."""
    run = (np.cumsum(sizes) - sizes) // limit
    return pairwise([*np.flatnonzero(np.diff(run, prepend=-1)).tolist(), len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the bytes of one column, so that memory follows size and not row count."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in chunk_by_size(sizes, limit):
            yield batch.slice(start, stop - start)


def iter_values(values: pa.Array) -> Iterator:
    """Yield the values of an array as Python objects, one at a time."""
    return (value.as_py() for value in values)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return where consecutive items of given lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all starts and lengths."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a binary array without nulls, and the offsets of its values in them."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the bytes of ``data[bounds[n]:bounds[n + 1]]`` as a binary array, without copying."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
