"""Conversions between Arrow columns and flat NumPy arrays inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their ``len(texts) + 1`` offsets. Nulls are treated as empty."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)


def chunk_text_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for chunk_slice in slice_by_size(text_sizes(batch["text"]), target_bytes):
            yield batch[chunk_slice]
            # Arrow's pool retains freed memory. Release it, since Spark reuses this worker for other kinds of task.
            pa.default_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``target_size`` by at most their last element."""
    return iter_run_slices(start_offsets(sizes) // target_size)


def iter_run_slices(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    return (slice(start, end) for start, end in pairwise(run_bounds(keys).tolist()))


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with identical keys, followed by the row count."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, i.e. the exclusive prefix sum of ``lengths``."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum(dtype=np.int64)
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(start_offsets(lengths), len(values)).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Like :func:`to_list_array`, but encode each list as raw bytes to avoid per-element processing in Spark."""
    offsets = pa.py_buffer(
        np.append(start_offsets(lengths), len(values)) * values.itemsize
    )
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, offsets, data]
    ).cast(pa.binary())


def flatten_binary_array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column built by :func:`to_binary_array` into a flat NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def lookup_positions(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(keys.shape, -1)
    positions = np.searchsorted(sorted_keys[:-1], keys)
    return np.where(sorted_keys[positions] == keys, positions, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
