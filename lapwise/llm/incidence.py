"""Serialization and multiplication of blocks of the sparse binary document-shingle incidence matrix."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from lapwise.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    ranges,
    run_bounds,
    slice_by_size,
    start_offsets,
)

# A tile is one task's portion of a block, in compressed sparse row (CSR) format.
TILE_SCHEMA = (
    "block long, rows binary, lengths binary, grams binary, frequencies binary"
)

# Use dense multiplication for columns that contribute to more than this fraction of the product's cells.
_DENSITY_THRESHOLD = 1 / 256
_DENSE_COLUMNS_PER_BATCH = 1024
_SPARSE_PRODUCTS_PER_BATCH = 1 << 20


class MatrixEntries(NamedTuple):
    """Sparse matrix entries, stored contiguously by row. A frequency is 0 until its column has been counted."""

    rows: np.ndarray
    grams: np.ndarray
    frequencies: np.ndarray

    def take(self, indexer: np.ndarray) -> Self:
        """Select entries by index array or boolean mask."""
        return self._make(values[indexer] for values in self)

    def tiles(self, keys: np.ndarray, n_blocks: int, stride: int) -> pa.RecordBatch:
        """Partition the entries into blocks by key, producing one tile per ``stride`` blocks."""
        block_ids = (keys % n_blocks // stride).astype(
            np.min_scalar_type(n_blocks // stride)
        )
        order = np.argsort(block_ids, kind="stable")
        entries = self.take(order)
        block_ids = block_ids[order]
        tile_bounds = run_bounds(block_ids)
        row_bounds = run_bounds(block_ids, entries.rows)
        rows_per_tile = np.diff(np.searchsorted(row_bounds, tile_bounds))
        return pa.record_batch(
            {
                "block": block_ids[tile_bounds[:-1]].astype(np.int64),
                "rows": to_binary_array(entries.rows[row_bounds[:-1]], rows_per_tile),
                "lengths": to_binary_array(
                    np.diff(row_bounds).astype(np.int32), rows_per_tile
                ),
                "grams": to_binary_array(entries.grams, np.diff(tile_bounds)),
                "frequencies": to_binary_array(
                    entries.frequencies, np.diff(tile_bounds)
                ),
            }
        )


def read_tiles(
    tiles: pa.Table | pa.RecordBatch, each_row_once: bool = False
) -> MatrixEntries:
    """Deserialize tiles into entries. Set ``each_row_once`` to deduplicate row fragments sent by multiple tasks."""
    rows = flatten_binary_array(tiles["rows"], np.int64)
    lengths = flatten_binary_array(tiles["lengths"], np.int32)
    grams = flatten_binary_array(tiles["grams"], np.int64)
    frequencies = flatten_binary_array(tiles["frequencies"], np.uint8)
    entries = MatrixEntries(np.repeat(rows, lengths), grams, frequencies)
    return (
        entries.take(np.repeat(is_first(rows), lengths)) if each_row_once else entries
    )


def is_first(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each key."""
    return np.bincount(np.unique(keys, return_index=True)[1], minlength=len(keys)) > 0


def overlap_counts(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute ``left @ right.T`` for two blocks, each given as concatenated column indices and row lengths."""
    width = max(columns.max(initial=0) for columns, _ in (left, right)) + 1
    a = _CscBlock(*left, width)
    b = _CscBlock(*right, width)
    product = np.zeros((a.height, b.height), np.int64)
    pair_counts = a.counts * b.counts
    is_dense = pair_counts > max(product.size * _DENSITY_THRESHOLD, 1)
    dense_cols = np.flatnonzero(is_dense)
    sparse_cols = np.flatnonzero(~is_dense & (pair_counts > 0))
    for offset in range(0, len(dense_cols), _DENSE_COLUMNS_PER_BATCH):
        batch_cols = dense_cols[offset : offset + _DENSE_COLUMNS_PER_BATCH]
        product += (a.dense(batch_cols).T @ b.dense(batch_cols)).astype(np.int64)
    for batch in slice_by_size(pair_counts[sparse_cols], _SPARSE_PRODUCTS_PER_BATCH):
        entry_cols = np.repeat(sparse_cols[batch], a.counts[sparse_cols[batch]])
        flat_indices = np.repeat(
            a.rows(sparse_cols[batch]), b.counts[entry_cols]
        ) * b.height + b.rows(entry_cols)
        product += np.bincount(flat_indices, minlength=product.size).reshape(
            product.shape
        )
    return product


class _CscBlock:
    """A block in compressed sparse column (CSC) format."""

    def __init__(self, columns: np.ndarray, lengths: np.ndarray, width: int):
        self.height = len(lengths)
        self.counts = np.bincount(columns, minlength=width)
        self._rows = np.repeat(np.arange(self.height), lengths)[np.argsort(columns)]
        self._starts = start_offsets(self.counts)

    def rows(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[ranges(self._starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(columns), self.height), np.float32)
        matrix[
            np.repeat(np.arange(len(columns)), self.counts[columns]), self.rows(columns)
        ] = 1
        return matrix
