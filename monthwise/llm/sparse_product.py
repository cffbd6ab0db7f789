"""Compute `left @ right.T` for two blocks of a sparse binary matrix."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from monthwise.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    batch_slices,
    ranges,
    list_sizes,
)

# Maximum number of matrix cells or entry pairs materialized at once.
_CELLS_PER_BATCH = 2**20
# Number of cells a dense multiplication processes in the time of one scatter-add.
_DENSE_SPEEDUP = 256


def overlap_counts(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows. Rows list distinct column ids.

    Counts are accumulated per column. Sparse columns enumerate their pairs of nonzero entries;
    dense ones, such as those from a group of near-duplicates, use dense matrix multiplication.
    """
    rows = parent_indices(list_sizes(left)), parent_indices(list_sizes(right))
    column_ids, codes = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    columns = codes[: len(rows[0])], codes[len(rows[0]) :]
    left_nnz, right_nnz = (
        np.bincount(side, minlength=len(column_ids)) for side in columns
    )
    pair_counts = left_nnz * right_nnz

    counts = np.zeros((len(left), len(right)), np.int64)
    is_dense = pair_counts * _DENSE_SPEEDUP >= counts.size
    _add_dense_counts(counts, rows, columns, is_dense)
    if (is_sparse := (pair_counts > 0) & ~is_dense).any():
        _add_sparse_counts(counts, rows, columns, np.where(is_sparse, right_nnz, 0))
    return counts


ArrayPair = tuple[np.ndarray, np.ndarray]


def _add_dense_counts(
    counts: np.ndarray, rows: ArrayPair, columns: ArrayPair, is_dense: np.ndarray
) -> None:
    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_dense = int(is_dense.sum())
    step = max(1, _CELLS_PER_BATCH // max(counts.shape))
    for start in range(0, n_dense, step):
        width, panels = min(step, n_dense - start), []
        for height, row, column in zip(counts.shape, rows, columns):
            panel_columns = dense_indices[column] - start
            in_panel = (panel_columns >= 0) & (panel_columns < width)
            panels.append(np.zeros((height, width), np.float32))
            panels[-1][row[in_panel], panel_columns[in_panel]] = 1
        counts += (panels[0] @ panels[1].T).astype(np.int64)


def _add_sparse_counts(
    counts: np.ndarray, rows: ArrayPair, columns: ArrayPair, right_nnz: np.ndarray
) -> None:
    left_entries, right_entries = (np.flatnonzero(right_nnz[side]) for side in columns)
    right_rows = rows[1][right_entries[np.argsort(columns[1][right_entries])]]
    starts = sizes_to_offsets(right_nnz)[columns[0][left_entries]]
    sizes = right_nnz[columns[0][left_entries]]
    for batch in batch_slices(sizes, _CELLS_PER_BATCH):
        flat_indices = np.repeat(
            rows[0][left_entries[batch]] * counts.shape[1], sizes[batch]
        )
        flat_indices += right_rows[ranges(starts[batch], sizes[batch])]
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
