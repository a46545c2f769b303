"""Compute one tile of a sparse binary matrix times its transpose, and the connected components within a tile."""

from __future__ import annotations

import numpy as np

from cardtally.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slices_by_weight,
)

# Dense multiplication is cheaper for a column that contributes to more than 1 / DENSE_THRESHOLD of the output cells.
DENSE_THRESHOLD = 256
DENSE_COLUMNS = 1024
SPARSE_CELLS = 1 << 21

SparseRows = tuple[np.ndarray, np.ndarray]


def count_overlaps(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows. Rows are sets, stored as values and offsets."""
    (left_values, left_offsets), (right_values, right_offsets) = left, right
    height = len(left_offsets) - 1
    width = len(right_offsets) - 1
    distinct, column = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    left_column, left_row = _sort_by_column(column[: len(left_values)], left_offsets)
    right_column, right_row = _sort_by_column(column[len(left_values) :], right_offsets)
    right_sizes = np.bincount(right_column, minlength=len(distinct))
    is_dense = (
        np.bincount(left_column, minlength=len(distinct))
        * right_sizes
        * DENSE_THRESHOLD
        > height * width
    )

    counts = np.zeros((height, width), np.int64)
    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for start in range(0, np.count_nonzero(is_dense), DENSE_COLUMNS):
        left_block = _to_dense_block(left_row, dense_idx[left_column] - start, height)
        right_block = _to_dense_block(right_row, dense_idx[right_column] - start, width)
        counts += (left_block @ right_block.T).astype(np.int64)

    match_counts = np.where(is_dense, 0, right_sizes)[left_column]
    match_starts = sizes_to_offsets(right_sizes)[left_column]
    for batch in slices_by_weight(match_counts, SPARSE_CELLS):
        row_starts = np.repeat(
            left_row[batch].astype(np.int64) * width, match_counts[batch]
        )
        cells = (
            row_starts
            + right_row[concat_ranges(match_starts[batch], match_counts[batch])]
        )
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    return counts


def find_min_reachable_ids(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each left and right row, return the minimum id in its connected component within the tile."""
    unreachable = np.iinfo(np.int64).max
    while True:
        right_ids = np.minimum(
            right_ids, np.where(adjacency, left_ids[:, None], unreachable).min(axis=0)
        )
        new_left_ids = np.minimum(
            left_ids, np.where(adjacency, right_ids, unreachable).min(axis=1)
        )
        if np.array_equal(new_left_ids, left_ids):
            return left_ids, right_ids
        left_ids = new_left_ids


def _sort_by_column(
    columns: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(columns)
    return columns[order], offsets_to_segment_ids(offsets)[order]


def _to_dense_block(rows: np.ndarray, columns: np.ndarray, height: int) -> np.ndarray:
    in_bounds = (columns >= 0) & (columns < DENSE_COLUMNS)
    block = np.zeros((height, DENSE_COLUMNS), np.float32)
    block[rows[in_bounds], columns[in_bounds]] = 1
    return block
