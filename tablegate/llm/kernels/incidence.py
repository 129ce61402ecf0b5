"""Build rows of the document-by-shingle incidence matrix and multiply blocks of those rows."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tablegate.llm.kernels.arrays import sizes_to_offsets, split_by_weight, expand_runs
from tablegate.llm.kernels.words import position_weights, split_words

# Columns that contribute to more than this fraction of the output cells use dense multiplication.
DENSITY_THRESHOLD = 1 / 256
MAX_CELLS_PER_CHUNK = 1 << 18


class Block(NamedTuple):
    """A sparse binary matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    row: np.ndarray
    column: np.ndarray

    def where(self, mask: np.ndarray) -> "Block":
        return Block(self.height, self.row[mask], self.column[mask])

    def strip(self, start: int, stop: int) -> "Block":
        first, last = np.searchsorted(self.row, [start, stop])
        return Block(
            stop - start, self.row[first:last] - start, self.column[first:last]
        )


def compute_shingle_sets(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-empty text under ``length`` words is one shingle."""
    words = split_words(texts)
    positions, hashes = words.grams(range(length))
    shingle_sets = []
    for (start, stop), (first, last) in zip(
        pairwise(np.searchsorted(positions, words.offsets)), pairwise(words.offsets)
    ):
        shingles = hashes[start:stop]
        if 0 < last - first < length:
            shingles = (
                words.hashes[first:last] * position_weights(np.arange(last - first))
            ).sum(keepdims=True)
        shingles = np.sort(shingles.view(np.int64))
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def count_overlaps(left: Block, right: Block, n_columns: int) -> np.ndarray:
    """Compute ``left @ right.T``: the number of shared columns for each pair of rows."""
    pair_counts = np.bincount(left.column, minlength=n_columns) * np.bincount(
        right.column, minlength=n_columns
    )
    is_dense = pair_counts > DENSITY_THRESHOLD * left.height * right.height
    is_sparse = (pair_counts > 0) & ~is_dense
    counts = np.zeros((left.height, right.height), np.int64)
    _add_sparse_overlaps(
        counts,
        left.where(is_sparse[left.column]),
        right.where(is_sparse[right.column]),
        n_columns,
    )

    dense_columns = np.flatnonzero(is_dense)
    chunk_size = max(MAX_CELLS_PER_CHUNK // max(counts.shape), 1)
    for start in range(0, len(dense_columns), chunk_size):
        chunk = dense_columns[start : start + chunk_size]
        counts += (
            _to_dense(left, chunk, n_columns) @ _to_dense(right, chunk, n_columns).T
        ).astype(np.int64)
    return counts


def _add_sparse_overlaps(
    counts: np.ndarray, left: Block, right: Block, n_columns: int
) -> None:
    postings = right.row[np.argsort(right.column)]
    posting_lengths = np.bincount(right.column, minlength=n_columns)
    posting_starts = sizes_to_offsets(posting_lengths)[left.column]
    match_counts = posting_lengths[left.column]
    for start, stop in split_by_weight(match_counts, MAX_CELLS_PER_CHUNK):
        entry, offset = expand_runs(match_counts[start:stop])
        cells = (
            left.row[start:stop][entry] * right.height
            + postings[posting_starts[start:stop][entry] + offset]
        )
        np.add.at(counts.reshape(-1), cells, 1)


def _to_dense(block: Block, columns: np.ndarray, n_columns: int) -> np.ndarray:
    column_map = np.full(n_columns, -1)
    column_map[columns] = np.arange(len(columns))
    selected = block.where(column_map[block.column] >= 0)
    matrix = np.zeros((block.height, len(columns)), np.float32)
    matrix[selected.row, column_map[selected.column]] = 1
    return matrix


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's union-find root after merging the node pairs in ``left`` and ``right``."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
