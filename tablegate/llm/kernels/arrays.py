"""Utilities for ragged arrays and for splitting a task's Arrow batches into slices of bounded size."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of consecutive equal rows."""
    return expand_runs(np.diff(run_starts(*columns), append=len(columns[0])))[1]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, using O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def split_by_weight(weights: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges whose total weight, excluding the last item, is below ``budget``."""
    return pairwise(
        [*run_starts(sizes_to_offsets(weights)[:-1] // budget).tolist(), len(weights)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices containing about ``size`` bytes of text each. Individual texts are never split."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_by_weight(byte_lengths, size):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slice_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``target_rows`` rows without splitting a group. Input must be sorted by ``key``."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = np.append(run_starts(batch[key].to_numpy()), len(batch))
        slices = [
            batch[bounds[start] : bounds[stop]]
            for start, stop in split_by_weight(np.diff(bounds), target_rows)
        ]
        yield from slices[:-1]
        pending = slices[-1:]
    yield from pending


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_distinct_positions(
    group_ids: np.ndarray, positions: np.ndarray
) -> pa.ListArray:
    """Return the sorted distinct positions of each group present in the input, ordered by group ID."""
    packed = np.sort((group_ids << 32) + positions)
    packed = packed[run_starts(packed)]
    return list_array(
        np.append(run_starts(packed >> 32), len(packed)), packed.astype(np.int32)
    )


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and flattened values of a numeric list array."""
    return (
        sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten().to_numpy(),
    )


def with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({**dict(zip(batch.schema.names, batch.columns)), **columns})
