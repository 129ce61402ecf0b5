"""Minimizer-based seed selection and hashing of the word segments that each seed represents.

A segment is any sequence of consecutive words as long as the minimum passage length. Its seed is the minimizer of
its first few n-grams, so identical segments have their seed at the same offset, regardless of the surrounding text.
"""

from typing import NamedTuple

import numpy as np

from tablegate.llm.kernels.arrays import (
    sizes_to_offsets,
    positions_in_runs,
    split_by_weight,
    run_starts,
    sliding_min,
    expand_runs,
)
from tablegate.llm.kernels.words import Words

# Base of the polynomial hash. It is odd, so it is invertible modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15
WORDS_AT_ONCE = 1 << 17


class Seeds(NamedTuple):
    at: np.ndarray
    seed: np.ndarray
    # context hashes the words common to every segment with this seed; extent hashes all words of the seed's
    # segments in this text. Both are masked if the seed is too close to the end of its text for a full segment.
    context: np.ma.MaskedArray
    extent: np.ma.MaskedArray
    # Number of earlier occurrences of the same context in this text.
    repeat: np.ndarray


class RangeHasher:
    """Compute the polynomial hash of any range of an integer array in constant time."""

    def __init__(self, values: np.ndarray):
        scaled = values.astype(np.uint64) * np.cumprod(
            np.full(len(values), HASH_BASE, np.uint64)
        )
        self.running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scaled)])
        self.unscaling = np.cumprod(
            np.full(len(values) + 1, pow(HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (
            (self.running[stop] - self.running[start]) * self.unscaling[start]
        ).view(np.int64)


def find_seeds(
    words: Words, length: int, window_size: int, segment_length: int
) -> Seeds:
    """Select the minimizer of each sliding window of n-grams as a seed.

    Periodic text produces many duplicate seeds. Only one per window is kept, plus the first for each extent.
    """
    window_starts, minimizer_positions, hashes = _find_minimizers(
        words, length, window_size
    )
    first_windows = run_starts(minimizer_positions)
    positions = minimizer_positions[first_windows]
    seed_hashes = hashes[first_windows]
    start = window_starts[first_windows]
    text_ids = words.text[positions]
    hasher = RangeHasher(words.hashes)
    text_end = words.offsets[text_ids + 1]
    context = hasher.of(
        positions, np.minimum(positions + segment_length - window_size + 1, text_end)
    )
    extent = hasher.of(
        start,
        np.minimum(
            start
            + np.diff(first_windows, append=len(minimizer_positions))
            - 1
            + segment_length,
            text_end,
        ),
    )

    run_start = positions[
        np.arange(len(positions)) - positions_in_runs(text_ids, seed_hashes)
    ]
    is_truncated = start + segment_length > text_end
    keep_mask = (_count_prior_occurrences(text_ids, extent) == 0) & ~is_truncated
    keep_mask[run_starts(run_start, (positions - run_start) // window_size)] = True
    hashes32 = (
        np.ma.array(
            (hash64[keep_mask] >> 32).astype(np.int32), mask=is_truncated[keep_mask]
        )
        for hash64 in (context, extent)
    )
    return Seeds(
        positions[keep_mask],
        seed_hashes[keep_mask].view(np.int64),
        *hashes32,
        _count_prior_occurrences(text_ids[keep_mask], context[keep_mask])
    )


def hash_seed_segments(
    words: Words, seeds: np.ndarray, length: int, window_size: int, segment_length: int
) -> tuple[np.ndarray, ...]:
    """Return the seed position and segment hash for every segment whose seed position is in ``seeds``."""
    starts, minimizer_positions, _ = _find_minimizers(words, length, window_size)
    mask = np.isin(minimizer_positions, seeds) & (
        starts + segment_length <= words.offsets[words.text[starts] + 1]
    )
    return minimizer_positions[mask], RangeHasher(words.hashes).of(
        starts[mask], starts[mask] + segment_length
    )


def find_pairs_in_range(
    positions: np.ndarray, least: int, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of sorted ``positions`` that are between ``least`` and ``most`` apart, inclusive."""
    lower_bounds = positions.searchsorted(positions + least)
    left_indices, offsets = expand_runs(
        positions.searchsorted(positions + most, "right") - lower_bounds
    )
    return left_indices, lower_bounds[left_indices] + offsets


def find_matching_segments(
    target: np.ndarray,
    starts: np.ndarray,
    sources: list[np.ndarray],
    segment_length: int,
) -> list[list[int]]:
    """Match the target's segments at ``starts`` against the sources.

    Returns enough matches to cover every matching segment, each as ``[target start, source index, source start]``.
    """
    if len(starts):
        starts = starts[
            sliding_min(_may_occur_in_sources(target, sources), segment_length)[starts]
        ]
    if not len(starts):
        return []
    target_hashes, inverse = np.unique(
        RangeHasher(target).of(starts, starts + segment_length), return_inverse=True
    )
    locations = np.full((len(target_hashes), 2), -1)
    sizes = np.array([len(source) for source in sources])
    for batch_start, batch_stop in split_by_weight(sizes, WORDS_AT_ONCE):
        source_ids, source_starts = expand_runs(
            np.maximum(sizes[batch_start:batch_stop] - segment_length + 1, 0)
        )
        positions = (
            sizes_to_offsets(sizes[batch_start:batch_stop])[source_ids] + source_starts
        )
        source_hashes = RangeHasher(np.concatenate(sources[batch_start:batch_stop])).of(
            positions, positions + segment_length
        )
        slots = np.minimum(
            target_hashes.searchsorted(source_hashes), len(target_hashes) - 1
        )
        hits = np.flatnonzero(target_hashes[slots] == source_hashes)
        hits = hits[np.unique(slots[hits], return_index=True)[1]]
        locations[slots[hits]] = np.column_stack(
            [batch_start + source_ids[hits], source_starts[hits]]
        )
    matches = np.column_stack([starts, locations[inverse]])[locations[inverse, 0] >= 0]
    run_offsets = positions_in_runs(matches[:, 0] - np.arange(len(matches)))
    return matches[
        (run_offsets % segment_length == 0) | (np.diff(run_offsets, append=0) <= 0)
    ].tolist()


def _may_occur_in_sources(words: np.ndarray, sources: list[np.ndarray]) -> np.ndarray:
    """Return a mask of the words whose low 16 bits match those of any source word."""
    is_present = np.zeros(1 << 16, bool)
    is_present[np.concatenate(sources, dtype=np.uint16, casting="unsafe")] = True
    return is_present[words.astype(np.uint16)]


def _find_minimizers(
    words: Words, length: int, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram window's start position and its minimizer's position and hash. Ties go to the leftmost."""
    positions, hashes = words.grams(range(length))
    text_ids = words.text[positions]
    window_mins = sliding_min(
        hashes >> 32 << 32 | np.arange(len(positions), dtype=np.uint64), window_size
    )
    valid_windows = np.flatnonzero(
        text_ids[: len(window_mins)] == text_ids[window_size - 1 :]
    )
    min_indices = window_mins[valid_windows].astype(np.uint32)
    return positions[valid_windows], positions[min_indices], hashes[min_indices]


def _count_prior_occurrences(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    counts = np.empty(len(values), np.int32)
    counts[order] = positions_in_runs(values[order], text[order])
    return counts
