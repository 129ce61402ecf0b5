"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on it."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tablegate.llm.kernels.arrays import (
    SLICE_BYTES,
    sizes_to_offsets,
    run_starts,
    sliding_min,
    expand_runs,
)
from tablegate.llm.kernels.words import sliding_uint64

HASH_FACTOR = 0x9E3779B97F4A7C15


class SuffixOrder(NamedTuple):
    """Suffixes in lexicographic order, each identified by its excerpt index and offset within that excerpt."""

    excerpt: np.ndarray
    offset: np.ndarray
    # Whether the suffix shares its first ``depth`` bytes with the previous suffix.
    ties: np.ndarray


def trigger_width(depth: int) -> int:
    """Return a trigger width that guarantees every string of ``depth`` bytes contains a complete trigger."""
    return depth // 2


def find_triggers(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and offset of every trigger, in order.

    A window of ``width`` bytes is a trigger if its minimum rolling hash occurs at the first or last position.
    Like the usual ``hash % p == 0`` test, this depends only on the window, which makes the parse prefix-free.
    Unlike that test, it cannot fail ``width`` times in a row, which bounds the phrase length.
    """
    data = b"".join(texts)
    bounds = sizes_to_offsets([len(text) for text in texts])
    chunk_starts = range(0, len(data) + 1, SLICE_BYTES)
    offsets = np.concatenate(
        [
            start
            + _find_trigger_offsets(
                data[start : start + SLICE_BYTES + width - 1], width
            )
            for start in chunk_starts
        ]
    )
    text_ids = np.searchsorted(bounds, offsets, "right") - 1
    in_bounds = offsets + width <= bounds[text_ids + 1]
    return text_ids[in_bounds], (offsets - bounds[text_ids])[in_bounds]


def _find_trigger_offsets(data: bytes, width: int) -> np.ndarray:
    hash_width = min(8, width // 2)
    last_hash_offset = width - hash_width
    windows = sliding_uint64(data) & ((1 << 8 * hash_width) - 1)
    hashes = ((windows * HASH_FACTOR) >> 32).astype(np.uint32)
    min_hashes = sliding_min(hashes, last_hash_offset + 1)
    offsets = np.flatnonzero(
        (min_hashes == hashes[: len(min_hashes)])
        | (min_hashes == hashes[last_hash_offset:])
    )
    return offsets[offsets + width <= len(data)]


def suffix_ranks(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of concatenated strings. Equal suffixes get the same rank.

    Generalizes prefix doubling: each pass packs as many consecutive prefix ranks as fit into an int64 and re-ranks.
    """
    string_ids, positions = expand_runs(sizes)
    remaining = sizes[string_ids] - positions
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < sizes.max():
        bits = int(ranks.max()).bit_length()
        packed = ranks.copy()
        for offset in range(prefix_length, prefix_length * (63 // bits), prefix_length):
            packed <<= bits
            packed[:-offset] |= ranks[offset:] * (remaining[:-offset] > offset)
        ranks = np.unique(packed, return_inverse=True)[1] + 1
        prefix_length = prefix_length * (63 // bits)
    return ranks


def sort_suffixes(excerpts: Sequence[bytes], depth: int) -> SuffixOrder:
    """Sort the suffixes of at least ``depth`` bytes, all of which must start in their excerpt's first phrase.

    Each suffix is a phrase suffix followed by a suffix of the parse. The phrase suffixes are prefix-free, so the
    dictionary's suffix array determines the order where they differ, and the parse's suffix array breaks ties.
    """
    width = trigger_width(depth)
    sizes = np.array([len(excerpt) for excerpt in excerpts])
    trigger_excerpts, triggers = find_triggers(excerpts, width)
    first_indices = run_starts(trigger_excerpts)
    phrase_stops = np.append(triggers[1:] + width, 0)
    phrase_stops[first_indices - 1] = sizes[trigger_excerpts[first_indices - 1]]

    first_phrases, first_phrase_ids = _build_phrase_dictionary(
        [
            text[: pos + width]
            for text, pos in zip(excerpts, triggers[first_indices].tolist())
        ]
    )
    first_phrase_sizes = np.array([len(phrase) for phrase in first_phrases])
    dictionary_ranks = suffix_ranks(
        np.frombuffer(b"".join(first_phrases), np.uint8), first_phrase_sizes
    )
    _, parse = _build_phrase_dictionary(
        [
            excerpts[i][start:stop]
            for i, start, stop in zip(
                trigger_excerpts.tolist(), triggers.tolist(), phrase_stops.tolist()
            )
        ]
    )
    parse_ranks = suffix_ranks(
        parse, np.diff(first_indices, append=len(trigger_excerpts))
    )[first_indices]

    excerpt_ids, offsets = expand_runs(sizes - depth + 1)
    phrase_suffix_ranks = dictionary_ranks[
        sizes_to_offsets(first_phrase_sizes)[first_phrase_ids[excerpt_ids]] + offsets
    ]
    order = np.argsort(phrase_suffix_ranks << 32 | parse_ranks[excerpt_ids])
    excerpt_ids = excerpt_ids[order]
    offsets = offsets[order]
    phrase_suffix_ranks = phrase_suffix_ranks[order]

    # Adjacent suffixes with equal phrase suffixes match up to the trigger, so compare their excerpts from there on.
    ties = np.append(False, phrase_suffix_ranks[1:] == phrase_suffix_ranks[:-1])
    tie_indices = np.flatnonzero(ties)
    tails = [
        text[pos : pos + depth].ljust(depth)
        for text, pos in zip(excerpts, triggers[first_indices].tolist())
    ]
    lcp_lengths = _common_prefix_lengths(
        tails, excerpt_ids[tie_indices - 1], excerpt_ids[tie_indices]
    )
    ties[tie_indices] = (
        triggers[first_indices][excerpt_ids[tie_indices]]
        - offsets[tie_indices]
        + lcp_lengths
        >= depth
    )
    return SuffixOrder(excerpt_ids, offsets, ties)


def _build_phrase_dictionary(phrases: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Return the sorted, distinct phrases and the rank of each input phrase among them."""
    distinct = sorted(set(phrases))
    ranks = {phrase: rank for rank, phrase in enumerate(distinct)}
    return distinct, np.array([ranks[phrase] for phrase in phrases])


def _common_prefix_lengths(
    strings: list[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of equal-length strings, comparing each distinct pair once."""
    byte_matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(len(strings), -1)
    unique_pairs, inverse = np.unique(left * len(strings) + right, return_inverse=True)
    mismatches = (
        byte_matrix[unique_pairs // len(strings)]
        != byte_matrix[unique_pairs % len(strings)]
    )
    return np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), byte_matrix.shape[1]
    )[inverse]
