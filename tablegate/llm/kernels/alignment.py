"""Longest common subsequence (LCS) alignment of lines or words."""

from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate

# DP tables with more cells than this are split in two instead of being held in memory for traceback.
MAX_TABLE_BITS = 1 << 26

# A matching block: (start in the first sequence, start in the second sequence, length).
Block = tuple[int, int, int]


def common_prefix_length(first: Sequence, second: Sequence) -> int:
    """Return the length of the longest common prefix of two sequences."""
    min_length = min(len(first), len(second))
    if first[:min_length] == second[:min_length]:
        return min_length
    return next(i for i in range(min_length) if first[i] != second[i])


def common_blocks(
    first: Sequence[Hashable], second: Sequence[Hashable], x: int = 0, y: int = 0
) -> list[Block]:
    """Return a longest common subsequence as matching blocks, with positions offset by ``x`` and ``y``.

    DP table rows are stored as bit vectors (Crochemore et al., 2001), and large tables are split recursively
    (Hirschberg, 1975), so long sequences never need the full table in memory.
    """
    prefix_len = common_prefix_length(first, second)
    suffix_len = common_prefix_length(
        first[prefix_len:][::-1], second[prefix_len:][::-1]
    )
    left = first[prefix_len : len(first) - suffix_len]
    right = second[prefix_len : len(second) - suffix_len]
    if set(left).isdisjoint(right):
        middle = []
    elif len(left) * len(right) <= MAX_TABLE_BITS or len(left) == 1:
        middle = _traceback_blocks(left, right, x + prefix_len, y + prefix_len)
    else:
        middle = _hirschberg_blocks(left, right, x + prefix_len, y + prefix_len)
    blocks = [
        (x, y, prefix_len),
        *middle,
        (x + len(first) - suffix_len, y + len(second) - suffix_len, suffix_len),
    ]
    return [block for block in blocks if block[2]]


def _lcs_bit_rows(first: Sequence, second: Sequence) -> Iterator[int]:
    """Yield one DP row per prefix of ``first``. Bit j is 0 where ``second[j]`` increases the LCS length."""
    match_masks = dict.fromkeys(first, 0)
    for j, item in enumerate(second):
        if item in match_masks:
            match_masks[item] |= 1 << j
    row = all_ones = (1 << len(second)) - 1
    yield row
    for item in first:
        if matches := row & match_masks[item]:
            row = ((row + matches) | (row - matches)) & all_ones
        yield row


def _traceback_blocks(first: Sequence, second: Sequence, x: int, y: int) -> list[Block]:
    rows = list(_lcs_bit_rows(first, second))
    blocks = []
    i, j = len(first), len(second)
    while i and j:
        if first[i - 1] == second[j - 1]:
            i, j = i - 1, j - 1
            blocks.append((x + i, y + j, 1))
        elif rows[i] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
    return blocks[::-1]


def _hirschberg_blocks(
    first: Sequence, second: Sequence, x: int, y: int
) -> list[Block]:
    def lcs_lengths(left: Sequence, right: Sequence) -> list[int]:
        for row in _lcs_bit_rows(left, right):
            last_row = row
        return [
            0,
            *accumulate(bit == "0" for bit in reversed(f"{last_row:0{len(right)}b}")),
        ]

    mid = len(first) // 2
    forward = lcs_lengths(first[:mid], second)
    backward = lcs_lengths(first[mid:][::-1], second[::-1])[::-1]
    split = max(range(len(second) + 1), key=lambda j: forward[j] + backward[j])
    prefix_blocks = common_blocks(first[:mid], second[:split], x, y)
    return prefix_blocks + common_blocks(
        first[mid:], second[split:], x + mid, y + split
    )
