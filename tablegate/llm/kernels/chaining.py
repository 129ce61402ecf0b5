"""Collinear chaining and alignment for finding near-duplicate passages between two texts."""

from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from tablegate.llm.kernels.alignment import Block, common_blocks

# X-drop limit: an alignment ends once its score drops by the cost of this many edits, so it never spans longer gaps.
MAX_EDIT_RUN = 8
# Chains with at most this many anchors are mostly spurious, so it is worth prefiltering them before aligning.
FEW_ANCHORS = 8

# Positions of a shared seed in the later (target) text and the earlier (source) text.
Anchor = tuple[int, int]


class Passage(NamedTuple):
    start: int
    stop: int
    source_start: int
    identity: float


class MaxFenwickTree:
    """A Fenwick tree for querying the maximum value stored below a given slot."""

    def __init__(self, slots: int, default):
        self.floor = default
        self.tree = [default] * (slots + 1)

    def put(self, slot: int, value) -> None:
        tree = self.tree
        node = slot + 1
        size = len(self.tree)
        while node < size and tree[node] < value:
            tree[node] = value
            node += node & -node

    def below(self, slot: int):
        tree, max_value = self.tree, self.floor
        while slot:
            if tree[slot] > max_value:
                max_value = tree[slot]
            slot &= slot - 1
        return max_value


def find_collinear_chains(
    anchors: Iterable[Anchor], max_gap: int
) -> Iterator[list[Anchor]]:
    """Partition anchors into chains that increase in both texts, highest score first, splitting at long gaps.

    Each anchor scores ``max_gap``, and each word between two anchors in either text costs one. The gap cost
    separates into one term per anchor, so a sweep over one text needs only a prefix maximum over the other.
    """
    anchors = sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))
    if len(anchors) == 1:
        yield anchors
        return
    slots = {y: slot for slot, y in enumerate(sorted({y for _, y in anchors}))}
    tree = MaxFenwickTree(len(slots), 0)
    n_anchors = len(anchors)
    scores = []
    predecessors = []
    for index, (x, y) in enumerate(anchors):
        slot, cost = slots[y], x + y
        # Each tree value packs a position-adjusted score and its anchor index into one integer.
        adjusted_score, predecessor = divmod(tree.below(slot), n_anchors)
        if adjusted_score <= cost:
            adjusted_score, predecessor = cost, -1
        scores.append(max_gap + adjusted_score - cost)
        predecessors.append(predecessor)
        tree.put(slot, (max_gap + adjusted_score) * n_anchors + index)

    visited = {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain: list[Anchor] = []
        while index not in visited:
            x, y = anchors[index]
            if chain and (chain[-1][0] - x > max_gap or chain[-1][1] - y > max_gap):
                yield chain[::-1]
                chain = []
            chain.append((x, y))
            visited.add(index)
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def find_aligned_passages(
    target: list[int],
    source: list[int],
    chain: list[Anchor],
    margin: int,
    min_identity: float,
    min_words: int,
) -> Iterator[Passage]:
    """Yield the passages along a chain, extended by ``margin``, that meet the length and identity thresholds."""
    (x, y), (last_x, last_y) = chain[0], chain[-1]
    if len(chain) <= FEW_ANCHORS:
        if not _may_contain_passage(
            target[max(x - margin, 0) : last_x + margin],
            source,
            min_identity,
            min_words,
        ):
            return
    # Reverse the left margin so that it is aligned outwards from the chain, like the right margin.
    left_blocks = common_blocks(
        target[max(x - margin, 0) : x][::-1], source[max(y - margin, 0) : y][::-1]
    )
    blocks = [
        (x - rev_x - size, y - rev_y - size, size)
        for rev_x, rev_y, size in reversed(left_blocks)
    ]
    blocks += _blocks_along(
        target, source, [*chain, (last_x + margin, last_y + margin)]
    )
    first_unused = 0
    for first, last, identity in _max_scoring_segments(
        blocks, _edit_cost(min_identity)
    ):
        passage = _make_passage(blocks[first], blocks[last], identity)
        if passage.stop - passage.start >= min_words:
            yield from _find_suboptimal_passages(
                blocks[first_unused:first], min_identity, min_words
            )
            yield passage
            first_unused = last + 1
    yield from _find_suboptimal_passages(blocks[first_unused:], min_identity, min_words)


def _may_contain_passage(
    words: list[int], source: list[int], min_identity: float, min_words: int
) -> bool:
    """Check whether any window of at least ``min_words`` words reaches ``min_identity``, ignoring source order."""
    in_source = np.frombuffer(
        b"\0" + bytes(map(set(source).__contains__, words)), np.uint8
    )
    prefix_scores = (in_source - min_identity).cumsum()
    return (
        prefix_scores[min_words:] - np.minimum.accumulate(prefix_scores[:-min_words])
    ).max(initial=-1) > -1e-6


def _blocks_along(
    target: list[int], source: list[int], anchors: list[Anchor]
) -> list[Block]:
    """Return the matching blocks between consecutive anchors, merging adjacent spans that match exactly."""
    blocks, exact_length = [], 0
    for (x, y), (next_x, next_y) in pairwise(anchors):
        target_span = target[x:next_x]
        source_span = source[y:next_y]
        if target_span != source_span:
            blocks += common_blocks(target_span, source_span, x, y)
            exact_length = 0
        elif target_span:
            if exact_length:
                blocks.pop()
            blocks.append(
                (x - exact_length, y - exact_length, exact_length + len(target_span))
            )
            exact_length += len(target_span)
    return blocks


def _edit_cost(min_identity: float) -> float:
    return min_identity / (1 - min_identity)


def _make_passage(first_block: Block, last_block: Block, identity: float) -> Passage:
    return Passage(
        first_block[0], last_block[0] + last_block[2], first_block[1], identity
    )


def _max_scoring_segments(
    blocks: list[Block], edit_cost: float
) -> Iterator[tuple[int, int, float]]:
    """Yield block ranges with locally maximal scores. A match scores one; a positive total implies enough identity."""
    first = 0
    while first < len(blocks):
        matches, edits = blocks[first][2], 0
        best_score, last, identity = matches, first, 1.0
        for index in range(first + 1, len(blocks)):
            (x, y, size), (next_x, next_y, next_size) = blocks[index - 1], blocks[index]
            edits += max(next_x - x, next_y - y) - size
            if matches - edit_cost * edits < max(
                best_score - edit_cost * MAX_EDIT_RUN, 0
            ):
                break
            matches += next_size
            if matches - edit_cost * edits > best_score:
                best_score = matches - edit_cost * edits
                last = index
                identity = matches / (matches + edits)
        yield first, last, identity
        first = last + 1


def _find_suboptimal_passages(
    blocks: list[Block], min_identity: float, min_words: int
) -> Iterator[Passage]:
    """Yield passages that reach ``min_words`` only by including end blocks that lower their score, best first.

    Each end block must be at least as long as the adjacent gap, so spurious matches cannot pad a short quote.
    """
    if sum(size for _, _, size in blocks) < int(min_identity * min_words):
        return
    runs = _merge_adjacent_blocks(blocks)
    gaps = [
        max(next_x - x, next_y - y) - size
        for (x, y, size), (next_x, next_y, _) in pairwise(runs)
    ]
    cum_matches = [0, *accumulate(size for _, _, size in runs)]
    cum_edits = [0, *accumulate(gaps)]
    candidates, used_runs = [], set()
    for first, gap in enumerate(gaps):
        if runs[first][2] < gap:
            continue
        for last in range(first + 1, len(runs)):
            if (
                gaps[last - 1] > MAX_EDIT_RUN
                or runs[last][0] - runs[first][0] > 2 * min_words
            ):
                break
            matches = cum_matches[last + 1] - cum_matches[first]
            edits = cum_edits[last] - cum_edits[first]
            passage = _make_passage(
                runs[first], runs[last], matches / (matches + edits)
            )
            meets_thresholds = (
                passage.stop - passage.start >= min_words
                and passage.identity >= min_identity
            )
            if meets_thresholds and runs[last][2] >= gaps[last - 1]:
                candidates.append(
                    (matches - _edit_cost(min_identity) * edits, first, last, passage)
                )
    for _, first, last, passage in sorted(candidates, reverse=True):
        if used_runs.isdisjoint(range(first, last + 1)):
            used_runs.update(range(first, last + 1))
            yield passage


def _merge_adjacent_blocks(blocks: list[Block]) -> list[Block]:
    """Merge blocks that are contiguous in both texts."""
    merged: list[Block] = []
    for x, y, size in blocks:
        if merged and x - merged[-1][0] == y - merged[-1][1] == merged[-1][2]:
            merged[-1] = (*merged[-1][:2], merged[-1][2] + size)
        else:
            merged.append((x, y, size))
    return merged
