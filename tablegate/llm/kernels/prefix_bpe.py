"""Byte-pair encoding by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own bytes. So exactly
one of the tokens ending a prefix is compatible with the last token of the bytes before it, and that is the prefix's
last token. The last-token table therefore holds the encoding of every prefix, and appending only extends it.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablegate.llm.kernels.alignment import common_prefix_length
from tablegate.llm.kernels.arrays import list_array, sizes_to_offsets
from tablegate.llm.kernels.pieces import WHITE, pretokenize
from tablegate.llm.kernels.words import sliding_uint64

NO_TOKEN, NO_MERGE = -1, 1 << 29
# An encoder clears its cached token pairs and state transitions once they exceed this many entries (about 60 MB).
MAX_REMEMBERED = 1_000_000


class _MemoDict(dict):
    """A dict that computes and caches missing values. As a matcher state, it also lists the tokens ending there."""

    __slots__ = ("work_out", "endings")

    def __init__(self, compute: Callable, endings: Sequence = ()):
        self.work_out, self.endings = compute, endings

    def __missing__(self, key):
        self[key] = value = self.work_out(key)
        return value


class PrefixEncoder:
    """BPE encoder for a rank-ordered vocabulary, which must include every single-byte token."""

    def __init__(self, tokens: Sequence[bytes], character_classes: np.ndarray):
        self.tokens = tokens
        self.character_classes = character_classes
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.sizes = [len(token) for token in tokens]
        self.beginnings = {
            token[:size] for token in tokens for size in range(1, len(token) + 1)
        }
        self.histories = _MemoDict(self._history)
        self.may_follow = _MemoDict(
            lambda token: _MemoDict(partial(self._may_follow, token))
        )
        self.states = _MemoDict(self._state)
        self.remembered = 0

    def encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return each piece's token ids. Pieces are sorted so each reuses the prefix shared with the previous one."""
        order = pc.sort_indices(pieces).to_numpy()
        sorted_pieces = pieces.take(order).to_numpy(zero_copy_only=False).tolist()
        states = [self.states[b""]]
        last_tokens = [NO_TOKEN]
        reversed_ids = []
        ends = [0]
        for piece, prefix_length in zip(
            sorted_pieces, _adjacent_prefix_lengths(sorted_pieces).tolist()
        ):
            del states[prefix_length + 1 :], last_tokens[prefix_length + 1 :]
            self._extend(states, last_tokens, piece[prefix_length:])
            # A piece in the vocabulary encodes as that single token, even if no merge sequence produces it.
            token = self.ranks.get(piece, last_tokens[-1])
            end = len(piece)
            while end:
                reversed_ids.append(token)
                end -= self.sizes[token]
                token = last_tokens[end]
            ends.append(len(reversed_ids))
        encoded = list_array(
            len(reversed_ids) - np.array(ends[::-1]),
            np.array(reversed_ids[::-1], np.int32),
        )
        return encoded.take(np.argsort(order[::-1]))

    def table(self, text: str) -> list[int]:
        """Build the last-token table: for each byte, the last token of its piece's prefix ending at that byte."""
        return self.edited_table("", [], 0, 0, text)

    def edited_table(
        self, text: str, table: list[int], start: int, stop: int, replacement: str
    ) -> list[int]:
        """Return the table after replacing ``text[start:stop]``, re-encoding only the words the edit touches."""

        # No piece spans a transition from non-whitespace to whitespace, so the two sides can be split independently.
        def is_word_end(index: int) -> bool:
            return (
                self.character_classes[ord(text[index - 1])]
                != WHITE
                == self.character_classes[ord(text[index])]
            )

        def split_pieces(segment: str) -> list[bytes]:
            return pretokenize([segment], self.character_classes)[0].to_pylist()

        left = next(filter(is_word_end, range(start - 1, 0, -1)), 0)
        right = next(filter(is_word_end, range(stop + 1, len(text))), len(text))
        offset = len(text[:left].encode())
        head = table[:offset]
        tail = table[offset + len(text[left:right].encode()) :]
        old_pieces = chain(split_pieces(text[left:right]), repeat(b""))
        for piece, old_piece in zip(
            split_pieces(text[left:start] + replacement + text[stop:right]), old_pieces
        ):
            prefix_length = common_prefix_length(piece, old_piece[:-1])
            state = self.states[b""]
            for byte in piece[:prefix_length]:
                state = state[byte]
            last_tokens = [NO_TOKEN, *table[offset : offset + prefix_length]]
            self._extend([state], last_tokens, piece[prefix_length:])
            head += [*last_tokens[1:-1], self.ranks.get(piece, last_tokens[-1])]
            offset += len(old_piece)
        return head + tail

    def ids(self, table: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking from the end of a last-token table."""
        reversed_ids, end = [], len(table)
        while end:
            reversed_ids.append(token := table[end - 1])
            end -= self.sizes[token]
        return reversed_ids[::-1]

    def _extend(
        self, states: list[_MemoDict], last_tokens: list[int], suffix: bytes
    ) -> None:
        """Append the matcher state and the last token for each byte of a piece's remaining suffix."""
        if self.remembered > MAX_REMEMBERED:
            self.remembered = 0
            for cache in chain(self.states.values(), self.may_follow.values()):
                cache.clear()
        state = states[-1]
        for byte in suffix:
            states.append(state := state[byte])
            for token, prev_index, may_follow in state.endings:
                if may_follow[last_tokens[prev_index]]:
                    last_tokens.append(token)
                    break

    def _state(self, prefix: bytes) -> _MemoDict:
        """Build the Aho-Corasick state for ``prefix``, the longest suffix of the input that is a token prefix."""
        tokens = (
            self.ranks[prefix[start:]]
            for start in range(len(prefix))
            if prefix[start:] in self.ranks
        )
        endings = [
            (token, -self.sizes[token], self.may_follow[token]) for token in tokens
        ]
        return _MemoDict(partial(self._step, prefix), endings)

    def _step(self, prefix: bytes, byte: int) -> _MemoDict:
        self.remembered += 1
        prefix += bytes([byte])
        while prefix not in self.beginnings:
            prefix = prefix[1:]
        return self.states[prefix]

    def _history(self, token: int) -> list[tuple[int, bytes, bytes]]:
        """Return a token's merge history, lowest rank first: each merge's rank and the first and last parts before it.

        The history is empty if merging the token's bytes does not produce the token.
        """
        parts = [bytes([byte]) for byte in self.tokens[token]]
        history = []
        while True:
            ranks = [
                self.ranks.get(left + right, NO_MERGE)
                for left, right in pairwise(parts)
            ]
            history.append(
                (min_rank := min(ranks, default=NO_MERGE), parts[0], parts[-1])
            )
            if min_rank == NO_MERGE:
                return history if len(parts) == 1 else []
            index = ranks.index(min_rank)
            parts[index : index + 2] = [self.tokens[min_rank]]

    def _may_follow(self, token: int, prev_token: int) -> bool:
        """Check whether two adjacent tokens can both form without a merge across their boundary taking priority."""
        self.remembered += 1
        right_history = self.histories[token]
        if prev_token == NO_TOKEN or not right_history:
            return bool(right_history)
        left_history = self.histories[prev_token]
        i = 0
        j = 0
        while True:
            (left_rank, _, left_edge), (right_rank, right_edge, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self.ranks.get(left_edge + right_edge, NO_MERGE)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                j += 1
            elif left_rank < NO_MERGE:
                i += 1
            else:
                return True


def _adjacent_prefix_lengths(pieces: list[bytes]) -> np.ndarray:
    """Return the length of each piece's common prefix with the previous piece, capped at sixteen bytes."""
    sizes = np.fromiter(map(len, pieces), np.int64)
    starts = sizes_to_offsets(sizes)[:-1]
    windows = sliding_uint64(b"".join(pieces) + bytes(8))
    differences = (
        windows[starts[1:] + offset] ^ windows[starts[:-1] + offset]
        for offset in (0, 8)
    )
    first_lcp, second_lcp = (
        np.bitwise_count((bits & -bits) - 1) // 8 for bits in differences
    )
    return np.append(
        0,
        np.minimum(
            first_lcp + second_lcp * (first_lcp == 8), np.minimum(sizes[1:], sizes[:-1])
        ),
    )
