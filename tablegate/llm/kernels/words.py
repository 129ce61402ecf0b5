"""Vectorized word tokenization and hashing of words and n-grams for batches of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tablegate.llm.kernels.arrays import sizes_to_offsets, expand_runs

SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps every separator to a space."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


class Words(NamedTuple):
    """The words of a batch of texts, stored in flat arrays."""

    hashes: np.ndarray
    # The words of text i are at indices offsets[i]:offsets[i + 1].
    offsets: np.ndarray
    # Per word: the index of its text and its half-open byte range within that text.
    text: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def codes(self) -> np.ndarray:
        """Word hashes truncated to 32 bits, which is sufficient for pairwise word comparison."""
        return self.hashes.astype(np.int32)

    def grams(self, positions: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram with these relative word positions that fits in one text."""
        n_starts = max(len(self.hashes) - positions[-1], 0)
        ngram_hashes = np.zeros(n_starts, np.uint64)
        for position, weight in zip(positions, position_weights(np.array(positions))):
            ngram_hashes += self.hashes[position : position + n_starts] * weight
        valid_starts = np.flatnonzero(
            self.text[:n_starts] == self.text[positions[-1] :]
        )
        return valid_starts, ngram_hashes[valid_starts]


def position_weights(positions: np.ndarray) -> np.ndarray:
    """Return the odd multiplier applied to a word's hash at each n-gram position."""
    return mix64(positions.astype(np.uint64) + 1) | 1


def split_words(
    texts: Sequence[bytes], translation_table: bytes = WHITESPACE_TABLE
) -> Words:
    """Split UTF-8 texts into words, lowercasing ASCII letters."""
    data = b" ".join([b"", *texts, b""]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, stops = boundaries[::2], boundaries[1::2]
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    offsets = np.searchsorted(starts, text_starts)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return Words(
        _hash_ranges(data, starts, stops),
        offsets,
        text_ids,
        starts - text_starts[text_ids],
        stops - text_starts[text_ids],
    )


def _hash_ranges(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each byte range by summing the hashes of its 8-byte chunks, each mixed with the remaining length."""
    chunks = sliding_uint64(data)

    def hash_chunks(chunk_starts: np.ndarray, range_stops: np.ndarray) -> np.ndarray:
        remaining = (range_stops - chunk_starts).astype(np.uint64)
        return mix64(
            mix64(chunks[chunk_starts] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining
        )

    hashes = hash_chunks(starts, stops)
    word_indices, chunk_indices = expand_runs((stops - starts - 1) >> 3)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + 8 * (chunk_indices + 1), stops[word_indices]
        ),
    )
    return hashes
