"""Split texts into passages and extract language-independent features from each."""

import string
from collections.abc import Sequence

import numpy as np

from tablegate.llm.kernels.arrays import sizes_to_offsets, run_starts
from tablegate.llm.kernels.words import split_words

PASSAGE_WORDS = 64

# ASCII byte classes for the histogram. Other ASCII bytes share one class; non-ASCII bytes get one per sixteen values.
ASCII_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
N_BYTE_CLASSES = len(ASCII_CLASSES) + 1 + 8
N_WORD_LENGTH_BINS = 16
N_FEATURES = N_BYTE_CLASSES + N_WORD_LENGTH_BINS + 4


def _classify_byte(byte: int) -> int:
    fallback_class = len(ASCII_CLASSES) + max(byte // 16 - 7, 0)
    return next(
        (
            class_id
            for class_id, members in enumerate(ASCII_CLASSES)
            if chr(byte) in members
        ),
        fallback_class,
    )


BYTE_CLASS_TABLE = bytes(map(_classify_byte, range(256)))


def extract_passage_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the offsets of each text's passages.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text with no words still gets one.
    Features are square roots of proportions: each byte class, each word length, distinct words, consecutive
    duplicate words, trigrams seen earlier in the text, and passage length relative to ``PASSAGE_WORDS``.
    """
    words = split_words(texts)
    passages_per_text = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = sizes_to_offsets(passages_per_text)
    n_passages = passages_per_text.sum()
    word_positions = np.arange(len(words.text)) - words.offsets[words.text]
    passage_ids = (
        offsets[words.text]
        + word_positions * passages_per_text[words.text] // words.counts[words.text]
    )
    n_words = np.bincount(passage_ids, minlength=n_passages)

    text_offsets = sizes_to_offsets([len(text) for text in texts])
    first_words = run_starts(passage_ids)
    bounds = np.zeros(n_passages + 1, np.int64)
    bounds[passage_ids[first_words]] = (
        text_offsets[words.text[first_words]] + words.starts[first_words]
    )
    bounds[offsets] = text_offsets
    byte_classes = np.frombuffer(b"".join(texts).translate(BYTE_CLASS_TABLE), np.uint8)
    n_bytes = np.diff(bounds)
    byte_counts = _bincount_2d(
        np.repeat(np.arange(n_passages) * N_BYTE_CLASSES, n_bytes) + byte_classes,
        n_passages,
        N_BYTE_CLASSES,
    )
    length_bins = np.minimum(words.stops - words.starts, N_WORD_LENGTH_BINS) - 1

    trigram_starts, trigrams = words.grams(range(3))
    consecutive_duplicates = (
        np.flatnonzero(
            (words.hashes[1:] == words.hashes[:-1]) & (word_positions[1:] > 0)
        )
        + 1
    )
    word_counts = np.column_stack(
        [
            _bincount_2d(
                passage_ids * N_WORD_LENGTH_BINS + length_bins,
                n_passages,
                N_WORD_LENGTH_BINS,
            ),
            n_words
            - np.bincount(
                passage_ids[_is_duplicate_in_group(words.hashes, passage_ids)],
                minlength=n_passages,
            ),
            np.bincount(passage_ids[consecutive_duplicates], minlength=n_passages),
            np.bincount(
                passage_ids[
                    trigram_starts[
                        _is_duplicate_in_group(trigrams, words.text[trigram_starts])
                    ]
                ],
                minlength=n_passages,
            ),
        ]
    )
    proportions = [
        byte_counts / np.maximum(n_bytes, 1)[:, None],
        word_counts / np.maximum(n_words, 1)[:, None],
    ]
    return (
        np.sqrt(
            np.column_stack([*proportions, n_words / PASSAGE_WORDS]), dtype=np.float32
        ),
        offsets,
    )


def _bincount_2d(flat_indices: np.ndarray, n_rows: int, n_columns: int) -> np.ndarray:
    return np.bincount(flat_indices, minlength=n_rows * n_columns).reshape(
        n_rows, n_columns
    )


def _is_duplicate_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose hash already appeared earlier in the same group."""
    keys = hashes + group_ids.astype(np.uint64)
    order = np.argsort(keys)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.minimum.reduceat(order, run_starts(keys[order]))] = False
    return is_duplicate
