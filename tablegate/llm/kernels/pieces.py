"""Vectorized pre-tokenization: split texts into the pieces that byte-level BPE encodes independently."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablegate.llm.kernels.arrays import sizes_to_offsets

# Pieces are the matches of this pattern, but are computed from character class transitions.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
OTHER, LETTER, NUMBER, WHITE = range(4)
SURROGATES = slice(0xD800, 0xE000)
# Arrow treats these control characters as whitespace, but the pattern does not.
INFORMATION_SEPARATORS = slice(0x1C, 0x20)


def character_classes() -> np.ndarray:
    """Return the character class of every code point, according to Arrow's Unicode tables."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), SURROGATES)
    data = code_points.tobytes().decode("utf-32-le").encode()
    offsets = pa.py_buffer(_character_starts(data + b"\0").astype(np.int32))
    characters = pa.StringArray.from_buffers(
        len(code_points), offsets, pa.py_buffer(data)
    )
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for class_id, predicate in [
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
        (WHITE, pc.utf8_is_space),
    ]:
        classes[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            class_id
        )
    classes[INFORMATION_SEPARATORS] = OTHER
    return classes


def pretokenize(
    texts: Sequence[str], classes: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the UTF-8 pieces of all texts in order, and the number of pieces per text."""
    joined = "".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer(f"{joined}\0\0\0".encode("utf-32-le"), "<u4")
    class_ids = classes.take(code_points)
    is_text_start = np.zeros(len(code_points), bool)
    is_piece_start = np.zeros(len(code_points), bool)
    is_text_start[text_offsets] = True
    is_piece_start[1:] = class_ids[1:] != class_ids[:-1]

    # The last whitespace character before other text starts a new piece, which includes that text if it is a space.
    is_last_whitespace = (
        (class_ids[:-1] == WHITE) & is_piece_start[1:] & ~is_text_start[1:]
    )
    is_piece_start[:-1] |= is_last_whitespace
    is_piece_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
    is_piece_start |= is_text_start

    apostrophes = np.flatnonzero(is_piece_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_piece_start[matches + 1], is_piece_start[matches + len(suffix) + 1] = (
            False,
            True,
        )

    data = f"{joined}\0".encode()
    starts = np.flatnonzero(is_piece_start)
    offsets = _character_starts(data)[starts].astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return pieces, np.diff(np.searchsorted(starts, text_offsets))


def _character_starts(data: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
