"""Utilities for half-open ranges of bytes or words."""

from collections.abc import Iterable

import pyarrow as pa

Span = tuple[int, int]

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result: list[Span] = []
    for start, stop in sorted(spans):
        if not result or start > result[-1][1]:
            result.append((start, stop))
        elif stop > result[-1][1]:
            result[-1] = (result[-1][0], stop)
    return result


def cut_out(text: bytes, spans: list[Span]) -> bytes:
    """Remove the given byte spans from ``text``. The spans must be sorted and non-overlapping."""
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
