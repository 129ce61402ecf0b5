import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablegate.llm.kernels.prefix_free import (
    find_triggers,
    sort_suffixes,
    trigger_width,
)
from tablegate.llm.queries import repeated_bytes
from tablegate.llm.suffix_dedup import remove_repeated_substrings
from tablegate.sources.datasets import read_table
from tests.helpers import collect_sorted_rows
from tests.llm.texts import documents, text, with_conflicting_columns


def brute_force_suffix_dedup(
    texts: list[str | None], length: int
) -> list[tuple[int, bytes]]:
    """Return the number of removed spans and the remaining bytes for each text."""
    encoded = [(body or "").encode() for body in texts]
    counts = Counter(
        hash(body[pos : pos + length])
        for body in encoded
        for pos in range(len(body) - length + 1)
    )
    results = []
    for body in encoded:
        removed_mask = bytearray(len(body))
        for pos in range(len(body) - length + 1):
            if counts[hash(body[pos : pos + length])] > 1:
                removed_mask[pos : pos + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(body, removed_mask) if not is_removed
        )
        results.append(
            (sum(is_removed for is_removed, _ in groupby(removed_mask)), remaining)
        )
    return results


def collect_dedup_results(result_df) -> list[tuple[int, bytes]]:
    return [
        row[1:]
        for row in collect_sorted_rows(
            result_df.selectExpr("doc_id", "size(removed)", "kept")
        )
    ]


@given(
    st.lists(st.text("ab", min_size=16, max_size=60), min_size=1, max_size=5),
    st.sampled_from([4, 9, 16]),
)
def test_prefix_free_parsing_sorts_suffixes_lexicographically(texts, depth):
    excerpts = []
    for body in map(str.encode, texts):
        triggers = find_triggers([body], trigger_width(depth))[1].tolist()
        candidates = [
            body[prev_pos + 1 : pos + depth]
            for prev_pos, pos in zip([-1, *triggers], triggers)
        ]
        excerpts += [excerpt for excerpt in candidates if len(excerpt) >= depth]
    order = sort_suffixes(excerpts, depth)
    suffixes = [
        excerpts[excerpt_idx][offset:]
        for excerpt_idx, offset in zip(order.excerpt, order.offset)
    ]
    assert len(suffixes) == sum(len(body) - depth + 1 for body in texts)
    assert suffixes == sorted(suffixes)
    assert order.ties.tolist() == [
        a[:depth] == b[:depth] for a, b in zip([b"", *suffixes], suffixes)
    ]


@pytest.mark.parametrize(
    ("length", "max_bucket_bytes"),
    [(13, 1 << 20), (13, 200), (400, 1 << 20), (400, 1500)],
)
def test_removal_matches_brute_force(any_size, length, max_bucket_bytes):
    rng = random.Random(length)
    source_text = text(0, length)

    def make_random_text() -> str:
        starts = [rng.randrange(len(source_text)) for _ in range(3)]
        fragments = [
            source_text[start : start + rng.randint(length - 30, length + 30)]
            for start in starts
        ]
        return "".join(
            fragment + "".join(rng.choices("ab", k=rng.randint(0, 2 * length)))
            for fragment in fragments
        )

    texts = [make_random_text() for _ in range(40)] + [
        "z" * length,
        "y" * (length + 1),
        "la " * length,
        None,
        "",
    ]
    result_df = remove_repeated_substrings(
        documents(any_size, texts), length, max_bucket_bytes
    )
    assert collect_dedup_results(result_df) == brute_force_suffix_dedup(texts, length)


def test_ignores_repeats_below_min_length_or_spanning_document_boundaries(spark):
    digits = "".join(random.Random(3).choices("0123456789", k=1400))
    below_min = digits[:399]
    at_min = digits[400:800]
    split_text = digits[800:]
    texts = [
        f"a{below_min}b",
        f"c{below_min}d",
        f"e{at_min}f",
        f"g{at_min}",
        split_text,
        split_text[:300],
        split_text[300:],
    ]
    actual = [
        body.decode()
        for _, body in collect_dedup_results(
            remove_repeated_substrings(documents(spark, texts).coalesce(1))
        )
    ]
    assert actual == [*texts[:2], "ef", "g", *texts[4:]]


def test_sample_corpus_matches_brute_force(spark, small_data):
    texts = [
        body
        for _, body in collect_sorted_rows(
            read_table(spark, small_data, "documents"), "doc_id", "text"
        )
    ]
    expected = [
        (
            doc_id,
            len(body.encode()),
            len(body.encode()) - len(remaining),
            num_spans,
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (body, (num_spans, remaining)) in enumerate(
            zip(texts, brute_force_suffix_dedup(texts, 400))
        )
    ]
    assert collect_sorted_rows(repeated_bytes(spark, small_data)) == expected


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(spark):
    duplicate_text = text(1, 100)
    unique_text = text(2, 100)
    long_text = text(3, 300_000)
    texts = [
        duplicate_text,
        duplicate_text,
        unique_text,
        None,
        f"<{long_text}>",
        long_text,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, 1, 2, None, None])
    )
    actual = collect_sorted_rows(remove_repeated_substrings(docs_df), "doc_id", "kept")
    assert actual == [
        (None, b""),
        (None, b"<>"),
        (1, b""),
        (1, b""),
        (1, unique_text.encode()),
        (2, b""),
    ]
    assert remove_repeated_substrings(docs_df.limit(0)).isEmpty()
    assert collect_sorted_rows(
        remove_repeated_substrings(documents(spark, ["", None])), "n_bytes"
    ) == [(0,), (0,)]
