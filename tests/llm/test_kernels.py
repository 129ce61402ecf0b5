import re
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tablegate.llm.kernels import alignment
from tablegate.llm.kernels.arrays import slice_batches, sliding_min, slice_by_group
from tablegate.llm.kernels.words import split_words


@given(st.lists(st.text("aAbé\0 \n\t\xa0", max_size=40), min_size=1, max_size=6))
def test_word_hashes_match_iff_lowercased_words_match(texts):
    encoded = [text.encode() for text in texts]
    words = split_words(encoded)
    tokens = [
        encoded[text_index][start:stop].lower()
        for text_index, start, stop in zip(words.text, words.starts, words.stops)
    ]
    assert tokens == [
        word for text in encoded for word in re.findall(rb"[^ \t-\r]+", text.lower())
    ]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_min_matches_brute_force(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_min(np.array(values), width).tolist() == expected


@given(
    st.text("abc", max_size=25),
    st.text("abcd", max_size=25),
    st.sampled_from([4, 1 << 20]),
)
def test_common_blocks_form_longest_common_subsequence(first, second, table_bits):
    lcs_lengths = [0] * (len(second) + 1)
    for first_char in first:
        prev_lengths = lcs_lengths.copy()
        for j, second_char in enumerate(second):
            lcs_lengths[j + 1] = (
                prev_lengths[j] + 1
                if first_char == second_char
                else max(prev_lengths[j + 1], lcs_lengths[j])
            )
    with mock.patch.object(alignment, "MAX_TABLE_BITS", table_bits):
        pairs = [
            (x + n, y + n)
            for x, y, size in alignment.common_blocks(first, second)
            for n in range(size)
        ]
    assert len(pairs) == lcs_lengths[-1]
    assert all(first[x] == second[y] for x, y in pairs)
    assert all(
        x < next_x and y < next_y for (x, y), (next_x, next_y) in zip(pairs, pairs[1:])
    )


def test_slice_batches_limits_size_and_preserves_rows():
    batch = pa.record_batch({"text": [b"x" * 600_000] * 5 + [None]})
    assert [len(chunk) for chunk in slice_batches([batch, batch[:0]])] == [2, 2, 2]


def test_slice_by_group_keeps_groups_intact_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3, 4], [5])
    ]
    assert [
        chunk["key"].to_pylist() for chunk in slice_by_group(batches, "key", 2)
    ] == [[1, 1], [2, 2, 2, 2], [3, 4], [5]]
