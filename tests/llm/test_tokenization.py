import struct
from hashlib import sha256
from unittest import mock

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablegate.llm.kernels import prefix_bpe
from tablegate.llm.kernels.pieces import (
    LETTER,
    NUMBER,
    SPLIT_PATTERN,
    WHITE,
    character_classes,
    pretokenize,
)
from tablegate.llm.kernels.prefix_bpe import PrefixEncoder
from tablegate.llm.length_histogram import (
    length_histogram,
    length_quantiles,
    token_length_histogram,
    truncation_totals,
)
from tablegate.llm.queries import VOCABULARY_FILE, token_lengths, token_round_trip
from tablegate.llm.tokenization import (
    apply_edits,
    decode_token_ids,
    encode_documents,
    build_prefix_tables,
    read_vocabulary,
)
from tablegate.sources.datasets import read_table
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import documents, text, with_conflicting_columns

CHAR_CLASSES = character_classes()
EDGE_CASE_TEXT = st.text("aets'lrv \u3000\xa0\n\t\x1c\x85 0½.é漢😀<|>", max_size=40)


def make_reference_encoder(tokens: list[bytes]) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokens():
    return read_vocabulary(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encode(tokens):
    return make_reference_encoder(tokens).encode_ordinary


@pytest.fixture(scope="module")
def encoder(tokens):
    return PrefixEncoder(tokens, CHAR_CLASSES)


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def encode_text(encoder: PrefixEncoder, body: str) -> list[int]:
    return (
        encoder.encode_pieces(pretokenize([body], CHAR_CLASSES)[0])
        .flatten()
        .to_pylist()
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(EDGE_CASE_TEXT | st.text("'sle \n\0", max_size=8), min_size=1, max_size=4)
)
def test_pretokenize_matches_split_regex(texts):
    expected = [regex.findall(SPLIT_PATTERN, body) for body in texts]
    pieces, counts = pretokenize(texts, CHAR_CLASSES)
    assert [piece.decode() for piece in pieces.to_pylist()] == sum(expected, [])
    assert counts.tolist() == list(map(len, expected))


@settings(max_examples=1000, deadline=None)
@given(EDGE_CASE_TEXT | st.text(st.characters(exclude_categories=["Cs"])))
def test_encoding_matches_tiktoken(encoder, encode, body):
    assert encode_text(encoder, body) == encode(body)


def test_character_classes_match_tiktoken_for_every_code_point():
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")]:
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = matcher.decode(matcher.encode_ordinary(all_chars))
        assert (CHAR_CLASSES == char_class).nonzero()[0].tolist() == list(
            map(ord, matched_chars)
        )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab ", max_size=30),
)
def test_encoding_matches_reference_bpe_for_arbitrary_merge_ranks(merges, body):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    assert encode_text(
        PrefixEncoder(vocabulary, CHAR_CLASSES), body
    ) == make_reference_encoder(vocabulary).encode_ordinary(body)


@settings(max_examples=1000, deadline=None)
@given(EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT)
def test_incremental_prefix_table_update_matches_full_rebuild(
    encoder, encode, prefix, old, new, suffix
):
    body = prefix + old + suffix
    edited_table = encoder.edited_table(
        body, encoder.table(body), len(prefix), len(prefix + old), new
    )
    assert edited_table == encoder.table(prefix + new + suffix)
    assert encoder.ids(edited_table) == encode(prefix + new + suffix)


def test_edit_does_not_read_unaffected_prefix_table_entries(encoder):
    body = "left alone, then edited, then left alone"
    edited_table = encoder.edited_table(
        body, [None] * 16 + encoder.table(body)[16:24] + [None] * 16, 19, 20, "XY"
    )
    assert [token is None for token in edited_table] == [True] * 16 + [False] * 9 + [
        True
    ] * 16


def test_cache_eviction_does_not_change_encoding(encoder, encode):
    with mock.patch.object(prefix_bpe, "MAX_REMEMBERED", 10):
        assert all(
            encode_text(encoder, text(seed, 50)) == encode(text(seed, 50))
            for seed in range(5)
        )


def test_sample_corpus_round_trips(spark, small_data, encode):
    expected = [
        (
            doc_id,
            len(token_ids := encode(body)),
            sha256(pack_token_ids(token_ids)).hexdigest(),
            sha256(body.encode()).hexdigest(),
        )
        for doc_id, body in collect_sorted_rows(
            read_table(spark, small_data, "documents"), "doc_id", "text"
        )
    ]
    assert collect_sorted_rows(token_round_trip(spark, small_data)) == expected
    assert token_lengths(spark, small_data).first().total_tokens == sum(
        row[1] for row in expected
    )


def test_apply_edits_handles_appends_and_replacements(spark, tokens, encode):
    prefix_tables_df = build_prefix_tables(
        documents(spark, ["unbeliev", "it is here", None, "same"]), tokens
    )
    schema = "doc_id bigint, start int, stop int, replacement string"
    edits_df = make_df(
        spark, schema, (0, None, None, "able"), (1, 2, 4, "'"), (2, 9, 99, "new")
    )
    actual = collect_sorted_rows(
        apply_edits(prefix_tables_df.join(edits_df, "doc_id", "left"), tokens),
        "doc_id",
        "text",
        "token_ids",
    )
    assert actual == [
        (doc_id, body, encode(body))
        for doc_id, body in enumerate(["unbelievable", "it's here", "new", "same"])
    ]


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(
    spark, tokens
):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "<|endoftext|>",
        "a" * 300_000,
        " " * 1_200_000 + "x",
        text(1, 100_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[None, 1, 2, 2, 3, 4, 5])
    )
    decoded_df = encode_documents(docs_df, tokens).select(
        "doc_id", decode_token_ids(spark, col("token_ids"), tokens)
    )
    assert [body for _, body in collect_sorted_rows(decoded_df)] == [
        (body or "").encode() for body in texts
    ]
    histogram_df = token_length_histogram(
        docs_df.where("n_chars IS NULL OR n_chars < 99"), tokens
    )
    assert collect_sorted_rows(histogram_df, "n_tokens", "n_docs") == [(0, 2), (7, 2)]
    assert token_length_histogram(docs_df.limit(0), tokens).isEmpty()


def test_histogram_gives_exact_truncation_totals_and_quantiles(spark):
    lengths = [0, 0, 3, 3, 3, 10, 1023, 1024, 5000, 5000]
    histogram_df = length_histogram(
        make_df(spark, "n int", (None,), *((n,) for n in lengths[1:])), col("n")
    )
    assert collect_sorted_rows(
        histogram_df, "n_tokens", "docs_at_least", "quantile", "truncated_tokens"
    ) == [
        (
            length,
            sum(n >= length for n in lengths),
            sum(n <= length for n in lengths) / 10,
            sum(min(n, length) for n in lengths),
        )
        for length in sorted(set(lengths))
    ]
    limits = [0, 1, 3, 4, 1023, 1024, 2048, 5000, 9999]
    assert collect_sorted_rows(truncation_totals(histogram_df, limits)) == [
        (
            limit,
            sum(min(n, limit) for n in lengths),
            sum(max(n - limit, 0) for n in lengths),
            sum(n > limit for n in lengths),
        )
        for limit in limits
    ]
    quantiles_df = length_quantiles(histogram_df, [0, 0.5, 0.51, 0.7, 1])
    assert collect_sorted_rows(quantiles_df) == [
        (0, 0),
        (0.5, 3),
        (0.51, 10),
        (0.7, 1023),
        (1, 5000),
    ]
