"""Byte-level BPE over a corpus: encoding, decoding, and incremental re-encoding after appends and edits.

No operation shuffles. The vocabulary is broadcast, and each task deduplicates pieces per batch before encoding them.
"""

import base64
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
)

from tablegate.llm.corpus import doc_id, limit_arrow_batch_size
from tablegate.llm.kernels.arrays import (
    list_array,
    unpack_list_array,
    sizes_to_offsets,
    slice_batches,
    with_columns,
)
from tablegate.llm.kernels.pieces import character_classes, pretokenize
from tablegate.llm.kernels.prefix_bpe import PrefixEncoder

MAX_VOCABULARY_BYTES = 1 << 26
# Bytes of text whose pieces are deduplicated and encoded together.
DICTIONARY_BYTES = 8 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_vocabulary(name: str, folder: str | None = None) -> list[bytes]:
    """Read the tokens of a rank file in rank order. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    file = Path(folder or os.environ["TOKENIZER_DIR"], name)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to broadcast")
    lines = (line.split() for line in file.read_bytes().splitlines() if line)
    by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if (
        by_rank.keys() != set(range(len(by_rank)))
        or sum(len(token) == 1 for token in set(by_rank.values())) < 256
    ):
        raise ValueError(
            f"{file} must rank its tokens from 0 without gaps, and have one for every byte"
        )
    return [by_rank[rank] for rank in range(len(by_rank))]


def encode_documents(docs: DataFrame, tokens: Sequence[bytes]) -> DataFrame:
    """Return each document's ``doc_id`` and the ``token_ids`` of its full text, without special tokens.

    Null or empty text yields no tokens, and invalid UTF-8 bytes are treated as the replacement character.
    Runtime is linear in text length, even for a single long word. Tied merges are applied leftmost first.
    Document IDs are passed through, so null IDs and duplicate rows are allowed. Other columns are ignored, and
    empty input yields empty output.
    """
    return _map_with_vocabulary(
        docs.select(doc_id(), _to_valid_utf8("text")),
        _encode_batches,
        tokens,
        "token_ids array<int>",
    )


def count_tokens(docs: DataFrame, tokens: Sequence[bytes]) -> DataFrame:
    """Like :func:`encode_documents`, but return each document's token count ``n_tokens`` instead of its token IDs."""
    return _map_with_vocabulary(
        docs.select(doc_id(), _to_valid_utf8("text")), _count, tokens, "n_tokens bigint"
    )


def decode_token_ids(
    spark: SparkSession, ids: Column, tokens: Sequence[bytes]
) -> Column:
    """Decode an array of token IDs to bytes. A null array yields empty bytes, and an unknown ID fails the job."""
    vocabulary = spark.sparkContext.broadcast(pa.array(tokens, pa.binary()))

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        offsets, values = unpack_list_array(id_lists)
        return pc.binary_join(list_array(offsets, vocabulary.value.take(values)), b"")

    return decode(ids)


def pack_token_ids(ids: Column) -> Column:
    """Pack an array of token IDs as little-endian uint32 values, the format that training data loaders memory-map."""

    @arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        offsets, values = unpack_list_array(id_lists)
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(values.astype("<u4")),
        ]
        return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)

    return pack(ids)


def build_prefix_tables(docs: DataFrame, tokens: Sequence[bytes]) -> DataFrame:
    """Like :func:`encode_documents`, but also return the ``text`` and ``last_tokens`` that :func:`apply_edits` needs."""
    empty_columns = [
        lit("").alias("text"),
        array().alias("last_tokens"),
        lit(0).alias("start"),
        lit(0).alias("stop"),
    ]
    return apply_edits(
        docs.select(doc_id(), *empty_columns, col("text").alias("replacement")), tokens
    )


def apply_edits(prefix_tables: DataFrame, tokens: Sequence[bytes]) -> DataFrame:
    """Replace the characters in [``start``, ``stop``) with ``replacement`` in rows from :func:`build_prefix_tables`.

    The result matches a full re-encode of the new text, but only the words at the edit are encoded. Positions are
    zero-based and clamped to the text bounds. A null ``start`` appends, a null ``stop`` inserts, and a null
    ``replacement`` is treated as empty, so a row with all three null is returned unchanged.
    """
    text_length = length(_to_valid_utf8("text"))
    start = least(greatest(coalesce("start", text_length), lit(0)), text_length)
    stop = least(greatest("stop", start), text_length)
    last_tokens = col("last_tokens").cast("array<int>")
    edit_range = [start.alias("start"), stop.alias("stop")]
    edits = prefix_tables.select(
        doc_id(),
        _to_valid_utf8("text"),
        last_tokens,
        *edit_range,
        _to_valid_utf8("replacement"),
    )
    return _map_with_vocabulary(
        edits,
        _apply_batch_edits,
        tokens,
        "text string, last_tokens array<int>, token_ids array<int>",
    )


def _to_valid_utf8(column: str) -> Column:
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def _map_with_vocabulary(
    df: DataFrame, map_fn: Callable, tokens: Sequence[bytes], columns_ddl: str
) -> DataFrame:
    limit_arrow_batch_size(df.sparkSession)
    vocabulary = df.sparkSession.sparkContext.broadcast((tokens, character_classes()))
    return df.mapInArrow(
        partial(map_fn, vocabulary=vocabulary), f"doc_id bigint, {columns_ddl}"
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    for docs, doc_offsets, piece_indices, encodings in _encode_pieces(
        batches, vocabulary
    ):
        offsets, ids = unpack_list_array(encodings.take(piece_indices))
        yield with_columns(docs, token_ids=list_array(offsets[doc_offsets], ids))


def _count(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    for docs, doc_offsets, piece_indices, encodings in _encode_pieces(
        batches, vocabulary
    ):
        offsets = sizes_to_offsets(
            encodings.value_lengths().take(piece_indices).to_numpy()
        )
        yield with_columns(docs, n_tokens=np.diff(offsets[doc_offsets]))


def _encode_pieces(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Array, pa.ListArray]]:
    """Yield per slice: document IDs, their piece offsets, the pieces' dictionary indices, and each entry's token IDs."""
    encoder = None
    for batch in slice_batches(batches, size=DICTIONARY_BYTES):
        encoder, slices = encoder or PrefixEncoder(*vocabulary.value), list(
            slice_batches([batch])
        )
        pieces, counts = zip(
            *(
                pretokenize(part["text"].to_pylist(), encoder.character_classes)
                for part in slices
            )
        )
        dict_array = pa.concat_arrays(pieces).dictionary_encode()
        encodings = encoder.encode_pieces(dict_array.dictionary)
        for part, count, offset in zip(
            slices,
            counts,
            sizes_to_offsets([len(part_pieces) for part_pieces in pieces]),
        ):
            yield part.select(["doc_id"]), sizes_to_offsets(
                count
            ), dict_array.indices.slice(offset, count.sum()), encodings


def _apply_batch_edits(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    encoder = PrefixEncoder(*vocabulary.value)
    for batch in slice_batches(slice_batches(batches), "replacement"):
        texts, tables = [], []
        for _, text, table, start, stop, replacement in zip(
            *batch.to_pydict().values()
        ):
            texts.append(text[:start] + replacement + text[stop:])
            tables.append(
                encoder.edited_table(
                    text, table or encoder.table(text), start, stop, replacement
                )
            )
        yield with_columns(
            batch.select(["doc_id"]),
            text=pa.array(texts, pa.string()),
            last_tokens=pa.array(tables, TOKEN_IDS_TYPE),
            token_ids=pa.array(map(encoder.ids, tables), TOKEN_IDS_TYPE),
        )
