"""Remove long byte strings that occur more than once in the corpus, using phrase-based suffix sorting.

A substring is a duplicate if the suffix starting with it shares that prefix with an adjacent suffix in sorted
order. Prefix-free parsing computes this order without creating a row per byte:

1. Split each text into phrases at trigger strings. A phrase's *excerpt* extends far enough to include the
   first ``min_bytes`` of every suffix that starts in the phrase.
2. Suffixes can match only if their phrases end in the same trigger. The sort is therefore partitioned into
   independent buckets, one per trigger, and the many single-phrase buckets are skipped.
3. Identical excerpts match in all their suffixes, so they are deduplicated before sorting. Repetitive text
   shrinks the most: a million copies of a page are sorted as one page.
4. Sort the remaining buckets using the suffix arrays of their dictionary and parse.

Identical excerpts are detected by two 64-bit fingerprints, one of the trigger and one of the excerpt.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    length,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tablegate.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    bloom_filter_join,
    select_keyed_texts,
    stored,
)
from tablegate.llm.kernels.arrays import (
    run_starts,
    slice_batches,
    slice_by_group,
    with_columns,
)
from tablegate.llm.kernels.prefix_free import (
    find_triggers,
    sort_suffixes,
    trigger_width,
)
from tablegate.llm.kernels.spans import SPANS_TYPE, cut_out, merged
from tablegate.operators.joins import spread_join
from tablegate.sources.workspace import materialize

SPAN_COLUMNS = [*DOC_KEY, "start", "stop"]
SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start bigint, stop bigint"
# Small buckets are sorted together, in batches of roughly this many excerpt bytes.
SORT_SLICE_BYTES = 1 << 17


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, max_bucket_bytes: int = 1 << 21
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans, and the ``kept`` bytes per document.

    A byte is removed if it is part of a substring of length ``min_bytes`` that also occurs at another position,
    in the same text or another. All occurrences are removed, including the first, so no tie-breaking is needed.
    ``kept`` is binary because a removal may split a multi-byte character. ``max_bucket_bytes`` limits how much
    one task sorts at a time and does not affect the result.

    Null texts are treated as empty, and long texts are parsed in full. Every row is a separate document
    regardless of its id, even a null one, so duplicate rows count as repeats of each other. Other columns are
    ignored, and empty input produces empty output.
    """
    if min_bytes < 4:
        raise ValueError("min_bytes must be at least 4")
    texts = select_keyed_texts(docs)
    spans = _find_repeated_spans(texts.drop("doc_id"), min_bytes, max_bucket_bytes)
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary"
    return (
        bloom_filter_join(texts, spans, "left")
        .drop(*DOC_KEY)
        .mapInArrow(_remove_spans, schema)
    )


@stored
def _find_repeated_spans(
    texts: DataFrame, depth: int, max_bucket_bytes: int
) -> DataFrame:
    """Return the ``starts`` and ``stops`` of the repeated spans for each text that has any. Spans may overlap."""
    schema = f"{SPAN_SCHEMA}, trigger bigint, excerpt bigint"
    parsed = materialize(
        texts.mapInArrow(partial(_parse_excerpts, depth=depth), schema)
    )
    phrases = parsed.where(col("trigger").isNotNull())
    buckets = (
        phrases.groupBy("trigger").count().where(col("count") > 1).select("trigger")
    )
    candidates = materialize(spread_join(phrases, buckets, ["trigger"]))

    distinct_excerpts = materialize(
        candidates.groupBy("trigger", "excerpt")
        .agg(count("*").alias("copies"), F.min(struct(*SPAN_COLUMNS)).alias("first"))
        .select("trigger", "excerpt", "copies", "first.*")
    )
    duplicates = distinct_excerpts.where(col("copies") > 1).select("trigger", "excerpt")
    excerpts = materialize(
        _select_excerpts_to_sort(texts, distinct_excerpts, max_bucket_bytes)
    )
    bucketed = (
        excerpts.where(~col("oversized"))
        .repartition("trigger")
        .sortWithinPartitions("trigger")
    )
    spans = (
        parsed.where(col("trigger").isNull())
        .select(*SPAN_COLUMNS)
        .unionByName(
            spread_join(candidates, duplicates, ["trigger", "excerpt"]).select(
                *SPAN_COLUMNS
            )
        )
        .unionByName(
            bucketed.mapInArrow(partial(_sort_buckets, depth=depth), SPAN_SCHEMA)
        )
        .unionByName(_find_oversized_bucket_spans(excerpts.where("oversized"), depth))
    )
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    return spans_by_doc.select(
        *DOC_KEY, col("spans.start").alias("starts"), col("spans.stop").alias("stops")
    )


def _select_excerpts_to_sort(
    texts: DataFrame, distinct_excerpts: DataFrame, max_bucket_bytes: int
) -> DataFrame:
    """Fetch the ``bytes`` of the distinct excerpts in each bucket that still has an unresolved excerpt."""
    unresolved_buckets = (
        distinct_excerpts.groupBy("trigger")
        .agg(
            ((count("*") > 1) & (F.min("copies") == 1)).alias("is_open"),
            (F.sum(col("stop") - col("start")) > max_bucket_bytes).alias("oversized"),
        )
        .where("is_open")
    )
    requests = (
        spread_join(distinct_excerpts, unresolved_buckets, ["trigger"])
        .groupBy(*DOC_KEY)
        .agg(
            collect_list(struct("trigger", "oversized", "start", "stop")).alias(
                "wanted"
            )
        )
    )
    schema = f"{DOC_KEY_SCHEMA}, trigger bigint, oversized boolean, start bigint, bytes binary"
    excerpts = bloom_filter_join(texts, materialize(requests), "inner").mapInArrow(
        _fetch_excerpts, schema
    )
    # Duplicate input rows would otherwise emit their excerpts once per copy.
    return excerpts.dropDuplicates([*DOC_KEY, "start"])


def _find_oversized_bucket_spans(excerpts: DataFrame, depth: int) -> DataFrame:
    """Find repeated spans in buckets too large for one task, by grouping suffixes on their prefix hash in Spark."""
    offset = col("offset")
    suffixes = excerpts.withColumn(
        "offset", explode(sequence(lit(0), length("bytes") - depth))
    ).select(
        *DOC_KEY,
        "start",
        "offset",
        "trigger",
        xxhash64(substring("bytes", offset + 1, depth)).alias("head"),
    )
    duplicate_prefixes = (
        suffixes.groupBy("trigger", "head").count().where(col("count") > 1)
    )
    by_excerpt = spread_join(suffixes, duplicate_prefixes, ["trigger", "head"]).groupBy(
        *DOC_KEY, col("start").alias("origin")
    )
    start = col("origin") + F.min(offset)
    stop = col("origin") + F.max(offset) + depth
    return by_excerpt.agg(start.alias("start"), stop.alias("stop")).select(
        *SPAN_COLUMNS
    )


def _parse_excerpts(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct excerpt in a slice, plus null-trigger rows for spans repeated within the slice."""
    width = trigger_width(depth)
    for batch in slice_batches(batches):
        texts, keys = batch["text"].to_pylist(), batch.select(DOC_KEY)
        text_idx, trigger = find_triggers(texts, width)
        start = np.roll(trigger, 1) + 1
        start[run_starts(text_idx)] = 0
        stop = np.minimum(
            trigger + depth, np.array([len(text) for text in texts])[text_idx]
        )
        text_idx, trigger, start, stop = (
            column[stop - start >= depth] for column in (text_idx, trigger, start, stop)
        )

        fingerprints = _compute_fingerprints(texts, text_idx, start, stop)
        _, first, inverse, counts = np.unique(
            fingerprints, return_index=True, return_inverse=True, return_counts=True
        )
        yield with_columns(
            keys.take(text_idx[first]),
            start=start[first],
            stop=stop[first],
            trigger=_compute_fingerprints(
                texts, text_idx[first], trigger[first], trigger[first] + width
            ),
            excerpt=fingerprints[first],
        )
        repeated = np.flatnonzero(counts[inverse] > 1)
        run_offsets = run_starts(
            repeated - np.arange(len(repeated)), text_idx[repeated]
        )
        run_first = repeated[run_offsets]
        run_last = repeated[np.roll(run_offsets, -1) - 1]
        nulls = pa.nulls(len(run_first), pa.int64())
        yield with_columns(
            keys.take(text_idx[run_first]),
            start=start[run_first],
            stop=stop[run_last],
            trigger=nulls,
            excerpt=nulls,
        )


def _compute_fingerprints(
    texts: list[bytes], text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    ranges = zip(text_idx.tolist(), start.tolist(), stop.tolist())
    return np.fromiter(
        (xxh3_64_intdigest(texts[i][a:b]) for i, a, b in ranges), np.uint64
    ).view(np.int64)


def _fetch_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts, requests = batch["text"].to_pylist(), batch["wanted"]
        text_idx = np.repeat(np.arange(len(texts)), requests.value_lengths())
        trigger, oversized, start, stop = requests.flatten().flatten()
        excerpts = [
            texts[i][a:b]
            for i, a, b in zip(text_idx.tolist(), start.to_pylist(), stop.to_pylist())
        ]
        keys = batch.select(DOC_KEY).take(text_idx)
        yield with_columns(
            keys,
            trigger=trigger,
            oversized=oversized,
            start=start,
            bytes=pa.array(excerpts, pa.binary()),
        )


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the span covered by each excerpt's matching suffixes. They start close enough to form a single span."""
    for batch in slice_by_group(batches, "trigger", max(SORT_SLICE_BYTES // depth, 1)):
        order = sort_suffixes(batch["bytes"].to_pylist(), depth)
        is_duplicate = order.ties | np.roll(order.ties, -1)
        min_offset = np.full(len(batch), depth)
        max_offset = np.full(len(batch), -1)
        np.minimum.at(
            min_offset, order.excerpt[is_duplicate], order.offset[is_duplicate]
        )
        np.maximum.at(
            max_offset, order.excerpt[is_duplicate], order.offset[is_duplicate]
        )
        origin = batch["start"].to_numpy()
        yield with_columns(
            batch.select(DOC_KEY),
            start=origin + min_offset,
            stop=origin + max_offset + depth,
        ).filter(max_offset >= 0)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts, starts, stops = (
            batch[name].to_pylist() for name in ("text", "starts", "stops")
        )
        removed = [
            merged(zip(doc_starts or [], doc_stops or []))
            for doc_starts, doc_stops in zip(starts, stops)
        ]
        yield with_columns(
            batch.select(["doc_id"]),
            n_bytes=pa.array(map(len, texts), pa.int64()),
            removed=pa.array(removed, SPANS_TYPE),
            kept=pa.array(map(cut_out, texts, removed), pa.binary()),
        )
