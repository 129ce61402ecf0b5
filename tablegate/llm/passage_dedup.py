"""Remove passages that duplicate an earlier document, exactly or with some words edited.

This applies the seed-chain-align method from DNA read mapping, with words in place of bases:

1. Extract a sparse set of seeds from each text, such that texts with a common segment select the same seeds.
2. Join each seed to its first occurrence in the corpus and to its first occurrence in the same context. The
   number of anchors then scales with corpus size, not with the number of document pairs that share a seed.
3. If the occurrences of a context differ in their surrounding words, the first may be only a fragment of what
   later ones share. In that case, join every segment of the minimum passage length to its own first occurrence.
4. Edits break contexts and segments, leaving single seeds that point to short fragments. To handle this, also
   join pairs of seeds some distance apart to their first occurrence, regardless of the words between them.
5. Chain the anchors between two documents. Keep chains with two or more collinear anchors or a context match.
6. Fetch only the words around each chain, and align them to find the passage boundaries. An alignment uses
   each of these words once, so any further exact repeats of them are looked up separately.

No exact duplicate is missed. An edited passage is aligned with its source if two of its seeds survive the edits
and first occurred in that source, either individually or as a pair.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from tablegate.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    batches_by_rows,
    doc_id,
    bloom_filter_join,
    doc_key_columns,
    select_keyed_texts,
    stored,
    with_shard,
)
from tablegate.llm.kernels.arrays import (
    group_distinct_positions,
    unpack_list_array,
    split_by_weight,
    release_memory,
    run_starts,
    slice_batches,
    slice_by_group,
    with_columns,
)
from tablegate.llm.kernels.chaining import find_aligned_passages, find_collinear_chains
from tablegate.llm.kernels.seeds import (
    find_matching_segments,
    find_seeds,
    find_pairs_in_range,
    hash_seed_segments,
)
from tablegate.llm.kernels.spans import Span, cut_out, merged
from tablegate.llm.kernels.words import Words, mix64, split_words
from tablegate.operators.joins import spread_join
from tablegate.sources.workspace import materialize

SOURCE_KEY = ["source_doc", "source_version"]
SOURCE_KEY_SCHEMA = "source_doc bigint, source_version int"
# Words, anchors and seed occurrences are serialized as binary, which Spark copies in bulk instead of value by value.
CODE = np.dtype("<i4")
ANCHOR = np.dtype([("x", "<i4"), ("y", "<i4")])
OCCURRENCE_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("version", "<i4"),
        ("place", "<i4"),
        ("seed", "<i8"),
        ("context", "<i4"),
        ("extent", "<i4"),
    ]
    + [("repeat", "<i4"), ("count", "<i4"), ("is_shared", "?"), ("no_stretch", "?")]
)
PASSAGE_FIELDS = {
    "source_id": pa.int64(),
    "start": pa.int64(),
    "stop": pa.int64(),
    "source_start": pa.int64(),
}
PASSAGES_TYPE = pa.list_(pa.struct({**PASSAGE_FIELDS, "identity": pa.float64()}))
SEEDS_PER_CHUNK = 1 << 14
# Seeds are hash-partitioned into stripes, with one stripe per this many bytes of text.
STRIPE_BYTES = 1 << 22
# Texts are split into words in slices of this many bytes, so the arrays fit in the CPU cache.
ALIGN_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds: a passage needs ``min_words`` words, with at least ``min_identity`` of them matching.

    Texts always share a seed where ``seed_words + window - 1`` consecutive words match; far fewer usually suffice.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    window: int = 8

    def __post_init__(self):
        two_windows = self.seed_words + 2 * (self.window - 1)
        if (
            not 0 < self.min_identity < 1
            or min(self.seed_words, self.window) < 1
            or self.min_words < two_windows
        ):
            raise ValueError(
                "min_identity must lie between 0 and 1, and a passage must hold two windows of seeds"
            )

    @property
    def pair_gaps(self) -> tuple[int, int]:
        """Min and max gap between paired seeds, chosen to exceed a typical line and any passage fragment respectively."""
        return 3 * self.min_words // 10, self.min_words + self.window

    @property
    def margin(self) -> int:
        """Number of words that an alignment may extend beyond its chain."""
        return self.min_words + 2 * self.window


class Chain(NamedTuple):
    """Anchors between a text and a source, with the surrounding source ``words`` starting at position ``origin``."""

    anchors: np.ndarray
    source_id: int | None
    origin: int
    words: np.ndarray


def find_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed_words``, ``passages`` and the deduplicated ``text`` per document.

    Each passage records its source document, its word range, its start position in the source, and the
    fraction of matching words. Words are split on whitespace and compared after ASCII lowercasing. The
    document with the lowest id keeps the passage, and repeats within a single text are retained. If ids are
    unique, every run of ``min_words`` words that also occurs in a document with a lower id is removed.

    Null and empty texts are unchanged, and long texts are searched in full. Rows with a null id sort last,
    in an order determined by their text. Rows with the same id, or with a null id and the same text, are
    not compared with each other, so duplicate rows produce identical output. Other columns are ignored,
    and empty input produces empty output.
    """
    deduplicated = _deduplicate(docs, struct(doc_id()), matching)
    return deduplicated.select(
        "row.doc_id", "n_words", "n_removed_words", "passages", "text"
    )


def remove_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Apply :func:`find_repeated_passages` to ``text``, keeping all columns and dropping rows that lose every word."""
    deduplicated = _deduplicate(docs, struct("*").withField("text", lit("")), matching)
    retained = deduplicated.where(
        (col("n_removed_words") == 0) | (col("n_removed_words") < col("n_words"))
    )
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _deduplicate(
    docs: DataFrame, passthrough: Column, matching: MatchConfig
) -> DataFrame:
    rows = docs.select(
        *doc_key_columns(),
        passthrough.alias("row"),
        col("text").cast("string").cast("binary"),
    )
    schema = f"""
        {rows.select("row").schema.toDDL()}, n_words bigint, n_removed_words bigint,
        passages array<struct<source_id: bigint, start: bigint, stop: bigint, source_start: bigint, identity: double>>,
        text binary
    """
    with_chains = bloom_filter_join(
        rows, _collect_chains_to_align(select_keyed_texts(docs), matching), "left"
    ).drop(*DOC_KEY)
    deduplicated = with_chains.mapInArrow(
        partial(_align_and_remove, matching=matching), schema
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


@stored
def _collect_chains_to_align(
    texts: DataFrame, matching: MatchConfig, words_per_task: int = 1 << 18
) -> DataFrame:
    """Collect the ``chains`` of each document that has any, along with the source words around each chain."""
    chains = _build_chains(texts.drop("doc_id"), matching)
    span = col("span") + 2 * matching.margin
    requests = (
        with_shard(chains, SOURCE_KEY, DOC_KEY, span, words_per_task)
        .groupBy(*SOURCE_KEY, "shard")
        .agg(collect_list(struct(*DOC_KEY, "anchors")).alias("requests"))
        .toDF(*DOC_KEY, "shard", "requests")
    )
    sources = bloom_filter_join(texts, materialize(requests), "inner").dropDuplicates(
        [*DOC_KEY, "shard"]
    )
    schema = f"{DOC_KEY_SCHEMA}, anchors binary, source_id bigint, origin bigint, words binary"
    fetched = sources.mapInArrow(
        partial(_fetch_source_words, margin=matching.margin), schema
    )
    return fetched.groupBy(*DOC_KEY).agg(
        collect_list(struct(*fetched.drop(*DOC_KEY).columns)).alias("chains")
    )


def _build_chains(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return one row per chain with both document keys, its ``anchors``, and their ``span`` in the source document."""
    shared_seeds = _find_shared_seeds(texts, matching)
    # If a seed has the same context as its first occurrence, that is also the context's first occurrence.
    is_resolved = (
        (col("context") == col("source_context")) & (col("repeat") == 0)
    ).eqNullSafe(True)
    single = shared_seeds.select(
        *DOC_KEY, "place", *SOURCE_KEY, "y", is_resolved.alias("in_context")
    )
    with_context = shared_seeds.where(col("context").isNotNull())
    contexts = with_context.where(~is_resolved).select(
        *DOC_KEY, "place", xxhash64("seed", "context", "repeat").alias("key")
    )
    is_later = col("source_doc") < col("doc")
    exact = materialize(_with_first(contexts).where(is_later)).unionByName(
        _find_ambiguous_anchors(texts, with_context, matching)
    )
    paired = _find_paired_anchors(single, matching).select(
        *DOC_KEY, *SOURCE_KEY, explode("places").alias("place"), "y"
    )
    anchors = (
        single.where(is_later)
        .unionByName(exact.withColumn("in_context", lit(True)))
        .unionByName(paired.withColumn("in_context", lit(False)))
    )
    schema = f"{DOC_KEY_SCHEMA}, {SOURCE_KEY_SCHEMA}, anchors binary, span int"
    with batches_by_rows(texts.sparkSession):
        return materialize(
            _group_within_documents(anchors, *SOURCE_KEY).mapInArrow(
                partial(_chain_anchors, matching=matching), schema
            )
        )


def _find_shared_seeds(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return all occurrences of seeds found in multiple documents, with each seed's ``count`` and first occurrence.

    To avoid skew from frequent seeds, only a seed's first occurrence in each slice of texts is sent to its stripe.
    The remaining occurrences are spread across all stripes and get their result from a join.
    """
    stripes = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // STRIPE_BYTES + 1
    # Sorting keeps occurrences in document order and makes the slices deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions(*DOC_KEY)
    striped = sorted_texts.mapInArrow(
        partial(_extract_seeds, matching=matching, stripes=stripes),
        "stripe bigint, seeds binary",
    )
    schema = f"""
        {DOC_KEY_SCHEMA}, place int, seed bigint, context int, extent int, repeat int,
        count bigint, {SOURCE_KEY_SCHEMA}, y int, source_context int, is_awaited boolean
    """
    resolved = striped.groupBy("stripe").applyInArrow(_resolve_stripe, schema)
    # Hashes have high cardinality, so dictionary encoding would be wasted work.
    seeds = materialize(resolved, **{"parquet.enable.dictionary": False})
    result_columns = ["count", *SOURCE_KEY, "y", "source_context"]
    first_occurrences = seeds.where("is_awaited").select("seed", *result_columns)
    seeds = seeds.drop("is_awaited")
    remaining = spread_join(
        seeds.where(col("count").isNull()).drop(*result_columns),
        first_occurrences,
        ["seed"],
    )
    return seeds.where(col("count").isNotNull()).unionByName(materialize(remaining))


@stored
def _find_ambiguous_anchors(
    texts: DataFrame, seeds: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Find anchors for seeds whose context occurs at least three times with varying surrounding words.

    Occurrences with the same surrounding words are anchored to the first, and only its segments are looked up.
    """
    frequent = seeds.where(col("count") > 2)
    occurrences = frequent.select(
        *DOC_KEY, "place", "extent", xxhash64("seed", "context").alias("context")
    )
    is_ambiguous = (
        (F.count("*") > 2)
        & (F.min("extent") < F.max("extent"))
        & (F.min("doc") < F.max("doc"))
    )
    contexts = materialize(
        occurrences.groupBy("context")
        .agg(is_ambiguous.alias("varies"))
        .where("varies")
        .select("context")
    )
    key = xxhash64("context", "extent").alias("key")
    ambiguous = materialize(
        spread_join(occurrences, contexts, ["context"]).select(*DOC_KEY, "place", key)
    )
    extent_anchors = materialize(_with_first(ambiguous))

    is_first = struct(*DOC_KEY, "place") == struct(*SOURCE_KEY, "y")
    requests = materialize(
        extent_anchors.where(is_first)
        .groupBy(*DOC_KEY)
        .agg(collect_list("place").alias("places"))
    )
    requested = bloom_filter_join(texts, requests, "inner")
    segments = requested.mapInArrow(
        partial(_extract_segments, matching=matching),
        f"{DOC_KEY_SCHEMA}, place int, key bigint",
    )
    anchors = extent_anchors.unionByName(_with_first(materialize(segments))).where(
        col("source_doc") < col("doc")
    )
    return anchors.distinct()


@stored
def _find_paired_anchors(single: DataFrame, matching: MatchConfig) -> DataFrame:
    """Build seed pairs from single-seed anchors, and anchor both seeds to the pair's first occurrence.

    Each seed is in a bounded number of pairs, so the pair count is linear in corpus size. Pairs are deduplicated
    per text before the lookup. Each row lists the ``places`` that are anchored to source position ``y``.
    """
    seeds = _group_within_documents(
        single.select(*DOC_KEY, "place", xxhash64(*SOURCE_KEY).alias("source"), "y")
    )
    schema = (
        f"{DOC_KEY_SCHEMA}, place bigint, key bigint, near array<int>, far array<int>"
    )
    with batches_by_rows(single.sparkSession):
        pairs = materialize(
            seeds.mapInArrow(partial(_extract_seed_pairs, matching=matching), schema)
        )
    matched = _with_first(pairs).where(col("source_doc") < col("doc"))
    near = struct(
        col("near").alias("places"), shiftright("y", 32).cast("int").alias("y")
    )
    far = struct(
        col("far").alias("places"), (col("y") % (1 << 32)).cast("int").alias("y")
    )
    return matched.select(*DOC_KEY, *SOURCE_KEY, inline(array(near, far))).distinct()


def _with_first(occurrences: DataFrame) -> DataFrame:
    """Replace each row's ``key`` with the source document and position ``y`` of that key's first occurrence."""
    first_by_key = occurrences.groupBy("key").agg(
        F.min(struct(*DOC_KEY, "place")).alias("first")
    )
    return spread_join(
        occurrences,
        first_by_key.select("key", "first.*").toDF("key", *SOURCE_KEY, "y"),
        ["key"],
    ).drop("key")


def _group_within_documents(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition by document and sort each partition by ``group``, a hash of the document key and ``by`` columns."""
    return (
        rows.repartition(*DOC_KEY)
        .withColumn("group", xxhash64(*DOC_KEY, *by))
        .sortWithinPartitions("group")
    )


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal values, and the run id of each value."""
    starts = run_starts(values)
    return starts, np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(values))
    )


def _extract_seeds(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig, stripes: int
) -> Iterator[pa.RecordBatch]:
    """For each slice of texts, yield one row per stripe with the seed occurrences assigned to it.

    A seed's first occurrence holds its ``count`` in the slice, and ``is_shared`` if it spans several documents there.
    """
    for batch in slice_batches(batches, size=STRIPE_BYTES):
        chunks = split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), ALIGN_SLICE_BYTES
        )
        buffer = bytearray().join(
            _find_seed_occurrences(batch[start:stop], matching)
            for start, stop in chunks
        )
        records = np.frombuffer(buffer, OCCURRENCE_DTYPE)
        order = np.argsort(records["seed"])
        starts = run_starts(records["seed"][order])
        first = np.minimum.reduceat(order, starts)
        last = np.maximum.reduceat(order, starts)
        records["count"][first] = np.diff(starts, append=len(order))
        records["is_shared"][first] = records["doc"][first] < records["doc"][last]
        stripe = (
            records["seed"] + np.where(records["count"] > 0, 0, np.arange(len(records)))
        ) % stripes
        order = np.argsort(stripe.astype(np.min_scalar_type(stripes)), kind="stable")
        starts = run_starts(stripe[order])
        packed = [
            records.take(order[start:stop]).tobytes()
            for start, stop in pairwise([*starts.tolist(), len(order)])
        ]
        yield pa.record_batch(
            {"stripe": stripe[order[starts]], "seeds": pa.array(packed, pa.binary())}
        )


def _find_seed_occurrences(batch: pa.RecordBatch, matching: MatchConfig) -> np.ndarray:
    words = split_words(batch["text"].to_pylist())
    seeds = find_seeds(words, matching.seed_words, matching.window, matching.min_words)
    locations = _locate_words(batch, words, seeds.at)
    records = np.zeros(len(seeds.at), OCCURRENCE_DTYPE)
    for name in locations.schema.names:
        records[name] = locations[name].to_numpy()
    records["seed"], records["context"], records["extent"] = (
        seeds.seed,
        seeds.context.data,
        seeds.extent.data,
    )
    records["repeat"], records["no_stretch"] = seeds.repeat, seeds.context.mask
    return records


def _resolve_stripe(stripe: pa.Table) -> pa.Table:
    """Resolve the per-slice first occurrences of a stripe's shared seeds, and pass non-first occurrences through."""
    records = np.frombuffer(b"".join(stripe["seeds"].to_pylist()), OCCURRENCE_DTYPE)
    first_in_slice = records.compress(records["count"] > 0)
    remaining = records.compress(records["count"] == 0)
    parts = [_join_first_occurrences(first_in_slice), _occurrences_to_batch(remaining)]
    return pa.concat_tables(
        [pa.Table.from_batches([part]) for part in parts], promote_options="default"
    )


def _join_first_occurrences(found: np.ndarray) -> pa.RecordBatch:
    """Join shared seeds to their first occurrence, which is flagged ``is_awaited`` if unresolved ones remain."""
    order = np.argsort(found["seed"])
    doc, (starts, run_ids) = found["doc"][order], _find_runs(found["seed"][order])
    is_shared = np.logical_or.reduceat(
        found["is_shared"][order] | (doc != doc[starts][run_ids]), starts
    )
    found = found.take(order[is_shared[run_ids]])
    found = found.take(np.lexsort([found["place"], found["version"], found["doc"]]))
    _, first, inverse, n_received = np.unique(
        found["seed"], return_index=True, return_inverse=True, return_counts=True
    )
    count = np.bincount(inverse, found["count"]).astype(np.int64)
    has_unresolved = np.zeros(len(found), bool)
    has_unresolved[first] = count > n_received
    rows = _occurrences_to_batch(found)
    source = dict(
        zip(
            [*SOURCE_KEY, "y", "source_context"],
            rows.select([*DOC_KEY, "place", "context"]).take(first[inverse]),
        )
    )
    return with_columns(rows, count=count[inverse], **source, is_awaited=has_unresolved)


def _occurrences_to_batch(found: np.ndarray) -> pa.RecordBatch:
    locations = pa.record_batch(
        {name: found[name].copy() for name in (*DOC_KEY, "place", "seed")}
    )
    hashes = {
        name: pa.array(found[name].copy(), mask=found["no_stretch"].copy())
        for name in ("context", "extent")
    }
    return with_columns(locations, **hashes, repeat=found["repeat"].copy())


def _extract_seed_pairs(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text and seed pair, with the pair's first ``place`` and all positions of its two seeds."""
    min_gap, max_gap = matching.pair_gaps
    for batch in slice_by_group(batches, "group", SEEDS_PER_CHUNK):
        _, text_idx = _find_runs(batch["group"].to_numpy())
        batch_positions, row_idx = np.unique(
            (text_idx << 32) + batch["place"].to_numpy(), return_index=True
        )
        group, position, source, y = (
            batch[name].to_numpy()[row_idx]
            for name in ("group", "place", "source", "y")
        )
        near, far = find_pairs_in_range(batch_positions, min_gap, max_gap)
        # Skip pairs whose seeds both first occurred as part of this same pair, since they are already anchored to it.
        gap = y[far] - y[near]
        needs_lookup = (source[near] != source[far]) | (gap < min_gap) | (gap > max_gap)
        near, far = near[needs_lookup], far[needs_lookup]
        # Identify each seed by the location of its first occurrence.
        seed = mix64((source + y).view(np.uint64))
        key = (mix64(seed)[near] + seed[far]).view(np.int64)
        _, first, inverse = np.unique(
            key + group[near], return_index=True, return_inverse=True
        )
        pairs = with_columns(
            batch.select(DOC_KEY).take(row_idx[near[first]]),
            # Pack both positions into one 64-bit integer.
            place=(position[near[first]].astype(np.int64) << 32) + position[far[first]],
            key=key[first],
            near=group_distinct_positions(inverse, position[near]),
            far=group_distinct_positions(inverse, position[far]),
        )
        # Emit rows in text order for better compression.
        yield pairs.take(np.argsort(first))
    release_memory()


def _extract_segments(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, (offsets, positions) = split_words(
            batch["text"].to_pylist()
        ), unpack_list_array(batch["places"])
        seeds = positions + np.repeat(words.offsets[:-1], np.diff(offsets))
        word_idx, hashes = hash_seed_segments(
            words, seeds, matching.seed_words, matching.window, matching.min_words
        )
        yield with_columns(_locate_words(batch, words, word_idx), key=hashes)


def _locate_words(
    batch: pa.RecordBatch, words: Words, word_idx: np.ndarray
) -> pa.RecordBatch:
    """Map batch-level word indices to their document key and position (``place``) within that document."""
    text_idx = words.text[word_idx]
    return with_columns(
        batch.select(DOC_KEY).take(text_idx),
        place=(word_idx - words.offsets[text_idx]).astype(np.int32),
    )


def _chain_anchors(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_group(batches, "group", SEEDS_PER_CHUNK):
        columns = [batch[name].to_numpy() for name in ("group", "place", "y")]
        order = np.lexsort(columns[::-1])
        distinct = run_starts(*(column[order] for column in columns))
        in_context = np.logical_or.reduceat(
            batch["in_context"].to_numpy(zero_copy_only=False)[order], distinct
        )
        group, position, source_position = (
            column[order[distinct]] for column in columns
        )
        starts = run_starts(group)
        stops = np.append(starts[1:], len(group))
        is_candidate = (stops - starts > 1) | in_context[starts]
        anchors = list(zip(position.tolist(), source_position.tolist()))
        in_context = in_context.tolist()
        group_starts, chains = [], []
        for start, stop in zip(
            starts[is_candidate].tolist(), stops[is_candidate].tolist()
        ):
            context_anchors = set(compress(anchors[start:stop], in_context[start:stop]))
            for chain in find_collinear_chains(
                anchors[start:stop], 2 * matching.margin
            ):
                if len(chain) > 1 or not context_anchors.isdisjoint(chain):
                    group_starts.append(start)
                    chains.append(chain)
        yield with_columns(
            batch.select([*DOC_KEY, *SOURCE_KEY]).take(order[distinct[group_starts]]),
            anchors=pa.array(
                [np.array(chain, ANCHOR).tobytes() for chain in chains], pa.binary()
            ),
            span=pa.array([chain[-1][1] - chain[0][1] for chain in chains], pa.int32()),
        )
    release_memory()


def _fetch_source_words(
    batches: Iterable[pa.RecordBatch], margin: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"].to_pylist())
        requests = batch["requests"]
        chains = pa.RecordBatch.from_struct_array(requests.flatten())
        source_idx = np.repeat(np.arange(len(batch)), requests.value_lengths())
        codes = np.split(words.codes.astype(CODE), words.offsets[1:-1])
        positions = (
            np.frombuffer(anchors, ANCHOR)["y"]
            for anchors in chains["anchors"].to_pylist()
        )
        ranges = [
            (max(ys.item(0) - margin, 0), ys.item(-1) + margin) for ys in positions
        ]
        fetched = [
            codes[i][start:stop].tobytes()
            for i, (start, stop) in zip(source_idx, ranges)
        ]
        yield with_columns(
            chains,
            source_id=batch["doc_id"].take(source_idx),
            origin=pa.array([start for start, _ in ranges], pa.int64()),
            words=pa.array(fetched, pa.binary()),
        )


def _align_and_remove(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=ALIGN_SLICE_BYTES):
        texts = batch["text"].to_pylist()
        words = split_words([text or b"" for text in texts])
        codes, n_removed, passages = (
            words.codes,
            np.zeros(len(batch), np.int64),
            [[] for _ in texts],
        )
        chain_iter = _unpack_chains(batch["chains"].flatten())
        counts = batch["chains"].value_lengths().to_pylist()
        for i in np.flatnonzero(batch["chains"].is_valid()):
            doc_codes = codes[words.offsets[i] : words.offsets[i + 1]]
            chains, code_list = list(islice(chain_iter, counts[i])), doc_codes.tolist()
            matches = [
                passage
                for chain in chains
                for passage in _align_chain(code_list, chain, matching)
            ]
            matches += _find_remaining_repeats(
                doc_codes,
                chains,
                merged(passage[1:3] for passage in matches),
                matching.min_words,
            )
            passages[i] = sorted(
                set(matches), key=lambda passage: (passage[1:], passage[0] or 0)
            )
            spans = merged(passage[1:3] for passage in passages[i])
            n_removed[i] = sum(stop - start for start, stop in spans)
            texts[i] = _remove_word_spans(texts[i], words, i, spans)
        yield with_columns(
            batch.select(["row"]),
            n_words=words.counts,
            n_removed_words=n_removed,
            passages=pa.array(passages, PASSAGES_TYPE),
            text=pa.array(texts, pa.binary()),
        )


def _unpack_chains(chains: pa.StructArray) -> Iterator[Chain]:
    for anchors, source_id, origin, words in zip(
        *(chains.field(name).to_pylist() for name in Chain._fields)
    ):
        yield Chain(
            np.frombuffer(anchors, ANCHOR),
            source_id,
            origin,
            np.frombuffer(words, CODE),
        )


def _align_chain(
    words: list[int], chain: Chain, matching: MatchConfig
) -> Iterator[tuple]:
    source = chain.words.tolist()
    anchors = [(x, y - chain.origin) for x, y in chain.anchors.tolist()]
    for passage in find_aligned_passages(
        words,
        source,
        anchors,
        matching.margin,
        matching.min_identity,
        matching.min_words,
    ):
        yield chain.source_id, passage.start, passage.stop, chain.origin + passage.source_start, passage.identity


def _find_remaining_repeats(
    words: np.ndarray, chains: list[Chain], spans: list[Span], length: int
) -> list[tuple]:
    """Return passages for runs of ``length`` words that no span fully covers but that exactly match a chain's source."""
    is_uncovered = np.ones(max(len(words) - length + 1, 0), bool)
    for start, stop in spans:
        is_uncovered[start : stop - length + 1] = False
    sources = [chain.words for chain in chains]
    return [
        (
            chains[source_idx].source_id,
            x,
            x + length,
            chains[source_idx].origin + y,
            1.0,
        )
        for x, source_idx, y in find_matching_segments(
            words, np.flatnonzero(is_uncovered), sources, length
        )
    ]


def _remove_word_spans(
    text: bytes, words: Words, text_idx: int, spans: list[Span]
) -> bytes:
    """Remove each word span with its trailing whitespace, or its leading whitespace if it ends the text."""
    doc_slice = slice(words.offsets[text_idx], words.offsets[text_idx + 1])
    starts = words.starts[doc_slice]
    stops = [0, *words.stops[doc_slice].tolist()]
    return cut_out(
        text,
        [
            (starts[a], starts[b]) if b < len(starts) else (stops[a], len(text))
            for a, b in spans
        ],
    )
