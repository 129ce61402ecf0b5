"""Finding the training documents that quote a benchmark, even with some words replaced.

A spaced seed hashes only the words that its mask marks, so a replaced word breaks only some seeds. A Bloom
filter of the benchmark's seeds lets the scan of the corpus drop nearly all of its own. Those that pass are
joined with the benchmark's, and the words around each hit are compared.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    sort_array,
    when,
    zip_with,
)

from tablegate.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    stored,
    text_bytes,
    exclude_by_key,
)
from tablegate.llm.kernels.arrays import list_array, slice_batches, with_columns
from tablegate.llm.kernels.words import PUNCTUATION_TABLE, Words, split_words
from tablegate.operators.joins import spread_join
from tablegate.sources.workspace import materialize

log = logging.getLogger(__name__)

# The filter has at most this many 64-bit cells, which is 32 MiB. A benchmark that crowds it only lets more through.
MAX_FILTER_CELLS = 1 << 22
BLOOM_CELLS_PER_SEED = 8
BLOOM_BITS_PER_SEED = 6

HIT_SCHEMA = "place bigint, seed bigint, around array<int>"


@dataclass(frozen=True)
class OverlapConfig:
    """An overlap is ``words`` consecutive words of an item, of which up to ``substitutions`` are replaced.

    An item with fewer words overlaps if it appears whole, with one of these substitutions at most. One with
    fewer than ``min_item_words`` is too short to prove anything. A mask hashes the places marked ``#``. Masks are
    refused unless one of them is sure to hit every overlap.
    """

    words: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("#######", "###-#-###", "###----#-###")

    def __post_init__(self):
        fits = [
            places + shift
            for places in self.places
            for shift in range(self.words - places[-1])
        ]
        for replaced in combinations(range(self.words), self.substitutions):
            if not any(set(replaced).isdisjoint(fit) for fit in fits):
                raise ValueError(
                    f"the masks miss an overlap whose words {replaced} are replaced"
                )
        if self.shortest_mask > self.min_item_words:
            raise ValueError("no mask fits into the shortest items")

    @property
    def places(self) -> list[np.ndarray]:
        return [
            np.flatnonzero([mark == "#" for mark in mask.strip("-")])
            for mask in self.masks
        ]

    @property
    def short_substitutions(self) -> int:
        """How many words of an item shorter than ``words`` may be replaced. It is never all of them."""
        return min(self.substitutions, self.min_item_words - 1, 1)

    @property
    def short_places(self) -> list[np.ndarray]:
        """Further masks for the short items. Each skips every fourth word, so one of them skips the replaced one."""
        if not self.short_substitutions:
            return []
        kept = (
            np.flatnonzero(np.arange(self.min_item_words) % 4 != skipped)
            for skipped in range(4)
        )
        return [
            np.array(mask)
            for mask in sorted({tuple(places - places[0]) for places in kept})
        ]

    @property
    def shortest_mask(self) -> int:
        return min(len(mask.strip("-")) for mask in self.masks)

    @property
    def lead(self) -> int:
        """How many words before a hit its overlap can start."""
        return self.words - min(
            int(places[-1]) + 1 for places in self.places + self.short_places
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Per document: ``doc_id``, whether it is ``contaminated``, by which ``item_ids``, and its ``n_overlap_words``.

    ``benchmark`` has ``item_id`` and ``text``, and may be of any size. Words are compared in lower case and
    without ASCII punctuation. A null or empty text, on either side, overlaps nothing, and long texts are
    searched whole. Ids are only carried along: repeated rows come out alike, and an item with a null id
    contaminates without being listed. Other columns are ignored. No documents give no rows, and an empty
    benchmark contaminates nothing. A warning counts the items too short to be searched, and
    :func:`unsearched_items` lists them.
    """
    return _compute_contamination(select_keyed_texts(docs), benchmark, overlap).drop(
        *DOC_KEY
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """The rows, with all their columns, that :func:`find_contamination` finds clean."""
    return exclude_by_key(
        docs,
        _compute_contamination(select_keyed_texts(docs), benchmark, overlap).where(
            "contaminated"
        ),
    )


def find_skipped_items(
    benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """The ``item_id`` and ``n_words`` of the items too short to be searched, null and empty ones among them."""
    items = benchmark.select(col("item_id").cast("long"), text_bytes())
    sizes = items.mapInArrow(_count_item_words, "item_id bigint, n_words bigint")
    return sizes.where(col("n_words") < overlap.min_item_words)


@stored
def _compute_contamination(
    texts: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("long"), text_bytes())
    if count := find_skipped_items(benchmark, overlap).count():
        log.warning(
            "%d benchmark items have fewer than %d words and are not searched",
            count,
            overlap.min_item_words,
        )
    schema = f"item_id bigint, item_words bigint, {HIT_SCHEMA}, bits bigint"
    seeds = materialize(
        items.mapInArrow(partial(_extract_item_seeds, overlap=overlap), schema)
    )
    bloom = texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(seeds))
    has_short_items = not seeds.where(col("item_words") < overlap.words).isEmpty()
    masks = overlap.places + (overlap.short_places if has_short_items else [])
    schema = f"doc_id bigint, {DOC_KEY_SCHEMA}, hits array<struct<{HIT_SCHEMA}>>"
    scanned = materialize(
        texts.mapInArrow(
            partial(_scan_for_hits, overlap=overlap, masks=masks, bloom=bloom), schema
        )
    )

    hits = scanned.select(*DOC_KEY, inline("hits"))
    quoted = seeds.select(
        "seed", "item_id", "item_words", col("around").alias("quoted")
    )
    found = _verify_hits(spread_join(hits, quoted, ["seed"]), overlap)
    return spread_join(scanned.drop("hits"), found, DOC_KEY, "left").select(
        "doc_id",
        *DOC_KEY,
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce(array_size("covered"), lit(0)).cast("long").alias("n_overlap_words"),
    )


def _verify_hits(hits: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Per document with an overlap around some hit, the ``item_ids`` and the ``covered`` words."""
    is_whole_item = col("item_words") < overlap.words
    width = least("item_words", lit(overlap.words)).cast("int")
    allowed = when(is_whole_item, overlap.short_substitutions).otherwise(
        overlap.substitutions
    )
    # Beyond either text a word is null, and costs more than any overlap allows.
    costs = zip_with(
        "around",
        "quoted",
        lambda own, item: coalesce((own != item).cast("int"), allowed + 1),
    )
    starts = F.filter(
        sequence(lit(0), lit(overlap.lead)),
        lambda start: aggregate(
            F.slice("costs", start + 1, width), lit(0), lambda a, b: a + b
        )
        <= allowed,
    )
    first = col("place") - overlap.lead + col("start")
    # Exploding a list of one keeps the costs from being worked out anew for every start.
    overlaps = hits.withColumn("costs", explode(array(costs))).withColumn(
        "start", explode(starts)
    )
    return overlaps.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        array_distinct(flatten(collect_set(sequence(first, first + width - 1)))).alias(
            "covered"
        ),
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    size = min(
        1 << (BLOOM_CELLS_PER_SEED * seeds.count()).bit_length(), MAX_FILTER_CELLS
    )
    cell = shiftrightunsigned("seed", 6 * BLOOM_BITS_PER_SEED).bitwiseAND(size - 1)
    filled = (
        seeds.groupBy(cell.alias("cell")).agg(bit_or("bits").alias("bits")).toArrow()
    )
    cells = np.zeros(size, np.int64)
    cells[filled["cell"].to_numpy()] = filled["bits"].to_numpy()
    return cells


def _bits(seeds: np.ndarray) -> np.ndarray:
    """The bits that each seed sets in its cell of the filter."""
    return np.bitwise_or.reduce(
        [1 << (seeds >> 6 * part & 63) for part in range(BLOOM_BITS_PER_SEED)]
    )


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    found = cells[seeds >> 6 * BLOOM_BITS_PER_SEED & len(cells) - 1]
    hopeful = np.flatnonzero(found >> (seeds & 63) & 1)
    return hopeful[_bits(seeds[hopeful]) & ~found[hopeful] == 0]


def _split_batch_words(batch: pa.RecordBatch) -> Words:
    lowered = [
        text.decode(errors="replace").lower().encode()
        for text in batch["text"].to_pylist()
    ]
    return split_words(lowered, PUNCTUATION_TABLE)


def _find_seed_hits(
    words: Words,
    overlap: OverlapConfig,
    masks: list[np.ndarray],
    cells: np.ndarray | None = None,
) -> tuple[np.ndarray, dict]:
    """The text of each seed that passes the filter, in order, and its place, its hash and the words around it."""
    starts, seeds = [], []
    for places in masks:
        at, hashes = words.grams(places)
        passing = (
            slice(None)
            if cells is None
            else _probe_bloom_filter(hashes.view(np.int64), cells)
        )
        starts.append(at[passing])
        seeds.append(hashes[passing].view(np.int64))
    order = np.argsort(np.concatenate(starts))
    at = np.concatenate(starts)[order]
    seed = np.concatenate(seeds)[order]
    text = words.text[at]
    near = at[:, None] + np.arange(-overlap.lead, overlap.words)
    outside = (near < words.offsets[text, None]) | (
        near >= words.offsets[text + 1, None]
    )
    codes = pa.array(words.codes.take(near.ravel(), mode="clip"), mask=outside.ravel())
    around = list_array(np.arange(len(at) + 1) * near.shape[1], codes)
    return text, {"place": at - words.offsets[text], "seed": seed, "around": around}


def _extract_item_seeds(
    batches: Iterable[pa.RecordBatch], overlap: OverlapConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = _split_batch_words(batch)
        searched = words.counts >= overlap.min_item_words
        short = searched & (words.counts < overlap.words)
        for masks, wanted in (overlap.places, searched), (overlap.short_places, short):
            if masks and wanted.any():
                item, seeds = _find_seed_hits(words, overlap, masks)
                ids = batch.select(["item_id"]).take(item)
                size = words.counts[item]
                bits = _bits(seeds["seed"])
                yield with_columns(ids, item_words=size, **seeds, bits=bits).filter(
                    wanted[item]
                )


def _count_item_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield with_columns(
            batch.select(["item_id"]), n_words=_split_batch_words(batch).counts
        )


def _scan_for_hits(
    batches: Iterable[pa.RecordBatch],
    overlap: OverlapConfig,
    masks: list[np.ndarray],
    bloom: Broadcast,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        text, hits = _find_seed_hits(
            _split_batch_words(batch), overlap, masks, bloom.value
        )
        per_text = list_array(
            np.searchsorted(text, np.arange(len(batch) + 1)),
            pa.record_batch(hits).to_struct_array(),
        )
        yield with_columns(batch.drop_columns("text"), hits=per_text)
