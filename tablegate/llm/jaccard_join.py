"""Exact near-duplicate clustering via a blocked product of the document-by-shingle matrix and its transpose.

Each cell of the product is the intersection size of two shingle sets. To reach a Jaccard similarity of t, a set
of n shingles must share at least t * n of them. This bound prunes nearly all of the product up front:

1. Identical sets are deduplicated into one row.
2. A row with more than (1 - t) * n shingles that no other row has cannot match. A hash-range sample of the
   columns (the stripe) eliminates most rows, and all columns are then counted for the rest.
3. Matching rows share one of their (1 - t) * n + 1 rarest shingles (prefix filter) and have similar sizes
   (length filter). Rows are partitioned into blocks of bounded weight, and each row is sent only to the tiles
   of the product that contain a candidate match.

Each tile is processed by one task. It emits one record per matched row, with its link count and a row in the same
component, so pairs within a large cluster of near duplicates are counted without being written out.
Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tablegate.llm.components import find_connected_components
from tablegate.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    bloom_filter_join,
    pack_keyed_rows,
    select_keyed_texts,
    stored,
    with_shard,
    exclude_by_key,
)
from tablegate.llm.kernels.arrays import (
    list_array,
    unpack_list_array,
    sizes_to_offsets,
    slice_batches,
    expand_runs,
    with_columns,
)
from tablegate.llm.kernels.incidence import (
    MAX_CELLS_PER_CHUNK,
    Block,
    count_overlaps,
    compute_shingle_sets,
    union_components,
)
from tablegate.operators.joins import spread_join
from tablegate.sources.workspace import materialize

# The stripe samples this multiple of (1 - threshold), the largest fraction of unshared shingles in a matching row.
STRIPE_MARGIN = 1.5
# A row's weight is its shingle count plus this overhead, which bounds the number of rows per block.
ROW_WEIGHT = 128
BLOCK_WEIGHT = 1 << 17


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Text is split on whitespace and ASCII letters are lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``. ``component_id`` is the smallest ID in the connected
    component. ``block_weight`` is the approximate number of shingles per block and does not affect the result.

    Text shorter than ``shingle_words`` produces one shingle. Null text or text without words produces none and
    is never linked. Long texts are not truncated. Each row is a separate document, so duplicate rows are linked
    to each other. Rows with a null ID are linked normally, but ``component_id`` is null only if every ID in the
    component is null. Other columns are ignored, and empty input returns no rows.
    """
    clusters = _compute_clusters(
        select_keyed_texts(docs), shingle_words, threshold, block_weight
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ID in each :func:`cluster_near_duplicates` cluster, preserving all columns.

    Null IDs sort last. Ties between rows with the same ID and text are broken by a hash of the other columns.
    """
    clusters = _compute_clusters(
        select_keyed_texts(docs), shingle_words, threshold, BLOCK_WEIGHT
    )
    key_counts = clusters.groupBy(*DOC_KEY, "is_first").count()
    duplicate_keys = materialize(
        key_counts.where(~col("is_first") | (col("count") > 1))
    )
    tied_rows = bloom_filter_join(
        pack_keyed_rows(docs), duplicate_keys.where("is_first"), "inner"
    )
    deduplicated = tied_rows.groupBy(*DOC_KEY).agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return exclude_by_key(docs, duplicate_keys).union(deduplicated.select("row.*"))


@stored
def _compute_clusters(
    texts: DataFrame, shingle_words: int, threshold: float, block_weight: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    similarity = Fraction(threshold).limit_denominator(10_000)
    sketch_fn = partial(
        _compute_sketches,
        length=shingle_words,
        stripe=min(STRIPE_MARGIN * (1 - threshold), 1),
    )
    schema = f"doc_id bigint, {DOC_KEY_SCHEMA}, size bigint, digest binary, stripe array<bigint>"
    sketches = materialize(
        texts.mapInArrow(sketch_fn, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOC_KEY, "doc_id")
    distinct_sets = materialize(
        sketches.where(col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            F.min("row").alias("row"),
        )
    )

    matrix = _build_incidence_matrix(
        texts,
        _filter_candidate_sets(distinct_sets, sketches, similarity),
        shingle_words,
        similarity,
    )
    tiles = _assign_tiles(matrix, similarity, block_weight).groupBy("low", "high")

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, similarity)

    tile_links = materialize(
        tiles.applyInArrow(find_links, "row bigint, connected_to bigint, links bigint")
    )
    roots = find_connected_components(tile_links.select("row", "connected_to")).toDF(
        "row", "root"
    )
    linked_sets = materialize(
        distinct_sets.join(
            tile_links.groupBy("row").agg(F.sum("links").alias("links")), "row", "left"
        )
        .join(roots, "row", "left")
        .select(
            "digest",
            "first",
            coalesce("root", "row").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        .where(col("n_links") > 0)
    )
    representatives = linked_sets.groupBy("root").agg(F.min("first").alias("leader"))
    members = spread_join(
        sketches,
        spread_join(linked_sets, representatives, ["root"]),
        ["digest"],
        "left",
    )
    representative = coalesce("leader", sort_key)
    return members.select(
        "doc_id",
        *DOC_KEY,
        col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (representative == sort_key).alias("is_first"),
    )


def _meets_threshold(count: Column, total: Column, similarity: Fraction) -> Column:
    return count.cast("long") * similarity.denominator >= total * similarity.numerator


def _filter_candidate_sets(
    distinct_sets: DataFrame, sketches: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the sets that can still meet the threshold after discounting their unique shingles in the stripe.

    A shingle is unique to a set if its document frequency equals the number of copies of that set.
    """
    unique_counts = (
        sketches.select("row", explode("stripe").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), F.count("*").alias("copies"))
        .groupBy("row", "copies")
        .agg(F.count("*").alias("own"))
    )
    max_overlap = col("size") - coalesce("own", lit(0))
    candidates = distinct_sets.join(unique_counts, ["row", "copies"], "left").where(
        _meets_threshold(max_overlap, col("size"), similarity)
    )
    return materialize(
        candidates.select("first.doc", "first.version", "row", "size", "copies")
    )


@stored
def _build_incidence_matrix(
    texts: DataFrame, rows: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return the rows with enough shared shingles to match, listing those shingles in ``columns``, rarest first."""
    candidates = (
        bloom_filter_join(texts, rows.select(*DOC_KEY, "row"), "inner")
        .select("row", "text")
        .dropDuplicates(["row"])
    )
    shingled = candidates.mapInArrow(
        partial(_compute_shingles, length=shingle_words),
        "row bigint, shingles array<bigint>",
    )
    entries = materialize(shingled).select("row", explode("shingles").alias("shingle"))
    shared_shingles = entries.groupBy("shingle").count().where(col("count") > 1)
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    grouped = (
        spread_join(entries, shared_shingles, ["shingle"])
        .repartition("row")
        .groupBy("row")
    )
    matrix = grouped.agg(rarest_first.alias("columns")).join(rows.drop(*DOC_KEY), "row")
    return matrix.where(_meets_threshold(F.size("columns"), col("size"), similarity))


def _assign_tiles(
    matrix: DataFrame, similarity: Fraction, block_weight: int
) -> DataFrame:
    """Replicate each row to every tile where it may have a match. Tiles are keyed by ``low`` and ``high`` block."""
    weight = F.size("columns") + ROW_WEIGHT
    n_blocks = (matrix.agg(F.sum(weight)).first()[0] or 0) // block_weight + 1
    # Similar rows usually share their minimum hash, so partitioning by it keeps most links in the diagonal tiles.
    sharded = with_shard(
        matrix.withColumn("least", array_min("columns")),
        ["least"],
        ["row"],
        weight,
        block_weight,
    )
    partitioned = sharded.withColumn(
        "block", pmod(pmod(xxhash64("least"), n_blocks) + col("shard"), n_blocks)
    )

    size = col("size")
    min_overlap = expr(
        f"(size * {similarity.numerator} - 1) DIV {similarity.denominator} + 1"
    )
    prefix = F.slice("columns", 1, (F.size("columns") - min_overlap + 1).cast("int"))
    probes = partitioned.select(
        "row", "size", "block", explode(prefix).alias("shingle")
    )
    prefix_index = probes.groupBy("shingle", col("block").alias("other")).agg(
        F.min(size).alias("smallest"),
        F.max(size).alias("largest"),
        F.count("*").alias("rows"),
    )
    candidate_blocks = (
        spread_join(probes, prefix_index, ["shingle"])
        .where((col("other") != col("block")) | (col("rows") > 1))
        .where(
            _meets_threshold(size, col("smallest"), similarity)
            & _meets_threshold(col("largest"), size, similarity)
        )
        .select("row", "other")
        .distinct()
    )
    tile_key = [
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    ]
    return partitioned.join(candidate_blocks, "row").select(
        *tile_key, "block", "row", "size", "copies", "columns"
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], length: int, stripe: float
) -> Iterator[pa.RecordBatch]:
    max_stripe_hash = max(int(stripe * 2**64) - 1, 0) - 2**63
    for batch in slice_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"].to_pylist(), length)
        yield with_columns(
            batch.drop_columns("text"),
            size=pa.array(map(len, shingle_sets), pa.int64()),
            digest=pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            stripe=_to_list_array(
                [
                    hashes[: hashes.searchsorted(max_stripe_hash, "right")]
                    for hashes in shingle_sets
                ]
            ),
        )


def _compute_shingles(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield with_columns(
            batch.select(["row"]),
            shingles=_to_list_array(
                compute_shingle_sets(batch["text"].to_pylist(), length)
            ),
        )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return list_array(
        sizes_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def _find_tile_links(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """Return the linked rows of one tile, computing the product in chunks with a bounded number of cells."""
    tile = tile.sort_by([("block", "ascending"), ("row", "ascending")])
    row_ids, sizes, copies, block_ids = (
        tile[name].to_numpy() for name in ("row", "size", "copies", "block")
    )
    offsets, shingles = unpack_list_array(tile["columns"].combine_chunks())
    distinct_shingles, col_idx = np.unique(shingles, return_inverse=True)
    matrix = Block(len(row_ids), expand_runs(np.diff(offsets))[0], col_idx)
    low_stop = np.searchsorted(block_ids, tile["low"][0].as_py(), "right")
    high_start = np.searchsorted(block_ids, tile["high"][0].as_py())
    right = matrix.strip(high_start, len(row_ids))

    roots = np.arange(len(row_ids))
    link_counts = np.zeros(len(row_ids), np.int64)
    chunk_size = max(MAX_CELLS_PER_CHUNK // len(row_ids), 1)
    for start in range(0, low_stop, chunk_size):
        counts = count_overlaps(
            matrix.strip(start, min(start + chunk_size, low_stop)),
            right,
            len(distinct_shingles),
        )
        a, b = np.nonzero(counts)
        overlap = counts[a, b]
        a = a + start
        b = b + high_start
        is_link = (a < b) & (
            overlap * similarity.denominator
            >= (sizes[a] + sizes[b] - overlap) * similarity.numerator
        )
        a, b = a[is_link], b[is_link]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = union_components(roots, a, b)
    return pa.table(
        {"row": row_ids, "connected_to": row_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)
