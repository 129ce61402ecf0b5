"""Shared helpers for the corpus jobs: document keys, sharding of skewed groups, and scratch storage."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    shiftright,
    shiftrightunsigned,
    struct,
    trim,
    xxhash64,
)

from tablegate.operators.joins import spread_join
from tablegate.sources.workspace import materialize, short_lived_scratch

# Join key that matches per-document results back to the right text, even if ids are null or duplicated.
DOC_KEY = ["doc", "version"]
DOC_KEY_SCHEMA = "doc bigint, version int"

# Maximum rows (two longs each) in a broadcast Bloom filter. The filter still pays off at 8x its target key count.
MAX_FILTER_CELLS = 1 << 20
KEYS_PER_CELL = 4
BITS_PER_KEY = 3
MAX_CROWDING = 8

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20
ROW_LIMITED_BATCH_CONF = {
    BATCH_LIMIT: (1 << 31) - 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 10_000,
}
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_key_columns(
    id_column: str = "doc_id", content: Sequence[str] = ("text",)
) -> list[Column]:
    """Return the key columns: id and content hash. A null id is replaced by a second hash, above all typical ids."""
    surrogate_id = shiftrightunsigned(xxhash64(*content), 2) + (1 << 62)
    return [
        coalesce(col(id_column).cast("long"), surrogate_id).alias("doc"),
        F.hash(*content).alias("version"),
    ]


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, the document key and ``text`` as bytes."""
    return docs.select(doc_id(), *doc_key_columns(), text_bytes())


def pack_keyed_rows(docs: DataFrame, content: Sequence[str] = ("text",)) -> DataFrame:
    """Select the document key and pack all input columns into a ``row`` struct to avoid name collisions."""
    return docs.select(*doc_key_columns(content=content), struct("*").alias("row"))


def bloom_filter_join(rows: DataFrame, doc_results: DataFrame, how: str) -> DataFrame:
    """Join full-text rows by document key with materialized results that cover only a few of the documents.

    Supports inner, left and left anti joins. A Bloom filter on the result keys keeps nearly all unmatched texts
    out of the shuffle. Falls back to joining all rows if there are too many keys for the largest filter.
    """

    def join_results(df: DataFrame) -> DataFrame:
        # Force a sort-merge join: results may hold long arrays that compress well enough to trigger a broadcast.
        return spread_join(df, doc_results.hint("shuffle_merge"), DOC_KEY, how)

    num_cells = doc_results.count() // KEYS_PER_CELL + 1
    if num_cells > MAX_CROWDING * MAX_FILTER_CELLS:
        return join_results(rows)
    key_hash = xxhash64(*DOC_KEY)
    cell_index = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % min(
        num_cells, MAX_FILTER_CELLS
    )
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = broadcast(
        doc_results.groupBy(cell_index.alias("_cell")).agg(
            bit_or(key_mask).alias("_bits")
        )
    )
    might_contain = (cell_index == col("_cell")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    joined = join_results(rows.join(bloom_filter, might_contain, "left_semi"))
    return (
        joined
        if how == "inner"
        else joined.unionByName(
            rows.join(bloom_filter, might_contain, "left_anti"), True
        )
    )


def exclude_by_key(
    docs: DataFrame, keys: DataFrame, content: Sequence[str] = ("text",)
) -> DataFrame:
    """Return the documents whose key is not in ``keys``, preserving all columns."""
    excluded_keys = materialize(keys.select(*DOC_KEY).distinct())
    return bloom_filter_join(
        pack_keyed_rows(docs, content), excluded_keys, "left_anti"
    ).select("row.*")


def extract_host(url: Column) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or bare hostname. Return null if there is none."""
    pattern = (
        r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    )
    return nullif(regexp_extract(lower(trim(url.cast("string"))), pattern, 1), lit(""))


def with_shard(
    rows: DataFrame,
    by: Sequence[str],
    hash_columns: Sequence[str],
    weight: Column,
    limit: int,
) -> DataFrame:
    """Add a ``shard`` column that splits each group by ``hash_columns`` into shards of about ``limit`` total weight.

    Only groups above the limit are joined back, so this rarely shuffles the input rows.
    """
    shard_counts = (
        rows.groupBy(*by)
        .agg(ceil(F.sum(weight) / limit).alias("shard"))
        .where(col("shard") > 1)
    )
    joined = spread_join(rows, materialize(shard_counts), by, "left")
    return joined.withColumn(
        "shard", pmod(xxhash64(*hash_columns), coalesce("shard", lit(1)))
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already sets a limit.

    Each task holds several batches off-heap, which takes hundreds of megabytes at Spark's default batch size.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


@contextmanager
def batches_by_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only, for steps that send a few numbers per row to Python.

    With a byte limit, Spark recomputes the batch size after every row, which costs more than copying such a small row.
    """
    previous_conf = {name: spark.conf.get(name) for name in ROW_LIMITED_BATCH_CONF}
    try:
        for name, value in ROW_LIMITED_BATCH_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


def stored(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to materialize its result in the shared directory and clean up intermediate data.

    Each step writes a scratch table, so its shuffle files are released as soon as the write completes.
    The scratch tables are deleted once the result is materialized.
    """

    @wraps(job)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        limit_arrow_batch_size(rows.sparkSession)
        caller_context = copy_context()
        with short_lived_scratch(), _shuffle_cleanup_enabled(rows.sparkSession):
            return caller_context.run(materialize, job(rows, *args, **kwargs))

    return wrapper


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
