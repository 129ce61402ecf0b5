"""Task results: last-write-wins deduplication, storage tier assignment and URI resolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, when

from tablegate.functions.uris import (
    STAGE_TIER,
    TABLE_TIER,
    UNMAPPED,
    result_key,
    uri_pairs,
    uri_parameters,
)
from tablegate.functions.values import prevent_inlining, coalesce_zero
from tablegate.operators.joins import join_fact_summary
from tablegate.operators.ordering import get_latest_rows
from tablegate.sources.workspace import materialize_if_large

RESULT_KEY = ["dag_id", "task_id", "run_id", "map_index", "result_key"]
WRITE_ORDER = ["written_at", "write_id"]

# Values of this many bytes or more do not fit in a warehouse cell.
INLINE_LIMIT_BYTES = 16_777_216


def upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, keeping the latest row per key according to ``order``.

    The operation is idempotent, and late-arriving stale updates have no effect.
    """
    return get_latest_rows(target.unionByName(updates), keys, order)


def winning_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each key, even if its value is null. A null ``map_index`` becomes -1."""
    return get_latest_rows(
        writes.fillna({"map_index": UNMAPPED}), RESULT_KEY, WRITE_ORDER
    )


def with_storage_tier(writes: DataFrame, limit: int = INLINE_LIMIT_BYTES) -> DataFrame:
    """Add ``value_bytes`` and ``tier``: table for values under ``limit`` UTF-8 bytes, otherwise stage."""
    with_size = writes.withColumn(
        "value_bytes", coalesce_zero(octet_length("value_json")).cast("long")
    )
    return with_size.withColumn(
        "tier", when(col("value_bytes") < limit, TABLE_TIER).otherwise(STAGE_TIER)
    )


def lookup_results(readers: DataFrame, writes: DataFrame) -> DataFrame:
    """Resolve each ``input_uri`` to the latest write for its key. ``outcome`` is found, missing or invalid."""
    lookups = (
        readers.select("entry_id", col("input_uri").alias("key")).dropna().distinct()
    )
    for parse_step in (uri_pairs, uri_parameters, result_key):
        lookups = lookups.withColumn("key", prevent_inlining(parse_step(col("key"))))
    keys = materialize_if_large(lookups.select("entry_id", "key.*"))
    outcome = when(col("dag_id").isNull(), "invalid").when(
        col("write_id").isNull(), "missing"
    )
    return join_fact_summary(
        keys, writes.fillna({"map_index": UNMAPPED}), RESULT_KEY, winning_writes
    ).select(
        "entry_id",
        outcome.otherwise("found").alias("outcome"),
        "write_id",
        "value_json",
    )
