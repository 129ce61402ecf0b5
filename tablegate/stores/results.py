"""Two-tier storage for task results: small values inline in a table, large ones in a stage folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, first, struct, when

from tablegate.functions.uris import STAGE_TIER
from tablegate.functions.values import is_true
from tablegate.operators.joins import prefilter_facts, spread_join
from tablegate.operators.results import (
    INLINE_LIMIT_BYTES,
    RESULT_KEY,
    WRITE_ORDER,
    winning_writes,
    with_storage_tier,
)
from tablegate.sources.storage import Location
from tablegate.sources.workspace import materialize, short_lived_scratch
from tablegate.stores.commits import CommitLog, AppendOnlyTable
from tablegate.stores.keyed import UpsertTable

WRITE_SCHEMA = """
    dag_id string, task_id string, run_id string, map_index int, result_key string, write_id bigint,
    written_at timestamp, tier string, value_json string
"""
# By default Parquet checks the page size only every 100 rows, which for large values could be gigabytes.
LARGE_VALUE_WRITE_OPTIONS = {"parquet.page.size.row.check.min": 1}


class ValueStage:
    """A folder for values that are too large to store inline. It is created if it does not exist.

    Compaction keeps only the writes returned by ``retention_filter``.
    """

    def __init__(
        self,
        folder: Location,
        retention_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.values = AppendOnlyTable(
            CommitLog(folder),
            "values",
            WRITE_SCHEMA,
            retention_filter,
            write_options=LARGE_VALUE_WRITE_OPTIONS,
        )

    def offload(self, tiered_df: DataFrame) -> DataFrame:
        """Store the stage-tier values, and return all rows with those values set to null."""
        is_offloaded = col("tier") == STAGE_TIER
        self.values.append(tiered_df.where(is_offloaded).dropDuplicates(["write_id"]))
        return tiered_df.withColumn(
            "value_json", when(~is_offloaded, col("value_json"))
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the values removed by :meth:`offload`, tolerating duplicates and orphans from interrupted runs."""
        candidates_df = prefilter_facts(
            self.values.read(), df.where(col("tier") == STAGE_TIER), ["write_id"]
        )
        values_df = candidates_df.groupBy("write_id").agg(
            first("value_json").alias("offloaded")
        )
        # Force a sort-merge join: large values can compress so well that their on-disk size would trigger a broadcast.
        joined_df = df.join(values_df.hint("shuffle_merge"), "write_id", "left")
        return joined_df.withColumn(
            "value_json", coalesce("offloaded", "value_json")
        ).select(*df.columns)


class ResultStore:
    """Stores the latest value written for each result key."""

    def __init__(self, root: Location, limit: int = INLINE_LIMIT_BYTES):
        self.table = UpsertTable(root / "table", WRITE_SCHEMA, RESULT_KEY, WRITE_ORDER)
        self.stage = ValueStage(root / "stage", self._unbeaten)
        self.limit = limit

    def merge(self, writes_df: DataFrame) -> None:
        """Upsert writes that may arrive out of order, storing only the latest for each key.

        Offloaded values are written first, so no row references a missing value.
        """
        with short_lived_scratch():
            latest_df = materialize(
                winning_writes(writes_df), **LARGE_VALUE_WRITE_OPTIONS
            )
            self.table.merge(
                self.stage.offload(
                    with_storage_tier(self._unbeaten(latest_df), self.limit)
                )
            )

    def read(self) -> DataFrame:
        """Return one row per key, with its value read from whichever tier stores it."""
        return self.stage.restore(self.table.read())

    def _unbeaten(self, writes_df: DataFrame) -> DataFrame:
        """Return the writes that are not superseded by a later stored write for the same key."""
        current_df = self.table.read_keys(writes_df).select(
            *RESULT_KEY, struct(*WRITE_ORDER).alias("standing")
        )
        joined_df = spread_join(
            writes_df, current_df, RESULT_KEY, "left", nulls_match=True
        )
        return joined_df.where(~is_true(col("standing") > struct(*WRITE_ORDER))).drop(
            "standing"
        )
