"""Persistent storage for the current verdict of each watch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablegate.functions.status import PENDING
from tablegate.functions.times import TimestampLike, timestamp_literal
from tablegate.functions.values import coalesce_zero
from tablegate.operators.watches import Facts, evaluate_watches
from tablegate.sources.storage import Location
from tablegate.stores.keyed import UpsertTable

VERDICT_SCHEMA = """
    watch_id bigint, gate_id bigint, kind string, status string, reason string, decided_at timestamp,
    evaluated_at timestamp, attempts int
"""


class VerdictStore:
    """Persists verdicts across runs, so that each run evaluates only new and pending watches."""

    def __init__(self, root: Location):
        self.table = UpsertTable(
            root, VERDICT_SCHEMA, keys=["watch_id"], order=["attempts"]
        )

    def evaluate(
        self, watches_df: DataFrame, facts: Facts, as_of: TimestampLike
    ) -> None:
        """Evaluate new and pending watches and upsert their verdicts. Final verdicts are never re-evaluated."""
        current_df = self.read().select(
            "watch_id", (col("status") != PENDING).alias("is_final"), "attempts"
        )
        pending_df = watches_df.join(
            current_df.where("is_final"), "watch_id", "left_anti"
        )
        verdicts_df = evaluate_watches(pending_df, facts, as_of).join(
            current_df, "watch_id", "left"
        )
        self.table.merge(
            verdicts_df.withColumns(
                {
                    "evaluated_at": timestamp_literal(as_of),
                    "attempts": coalesce_zero("attempts") + 1,
                }
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()
