"""Jobs that emit one final result per watch, when all its requirements are met or it times out."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, greatest, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tablegate.functions import settings
from tablegate.functions.status import success_or_error
from tablegate.functions.times import TimestampLike, timestamp_literal
from tablegate.functions.values import is_true
from tablegate.operators.joins import prefilter_facts, spread_join
from tablegate.operators.objects import OBJECT_KEYS, get_first_seen, with_match_status
from tablegate.operators.partitions import (
    REQUIREMENT_KEYS,
    TABLE_KEYS,
    match_partitions,
    required_clauses,
    required_partitions,
)
from tablegate.operators.presence import (
    TARGET_KEYS,
    get_required_keys,
    get_required_objects,
    match_targets,
)
from tablegate.sources.datasets import SCHEMAS
from tablegate.sources.storage import Location
from tablegate.sources.workspace import materialize
from tablegate.stores.commits import CommitLog, AppendOnlyTable
from tablegate.streaming.base import StreamJob
from tablegate.streaming.settling import WatchEvaluationJob

TIMEOUT_COLUMNS = ["created_at", "timeout_s"]


class CompletionJob(WatchEvaluationJob):
    """Mark a watch successful when its last required target is first seen, provided that is by the deadline.

    Once seen, a target remains satisfied.
    """

    @abstractmethod
    def requirements(self, watches_df: DataFrame, facts_df: DataFrame) -> DataFrame:
        """Return one row per watch and ``target``, with the watch's timeout columns, ``is_valid`` and ``seen_at``."""

    def due(self, facts_df: DataFrame, watermark: TimestampLike) -> DataFrame:
        pending_df = materialize(
            self.undecided(
                self.watches.where(col("created_at") <= timestamp_literal(watermark))
            )
        )
        missing_count = count_if(
            col("target").isNotNull() & ~is_true(col("seen_at") <= settings.deadline())
        )
        is_invalid = ~bool_and("is_valid")
        reason = when(is_invalid, "invalid").when(missing_count > 0, "timeout")
        decided_at = (
            when(is_invalid, col("created_at"))
            .when(missing_count > 0, settings.deadline())
            .otherwise(greatest(F.max("seen_at"), "created_at"))
        )
        provisional_df = (
            self.requirements(pending_df, facts_df)
            .groupBy("watch_id", *TIMEOUT_COLUMNS)
            .agg(
                success_or_error(reason.isNull()).alias("status"),
                reason.alias("reason"),
                decided_at.alias("decided_at"),
                missing_count.alias("missing_count"),
            )
        )
        return provisional_df.where(col("decided_at") <= timestamp_literal(watermark))


class ObjectCompletionJob(CompletionJob):
    table = "store_objects"
    event_time = "modified_at"

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return get_first_seen(batch_df)


class KeyCompletionJob(ObjectCompletionJob):
    """Mark a watch successful when all of its exact keys have arrived by its deadline."""

    verdict_schema = f"{CompletionJob.verdict_schema}, missing_count bigint"

    def requirements(self, watches_df: DataFrame, facts_df: DataFrame) -> DataFrame:
        required_df = get_required_keys(
            watches_df, *TIMEOUT_COLUMNS, lit(True).alias("is_valid")
        )
        return with_match_status(
            required_df,
            prefilter_facts(facts_df, required_df, OBJECT_KEYS),
            OBJECT_KEYS,
        )


class WatchRegistry(StreamJob):
    """Persist the watches that arrive on a stream."""

    def __init__(self, root: Location):
        super().__init__(root)
        self.watches = AppendOnlyTable(
            CommitLog(root / "watches"), "watches", SCHEMAS["watches"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def register_watches(batch_df: DataFrame, _: int) -> None:
            self.watches.append(batch_df)

        return stream_df.writeStream.foreachBatch(register_watches)

    def read(self) -> DataFrame:
        return self.watches.read().dropDuplicates(["watch_id"])


class LiveWatchJob(ObjectCompletionJob):
    """Evaluate key, prefix and wildcard watches that are added dynamically through ``registry``.

    A new watch is evaluated against all objects seen so far, starting with the next watermark advance.
    """

    def __init__(self, root: Location):
        self.registry = WatchRegistry(root / "registry")
        super().__init__(root, self.registry.read())

    def due(self, facts_df: DataFrame, watermark: TimestampLike) -> DataFrame:
        self.watches = self.registry.read().where(
            col("kind").isin("keys", "prefix", "wildcard")
        )
        return super().due(facts_df, watermark)

    def requirements(self, watches_df: DataFrame, facts_df: DataFrame) -> DataFrame:
        required_df = get_required_objects(
            watches_df, *TIMEOUT_COLUMNS, lit(True).alias("is_valid")
        )
        return with_match_status(
            required_df, match_targets(required_df, facts_df), TARGET_KEYS
        )


class PartitionCompletionJob(CompletionJob):
    """Mark a watch successful when all of its named partitions have been registered by its deadline."""

    table = "table_partitions"
    event_time = "created_at"
    required = staticmethod(required_partitions)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*TABLE_KEYS, "spec").agg(
            F.min("created_at").alias("created_at")
        )

    def requirements(self, watches_df: DataFrame, facts_df: DataFrame) -> DataFrame:
        required_df = self.required(watches_df, *TIMEOUT_COLUMNS).withColumn(
            "is_valid", col("pieces").isNotNull()
        )
        return spread_join(
            required_df,
            match_partitions(required_df, facts_df),
            REQUIREMENT_KEYS,
            "left",
        )


class PartitionClauseJob(PartitionCompletionJob):
    """Mark a watch successful when its table has a partition that satisfies its filter clause."""

    required = staticmethod(required_clauses)
