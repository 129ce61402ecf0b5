"""Compute final results for remote jobs from a stream of status polls."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablegate.functions.times import TimestampLike, timestamp_literal
from tablegate.operators import jobs
from tablegate.operators.jobs import COMMON_STATES, JOB, POLL_ORDER, StateClasses
from tablegate.sources.storage import Location
from tablegate.sources.workspace import materialize_if_large
from tablegate.streaming.settling import WatermarkedJob, WatchEvaluationJob


class JobOutcomes(WatermarkedJob):
    """Take each job's result from its first terminal poll, if that occurs within ``timeout`` of its first poll.

    Otherwise the result is an error with the reason ``timeout``, whether or not the job is still being
    polled. Each batch is aggregated to one row per job, which is retained until the job's result is written.
    """

    table = "job_polls"
    event_time = "polled_at"
    verdict_schema = "service string, job_name string, status string, reason string, decided_at timestamp"
    key = JOB

    def __init__(
        self,
        root: Location,
        timeout: timedelta,
        state_classes: StateClasses = COMMON_STATES,
    ):
        self.timeout = timeout
        self.classes = state_classes
        super().__init__(root)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        terminal_poll = jobs.terminal_poll_struct(self.classes)
        return _aggregate_earliest_polls(
            batch_df.select(
                *JOB, col("polled_at").alias("started_at"), terminal_poll.alias("final")
            )
        )

    def compact(self, facts_df: DataFrame) -> DataFrame:
        return self.undecided(_aggregate_earliest_polls(facts_df))

    def due(self, facts_df: DataFrame, watermark: TimestampLike) -> DataFrame:
        provisional_df = jobs.apply_job_timeout(
            self.compact(facts_df).select(*JOB, "started_at", "final.*"), self.timeout
        )
        return provisional_df.where(col("decided_at") <= timestamp_literal(watermark))


class JobWaits(WatchEvaluationJob):
    """Emit one result per watch when its job reaches a listed state, or the watch exhausts its attempts or times out."""

    table = "job_polls"
    event_time = "polled_at"

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(*JOB, *POLL_ORDER, "state").distinct()

    def due(self, facts_df: DataFrame, watermark: TimestampLike) -> DataFrame:
        pending_df = materialize_if_large(self.undecided(self.watches))
        return jobs.wait_for_jobs(pending_df, facts_df, watermark).where(
            col("decided_at") <= timestamp_literal(watermark)
        )


def _aggregate_earliest_polls(polls_df: DataFrame) -> DataFrame:
    return polls_df.groupBy(*JOB).agg(
        F.min("started_at").alias("started_at"), F.min("final").alias("final")
    )
