"""Jobs that merge and tail log streams and track read positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablegate.functions.status import ERROR
from tablegate.functions.times import TimestampLike, timestamp_literal
from tablegate.operators import logs
from tablegate.operators.jobs import (
    COMMON_STATES,
    JOB,
    TRAINING_STATES,
    get_terminal_polls,
)
from tablegate.sources.datasets import read_table
from tablegate.sources.workspace import resolve_output_folder, generate_unique_name
from tablegate.stores.logs import LogCollector


def merge_log_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each log group's streams into a single numbered log ordered by timestamp."""
    return logs.merge_logs(read_table(spark, data_dir, "log_events"))


def top_log_streams(
    spark: SparkSession, data_dir: str, prefix: str = "p", count: int = 3
) -> DataFrame:
    """List each group's first ``count`` streams by name (filtered by ``prefix``) and by oldest last event."""
    end_times = logs.get_stream_end_times(read_table(spark, data_dir, "log_events"))
    return logs.get_top_streams(end_times, "name", count, prefix).unionByName(
        logs.get_top_streams(end_times, "last_event", count)
    )


def log_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stream's cursor: its latest timestamp and the number of lines with that timestamp."""
    return logs.log_positions(read_table(spark, data_dir, "log_events"))


def failed_job_log_tail(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the last ``count`` merged log lines of each failed job."""
    terminal_polls = get_terminal_polls(
        read_table(spark, data_dir, "job_polls"), COMMON_STATES
    )
    failed_jobs = terminal_polls.where(col("status") == ERROR).select(
        *JOB, col("state").alias("final_state")
    )
    log_tails = logs.get_log_tails(
        failed_jobs, read_table(spark, data_dir, "log_events"), count
    )
    return log_tails.select(*JOB, "from_end", "final_state", "log_stream", "message")


def job_monitor_with_logs(
    spark: SparkSession,
    data_dir: str,
    restart_at: TimestampLike = "2025-03-15",
    output: str | None = None,
) -> DataFrame:
    """Report each training job's outcome and write its worker logs merged in timestamp order.

    Logs are collected in two passes that share only the checkpointed positions. The first reads
    events ingested before ``restart_at``, and the second resumes with any new events.
    """
    output_dir = resolve_output_folder(spark, "job_logs", output)
    polls = read_table(spark, data_dir, "job_polls").where(col("service") == "training")
    events = read_table(spark, data_dir, "log_events")
    LogCollector(output_dir / "readings").collect_new(
        polls, events.where(col("ingested_at") < timestamp_literal(restart_at))
    )
    restarted_collector = LogCollector(output_dir / "readings")
    restarted_collector.collect_new(polls, events)

    failure_reason = when(col("status") == ERROR, col("message")).alias(
        "failure_reason"
    )
    outcomes = get_terminal_polls(polls, TRAINING_STATES, "message").select(
        "job_name", "status", failure_reason
    )
    return logs.summarize_logs(
        outcomes,
        restarted_collector.write_merged(output_dir / generate_unique_name("merged")),
    )
