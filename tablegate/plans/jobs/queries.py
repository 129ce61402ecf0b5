"""Jobs that report the outcomes of remote jobs, statement batches and notebook runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablegate.functions.times import TimestampLike
from tablegate.operators import jobs
from tablegate.sources.datasets import read_table, read_watches


def job_outcomes(
    spark: SparkSession, data_dir: str, classes: jobs.StateClasses = jobs.COMMON_STATES
) -> DataFrame:
    """Classify each job as success, error, cancelled or pending based on its first terminal state."""
    return jobs.job_outcomes(read_table(spark, data_dir, "job_polls"), classes)


def job_outcomes_with_timeout(
    spark: SparkSession,
    data_dir: str,
    timeout_s: int = 6 * 3600,
    as_of: TimestampLike = "2025-03-29",
) -> DataFrame:
    """Classify each job by its first terminal state, failing jobs that time out before reaching one."""
    polls = read_table(spark, data_dir, "job_polls")
    return jobs.get_job_outcomes(
        polls, jobs.COMMON_STATES, timedelta(seconds=timeout_s), as_of
    )


def job_wait_with_limits(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2025-03-29"
) -> DataFrame:
    """Check whether each watched job reached the watch's configured states within its timeout and attempt limit."""
    return jobs.wait_for_jobs(
        read_watches(spark, data_dir, "job"),
        read_table(spark, data_dir, "job_polls"),
        as_of,
    )


def statement_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the status of each SQL statement batch from its first unfinished statement."""
    return jobs.get_statement_batch_status(read_table(spark, data_dir, "job_polls"))


def run_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error of each unsuccessful notebook run's last failed task, falling back to the run's message."""
    notebook_polls = read_table(spark, data_dir, "job_polls").where(
        col("service") == "notebook"
    )
    return jobs.get_failure_reasons(notebook_polls).drop("service")
