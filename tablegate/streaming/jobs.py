"""Entry points for running the streaming jobs on a schedule.

Each call processes the files that have arrived in the ``landing`` directory since the last call with the
same ``output`` directory, and returns the job's full output. Watches are read from ``data_dir``.

Jobs that emit final results accept arbitrarily late rows, so they write a result only once the caller's
watermark reaches it. ``complete_until`` is that watermark: it asserts that all rows up to that time have
arrived. At the end of the stream, pass a time later than every deadline. Rows that subsequently arrive at
or before the watermark are logged and stored under ``overdue``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tablegate.functions.times import TimestampLike
from tablegate.sources.datasets import FEED_SCHEMAS, SCHEMAS, read_watches
from tablegate.sources.storage import Location
from tablegate.streaming.appends import (
    DelimitedIngest,
    LogArchive,
    ObjectArrivalJob,
    PathArrivalJob,
)
from tablegate.streaming.base import StreamJob, read_folder_stream
from tablegate.streaming.completion import (
    PartitionClauseJob,
    KeyCompletionJob,
    LiveWatchJob,
    PartitionCompletionJob,
)
from tablegate.streaming.outcomes import JobOutcomes, JobWaits
from tablegate.streaming.settling import WatermarkedJob
from tablegate.streaming.uploads import KeysUnchanged, UploadSessions
from tablegate.streaming.upserts import DailyVolumeCheck, ObjectUpdates, ResultUpsert


def follow_object_arrivals(
    spark: SparkSession, data_dir: str, landing: str, output: str
) -> DataFrame:
    """Emit each arriving object once for every wildcard watch that matches it."""
    job = ObjectArrivalJob(
        Location(spark, output), read_watches(spark, data_dir, "wildcard")
    )
    return _run_available_now(job, landing, "store_objects")


def follow_path_arrivals(
    spark: SparkSession, data_dir: str, landing: str, output: str
) -> DataFrame:
    """Emit each arriving object once for every prefix or path glob watch that matches it."""
    job = PathArrivalJob(
        Location(spark, output), read_watches(spark, data_dir, "prefix", "glob")
    )
    return _run_available_now(job, landing, "store_objects")


def follow_object_updates(
    spark: SparkSession, data_dir: str, landing: str, output: str
) -> DataFrame:
    """Upsert each watched object's earliest version after its cutoff."""
    job = ObjectUpdates(
        Location(spark, output), read_watches(spark, data_dir, "updated", "pickup")
    )
    return _run_available_now(job, landing, "store_objects")


def follow_logs(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Archive every log line exactly once."""
    return _run_available_now(
        LogArchive(Location(spark, output)), landing, "log_events"
    )


def follow_results(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Upsert the latest write for each result key into a result store."""
    return _run_available_now(
        ResultUpsert(Location(spark, output)), landing, "task_results"
    )


def follow_daily_volume(
    spark: SparkSession,
    landing: str,
    output: str,
    threshold: float = 1.5,
    days_back: int = 1,
) -> DataFrame:
    """Incrementally update each dataset's daily row count check, including late-arriving rows."""
    return _run_available_now(
        DailyVolumeCheck(Location(spark, output), threshold, days_back),
        landing,
        "measurements",
    )


def follow_postal_files(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Load each postal file once into a table partitioned by state, and count rows and null ZIP codes per state."""
    job = DelimitedIngest(Location(spark, output), FEED_SCHEMAS["postal"], "state")
    job.catch_up(read_folder_stream(spark, landing, "value string", "text"))
    null_zipcodes = count_if(col("zipcode").isNull()).alias("null_zipcodes")
    return job.read().groupBy("state").agg(count("*").alias("row_count"), null_zipcodes)


def follow_keys_complete(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    output: str,
    complete_until: TimestampLike | None = None,
) -> DataFrame:
    """Emit one result per watch when all of its keys have arrived or it times out."""
    job = KeyCompletionJob(
        Location(spark, output), read_watches(spark, data_dir, "keys")
    )
    return _run_and_read_results(job, landing, complete_until)


def follow_live_watches(
    spark: SparkSession,
    watch_landing: str,
    landing: str,
    output: str,
    complete_until: TimestampLike | None = None,
) -> DataFrame:
    """Register new key, prefix and wildcard watches, and emit one result each based on all objects seen so far."""
    job = LiveWatchJob(Location(spark, output))
    _run_available_now(job.registry, watch_landing, "watches")
    return _run_and_read_results(job, landing, complete_until)


def follow_partitions_complete(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    output: str,
    complete_until: TimestampLike | None = None,
) -> DataFrame:
    """Emit one result per watch when all of its partitions are registered or it times out."""
    job = PartitionCompletionJob(
        Location(spark, output), read_watches(spark, data_dir, "named_partition")
    )
    return _run_and_read_results(job, landing, complete_until)


def follow_partition_clauses(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    output: str,
    complete_until: TimestampLike | None = None,
) -> DataFrame:
    """Emit one result per watch when a partition satisfies its filter clause or it times out."""
    job = PartitionClauseJob(
        Location(spark, output), read_watches(spark, data_dir, "partition")
    )
    return _run_and_read_results(job, landing, complete_until)


def follow_upload_sessions(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    output: str,
    complete_until: TimestampLike | None = None,
) -> DataFrame:
    """Emit each upload session under a watched prefix once its inactivity period has elapsed."""
    job = UploadSessions(
        Location(spark, output),
        read_watches(spark, data_dir, "quiet_count", "quiet_set"),
    )
    return _run_and_read_results(job, landing, complete_until)


def follow_listings(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    output: str,
    complete_until: TimestampLike | None = None,
) -> DataFrame:
    """Emit one result per watch when its listings stop changing or show a disallowed deletion."""
    job = KeysUnchanged(
        Location(spark, output),
        read_watches(spark, data_dir, "quiet_count", "quiet_set"),
    )
    return _run_and_read_results(job, landing, complete_until)


def follow_job_waits(
    spark: SparkSession,
    data_dir: str,
    landing: str,
    output: str,
    complete_until: TimestampLike | None = None,
) -> DataFrame:
    """Emit one result per watch when its job reaches a listed state, or the watch exhausts its attempts or times out."""
    job = JobWaits(Location(spark, output), read_watches(spark, data_dir, "job"))
    return _run_and_read_results(job, landing, complete_until)


def follow_job_outcomes(
    spark: SparkSession,
    landing: str,
    output: str,
    timeout_s: int = 6 * 3600,
    complete_until: TimestampLike | None = None,
) -> DataFrame:
    """Emit one final result per remote job: its terminal status or a timeout."""
    return _run_and_read_results(
        JobOutcomes(Location(spark, output), timedelta(seconds=timeout_s)),
        landing,
        complete_until,
    )


def _run_available_now(job: StreamJob, landing: str, table: str) -> DataFrame:
    job.catch_up(read_folder_stream(job.spark, landing, SCHEMAS[table]))
    return job.read()


def _run_and_read_results(
    job: WatermarkedJob, landing: str, complete_until: TimestampLike | None
) -> DataFrame:
    job.catch_up(read_folder_stream(job.spark, landing, SCHEMAS[job.table]))
    if complete_until:
        job.advance_to(complete_until)
    return job.read()
