"""Incremental log reading. Lines and read positions are committed atomically, so a restart
neither drops nor duplicates lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablegate.operators import logs
from tablegate.operators.joins import join_lookup
from tablegate.sources.storage import Location
from tablegate.stores.commits import CommitLog, AppendOnlyTable

CURSOR_SCHEMA = (
    "log_group string, log_stream string, last_ts_ms bigint, skip_count bigint"
)
POSITION_SCHEMA = (
    "job_name string, log_group string, log_stream string, read_through timestamp"
)
JOB_LINE_SCHEMA = """
    job_name string, event_id bigint, log_group string, log_stream string, ts_ms bigint, message string,
    ingested_at timestamp
"""


class LogCursors:
    """Tracks a cursor for each log stream by event time, like a log service's pagination API."""

    def __init__(self, root: Location):
        self.commits = CommitLog(root)

    def positions(self) -> DataFrame:
        return self.commits.read_last("cursors", CURSOR_SCHEMA)

    def mark_read(self, events_df: DataFrame) -> None:
        """Reset the cursors to just past the given events."""
        commit = self.commits.begin()
        (commit.folder / "cursors").save(logs.log_positions(events_df))
        commit.finish()

    def read_on(self, events_df: DataFrame) -> DataFrame:
        """Store and return the lines after the saved cursors, and advance the cursors past them."""
        commit = self.commits.begin()
        cursors_df = self.positions()
        lines_df = (commit.folder / "lines").save(
            logs.get_lines_after_cursors(events_df, cursors_df)
        )
        (commit.folder / "cursors").save(logs.advance_cursors(cursors_df, lines_df))
        commit.finish()
        return lines_df


class LogCollector:
    """Collects job logs incrementally by ingestion time, so late-arriving lines are never missed.

    For each stream, the input to a call must include every line up to its latest ``ingested_at``.
    """

    def __init__(self, root: Location):
        self.commits = CommitLog(root)
        self.lines = AppendOnlyTable(self.commits, "lines", JOB_LINE_SCHEMA)

    def collect_new(self, jobs_df: DataFrame, events_df: DataFrame) -> None:
        """Store the job log lines ingested since the last call. New streams are read from the beginning."""
        stream_keys = ["job_name", *logs.STREAM_KEYS]
        commit = self.commits.begin()
        positions_df = self.commits.read_last("positions", POSITION_SCHEMA)
        lines_df = logs.get_job_log_lines(
            events_df.select(*logs.LINE_COLUMNS, "ingested_at"), jobs_df
        )
        is_unread = col("read_through").isNull() | (
            col("ingested_at") > col("read_through")
        )
        joined_df = join_lookup(lines_df, positions_df, stream_keys, "left")
        new_lines_df = self.lines.add(
            commit, joined_df.where(is_unread).select(*lines_df.columns).distinct()
        )
        all_positions_df = positions_df.unionByName(
            new_lines_df.select(*stream_keys, col("ingested_at").alias("read_through"))
        )
        (commit.folder / "positions").save(
            all_positions_df.groupBy(*stream_keys).agg(
                F.max("read_through").alias("read_through")
            )
        )
        commit.finish()

    def write_merged(self, folder: Location) -> DataFrame:
        """Write all collected lines, sorted by job and time, and return them as written."""
        return folder.save(self.lines.read().orderBy("job_name", *logs.LINE_ORDER))
