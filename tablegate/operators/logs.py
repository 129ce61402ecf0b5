"""Merge log streams and read them incrementally using cursors.

``events`` has one row per log line. A stream is identified by ``log_group`` and ``log_stream``. Rows with
the same ``event_id`` are duplicates, while distinct lines may share the same timestamp and message.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, desc, lit, struct

from tablegate.functions.values import coalesce_zero
from tablegate.operators.joins import join_lookup, spread_join
from tablegate.operators.matching import ancestor_join
from tablegate.operators.ordering import get_first_n_rows, with_row_number
from tablegate.sources.workspace import materialize_if_large

STREAM_KEYS = ["log_group", "log_stream"]
LINE_COLUMNS = ["event_id", *STREAM_KEYS, "ts_ms", "message"]
LINE_ORDER = ["ts_ms", "log_stream", "event_id"]
STREAM_ORDERS = {"name": ["log_stream"], "last_event": ["last_ts_ms", "log_stream"]}


def merge_logs(events: DataFrame) -> DataFrame:
    """Merge each group's streams by timestamp, stream name and event id, numbering the deduplicated lines from 1."""
    numbered = with_row_number(
        events.select(*LINE_COLUMNS),
        ["log_group"],
        LINE_ORDER,
        "line_no",
        drop_copies=True,
    )
    return numbered.select(
        "log_group", "line_no", "event_id", "log_stream", "ts_ms", "message"
    )


def get_stream_end_times(events: DataFrame) -> DataFrame:
    """Return each stream's latest timestamp as ``last_ts_ms``."""
    return materialize_if_large(
        events.groupBy(*STREAM_KEYS).agg(F.max("ts_ms").alias("last_ts_ms"))
    )


def get_top_streams(
    end_times: DataFrame, ordering: str, count: int, prefix: str = ""
) -> DataFrame:
    """Return each group's first ``count`` streams from :func:`get_stream_end_times` that match ``prefix``, by ``name`` or ``last_event``."""
    if ordering not in STREAM_ORDERS:
        raise ValueError(
            f"ordering must be one of {sorted(STREAM_ORDERS)}, not {ordering!r}"
        )
    matching_streams = end_times.where(col("log_stream").startswith(prefix))
    top_streams = get_first_n_rows(
        matching_streams, ["log_group"], STREAM_ORDERS[ordering], count, "stream_no"
    )
    return top_streams.select(
        "log_group",
        lit(ordering).alias("ordering"),
        "stream_no",
        "log_stream",
        "last_ts_ms",
    )


def log_positions(events: DataFrame) -> DataFrame:
    """Return each stream's cursor: its latest timestamp and the number of lines to skip at that timestamp."""
    end_times = get_stream_end_times(events)
    event_ids = events.select(
        *STREAM_KEYS, col("ts_ms").alias("last_ts_ms"), "event_id"
    )
    last_lines = join_lookup(event_ids, end_times, end_times.columns, "left_semi")
    return last_lines.groupBy(*end_times.columns).agg(
        count_distinct("event_id").alias("skip_count")
    )


def get_lines_after_cursors(events: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the lines after each stream's cursor. A stream without a cursor is read from timestamp 0.

    Late-arriving lines that sort before the cursor are not returned. To avoid missing them, read in
    arrival order with :class:`~tablegate.stores.logs.LogCollector`.
    """
    with_cursor = join_lookup(
        events.select(*LINE_COLUMNS), cursors, STREAM_KEYS, "left"
    ).fillna({"last_ts_ms": 0, "skip_count": 0})
    after_cursor = (
        with_cursor.where(col("ts_ms") > col("last_ts_ms"))
        .select(*LINE_COLUMNS)
        .distinct()
    )
    at_cursor = with_cursor.where(col("ts_ms") == col("last_ts_ms")).distinct()
    unread_at_cursor = with_row_number(
        at_cursor, STREAM_KEYS, ["event_id"], "place"
    ).where(col("place") > col("skip_count"))
    return after_cursor.unionByName(unread_at_cursor.select(*LINE_COLUMNS))


def advance_cursors(cursors: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Advance the cursors past ``new_lines``. Lines at a cursor's current timestamp add to its skip count."""
    all_cursors = cursors.unionByName(log_positions(new_lines))
    # Each window partition has at most two rows: the stream's old and new cursor.
    is_latest = col("last_ts_ms") == F.max("last_ts_ms").over(
        Window.partitionBy(*STREAM_KEYS)
    )
    latest_cursors = all_cursors.withColumn("newest", is_latest).where("newest")
    return latest_cursors.groupBy(*STREAM_KEYS, "last_ts_ms").agg(
        F.sum("skip_count").alias("skip_count")
    )


def get_job_log_lines(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the log events of the given jobs, with a ``job_name`` column.

    A job's streams are those named ``<job_name>/...``, in any log group.
    """
    job_prefixes = jobs.select(
        "job_name", concat("job_name", lit("/")).alias("owner")
    ).distinct()
    # No job prefix is empty. The filter is pushed down, keeping each line's root-folder row out of the join.
    job_events = ancestor_join(events, col("log_stream"), job_prefixes, "owner").where(
        col("owner") != ""
    )
    return job_events.select("job_name", *events.columns)


def get_log_tails(jobs: DataFrame, events: DataFrame, count: int) -> DataFrame:
    """Return each job's last ``count`` merged lines. ``from_end`` is 1 for the last line and 0 if there is no log."""
    jobs = materialize_if_large(jobs)
    lines = get_job_log_lines(events.select(*LINE_ORDER, "message"), jobs).distinct()
    tails = get_first_n_rows(
        lines, ["job_name"], [desc(name) for name in LINE_ORDER], count, "from_end"
    )
    return spread_join(jobs, tails, ["job_name"], "left").withColumn(
        "from_end", coalesce_zero("from_end")
    )


def summarize_logs(jobs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each job with its stream count, line count and last log message."""
    stream_stats = lines.groupBy("job_name", "log_stream").agg(
        F.count("*").alias("lines"), F.max(struct(*LINE_ORDER, "message")).alias("last")
    )
    job_stats = stream_stats.groupBy("job_name").agg(
        F.count("*").alias("stream_count"),
        F.sum("lines").alias("line_count"),
        F.max("last")["message"].alias("last_message"),
    )
    return spread_join(jobs, job_stats, ["job_name"], "left").fillna(
        {"stream_count": 0, "line_count": 0}
    )
