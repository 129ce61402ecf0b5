import pytest

from tablegate.operators import logs
from tablegate.stores.logs import LogCollector, LogCursors
from tests.helpers import (
    at,
    collect_column,
    crash_before_commit,
    make_df,
    collect_sorted_rows,
    table,
)


def events(spark, *lines):
    """Build log events from (stream, timestamp, ingestion second) tuples, duplicating every row."""
    records = (
        {"log_stream": stream, "ts_ms": ts, "ingested_at": at(second)}
        for stream, ts, second in lines
    )
    events_df = table(spark, "log_events", *records, log_group="g")
    return events_df.union(events_df)


def test_merge_orders_by_time_then_stream_then_id(spark):
    events_df = events(
        spark,
        ("b", 1_700_000_000_000, 0),
        ("b", 5, 0),
        ("a", 5, 0),
        ("a", 5, 0),
        ("c", 1, 9),
    )
    assert collect_column(
        logs.merge_logs(events_df), "event_id", order_by="line_no"
    ) == [5, 3, 4, 2, 1]


def test_resuming_from_latest_cursor_returns_no_rows(spark):
    events_df = events(spark, ("a", 1, 0), ("a", 2, 0), ("a", 2, 0), ("b", 3, 0))
    assert (
        collect_sorted_rows(
            logs.get_lines_after_cursors(events_df, logs.log_positions(events_df))
        )
        == []
    )


def test_top_streams_rejects_unknown_ordering(spark):
    with pytest.raises(ValueError):
        logs.get_top_streams(logs.get_stream_end_times(events(spark)), "size", 3)


def test_cursors_advance_across_equal_timestamps(spark, root):
    lines = [
        ("a", 1, 0),
        ("a", 2, 0),
        ("a", 2, 0),
        ("b", 0, 0),
        ("a", 2, 0),
        ("b", 7, 0),
    ]
    batches = [
        collect_sorted_rows(
            LogCursors(root).read_on(events(spark, *lines[:n])), "event_id"
        )
        for n in (2, 4, 6)
    ]
    assert batches == [[(1,), (2,)], [(3,), (4,)], [(5,), (6,)]]
    assert collect_sorted_rows(LogCursors(root).positions()) == [
        ("g", "a", 2, 3),
        ("g", "b", 7, 1),
    ]


def test_collector_recovers_from_crash_and_ingests_late_events_and_new_streams(
    spark, root
):
    jobs_df = make_df(spark, "job_name string", ("j",))
    lines = [("j/1", 10, 0), ("jj/1", 10, 0), ("j/1", 3, 50), ("j/2", 5, 0)]
    LogCollector(root / "state").collect_new(jobs_df, events(spark, *lines[:2]))
    with crash_before_commit():
        LogCollector(root / "state").collect_new(jobs_df, events(spark, *lines[:3]))
    LogCollector(root / "state").collect_new(jobs_df, events(spark, *lines))
    merged_df = LogCollector(root / "state").write_merged(root / "merged")
    rows_in_file_order = merged_df.orderBy(
        "_metadata.file_name", "_metadata.row_index"
    ).collect()
    assert [row.event_id for row in rows_in_file_order] == [3, 4, 1]
