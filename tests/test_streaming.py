"""Tests for streaming jobs. Each `deliver` call runs one micro-batch on a new job instance, so it also tests a restart."""

import os
import uuid
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, ntile, unix_micros

from tablegate.plans.catalog import get_jobs_by_name
from tablegate.sources.datasets import read_table, read_watches
from tablegate.sources.storage import Location
from tablegate.sources.workspace import materialize
from tablegate.streaming.appends import (
    DelimitedIngest,
    LogArchive,
    ObjectArrivalJob,
    PathArrivalJob,
)
from tablegate.streaming.base import read_folder_stream
from tablegate.streaming.completion import (
    PartitionClauseJob,
    KeyCompletionJob,
    LiveWatchJob,
    PartitionCompletionJob,
)
from tablegate.streaming.outcomes import JobOutcomes, JobWaits
from tablegate.streaming.uploads import KeysUnchanged, UploadSessions
from tablegate.streaming.upserts import DailyVolumeCheck, ObjectUpdates, ResultUpsert
from tests.helpers import (
    at,
    crash_before_commit,
    make_df,
    listings,
    objects,
    get_physical_plan,
    collect_sorted_rows,
    table,
    watches,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def deliver(spark, root):
    def run_micro_batch(make_job, batch_df, file_format="parquet"):
        batch_df.coalesce(1).write.save(
            (root / "landed" / uuid.uuid4().hex).uri, file_format
        )
        job = make_job()
        job.catch_up(
            read_folder_stream(
                spark, (root / "landed").uri, batch_df.schema, file_format
            )
        )
        return collect_sorted_rows(job.read())

    return run_micro_batch


def make_object_versions(spark, *arrivals):
    return objects(
        spark,
        *(
            {"object_key": key, "modified_at": at(offset_s)}
            for key, offset_s in arrivals
        ),
    )


def delete_last_commit(tmp_path):
    """Delete the latest checkpoint commit to simulate a crash just before Spark committed its last micro-batch."""
    commits_dir = tmp_path / "checkpoint" / "commits"
    last_batch_id = max(int(name) for name in os.listdir(commits_dir) if name.isdigit())
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def test_object_arrival_is_emitted_once_per_watch(spark, root, tmp_path, deliver):
    def make_job():
        return ObjectArrivalJob(
            root, watches(spark, {"targets": ["*.csv", "a*"]}, {"targets": ["b*"]})
        )

    assert deliver(make_job, objects(spark, "a.csv", "a.csv", "c.txt")) == [
        (1, "b", "a.csv")
    ]
    delete_last_commit(tmp_path)
    assert deliver(make_job, objects(spark, "a.csv", "b.csv")) == [
        (1, "b", "a.csv"),
        (1, "b", "b.csv"),
        (2, "b", "b.csv"),
    ]


def test_object_arrival_works_without_broadcasting_watches(cluster_like, tmp_path):
    cluster_like.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    root = Location(cluster_like, str(tmp_path))
    landed_df = (root / "landed").save(
        objects(cluster_like, *(f"{n}.csv" for n in range(50)))
    )
    job = ObjectArrivalJob(root, watches(cluster_like, {"targets": ["*.csv"]}))
    job.catch_up(
        read_folder_stream(cluster_like, (root / "landed").uri, landed_df.schema)
    )
    assert collect_sorted_rows(job.read(), "object_key") == collect_sorted_rows(
        landed_df, "object_key"
    )


def test_path_arrival_matches_prefixes_and_globs(spark, root, deliver):
    def make_job():
        glob_watch = {"kind": "glob", "subject": "**/in", "is_recursive": True}
        return PathArrivalJob(
            root, watches(spark, {"kind": "prefix", "targets": ["a", "a/"]}, glob_watch)
        )

    deliver(make_job, objects(spark, "a/in/", "a/in/x", ".h/in/x"))
    matches = deliver(make_job, objects(spark, "a/in/x", "in"))
    assert matches == [
        (1, "b", "a/in/"),
        (1, "b", "a/in/x"),
        (2, "b", "a/in/x"),
        (2, "b", "in"),
    ]


def test_log_archive_deduplication_scans_only_overlapping_segments(spark, root):
    def make_log_events(*offsets_s):
        return table(
            spark,
            "log_events",
            *(
                {"event_id": offset_s, "ingested_at": at(offset_s)}
                for offset_s in offsets_s
            ),
        )

    archive = LogArchive(root)
    archive.lines = replace(archive.lines, fold_at=2)
    for batch in ([0, 9], [10, 19], [20, 29]):
        archive.add(make_log_events(*batch))
    _, candidates_df = archive.overlap(
        make_log_events(9, 99).withColumn("micros", unix_micros("ingested_at"))
    )
    assert collect_sorted_rows(candidates_df, "event_id") == [(9,)]
    assert all("folded" in file for file in candidates_df.inputFiles())
    assert "GreaterThanOrEqual(micros" in get_physical_plan(candidates_df)


def test_log_archive_keeps_late_events_and_drops_duplicates_of_any_age(
    spark, root, tmp_path, deliver
):
    def make_log_events(*offsets_s):
        return table(
            spark,
            "log_events",
            *(
                {"event_id": offset_s, "ingested_at": at(offset_s)}
                for offset_s in offsets_s
            ),
        )

    for batch in ([50, 50], [9000], [7], []):
        deliver(lambda: LogArchive(root), make_log_events(*batch))
    deliver(lambda: LogArchive(root), make_log_events(9000, 9001))
    delete_last_commit(tmp_path)
    assert [
        row[0] for row in deliver(lambda: LogArchive(root), make_log_events(50, 7, 8))
    ] == [7, 8, 50, 9000, 9001]


def test_files_are_ingested_exactly_once_when_batch_is_replayed(
    spark, root, tmp_path, deliver
):
    def make_job():
        return DelimitedIngest(root, "state string, n int", "state")

    deliver(make_job, make_df(spark, "value string", ("007,1",), ("007,1",)), "text")
    delete_last_commit(tmp_path)
    stored_rows = deliver(
        make_job, make_df(spark, "value string", ("é/ ,x",), (",3",)), "text"
    )
    assert stored_rows == [(None, 3), ("007", 1), ("007", 1), ("é/ ", None)]


def test_late_update_with_earlier_event_time_replaces_result(spark, root, deliver):
    def make_job():
        return ObjectUpdates(
            root,
            watches(
                spark,
                {"kind": "updated"},
                {"kind": "pickup"},
                subject="k",
                cutoff=at(5),
            ),
        )

    assert deliver(make_job, make_object_versions(spark, ("k", 50))) == [
        (1, 1, at(50)),
        (2, 1, at(50)),
    ]
    assert deliver(make_job, make_object_versions(spark, ("k", 4.9), ("k", 5))) == [
        (1, 1, at(50)),
        (2, 2, at(5)),
    ]


def test_late_row_corrects_next_day_ratio_and_replay_does_not_double_count(
    spark, root, tmp_path, deliver
):
    def make_measurements(*days):
        return table(
            spark,
            "measurements",
            *({"ds": f"2025-03-0{day}"} for day in days),
            {"ds": "soon"},
            dataset="d",
        )

    def make_job():
        return DailyVolumeCheck(root, threshold=1.5, days_back=1)

    assert deliver(make_job, make_measurements(1, 2, 2))[1] == (
        "d",
        date(2025, 3, 2),
        2,
        1,
        2.0,
        "error",
    )
    delete_last_commit(tmp_path)
    assert deliver(make_job, make_measurements(1)) == [
        ("d", date(2025, 3, 1), 2, 0, None, "success"),
        ("d", date(2025, 3, 2), 2, 2, 1.0, "success"),
    ]


def test_result_upsert_ignores_stale_writes_and_replays(spark, root, tmp_path, deliver):
    def make_write(write_id, offset_s):
        return table(
            spark,
            "task_results",
            {"write_id": write_id, "written_at": at(offset_s)},
            result_key="k",
        )

    stored_rows = deliver(lambda: ResultUpsert(root), make_write(1, 50))
    delete_last_commit(tmp_path)
    assert len(stored_rows) == 1
    assert deliver(lambda: ResultUpsert(root), make_write(2, 40)) == stored_rows


def make_polls(spark, *responses):
    records = (
        {
            "poll_id": offset_s,
            "job_name": job_name,
            "polled_at": at(offset_s),
            "state": state,
        }
        for job_name, offset_s, state in responses
    )
    return table(spark, "job_polls", *records, service="b")


def make_table_partitions(spark, *specs):
    records = ({"spec": spec, "created_at": at(offset_s)} for spec, offset_s in specs)
    return table(
        spark, "table_partitions", *records, table_schema="default", table_name="t"
    )


def test_verdicts_are_not_emitted_until_watermark_reaches_event_time(
    spark, root, deliver
):
    def make_job():
        return KeyCompletionJob(
            root,
            watches(
                spark, {"targets": ["a", "b"]}, {"targets": ["never"]}, timeout_s=1000
            ),
        )

    assert (
        deliver(
            make_job,
            make_object_versions(
                spark,
                ("a", 10),
                ("b", 30 * SECONDS_PER_DAY),
                ("far ahead", 3650 * SECONDS_PER_DAY),
            ),
        )
        == []
    )
    assert deliver(make_job, make_object_versions(spark, ("b", 20))) == []
    make_job().advance_to(at(999))
    success_row = (1, "success", None, at(20), 0)
    assert collect_sorted_rows(make_job().read()) == [success_row]
    make_job().advance_to(at(1000))
    assert collect_sorted_rows(make_job().read()) == [
        success_row,
        (2, "error", "timeout", at(1000), 1),
    ]


def test_row_behind_watermark_is_reported_without_retracting_verdicts(
    spark, root, caplog
):
    job = KeyCompletionJob(
        root, watches(spark, {"timeout_s": 10}, {"timeout_s": 99}, targets=["a"])
    )
    job.advance_to(at(10))
    job.take_batch(make_object_versions(spark, ("a", 5), ("b", 11)), 0)
    job.close()
    assert collect_sorted_rows(job.read(), "status", "decided_at") == [
        ("error", at(10)),
        ("success", at(5)),
    ]
    assert collect_sorted_rows(job.read_overdue(), "object_key") == [("a",)]
    assert "declared complete" in caplog.text


def test_watches_registered_mid_stream_match_earlier_objects(spark, root, deliver):
    def register_watches(*records):
        new_watches_df = (root / "new_watches" / uuid.uuid4().hex).save(
            watches(spark, *records, timeout_s=100)
        )
        LiveWatchJob(root).registry.catch_up(
            read_folder_stream(spark, (root / "new_watches").uri, new_watches_df.schema)
        )

    keys_watch = {"watch_id": 1, "kind": "keys", "targets": ["a/1.csv"]}
    register_watches(keys_watch)
    deliver(lambda: LiveWatchJob(root), make_object_versions(spark, ("a/1.csv", 5)))
    LiveWatchJob(root).advance_to(at(5))
    wildcard_watch = {
        "watch_id": 2,
        "kind": "wildcard",
        "scope": "x",
        "targets": ["store://b/*.csv"],
        "created_at": at(50),
    }
    register_watches(
        keys_watch,
        wildcard_watch,
        {"watch_id": 3, "kind": "prefix", "targets": ["a/", "z"]},
    )
    LiveWatchJob(root).advance_to(at(100))
    verdicts = collect_sorted_rows(LiveWatchJob(root).read())
    assert verdicts == [
        (1, "success", None, at(5)),
        (2, "success", None, at(50)),
        (3, "error", "timeout", at(100)),
    ]


def test_matched_partitions_persist_across_batches(spark, root, deliver):
    def make_job():
        return PartitionCompletionJob(
            root, watches(spark, {"targets": ["t/a=1", "t/a=2"]}, {"targets": ["t"]})
        )

    deliver(
        make_job,
        make_table_partitions(spark, ("a=1/b=0", 200), ("a=3", 3650 * SECONDS_PER_DAY)),
    )
    deliver(make_job, make_table_partitions(spark, ("b=0/a=2", -30 * SECONDS_PER_DAY)))
    make_job().close()
    assert collect_sorted_rows(make_job().read()) == [
        (1, "success", None, at(200)),
        (2, "error", "invalid", at(0)),
    ]


def test_clause_is_satisfied_by_earliest_matching_partition(spark, root, deliver):
    def make_job():
        clauses = ({"clause": clause} for clause in ("b='0', a='1'", "a='2'", "a=1"))
        return PartitionClauseJob(
            root, watches(spark, *clauses, scope=None, subject="t", timeout_s=100)
        )

    deliver(make_job, make_table_partitions(spark, ("a=1/b=0/c=9", 101), ("a=2", 101)))
    make_job().advance_to(at(0))
    assert deliver(make_job, make_table_partitions(spark, ("a=1/b=0", 100))) == [
        (3, "error", "invalid", at(0))
    ]
    make_job().close()
    assert collect_sorted_rows(make_job().read())[:2] == [
        (1, "success", None, at(100)),
        (2, "error", "timeout", at(100)),
    ]


def test_job_verdict_is_emitted_exactly_once_across_crash_and_replay(
    spark, root, tmp_path, deliver
):
    def make_job():
        return JobOutcomes(root, timedelta(seconds=1000))

    deliver(
        make_job,
        make_polls(
            spark,
            ("a", 50, "FAILED"),
            ("silent", 0, None),
            ("ahead", 3650 * SECONDS_PER_DAY, None),
        ),
    )
    terminal_poll_df = make_polls(spark, ("a", 40, "done"))
    with crash_before_commit():
        make_job().take_batch(terminal_poll_df, 1)
    deliver(make_job, terminal_poll_df)
    with crash_before_commit():
        make_job().advance_to(at(40))
    assert collect_sorted_rows(make_job().read()) == []
    make_job().advance_to(at(40))
    delete_last_commit(tmp_path)
    success_row = ("b", "a", "success", "done", at(40))
    assert deliver(make_job, make_polls(spark, ("a", 60, "FAILED"))) == [success_row]
    make_job().advance_to(at(1000))
    assert collect_sorted_rows(make_job().read()) == [
        success_row,
        ("b", "silent", "error", "timeout", at(1000)),
    ]
    assert make_job().read_overdue().isEmpty()


def test_max_tries_counts_late_polls_and_ignores_duplicates(spark, root, deliver):
    def make_job():
        return JobWaits(
            root,
            watches(
                spark,
                {"max_tries": 2},
                {"max_tries": 3},
                subject="j",
                allowed_states=["UP"],
            ),
        )

    deliver(make_job, make_polls(spark, ("j", 20, "BUSY"), ("j", 30, "UP")))
    deliver(make_job, make_polls(spark, ("j", 10, "BUSY"), ("j", 20, "BUSY")))
    make_job().advance_to(at(29))
    assert collect_sorted_rows(make_job().read()) == [(1, "error", "max_tries", at(20))]
    make_job().close()
    assert collect_sorted_rows(make_job().read()) == [
        (1, "error", "max_tries", at(20)),
        (2, "success", "reached", at(30)),
    ]


def test_late_version_merges_sessions_and_overwrite_does_not_start_session(
    spark, root, deliver
):
    def make_job():
        return UploadSessions(
            root, watches(spark, {"subject": "p", "period_s": 30, "min_objects": 2})
        )

    deliver(
        make_job,
        make_object_versions(
            spark, ("pa", 0), ("pb", 60), ("pc", 30 * SECONDS_PER_DAY)
        ),
    )
    deliver(make_job, make_object_versions(spark, ("pc", 30)))
    make_job().advance_to(at(90))
    first_session = (1, at(0), at(60), 3, "success")
    assert deliver(
        make_job,
        make_object_versions(spark, ("pa", 300), ("pd", 200), ("p overdue", -1)),
    ) == [first_session]
    make_job().close()
    assert collect_sorted_rows(make_job().read()) == [
        first_session,
        (1, at(200), at(200), 1, "error"),
    ]


def test_listing_can_span_batches_and_late_deletion_is_detected(spark, root, deliver):
    def make_job():
        watch = {
            "kind": "quiet_set",
            "period_s": 1000,
            "allow_delete": False,
            "previous_keys": ["a"],
        }
        return KeysUnchanged(root, watches(spark, watch, watch))

    newer_listings = [(400, "a"), (1000, "ab"), (30 * SECONDS_PER_DAY, "ab")]
    deliver(
        make_job,
        listings(spark, *newer_listings).union(
            listings(spark, *newer_listings, watch_id=2)
        ),
    )
    deliver(
        make_job,
        listings(spark, (0, "ab"), (400, "b")).union(
            listings(spark, (0, "ab"), watch_id=2)
        ),
    )
    make_job().advance_to(at(999))
    deletion_error_row = (2, "error", "deleted", at(400), 1)
    assert collect_sorted_rows(make_job().read()) == [deletion_error_row]
    make_job().close()
    assert collect_sorted_rows(make_job().read()) == [
        (1, "success", "quiet", at(1000), 2),
        deletion_error_row,
    ]


def test_compaction_evicts_state_for_jobs_with_verdicts(spark, root):
    job = JobOutcomes(root, timedelta(seconds=1000))
    job.facts = replace(job.facts, fold_at=2)
    job.take_batch(make_polls(spark, ("a", 0, "DONE"), ("b", 0, None)), 0)
    job.advance_to(at(0))
    job.take_batch(make_polls(spark, ("b", 5, None)), 1)
    assert collect_sorted_rows(job.facts.read(), "job_name", "started_at") == [
        ("b", at(0))
    ]


@pytest.mark.parametrize(
    "twin", ["upload_sessions", "keys_unchanged_by_set", "job_outcomes_with_timeout"]
)
def test_streaming_verdicts_match_batch_job_when_batches_arrive_in_reverse_order(
    spark, root, awkward_data, twin
):
    load_watches = partial(read_watches, spark, awkward_data)
    job, batch_job_kwargs = {
        "upload_sessions": lambda: (
            UploadSessions(root, load_watches("quiet_count", "quiet_set")),
            {"as_of": datetime.max},
        ),
        "keys_unchanged_by_set": lambda: (
            KeysUnchanged(root, load_watches("quiet_set")),
            {},
        ),
        "job_outcomes_with_timeout": lambda: (
            JobOutcomes(root, timedelta(hours=6)),
            {"as_of": datetime.max},
        ),
    }[twin]()
    events_df = read_table(spark, awkward_data, job.table)
    batched_df = materialize(
        events_df.withColumn(
            "third", ntile(3).over(Window.orderBy(desc(job.event_time)))
        )
    )
    for batch_id in (1, 2, 3):
        job.take_batch(
            batched_df.where(col("third") == batch_id).drop("third"), batch_id
        )
    job.close()
    expected_df = get_jobs_by_name()[twin](
        spark, awkward_data, **batch_job_kwargs
    ).where("status != 'pending'")
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(expected_df) != []
