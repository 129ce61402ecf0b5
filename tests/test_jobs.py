from tablegate.operators import jobs
from tests.helpers import at, collect_sorted_rows, table, watches


def make_polls(spark, *polls, **defaults):
    """Build a job_polls DataFrame from (job name, offset in seconds, state) tuples."""
    records = (
        {"job_name": job, "polled_at": at(second), "state": state}
        for job, second, state in polls
    )
    return table(spark, "job_polls", *records, **{"service": "b", **defaults})


def test_job_outcomes_use_custom_state_classes(spark):
    state_classes = jobs.StateClasses(
        success=["ok"], error=["bad", "ok"], cancelled=["off"]
    )
    polls_df = make_polls(
        spark,
        ("a", 0, None),
        ("a", 1, "ok"),
        ("a", 1, "bad"),
        ("b", 0, "off"),
        ("c", 0, "OK"),
    )
    assert collect_sorted_rows(
        jobs.job_outcomes(polls_df.union(polls_df), state_classes),
        "job_name",
        "status",
        "poll_count",
    ) == [
        ("a", "success", 2),
        ("b", "cancelled", 1),
        ("c", "pending", 1),
    ]


def test_watches_on_same_job_count_attempts_independently(spark):
    polls_df = make_polls(
        spark, ("j", 0, "UP"), ("j", 700, "BOOT"), ("j", 700, "DOWN"), ("j", 2000, "UP")
    )
    watches_df = watches(
        spark,
        {"created_at": at(0)},
        {},
        {"failed_states": ["DOWN"], "max_tries": 1},
        {"failed_states": ["DOWN"], "max_tries": 2},
        {"timeout_s": 1999},
        {"timeout_s": 1998},
        {"created_at": at(2001)},
        subject="j",
        allowed_states=["UP"],
        created_at=at(1),
    )
    assert collect_sorted_rows(
        jobs.wait_for_jobs(watches_df, polls_df.union(polls_df), at(3000))
    ) == [
        (1, "success", "reached", at(0)),
        (2, "success", "reached", at(2000)),
        (3, "error", "max_tries", at(700)),
        (4, "error", "failed", at(700)),
        (5, "success", "reached", at(2000)),
        (6, "error", "timeout", at(1999)),
        (7, "pending", None, None),
    ]


def test_batch_stays_pending_when_running_statement_precedes_failure(spark):
    records = (
        {"batch_position": n, "state": state}
        for n, state in enumerate(["FINISHED", "STARTED", "FAILED"])
    )
    polls_df = table(
        spark, "job_polls", *records, batch_id=1, polled_at=at(0), message="m"
    )
    assert collect_sorted_rows(jobs.get_statement_batch_status(polls_df)) == [
        (1, 3, 1, 1, "STARTED", None, "pending")
    ]


def test_failure_reason_comes_from_last_failed_task_with_error(spark):
    task_results = [
        ("a", "FAILED", "first"),
        ("b", "FAILED", ""),
        ("c", "FAILED", None),
        ("d", "SUCCESS", "noise"),
    ]
    tasks = [
        dict(zip(("task_key", "result_state", "error"), result))
        for result in task_results
    ]
    polls_df = make_polls(
        spark,
        ("x", 0, "FAILED"),
        ("y", 0, "CANCELLED"),
        ("z", 0, "SUCCESS"),
        tasks=tasks,
        message="own",
    )
    assert collect_sorted_rows(
        jobs.get_failure_reasons(polls_df), "job_name", "failed_task", "reason"
    ) == [
        ("x", "b", ""),
        ("y", None, "own"),
    ]
