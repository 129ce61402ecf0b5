"""Test partition checks, upstream run checks and the combined evaluation of all watch kinds."""

from dataclasses import fields

from pyspark.sql.functions import col

from tablegate.functions.specs import parse_partition_name
from tablegate.operators.partitions import partitions_present
from tablegate.operators.upstream import get_upstream_status
from tablegate.operators.watches import Facts, evaluate_watches
from tablegate.stores.verdicts import VerdictStore
from tests.helpers import (
    at,
    collect_column,
    make_df,
    listings,
    objects,
    collect_sorted_rows,
    table,
    watches,
)


def facts(spark, **overrides):
    return Facts(
        **{
            field.name: overrides.get(field.name) or table(spark, field.name)
            for field in fields(Facts)
        }
    )


def test_only_dot_before_first_slash_delimits_schema(spark):
    names_df = make_df(
        spark,
        "name string",
        ("people/city=x",),
        ("hr.people/city=x",),
        ("prices/v=1.5",),
        ("t.city=x",),
    )
    assert collect_sorted_rows(
        names_df.select(*parse_partition_name(col("name"))).toDF(
            "schema", "table", "pieces"
        )
    ) == [
        ("default", "people", ["city=x"]),
        ("default", "prices", ["v=1.5"]),
        ("hr", "people", ["city=x"]),
        ("t", "city=x", None),
    ]


def test_all_clause_predicates_must_match_same_partition(spark):
    specs = ({"spec": spec} for spec in ("a=1/b=1", "a=1/b=1", "a=2/b=2", "a=1/b=3"))
    partitions_df = table(
        spark, "table_partitions", *specs, table_schema="default", table_name="t"
    )
    clauses = (
        {"clause": clause}
        for clause in ("a='1'", "b = '1', a='1'", "a='1', b='2'", "a=1")
    )
    verdicts_df = partitions_present(
        watches(spark, *clauses, scope=None, subject="t"), partitions_df
    )
    assert collect_column(verdicts_df, "match_count") == [2, 1, 0, None]
    assert collect_column(verdicts_df, "status") == [
        "success",
        "success",
        "pending",
        "error",
    ]


def test_upstream_status_requires_all_dates_and_ignores_duplicate_rows(spark):
    run_states = [
        (0, "success"),
        (0, "success"),
        (1, "failed"),
        (2, "running"),
        (3, "success"),
        (3, "failed"),
    ]
    runs = (
        {"logical_date": at(second), "state": state} for second, state in run_states
    )
    required_offsets = [[0], [0, 9], [1, 2], [0, 1], [3], []]
    watch_records = (
        {"logical_dates": [at(second + 60) for second in offsets]}
        for offsets in required_offsets
    )
    verdicts_df = get_upstream_status(
        watches(
            spark, *watch_records, subject="t", delta_s=60, failed_states=["failed"]
        ),
        table(spark, "task_runs", *runs, dag_id="b", task_id="t"),
        whole_run=False,
    )
    assert collect_column(verdicts_df, "status") == [
        "success",
        "pending",
        "pending",
        "error",
        "error",
        "success",
    ]


def test_invalid_watches_return_error_with_reason(spark):
    watches_df = watches(
        spark,
        {"kind": "weather"},
        {"kind": "keys", "timeout_s": -1},
        {"kind": "glob"},
        {"kind": "quiet_set", "subject": "p", "period_s": -1},
        {"kind": "partition", "subject": "t", "clause": "a=1"},
        {"kind": "named_partition", "targets": ["t"]},
        {"kind": "truthy", "check_day": at(0).date(), "targets": ["DROP TABLE t"]},
    )
    verdicts_df = evaluate_watches(watches_df, facts(spark), at(0))
    assert set(collect_sorted_rows(verdicts_df, "status", "decided_at")) == {
        ("error", at(0))
    }
    assert collect_column(verdicts_df, "reason") == [
        "invalid: unknown kind",
        "invalid: timeout_s is not zero or more",
        "invalid: subject is not set",
        "invalid: period_s is negative",
        "invalid: malformed clause",
        "invalid: missing or malformed partition name",
        "invalid: no known metric",
    ]


def test_check_does_not_fail_before_watch_is_created(spark):
    check = {"kind": "truthy", "check_day": at(0).date(), "targets": ["COUNT(*)"]}
    verdicts_df = evaluate_watches(
        watches(spark, {}, {"created_at": at(1)}, **check), facts(spark), at(0)
    )
    assert collect_column(verdicts_df, "reason") == ["check_failed", "not_started"]


def test_inactivity_period_ending_after_deadline_times_out(spark):
    watches_df = watches(
        spark, {"kind": "quiet_count", "subject": "", "period_s": 60, "timeout_s": 59}
    )
    verdicts_df = evaluate_watches(
        watches_df,
        facts(spark, listing_polls=listings(spark, (0, "a"), (60, "a"))),
        at(100),
    )
    assert collect_sorted_rows(verdicts_df, "status", "reason", "decided_at") == [
        ("error", "timeout", at(59))
    ]


def test_restart_reevaluates_only_pending_watches(spark, root):
    watch_records = [
        {"targets": ["early"]},
        {"targets": ["late"]},
        {"targets": ["never"], "timeout_s": 150},
    ]
    late_object = {"object_key": "late", "modified_at": at(90), "seen_at": at(120)}
    initial_facts = facts(spark, store_objects=objects(spark, "early", late_object))
    VerdictStore(root).evaluate(
        watches(spark, *watch_records, kind="keys"), initial_facts, at(100)
    )
    assert collect_column(VerdictStore(root).read(), "status") == [
        "success",
        "pending",
        "pending",
    ]

    # The "early" key has since been deleted, which should affect only the new watch.
    watches_df = watches(spark, *watch_records, {"targets": ["early"]}, kind="keys")
    VerdictStore(root).evaluate(
        watches_df, facts(spark, store_objects=objects(spark, late_object)), at(200)
    )
    assert collect_sorted_rows(
        VerdictStore(root).read(),
        "watch_id",
        "status",
        "reason",
        "decided_at",
        "attempts",
    ) == [
        (1, "success", None, at(0), 1),
        (2, "success", None, at(90), 2),
        (3, "error", "timeout", at(150), 2),
        (4, "pending", "missing", None, 1),
    ]


def test_file_arriving_after_deadline_times_out_regardless_of_evaluation_time(spark):
    kinds = ["keys", "wildcard", "prefix", "glob", "updated", "pickup"]
    watch_records = (
        {"kind": kind, "timeout_s": timeout} for timeout in (49, 50) for kind in kinds
    )
    objects_df = objects(
        spark, *({"object_key": "k", "modified_at": at(second)} for second in (50, 70))
    )
    verdicts_df = evaluate_watches(
        watches(spark, *watch_records, targets=["k"], subject="k", cutoff=at(0)),
        facts(spark, store_objects=objects_df),
        at(999),
    )
    assert (
        collect_sorted_rows(verdicts_df, "reason", "decided_at")
        == [(None, at(50))] * 6 + [("timeout", at(49))] * 6
    )


def test_check_ignores_rows_loaded_after_deadline(any_size):
    loads = [
        ("2025-03-09", -9, "a"),
        ("2025-03-10", 10, "a"),
        ("2025-03-10", 20, "a"),
        ("2025-03-10", 60, "b"),
    ]
    records = (
        {"ds": day, "loaded_at": at(second), "name": name}
        for day, second, name in loads
    )
    input_facts = facts(
        any_size, measurements=table(any_size, "measurements", *records, dataset="b")
    )
    checks = [
        {"kind": "value", "pass_value": "2"},
        {"kind": "interval_ratio", "threshold": 1.5, "days_back": 1},
    ]
    watch_records = (
        {**check, "timeout_s": timeout} for check in checks for timeout in (59, 60)
    )
    watches_df = watches(
        any_size,
        *watch_records,
        check_day=at(0).date(),
        targets=["COUNT(DISTINCT name)"],
    )

    def evaluate_at(second):
        return [
            row[1:]
            for row in collect_sorted_rows(
                evaluate_watches(watches_df, input_facts, at(second)),
                "watch_id",
                "status",
                "decided_at",
            )
        ]

    assert evaluate_at(30) == [("pending", None)] * 2 + [("success", at(30))] * 2
    assert evaluate_at(99_999) == [
        ("error", at(59)),
        ("success", at(60)),
        ("success", at(59)),
        ("error", at(60)),
    ]


def test_existing_catalog_table_succeeds_at_watch_creation_time(spark):
    input_facts = facts(
        spark,
        catalog_columns=table(
            spark, "catalog_columns", {"table_schema": "b", "table_name": "t"}
        ),
    )
    verdicts_df = evaluate_watches(
        watches(spark, {"subject": "t"}, {"subject": "u"}, kind="table"),
        input_facts,
        at(99_999),
    )
    assert collect_sorted_rows(verdicts_df, "reason", "decided_at") == [
        (None, at(0)),
        ("timeout", at(3600)),
    ]
