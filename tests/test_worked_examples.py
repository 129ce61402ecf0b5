"""End-to-end job tests on small datasets, with hand-computed expected rows for each rule's edge cases."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tablegate.plans.catalog import get_jobs_by_name
from tablegate.sources.datasets import SCHEMAS
from tests.helpers import START, make_arrow_table, at, collect_sorted_rows

DEFAULTS = {
    "watches": {"gate_id": 1, "scope": "b", "created_at": START, "timeout_s": 3600},
    "store_objects": {"bucket": "b", "size": 1, "modified_at": START, "seen_at": START},
    "table_partitions": {"table_schema": "s", "table_name": "t", "created_at": START},
    "task_runs": {"dag_id": "b", "logical_date": START},
    "job_polls": {"service": "s", "polled_at": START},
    "log_events": {"log_group": "g"},
    "query_jobs": {"fetched_at": START},
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables. The first column defaults to a 1-based row number; omitted tables are empty."""

    def run_job(
        job_name: str, settings: dict | None = None, **tables: list[dict]
    ) -> list[tuple]:
        for name, schema in SCHEMAS.items():
            id_col, id_type = schema.replace(",", " ").split()[:2]
            numbered = enumerate(tables.get(name, []), 1)
            records = [
                {
                    id_col: n if id_type == "bigint" else str(n),
                    **DEFAULTS.get(name, {}),
                    **r,
                }
                for n, r in numbered
            ]
            pq.write_table(
                make_arrow_table(name, records), tmp_path / f"{name}.parquet"
            )
        return collect_sorted_rows(
            get_jobs_by_name()[job_name](spark, str(tmp_path), **(settings or {}))
        )

    return run_job


def make_records(columns: str, *rows: tuple, **common_fields) -> list[dict]:
    return [{**common_fields, **dict(zip(columns.split(), row))} for row in rows]


def page(fields: str, *rows: list) -> str:
    schema = [dict(zip(("name", "type"), field.split(":"))) for field in fields.split()]
    return json.dumps(
        {
            "schema": {"fields": schema},
            "rows": [{"f": [{"v": cell} for cell in row]} for row in rows],
        }
    )


def job(
    input_tables: str,
    output_table: str | None,
    offset_s: int = 0,
    failed: bool = False,
    **usage,
) -> dict:
    def make_table_ref(name: str) -> dict:
        return {"projectId": "p", "datasetId": "d", "tableId": name}

    document = {
        "status": {"errorResult": {"message": "no"} if failed else None},
        "configuration": {
            "query": {"destinationTable": output_table and make_table_ref(output_table)}
        },
        "statistics": {
            "query": {
                "referencedTables": [make_table_ref(name) for name in input_tables],
                **usage,
            }
        },
    }
    return {"document": json.dumps(document), "fetched_at": at(offset_s)}


def listed(watch_id: int, *listings: tuple[int, str]) -> list[dict]:
    rows = (
        (at(offset_s), key) for offset_s, keys in listings for key in keys or [None]
    )
    return make_records("polled_at object_key", *rows, watch_id=watch_id)


def test_decode_casts_cells_by_position_and_counts_malformed_pages_in_numbering(run):
    pages = [
        "{",
        page(
            "n:INTEGER x:FLOAT b:BOOLEAN t:DATE",
            ["+7", "1e3", "true", "", "more"],
            ["1.0", "x", "True"],
        ),
    ]
    actual = run(
        "decode_result_pages", query_jobs=[{"job_id": "j", "result_pages": pages}] * 2
    )
    assert [row[1:4] + row[6:] for row in actual] == [
        (2, 1, 1, 7, None, None, None),
        (2, 1, 2, None, 1000.0, None, None),
        (2, 1, 3, None, None, True, None),
        (2, 1, 4, None, None, None, ""),
        *((2, 2, column, None, None, None, None) for column in (1, 2, 3, 4)),
    ]


def test_query_check_requires_only_first_row_to_be_truthy(run):
    fields = "n:INTEGER t:STRING"
    results = [
        [page(fields, ["-1", "0"], ["0", ""])],
        [page(fields, ["0"])],
        [page(fields)],
        [None],
        [],
    ]
    assert run(
        "query_result_check", query_jobs=make_records("result_pages", *zip(results))
    ) == [
        ("1", 0, "success", None),
        ("2", 2, "error", "falsy"),
        ("3", None, "error", "no_rows"),
        ("4", None, "error", "unreadable"),
    ]


def test_typed_rows_resolve_fields_by_name_and_flag_schema_mismatches(run):
    pages = [
        page("value:X ds:X", ["5", "2025-03-01"], ["five", "2025"]),
        page("other:X", ["1"]),
    ]
    assert run(
        "typed_result_rows",
        {"schema": "ds date, value int"},
        query_jobs=[{"result_pages": pages}],
    ) == [
        ("1", 1, 1, date(2025, 3, 1), 5, 2),
        ("1", 1, 2, None, None, 2),
        ("1", 2, 1, None, None, 0),
    ]


def test_lineage_uppercases_names_for_catalog_lookup(run):
    columns = [
        ("A", "Z", 1, "INT"),
        ("A", "C", 5, None),
        ("A", "B", 5, "TEXT"),
        ("b", "X", 1, "INT"),
    ]
    catalog = make_records(
        "table_name column_name ordinal_position data_type", *columns, table_schema="D"
    )
    assert run(
        "lineage_with_schemas", query_jobs=[job("aa", "b")], catalog_columns=catalog
    ) == [
        ("1", "input", "p.d.a", 3, "Z:INT,B:TEXT,C:UNKNOWN"),
        ("1", "output", "p.d.b", 0, None),
    ]


def test_usage_sums_only_non_negative_64_bit_integers(run):
    bytes_billed = ["5", 7, 1.0, "-3", str(2**63)]
    jobs = [
        job("", "t", failed=value == 7, totalBytesBilled=value)
        for value in bytes_billed
    ]
    jobs += [
        {**jobs[0], "job_id": "1"},
        job("", None, numDmlAffectedRows="4"),
        {"document": "{"},
    ]
    assert run("job_usage_by_dataset", query_jobs=jobs) == [
        (None, None, 1, 0, 0, 4),
        ("p", "d", 5, 1, 12, 0),
    ]


def test_table_is_stale_only_if_input_has_strictly_later_successful_build(run):
    jobs = [
        job("", "a", 10),
        job("", "a", 99, failed=True),
        job("abx", "b", 10),
        job("ab", "c", 9),
    ]
    assert run("stale_tables", query_jobs=jobs) == [
        ("p.d.a", "1", at(10), 0, 0, "success"),
        ("p.d.b", "3", at(10), 2, 0, "success"),
        ("p.d.c", "4", at(9), 2, 2, "pending"),
    ]


def test_table_name_matching_is_case_sensitive(run):
    catalog = make_records(
        "column_name", ("x",), ("y",), table_schema="b", table_name="T"
    )
    watches = make_records("subject", *zip(["T", "t", None]), kind="table")
    actual = run("tables_present", watches=watches, catalog_columns=catalog)
    assert actual == [(1, 2, "success"), (2, 0, "pending"), (3, 0, "pending")]


def test_partition_gaps_include_leap_day_and_ignore_invalid_dates(run):
    specs = [
        "r=w/ds=2024-02-27",
        "ds=2024-02-30",
        "ds=2024-3-1",
        "ds=2024-03-02/ds=2024-02-28",
        "ds=2024-03-03",
    ]
    actual = run("partition_gaps", table_partitions=make_records("spec", *zip(specs)))
    assert actual == [("s", "t", date(2024, 2, 28), date(2024, 3, 1), 3)]


def test_partition_requires_success_marker_and_data_files_directly_under_latest_location(
    run,
):
    partitions = make_records(
        "spec location",
        ("a", "store://b/old"),
        ("a", "store://b/a"),
        ("m", "store://b/m/"),
        ("x", "/x"),
    )
    files = [
        ("a/1", 9),
        ("a/1", 5),
        ("a/2", None),
        ("a/.h", 1),
        ("a/deep/3", 1),
        ("a/_SUCCESS", 0),
        ("m/_SUCCESS", 0),
    ]
    objects = make_records("object_key size", *files)
    actual = run(
        "partition_file_reconciliation",
        table_partitions=partitions,
        store_objects=objects,
    )
    assert [row[2:] for row in actual] == [
        ("a", 2, 5, True, "success"),
        ("m", 0, 0, True, "pending"),
        ("x", 0, 0, False, "error"),
    ]


def test_empty_listing_marks_all_keys_as_deleted(run):
    actual = run(
        "diff_listings", listing_polls=listed(1, (2, ""), (0, "aab"), (1, "bc"))
    )
    changes = [
        (0, "a", "added"),
        (0, "b", "added"),
        (1, "a", "deleted"),
        (1, "c", "added"),
    ]
    changes += [(2, "b", "deleted"), (2, "c", "deleted")]
    assert actual == [
        (1, at(offset_s), key, change) for offset_s, key, change in changes
    ]


def test_top_log_streams_rank_by_name_and_by_oldest_last_event(run):
    events = make_records(
        "log_stream ts_ms", ("pb", 1), ("pb", 9), ("pB", 5), ("pc", 5), ("Pa", 5)
    )
    assert [
        row[1:] for row in run("top_log_streams", {"count": 2}, log_events=events)
    ] == [
        ("last_event", 1, "Pa", 5),
        ("last_event", 2, "pB", 5),
        ("name", 1, "pB", 5),
        ("name", 2, "pb", 9),
    ]


def test_failed_job_log_tail_merges_only_its_own_streams(run):
    polls = make_records(
        "job_name state",
        ("j", "Killed"),
        ("j", "DONE"),
        ("silent", "FAILED"),
        ("jj", "DONE"),
    )
    events = make_records(
        "log_stream ts_ms message",
        ("j/2", 5, "c"),
        ("j/1", 5, "b"),
        ("j/1", 1, "a"),
        ("jj/1", 9, "x"),
    )
    assert [
        row[1:]
        for row in run(
            "failed_job_log_tail", {"count": 2}, job_polls=polls, log_events=events
        )
    ] == [
        ("j", 1, "Killed", "j/2", "c"),
        ("j", 2, "Killed", "j/1", "b"),
        ("silent", 0, "FAILED", None, None),
    ]


def test_failed_upstream_run_fails_gate_only_after_all_logical_dates_finish(run):
    runs = make_records(
        "task_id logical_date state",
        (None, at(0), "success"),
        ("t", at(0), None),
        (None, at(1), "failed"),
    )
    watch_rows = [
        (1, [at(60), at(60), None], 60),
        (2, [at(1), at(2)], None),
        (3, [at(0), at(1)], None),
        (3, [], None),
    ]
    watches = make_records(
        "gate_id logical_dates delta_s",
        *watch_rows,
        kind="upstream_run",
        failed_states=["failed"],
    )
    assert run("upstream_run_status", watches=watches, task_runs=runs) == [
        (1, 1, 1, 1, "success"),
        (2, 2, 1, 0, "pending"),
        (3, 2, 2, 1, "error"),
        (4, 0, 0, 0, "success"),
    ]
    watches.append(
        {
            "gate_id": 3,
            "kind": "upstream_task",
            "subject": "t",
            "logical_dates": [at(0)],
        }
    )
    gates = run("upstream_dependency_gate", watches=watches, task_runs=runs)
    assert gates == [
        (1, 1, 0, 0, "success"),
        (2, 1, 1, 0, "pending"),
        (3, 3, 1, 1, "error"),
    ]


def test_gate_reports_lowest_watch_id_with_worst_status_as_blocker(run):
    watch_rows = [
        (1, "keys", None),
        (2, "keys", None),
        (2, "updated", "k"),
        (3, "table", "t"),
        (3, "updated", "gone"),
    ]
    watches = make_records(
        "gate_id kind subject", *watch_rows, targets=["store://b/k"], cutoff=START
    )
    actual = run(
        "gate_inputs_ready", watches=watches, store_objects=[{"object_key": "k"}]
    )
    assert actual == [
        (1, 1, 1, "success", None),
        (2, 2, 1, "pending", 3),
        (3, 2, 0, "error", 5),
    ]


def test_gate_release_ignores_data_arriving_after_deadline(run):
    count_targets = ["COUNT(*)"]
    watch_rows = [
        (1, "truthy", 60, count_targets),
        (1, "keys", 60, ["k"]),
        (2, "keys", 60, []),
        (2, "truthy", 59, count_targets),
    ]
    tables = {
        "watches": make_records(
            "gate_id kind timeout_s targets",
            *watch_rows,
            (3, "keys", 59, ["k"]),
            check_day=START.date(),
        ),
        "store_objects": [{"object_key": "k", "modified_at": at(60)}],
        "measurements": [{"dataset": "b", "ds": "2025-03-10", "loaded_at": at(60)}],
    }
    assert run("gate_release_status", **tables) == [
        (1, 2, 2, 0, 0, "success", None, None, None),
        (2, 2, 1, 0, 1, "error", 4, "truthy", "check_failed"),
        (3, 1, 0, 0, 1, "error", 5, "keys", "timeout"),
    ]


def test_delivery_gate_requires_files_above_size_threshold_as_well_as_inactivity(run):
    watches = make_records(
        "targets", (["big"],), (["edge"],), (["gone"],), kind="quiet_count", period_s=10
    )
    polls = [
        row for watch_id in (1, 2) for row in listed(watch_id, (0, "a"), (10, "b"))
    ]
    files = make_records(
        "object_key size", ("big", 1025), ("edge", 2000), ("edge", 1024)
    )
    assert run(
        "bucket_delivery_gate",
        watches=watches,
        store_objects=files,
        listing_polls=polls,
    ) == [
        (1, True, True, "success", "success"),
        (2, True, False, "success", "pending"),
        (3, False, False, "pending", "pending"),
    ]


def test_upload_gate_requires_objects_strictly_after_cutoff_and_fails_on_missing_object(
    run,
):
    watch_rows = [(["k"], at(-1), "k"), (["k"], at(0), "k"), (["gone"], at(-1), None)]
    watches = make_records(
        "targets cutoff subject", *watch_rows, kind="quiet_set", period_s=10
    )
    polls = [
        row for watch_id in (1, 2) for row in listed(watch_id, (0, "a"), (10, "a"))
    ]
    assert run(
        "upload_complete_gate",
        watches=watches,
        store_objects=[{"object_key": "k"}],
        listing_polls=polls,
    ) == [
        (1, True, True, True, "success", "success"),
        (2, True, False, True, "success", "pending"),
        (3, False, False, False, "pending", "error"),
    ]


def test_missing_keys_deduplicates_bare_keys_and_urls_per_watch(run):
    watches = make_records(
        "targets timeout_s",
        (["x", "store://b/x", "k"], 50),
        (["x", None], 20),
        kind="keys",
    )
    assert run(
        "missing_keys", watches=watches, store_objects=[{"object_key": "k"}]
    ) == [("b", "x", 2, 1, at(20))]


def test_job_timeout_boundary_is_inclusive(run):
    responses = [
        ("a", 0, None),
        ("a", 10, "Done"),
        ("b", 0, None),
        ("b", 11, "DONE"),
        ("c", 11, None),
    ]
    polls = make_records(
        "job_name polled_at state",
        *((name, at(offset_s), state) for name, offset_s, state in responses),
    )
    assert run(
        "job_outcomes_with_timeout", {"timeout_s": 10, "as_of": at(20)}, job_polls=polls
    ) == [
        ("s", "a", "success", "Done", at(10)),
        ("s", "b", "error", "timeout", at(10)),
        ("s", "c", "pending", None, None),
    ]


def test_knn_excludes_sample_from_its_own_neighbors(run):
    lines = ["1,0,0,0,0"] * 3 + ["2,9,0,0,0"] * 3 + ["2,1,0,0,0", "2,nan,0,0,0"]
    actual = run(
        "knn_accuracy_check",
        landing_lines=make_records("line", *zip(lines), feed="train"),
    )
    assert actual == [(1, 3, 3, 1.0, "success"), (2, 4, 3, 0.75, "error")]


def test_user_function_is_applied_only_to_complete_deliveries(run):
    watch_rows = [
        ("wildcard", ["?", "store://b/[ab]"]),
        ("keys", ["a", "store://other/aa", "c"]),
        ("keys", ["a", "?"]),
        ("keys", ["unsized"]),
        ("wildcard", None),
    ]
    files = make_records(
        "object_key size", ("a", 10), ("b", 1), ("b", 5), ("c", 10), ("unsized", None)
    )
    files.append({"bucket": "other", "object_key": "aa", "size": 4})
    assert run(
        "check_delivery_with_user_function",
        watches=make_records("kind targets", *watch_rows),
        store_objects=files,
    ) == [
        (1, 3, True, "success"),
        (2, 3, False, "pending"),
        (3, 1, None, "pending"),
        (4, 0, False, "pending"),
        (5, 0, False, "pending"),
    ]


@pytest.mark.parametrize("name", ["warehouse_load_and_check", "day_partitioned_load"])
def test_load_is_idempotent(run, database, name):
    rows = make_records("value", (1,), (None,), dataset="d", ds="2025-03-20")
    assert run(name, {"database": database}, measurements=rows) == run(
        name, {"database": database}, measurements=rows
    )
