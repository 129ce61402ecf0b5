"""Tests for staging, upsert tables, the result store and exactly-once loads."""

import gzip
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

from tablegate.functions.uris import ResultLocation
from tablegate.operators.results import lookup_results, upsert, with_storage_tier
from tablegate.sources.staging import TableAddress, JsonStage, TableStage
from tablegate.sources.storage import ManagedFolder
from tablegate.stores.commits import CommitLog
from tablegate.stores.keyed import UpsertTable
from tablegate.stores.loads import BatchLoader
from tablegate.stores.results import ResultStore
from tests.helpers import at, crash_before_commit, make_df, collect_sorted_rows, table

ADDRESS = TableAddress("dag", "task", "manual__2025-03-10T00:00:00+00:00", "rows")


@pytest.fixture
def varied(spark):
    schema = "n bigint, text string, at timestamp, day date, amount decimal(9, 2), tags array<string>"
    full_row = (
        2**62 + 1,
        ' "é"\n\r😀 ',
        at(0.000001),
        date(2025, 3, 1),
        Decimal("1.50"),
        ["a", None],
    )
    return make_df(spark, schema, full_row, full_row, (1, ""), (2, "null"), (None,))


def make_result_writes(spark, *records):
    return table(
        spark,
        "task_results",
        *records,
        dag_id="d",
        task_id="t",
        run_id="r+1",
        written_at=at(0),
    )


def test_staged_table_round_trips_and_can_be_overwritten_with_its_own_subset(
    root, varied
):
    TableStage(root).write(varied, ADDRESS)
    stage = TableStage(root)
    assert collect_sorted_rows(stage.read(ADDRESS)) == collect_sorted_rows(varied)
    stage.write(stage.read(ADDRESS).where("n = 1"), ADDRESS)
    assert collect_sorted_rows(stage.read(ADDRESS), "n") == [(1,)]
    stage.write(varied.limit(0), ADDRESS)
    assert (stage.read(ADDRESS).dtypes, stage.read(ADDRESS).count()) == (
        varied.dtypes,
        0,
    )


def test_run_ids_with_special_characters_stay_under_stage_root(spark, root, tmp_path):
    run_ids = ["..", "../x", "a b+c%2F", "_hidden", "é*", "__HIVE_DEFAULT_PARTITION__"]
    stage = TableStage(root)
    addresses = stage.write_runs(
        make_df(spark, "run string", *zip(run_ids)), "d", "t", col("run"), "k"
    )
    assert collect_sorted_rows(stage.read_many(addresses)) == sorted(
        (TableAddress("d", "t", run_id, "k").path, run_id) for run_id in run_ids
    )
    assert len(list(tmp_path.glob("d/t/*/k.parquet"))) == len(run_ids)
    assert list(root.names()) == ["d"]


def test_table_stage_rejects_missing_root(root):
    with pytest.raises(FileNotFoundError):
        TableStage(root / "absent")


def test_location_rejects_glob_characters(root):
    with pytest.raises(ValueError):
        root / "run[1]"


def test_managed_folder_rejects_existing_folder(root):
    with pytest.raises(FileExistsError):
        ManagedFolder(root)


@pytest.mark.parametrize("compressed", [False, True])
def test_json_stage_round_trips_values_and_writes_iso_timestamps(
    root, tmp_path, varied, compressed
):
    stage = JsonStage(root)
    key = stage.write(varied, compressed)
    assert key != stage.write(varied, compressed)
    assert stage.is_compressed(key) == compressed
    assert collect_sorted_rows(stage.read(key, varied.schema)) == collect_sorted_rows(
        varied
    )
    stored_bytes = b"".join(
        file.read_bytes() for file in (tmp_path / key).glob("part-*")
    )
    assert b'"2025-03-10T00:00:00.000001Z"' in (
        gzip.decompress(stored_bytes) if compressed else stored_bytes
    )


def test_json_stage_round_trips_very_long_value(spark, root):
    stage = JsonStage(root)
    long_value_df = spark.sql("SELECT repeat('x', 20000001) AS value")
    stored_df = stage.read(stage.write(long_value_df, gzip=True), long_value_df.schema)
    assert collect_sorted_rows(stored_df.select(length("value"))) == [(20_000_001,)]


def test_upsert_table_returns_same_rows_before_and_after_compaction(spark, root):
    schema = "k int, version int"
    expected_df = make_df(spark, "k int, version int")
    for batch in (
        [(1, 1), (2, 5)],
        [(1, 2), (2, 4)],
        [(3, 1), (3, 1)],
        [(1, 3), (2, 1)],
    ):
        upsert_table = UpsertTable(root, schema, ["k"], ["version"])
        upsert_table.pieces = replace(upsert_table.pieces, fold_at=2)
        upsert_table.merge(make_df(spark, schema, *batch))
        expected_df = upsert(
            expected_df, make_df(spark, schema, *batch), ["k"], ["version"]
        )
        assert collect_sorted_rows(upsert_table.read()) == collect_sorted_rows(
            expected_df
        )
    assert collect_sorted_rows(upsert_table.pieces.read()) == [(1, 3), (2, 5), (3, 1)]


def test_result_store_stages_large_values_and_updates_tier_on_upsert(spark, root):
    store = ResultStore(root / "new", limit=4)
    first_batch_df = make_result_writes(
        spark,
        *(
            {"result_key": key, "value_json": value}
            for key, value in zip("abc", ["éé", "123", "éé"])
        ),
    )
    second_batch_df = make_result_writes(
        spark,
        {"write_id": 4, "result_key": "a", "value_json": None, "map_index": -1},
        {"write_id": 5, "result_key": "b", "value_json": "large"},
        {
            "write_id": 6,
            "result_key": "c",
            "value_json": "too old",
            "written_at": at(-1),
        },
    )
    store.merge(first_batch_df)
    with crash_before_commit():
        store.merge(second_batch_df)
    assert collect_sorted_rows(store.read(), "result_key", "value_json") == [
        ("a", "éé"),
        ("b", "123"),
        ("c", "éé"),
    ]
    for batch_df in (second_batch_df, second_batch_df, first_batch_df):
        store.merge(batch_df)
    assert collect_sorted_rows(store.read(), "result_key", "tier", "value_json") == [
        ("a", "table", None),
        ("b", "stage", "large"),
        ("c", "stage", "éé"),
    ]
    assert collect_sorted_rows(store.table.read(), "value_json") == [(None,)] * 3


def test_result_store_purges_superseded_values_and_never_stages_stale_writes(
    spark, root, tmp_path
):
    store = ResultStore(root, limit=1)
    store.stage.values = replace(store.stage.values, fold_at=2)

    def get_staged_write_ids():
        files = (tmp_path / "stage").rglob("*.parquet")
        return {
            write_id
            for file in files
            for write_id in pq.read_table(file)["write_id"].to_pylist()
        }

    for write_id in (10, 20, 30, 40, 50, 60, 5):
        store.merge(
            make_result_writes(
                spark,
                *(
                    {"write_id": n, "result_key": "k", "value_json": "v"}
                    for n in (write_id, 1)
                ),
            )
        )
    assert 60 in get_staged_write_ids() and get_staged_write_ids().isdisjoint(
        {1, 5, 10, 20}
    )
    assert collect_sorted_rows(store.read(), "write_id", "value_json") == [(60, "v")]


def test_last_commit_lookup_skips_abandoned_attempts(root):
    commit_log = CommitLog(root)
    for attempt_number in range(1, 12):
        attempt = commit_log.begin()
        if attempt_number % 3 == 0:
            attempt.finish()
        assert (
            int(commit_log.last().name)
            if attempt_number > 2
            else commit_log.last() or 0
        ) == attempt_number // 3 * 3
    assert commit_log.note("abandoned") == [1, 2, 4, 5, 7, 8]


def test_result_uri_resolves_only_to_its_source_write(spark):
    writes_df = make_result_writes(
        spark,
        {"result_key": "k", "value_json": "1"},
        {"result_key": "k", "value_json": "2", "map_index": 0},
        {"result_key": "k.json", "value_json": "large"},
    )
    uri = ResultLocation("host", "A.B.T", "A.B.S").uri(col("tier"))
    lookups_df = with_storage_tier(writes_df, limit=4).select(
        col("write_id").alias("entry_id"), uri.alias("input_uri")
    )
    assert collect_sorted_rows(
        lookup_results(lookups_df, writes_df), "entry_id", "write_id"
    ) == [(1, 1), (2, 2), (3, 3)]


@pytest.mark.parametrize("name", ["T", "B.T", "A..T", "A.B.C.T"])
def test_table_and_stage_names_must_have_three_parts(name):
    with pytest.raises(ValueError):
        ResultLocation("host", name, "A.B.S")
    with pytest.raises(ValueError):
        ResultLocation("host", "A.B.T", name)


def test_batches_load_exactly_once_across_crash_unless_forced(spark, root):
    df = make_df(spark, "day string, n int", ("a", 1), ("a", 1), ("b", 2), (None, 3))
    batch_col = col("day")

    def make_loader(**config_overrides):
        return BatchLoader(root, df.schema, {"source": "s", **config_overrides})

    make_loader().submit(df.where("day = 'a'"), batch_col)
    initial_files = set(make_loader().read().inputFiles())
    with crash_before_commit():
        make_loader().submit(df, batch_col)
    assert collect_sorted_rows(
        make_loader().submit(df, batch_col), "batch", "outcome"
    ) == [
        (None, "loaded"),
        ("a", "refused"),
        ("b", "loaded"),
    ]
    assert collect_sorted_rows(make_loader().read(), "day", "n") == collect_sorted_rows(
        df
    )
    assert initial_files < set(make_loader().read().inputFiles())

    make_loader().submit(df.where("day = 'b'"), batch_col, force_rerun=True)
    make_loader(source="another").submit(df.where("day = 'b'"), batch_col)
    load_ids = collect_sorted_rows(make_loader().read().where("day = 'b'"), "load_id")
    assert len(set(load_ids)) == 3
    assert load_ids == collect_sorted_rows(
        make_loader().finished().where("batch = 'b'"), "load_id"
    )
