"""Tests for catalog tables, SQL scripts and delimited file loads."""

import logging

import pytest

from tablegate.plans.loads import queries
from tablegate.plans.loads.postal import load_by_state
from tablegate.sources import tables
from tablegate.sources.datasets import read_table
from tablegate.sources.delimited import parse_lines
from tablegate.sources.scripts import Statement, StatementError, run_statements
from tests.awkward import STATES
from tests.helpers import make_df, collect_sorted_rows


def test_append_enforces_not_null_constraints_and_keeps_existing_rows(spark, database):
    columns_ddl = "id INT, colour STRING NOT NULL, name STRING NOT NULL"
    fruit_table = tables.DeclaredTable(f"{database}.fruit", columns_ddl, ["colour"])
    schema = "name string, id int, colour string"
    assert fruit_table.append(
        make_df(spark, schema, ("fig", 1, "red"), (None, 2, "red"))
    ) == tables.AppendReport(1, 1)
    assert fruit_table.append(
        make_df(spark, schema, ("", None, "blue"))
    ) == tables.AppendReport(1, 0)
    assert fruit_table.append(make_df(spark, schema)) == tables.AppendReport(0, 0)
    assert collect_sorted_rows(
        spark.table(fruit_table.name), "id", "name", "colour"
    ) == [(None, "", "blue"), (1, "fig", "red")]


def test_scan_preserves_requested_column_order(spark):
    df = make_df(spark, "a int, b int, c int", (3, 30, 0), (1, 10, 0), (2, 20, 0))
    assert collect_sorted_rows(
        tables.scan_table(df, ["b", "a"], max_results=2, order_by=["a"])
    ) == [(10, 1), (20, 2)]


def test_partition_existence_is_checked_by_clause_and_by_name(spark, database):
    table_name = f"{database}.t"
    tables.save_table(
        make_df(spark, "n int, a string, v string", (1, "x y", "1.5")),
        table_name,
        partition_by=["a", "v"],
    )
    assert tables.has_partition(spark, table_name, "a='x y'")
    assert tables.has_named_partition(spark, f"{table_name}/v=1.5/a=x y")
    assert not tables.has_partition(spark, table_name, "a='x y', v='1.50'")
    assert not tables.has_named_partition(spark, "absent/v=1.5")
    with pytest.raises(ValueError):
        tables.has_partition(spark, table_name, "a='x'); DROP TABLE t")
    with pytest.raises(ValueError):
        tables.has_named_partition(spark, "t.a=x")


def test_script_binds_parameters_and_snapshots_each_statement_result(spark, database):
    table_name = f"{database}.t"
    select_statement = Statement("SELECT * FROM IDENTIFIER(:t)", {"t": table_name})
    script = [
        f"CREATE TABLE {table_name} (v STRING) USING parquet",
        Statement(
            "INSERT INTO IDENTIFIER(:t) VALUES (:v)", {"t": table_name, "v": "it's"}
        ),
        select_statement,
        Statement("INSERT OVERWRITE IDENTIFIER(?) VALUES (?)", [table_name, ":v; --"]),
        select_statement,
    ]
    results = run_statements(spark, script, statement_count=5, return_last=False)
    assert (collect_sorted_rows(results[2]), collect_sorted_rows(results[4])) == (
        [("it's",)],
        [(":v; --",)],
    )


@pytest.mark.parametrize(
    "faulty", ["SELECT * FROM absent", "SELECT raise_error('at run time')"]
)
def test_script_stops_at_first_failure(spark, database, faulty):
    with pytest.raises(StatementError) as exc_info:
        run_statements(
            spark,
            ["SELECT 1", faulty, f"CREATE TABLE {database}.t (v INT) USING parquet"],
        )
    assert (exc_info.value.position, exc_info.value.statement.sql) == (2, faulty)
    assert not spark.catalog.tableExists(f"{database}.t")


def test_statement_count_mismatch_raises_before_execution(spark, database):
    with pytest.raises(ValueError):
        run_statements(
            spark,
            [f"CREATE TABLE {database}.t (v INT) USING parquet"],
            statement_count=2,
        )
    assert not spark.catalog.tableExists(f"{database}.t")


def test_table_rebuild_is_idempotent(spark, awkward_data, database):
    first_run_rows = collect_sorted_rows(
        queries.sql_script_table_rebuild(spark, awkward_data, database)
    )
    assert (
        first_run_rows
        and collect_sorted_rows(
            queries.sql_script_table_rebuild(spark, awkward_data, database)
        )
        == first_run_rows
    )


def test_published_and_quarantined_rows_reconcile_with_input_after_rerun(
    spark, awkward_data, database
):
    for _ in range(2):
        queries.audit_then_publish(spark, awkward_data, database=database)
    published_df = spark.table(f"{database}.published")
    quarantined_df = spark.table(f"{database}.quarantine")
    combined_df = published_df.unionByName(
        quarantined_df.where("reason IS NOT NULL").drop("reason")
    )
    input_df = read_table(spark, awkward_data, "measurements")
    assert collect_sorted_rows(
        combined_df.drop("ds").withColumnRenamed("ds_text", "ds"), *input_df.columns
    ) == collect_sorted_rows(input_df)
    assert tables.list_partitions(spark, f"{database}.published").count() > 0


@pytest.mark.parametrize("delimiter", [",", "|", "\\E."])
def test_lines_are_split_without_quoting_or_trimming(spark, delimiter):
    lines = [
        delimiter.join(fields)
        for fields in (["+07", '"a', 'b"'], [" 1", r"\N"], ["2147483648"], [" "], [""])
    ]
    parsed_df = parse_lines(
        make_df(spark, "value string", *zip(lines)), "n int, text string", delimiter
    )
    assert collect_sorted_rows(parsed_df) == [(None, None)] * 3 + [(7, '"a')]


def test_state_values_round_trip_as_partition_values(spark, tmp_path, caplog):
    (tmp_path / "drop.csv").write_text(
        "".join(f"1,c,t,2,{state}\r\n" for state in STATES), encoding="utf-8"
    )
    with caplog.at_level(logging.INFO, "tablegate"):
        loaded_df = load_by_state(spark, str(tmp_path))
    assert [state for (state,) in collect_sorted_rows(loaded_df, "state")] == [
        None,
        None,
        *sorted(set(STATES) - {"", r"\N"}),
    ]
    assert "by clause: True, by name: True" in caplog.text
