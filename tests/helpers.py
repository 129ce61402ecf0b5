"""Helpers for building test DataFrames and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import ModuleType
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablegate.operators.joins import spread_join
from tablegate.sources.datasets import SCHEMAS
from tablegate.stores.commits import Commit

START = datetime(2025, 3, 10, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from records. ``schema`` is an input table name or a DDL string."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def table(spark: SparkSession, name: str, *records: dict, **defaults) -> DataFrame:
    """Build an input table. The first column defaults to a 1-based row number; other omitted columns are null."""
    id_column, id_type = SCHEMAS[name].replace(",", " ").split()[:2]
    rows = [
        {id_column: n if id_type == "bigint" else str(n), **defaults, **record}
        for n, record in enumerate(records, 1)
    ]
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(column_names, row)) for row in rows])
    )


def watches(spark: SparkSession, *records: dict, **defaults) -> DataFrame:
    return table(
        spark,
        "watches",
        *records,
        **{"scope": "b", "created_at": START, "timeout_s": 3600, **defaults},
    )


def objects(spark: SparkSession, *versions: str | dict) -> DataFrame:
    """Build ``store_objects`` rows in bucket ``b``. Each version is an object key or a record dict."""
    records = (
        {"object_key": version} if isinstance(version, str) else version
        for version in versions
    )
    return table(
        spark,
        "store_objects",
        *records,
        bucket="b",
        size=1,
        modified_at=START,
        seen_at=START,
    )


def listings(
    spark: SparkSession, *polls: tuple[float, str], watch_id: int = 1
) -> DataFrame:
    """Build ``listing_polls`` rows from ``(offset in seconds, keys)`` pairs, with one character per object key."""
    records = (
        {"polled_at": at(offset_s), "object_key": key}
        for offset_s, keys in polls
        for key in keys or [None]
    )
    return table(spark, "listing_polls", *records, watch_id=watch_id)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timezone-aware timestamps converted to UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in arrow_table.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str, order_by: str = "watch_id") -> list:
    return [value for _, value in collect_sorted_rows(df, order_by, column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including AQE changes if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect the DataFrame and count the shuffle records written by the exchanges in its final plan."""

    def sum_shuffle_records(node: JavaObject) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def crash_before_commit() -> Iterator[None]:
    """Simulate a crash after the enclosed code writes its tables but before it commits them."""
    with mock.patch.object(
        Commit, "finish", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        yield


@contextmanager
def largest_join(module: ModuleType) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the row count of the largest ``spread_join`` made by ``module`` in the block."""
    with mock.patch.object(module, "spread_join", wraps=spread_join) as join_spy:
        yield lambda: max(
            spread_join(*call.args, **call.kwargs).count()
            for call in join_spy.call_args_list
        )


def query_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        relation = connection.sql(sql)
        return list(relation.columns), [
            tuple(map(_normalize_value, row)) for row in relation.fetchall()
        ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected_columns, expected = query_duckdb(sql, data_dir)
    assert df.columns == expected_columns
    actual = Counter(collect_sorted_rows(df))
    expected = Counter(expected)
    assert (list(actual - expected), list(expected - actual)) == ([], [])


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc)
    # Round floats because the low-order bits of a floating-point sum depend on row order.
    return float(f"{value:.12g}") if isinstance(value, float) else value
