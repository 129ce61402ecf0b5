"""Run user-defined SQL checks on user-supplied tables. Each check validates the first row of its query."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, col, inline, lit, struct
from pyspark.sql.types import NumericType, StringType, StructField

from tablegate.functions.rules import meets_expectation
from tablegate.functions.status import success_or_error
from tablegate.functions.values import as_cell
from tablegate.operators.verdicts import raise_for_status
from tablegate.sources.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SqlCheck:
    """A named query whose first-row cells must equal ``expected``, or be truthy if ``expected`` is None.

    ``tolerance`` is the allowed relative deviation from a numeric ``expected`` value.
    """

    name: str
    sql: str
    expected: object = None
    tolerance: float = 0.0


def run_checks(
    spark: SparkSession,
    checks: Sequence[SqlCheck],
    tables: Mapping[str, DataFrame],
    strict: bool = False,
) -> DataFrame:
    """Return one row per check and cell, with its value, whether it ``passed``, and the check's overall ``status``.

    Queries can reference the catalog and the given ``tables`` by name. They run concurrently, and one failure
    does not affect the others. Null cells fail. A query that returns no rows or cannot be executed yields a
    single null cell. If ``strict`` is true, raise when any check has an error status.
    """
    if not checks:
        raise ValueError("at least one check is needed")
    results = reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(_run, spark, check, tables) for check in checks)
        ),
    )
    return raise_for_status(results) if strict else results


def _run(
    spark: SparkSession, check: SqlCheck, tables: Mapping[str, DataFrame]
) -> DataFrame:
    try:
        results = materialize(
            _evaluate_check(_query_with_ctes(spark, check.sql, tables).limit(1), check)
        )
        if not results.isEmpty():
            return results
    except (PySparkException, Py4JJavaError) as exc:
        log.error("the check %s could not be run: %s", check.name, exc)
    return _evaluate_check(spark.sql("SELECT CAST(NULL AS STRING) AS cell"), check)


def _query_with_ctes(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the query with ``tables`` exposed as CTEs, so no temporary views are left in the session."""
    ctes = ", ".join(
        f"`{name}` AS (TABLE {{table_{index}}})" for index, name in enumerate(tables)
    )
    escaped_sql = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    table_bindings = {f"table_{index}": df for index, df in enumerate(tables.values())}
    result = (
        spark.sql(f"WITH {ctes} ({escaped_sql}\n)", **table_bindings)
        if tables
        else spark.sql(sql)
    )
    return result.toDF(*(f"cell_{index}" for index in range(len(result.columns))))


def _evaluate_check(first_row: DataFrame, check: SqlCheck) -> DataFrame:
    def evaluate_cell(position: int, field: StructField) -> Column:
        value = col(field.name)
        cell = as_cell(col(field.name), field.dataType)
        matches_expected = meets_expectation(
            cell, lit(str(check.expected)), lit(check.tolerance)
        )
        number_value = value if isinstance(field.dataType, NumericType) else lit(None)
        text_value = value if isinstance(field.dataType, StringType) else lit(None)
        return struct(
            lit(position).alias("cell_position"),
            number_value.cast("double").alias("number_value"),
            text_value.cast("string").alias("text_value"),
            (
                value.isNotNull()
                & (cell["truthy"] if check.expected is None else matches_expected)
            ).alias("passed"),
        )

    cells = first_row.select(
        array(
            *(
                evaluate_cell(*indexed_field)
                for indexed_field in enumerate(first_row.schema, start=1)
            )
        ).alias("cells")
    )
    status = success_or_error(array_min("cells.passed")).alias("status")
    return cells.select(lit(check.name).alias("check_name"), inline("cells"), status)
