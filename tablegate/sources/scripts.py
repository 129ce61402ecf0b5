"""Run SQL scripts: lists of parameterised statements executed in order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablegate.sources.tables import Parameters, run_sql
from tablegate.sources.workspace import get_checkpoint_folder


@dataclass(frozen=True)
class Statement:
    """A SQL statement and its bind parameters. A ``BEGIN ... END`` block counts as one statement."""

    sql: str
    parameters: Parameters = ()


class StatementError(RuntimeError):
    """Raised when the statement at the 1-based ``position`` fails. Later statements are not run."""

    def __init__(self, position: int, statement: Statement, cause: Exception):
        super().__init__(
            f"statement {position} failed: {statement.sql.strip()}\n{cause}"
        )
        self.position = position
        self.statement = statement


def run_statements(
    spark: SparkSession,
    statements: Sequence[Statement | str],
    statement_count: int | None = None,
    return_last: bool = True,
) -> DataFrame | list[DataFrame]:
    """Run a script and return its last result, or all results if ``return_last`` is false.

    Nothing runs if ``statement_count`` is given and does not match the number of statements.
    Intermediate queries are eagerly checkpointed, so errors surface in statement order and later
    writes do not change their results. A final query stays lazy.
    """
    if not statements or statement_count not in (None, len(statements)):
        raise ValueError(
            f"expected {statement_count or 'some'} statement(s) but got {len(statements)}"
        )
    results = []
    for position, raw_statement in enumerate(statements, start=1):
        statement = (
            raw_statement
            if isinstance(raw_statement, Statement)
            else Statement(raw_statement)
        )
        try:
            result_df = run_sql(spark, statement.sql, statement.parameters)
            if (
                position < len(statements)
                and result_df.columns
                and not result_df.isLocal()
            ):
                get_checkpoint_folder(spark)
                result_df = result_df.checkpoint()
        except Exception as exc:
            raise StatementError(position, statement, exc) from exc
        results.append(result_df)
    return results[-1] if return_last else results
