"""Create, append to, overwrite and read catalog tables, and look up their partitions."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when
from pyspark.sql.types import StructType

from tablegate.functions.paths import partition_label
from tablegate.functions.specs import (
    CLAUSE_PATTERN,
    CLAUSE_PAIR_PATTERN,
    DEFAULT_SCHEMA,
)

log = logging.getLogger(__name__)

Parameters = Mapping[str, Any] | Sequence[Any]


@dataclass(frozen=True)
class AppendReport:
    loaded: int
    rejected: int


@dataclass(frozen=True)
class DeclaredTable:
    """A table with a declared schema and enforced ``NOT NULL`` constraints.

    Spark accepts ``NOT NULL`` on a file-based table but does not enforce it, so :meth:`append` does.
    """

    name: str
    columns: str
    partition_by: Sequence[str] = ()

    def create(self, spark: SparkSession) -> None:
        """Create the table if it does not exist."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.columns}) USING parquet {partition_clause}"
        spark.sql(statement, args={"name": self.name})

    def is_complete(self) -> Column:
        """Return a predicate that is true when a row satisfies every ``NOT NULL`` constraint."""
        predicate = lit(True)
        for field in StructType.fromDDL(self.columns):
            if not field.nullable:
                predicate &= col(field.name).isNotNull()
        return predicate

    def append(self, df: DataFrame) -> AppendReport:
        """Append the valid rows, creating the table if needed, and return the loaded and rejected row counts."""
        return self._insert(df, overwrite=False)

    def replace(self, df: DataFrame) -> AppendReport:
        """Like :meth:`append`, but overwrite the existing rows so that retries are idempotent."""
        return self._insert(df, overwrite=True)

    def _insert(self, df: DataFrame, overwrite: bool) -> AppendReport:
        self.create(df.sparkSession)
        table_schema = df.sparkSession.table(self.name).schema
        observation = Observation()
        is_valid = self.is_complete()
        (
            rebalance_for_write(df.select(*table_schema.names), self.partition_by)
            .observe(
                observation,
                count_if(is_valid).alias("loaded"),
                count_if(~is_valid).alias("rejected"),
            )
            .where(is_valid)
            .write.insertInto(self.name, overwrite)
        )
        report = AppendReport(**observation.get)
        log.info(
            "%s: loaded %d rows and rejected %d",
            self.name,
            report.loaded,
            report.rejected,
        )
        return report


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance for a partitioned write, so each small partition produces one file and skewed ones are split."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def verbatim_column_name(column: str) -> str:
    return f"{column}_verbatim"


def encode_partition_column(df: DataFrame, column: str) -> DataFrame:
    """Encode a string column so that any value is safe to partition by.

    Values that are not valid folder names are replaced with a label and preserved in ``<column>_verbatim``.
    """
    value = col(column)
    label = partition_label(value)
    return df.withColumns(
        {verbatim_column_name(column): when(label != value, value), column: label}
    )


def decode_partition_column(df: DataFrame, column: str) -> DataFrame:
    """Restore the original values of a column encoded by :func:`encode_partition_column`."""
    return df.withColumn(column, coalesce(verbatim_column_name(column), column)).drop(
        verbatim_column_name(column)
    )


def save_table(
    df: DataFrame, table: str, mode: str = "error", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Save a DataFrame as a table and return the table. ``mode`` is error, append, overwrite or ignore."""
    rebalance_for_write(df, partition_by).write.mode(mode).partitionBy(
        *partition_by
    ).saveAsTable(table)
    return df.sparkSession.table(table).select(*df.columns)


def run_sql(spark: SparkSession, sql: str, parameters: Parameters = ()) -> DataFrame:
    """Run one statement, binding ``:name`` or ``?`` parameters. Use ``IDENTIFIER(:t)`` to bind a table name."""
    return spark.sql(
        sql,
        args=dict(parameters) if isinstance(parameters, Mapping) else list(parameters),
    )


def save_query(
    spark: SparkSession,
    sql: str,
    table: str,
    parameters: Parameters = (),
    mode: str = "error",
) -> DataFrame:
    """Save a query's result as a table and return the table."""
    return save_table(run_sql(spark, sql, parameters), table, mode)


def scan_table(
    df: DataFrame,
    fields: Sequence[str] = (),
    max_results: int = 100,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return up to ``max_results`` rows, selecting ``fields`` in the given order or all columns by default."""
    ordered_df = df.orderBy(*order_by) if order_by else df
    return ordered_df.limit(max_results).select(*(fields or df.columns))


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Return the ``spec`` of each partition, using only catalog metadata."""
    return spark.sql("SHOW PARTITIONS IDENTIFIER(:table)", args={"table": table}).toDF(
        "spec"
    )


def has_partition(spark: SparkSession, table: str, clause: str) -> bool:
    """Check whether the catalog has a partition matching a clause such as ``state='QB'``."""
    if not re.fullmatch(CLAUSE_PATTERN, clause):
        raise ValueError(f"{clause!r} is not a list of name='value' pairs")
    return _has_partition(spark, table, re.findall(CLAUSE_PAIR_PATTERN, clause))


def has_named_partition(spark: SparkSession, name: str) -> bool:
    """Check whether the catalog has a partition with a full name such as ``schema.table/state=QB``."""
    table, *segments = name.split("/")
    if not segments or not all("=" in segment for segment in segments):
        raise ValueError(f"{name!r} is not of the form schema.table/name=value")
    qualified_table = table if "." in table else f"{DEFAULT_SCHEMA}.{table}"
    return _has_partition(
        spark, qualified_table, [segment.split("=", 1) for segment in segments]
    )


def _has_partition(
    spark: SparkSession, table: str, partition_spec: Sequence[Sequence[str]]
) -> bool:
    if not spark.catalog.tableExists(table):
        return False
    placeholders = ", ".join(
        f"`{name.replace('`', '``')}` = ?" for name, _ in partition_spec
    )
    values = [value for _, value in partition_spec]
    return not spark.sql(
        f"SHOW PARTITIONS IDENTIFIER(?) PARTITION ({placeholders})",
        args=[table, *values],
    ).isEmpty()
