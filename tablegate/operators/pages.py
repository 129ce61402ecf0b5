"""Decode paginated warehouse query results: JSON pages of string cells, each page with its own schema.

``jobs`` has a ``job_id`` and its ``result_pages``. Rows with the same id are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_size,
    col,
    get,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from tablegate.functions.documents import parse_json_object
from tablegate.functions.status import success_or_error
from tablegate.functions.values import (
    array_size_as_long,
    prevent_inlining,
    is_true,
    coalesce_zero,
    parse_as,
    parse_boolean,
    parse_decimal,
    parse_integer,
)

PAGE_SCHEMA = """struct<
    schema: struct<fields: array<struct<name: string, type: string>>>,
    rows: array<struct<f: array<struct<v: string>>>>
>"""


def decode_cells(jobs: DataFrame) -> DataFrame:
    """Return one row per cell, with 1-based positions and the value in the column for its field's type.

    Missing or unparseable cells are null. Malformed pages produce no rows.
    """
    cells = _explode_rows(jobs).select(
        "*", posexplode("fields").alias("index", "field")
    )
    typed_values = _parse_typed_values(col("field"), get("cells", col("index")))
    return cells.select(
        "job_id",
        "page_no",
        "row_no",
        (col("index") + 1).alias("column_no"),
        col("field.name").alias("column_name"),
        col("field.type").alias("column_type"),
        *(column.alias(name) for name, column in typed_values.items()),
    )


def decode_rows(jobs: DataFrame, schema: str) -> DataFrame:
    """Return one row per result row, resolving the columns of ``schema`` by name in each page's own schema.

    ``declared_fields`` counts how many of them the page has, to distinguish a schema mismatch from null values.
    """

    def get_cell_text(name: str) -> Column:
        return get("cells", (array_position("fields.name", name) - 1).cast("int"))

    columns = [
        parse_as(get_cell_text(f.name), f.dataType).alias(f.name)
        for f in StructType.fromDDL(schema)
    ]
    declared_count = array_size_as_long(
        array_intersect(lit(StructType.fromDDL(schema).names), "fields.name")
    )
    return _explode_rows(jobs).select(
        "job_id",
        "page_no",
        "row_no",
        *columns,
        coalesce_zero(declared_count).alias("declared_fields"),
    )


def check_first_rows(jobs: DataFrame) -> DataFrame:
    """Check that every cell in each job's first result row is truthy. Jobs without result pages are skipped."""

    def is_falsy(field: Column, index: Column) -> Column:
        long_value, double_value, bool_value, text_value = _parse_typed_values(
            field, get("cells", index)
        ).values()
        return ~is_true(
            (long_value != 0) | (double_value != 0) | bool_value | (text_value != "")
        )

    jobs_with_results = jobs.where(array_size("result_pages") > 0)
    first_pages = _parse_pages(
        jobs_with_results.select("job_id", get("result_pages", 0).alias("text"))
    )
    falsy_count = coalesce_zero(
        array_size_as_long(F.filter("page.schema.fields", is_falsy))
    )
    with_counts = first_pages.withColumn(
        "cells", get("page.rows", 0)["f"]["v"]
    ).withColumn("falsy_count", when(array_size("page.rows") > 0, falsy_count))
    reason = (
        when(col("page").isNull(), "unreadable")
        .when(col("falsy_count").isNull(), "no_rows")
        .when(col("falsy_count") > 0, "falsy")
    )
    status = success_or_error(reason.isNull())
    return with_counts.select(
        "job_id", "falsy_count", status.alias("status"), reason.alias("reason")
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    return pages.distinct().withColumn(
        "page", prevent_inlining(parse_json_object(col("text"), PAGE_SCHEMA))
    )


def _explode_rows(jobs: DataFrame) -> DataFrame:
    # Deduplicate at the page level; the shuffle also distributes a large result across many tasks.
    pages = _parse_pages(
        jobs.select("job_id", posexplode("result_pages").alias("page_index", "text"))
    )
    return pages.select(
        "job_id",
        "page_index",
        "page.schema.fields",
        posexplode("page.rows").alias("row_index", "row"),
    ).select(
        "job_id",
        (col("page_index") + 1).alias("page_no"),
        (col("row_index") + 1).alias("row_no"),
        "fields",
        col("row.f.v").alias("cells"),
    )


def _parse_typed_values(field: Column, text: Column) -> dict[str, Column]:
    field_type = field["type"]
    return {
        "long_value": when(field_type == "INTEGER", parse_integer(text)),
        "double_value": when(field_type == "FLOAT", parse_decimal(text)),
        "bool_value": when(field_type == "BOOLEAN", parse_boolean(text)),
        "text_value": when(
            ~is_true(field_type.isin("INTEGER", "FLOAT", "BOOLEAN")), text
        ),
    }
