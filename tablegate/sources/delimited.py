"""Read headerless delimited text with the semantics of a warehouse's plain text tables.

Lines are split at every delimiter, with no quote handling or whitespace trimming. Spark's CSV
reader is not used because it would also drop whitespace-only lines.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, split, when
from pyspark.sql.types import StructType

from tablegate.functions.values import parse_as

NULL_MARKERS = ("", r"\N")


def split_fields(line: Column, delimiter: str = ",") -> Column:
    return split(line, re.escape(delimiter))


def cast_fields(fields: Column, schema: str, padded: bool = False) -> list[Column]:
    """Cast fields to the schema's columns by position. Missing, empty, ``\\N`` or unparseable values become null.

    Extra fields are ignored. ``padded`` allows spaces around numbers.
    """
    columns = []
    for position, field in enumerate(StructType.fromDDL(schema)):
        raw_value = get(fields, position)
        columns.append(
            parse_as(
                when(~raw_value.isin(*NULL_MARKERS), raw_value), field.dataType, padded
            ).alias(field.name)
        )
    return columns


def parse_lines(lines: DataFrame, schema: str, delimiter: str = ",") -> DataFrame:
    """Parse each non-empty line in the ``value`` column of a batch or streaming DataFrame into a typed row."""
    fields_df = lines.where(col("value") != "").select(
        split_fields(col("value"), delimiter).alias("fields")
    )
    return fields_df.select(*cast_fields(col("fields"), schema))


def read_delimited(
    spark: SparkSession, path: str, schema: str, delimiter: str = ","
) -> DataFrame:
    """Recursively read the delimited files at a path into a DataFrame with the given schema."""
    return parse_lines(
        spark.read.text(path, recursiveFileLookup=True), schema, delimiter
    )
