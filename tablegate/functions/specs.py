"""Parsers for the three partition formats: spec, clause and full name.

spec    ``ds=2025-03-04/region=west``
clause  ``ds='2025-03-04', region='west'``
name    ``sales.orders/ds=2025-03-04/region=west``

Each is normalized to a set of ``name=value`` pairs.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from tablegate.functions.times import parse_iso_date

DEFAULT_SCHEMA = "default"

CLAUSE_PAIR_PATTERN = r"([A-Za-z0-9_]+) *= *'([^']*)'"
CLAUSE_PATTERN = rf" *{CLAUSE_PAIR_PATTERN} *(?:, *{CLAUSE_PAIR_PATTERN} *)*+"


class PartitionName(NamedTuple):
    table_schema: Column
    table_name: Column
    pieces: Column


def parse_partition_spec(spec: Column) -> Column:
    """Split a spec into distinct ``name=value`` pairs, sorted so that equivalent specs compare equal."""
    return sort_array(array_distinct(split(spec, "/")))


def parse_partition_clause(clause: Column) -> Column:
    """Parse a clause into sorted, distinct ``name=value`` pairs. Return null if it is malformed."""
    raw_pairs = regexp_extract_all(clause, lit(CLAUSE_PAIR_PATTERN), 0)
    normalized_pairs = transform(
        raw_pairs, lambda pair: regexp_replace(pair, CLAUSE_PAIR_PATTERN, "$1=$2")
    )
    return when(
        clause.rlike(rf"\A{CLAUSE_PATTERN}\z"),
        sort_array(array_distinct(normalized_pairs)),
    )


def parse_partition_name(name: Column) -> PartitionName:
    """Parse a full name into its schema, table and ``name=value`` pairs. The pairs are null if it has no ``/``.

    Only a dot before the first ``/`` is a schema separator, so ``prices/v=1.5`` is in the default schema.
    """
    table = substring_index(name, "/", 1)
    return PartitionName(
        when(table.contains("."), substring_index(table, ".", 1)).otherwise(
            DEFAULT_SCHEMA
        ),
        substr(table, instr(table, ".") + 1),
        when(name.contains("/"), parse_partition_spec(substr(name, length(table) + 2))),
    )


def extract_partition_date(spec: Column, date_column: str = "ds") -> Column:
    """Parse the first ``date_column`` value in a spec as a date. Return null if it is missing or invalid."""
    return parse_iso_date(
        regexp_extract(spec, rf"(?:\A|/)\Q{date_column}\E=([^/]*)", 1)
    )
