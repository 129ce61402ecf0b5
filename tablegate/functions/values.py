"""Strict string parsing, and the type conversions that checks use to compare values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    explode,
    initcap,
    lit,
    nanvl,
    octet_length,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
)

from tablegate.functions.times import parse_iso_date

INTEGER = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _cast_if_matches(
    text: Column, pattern: str, data_type: str | DataType, padded: bool
) -> Column:
    # A plain cast would also accept tabs, "1.0d", "0x1p3", "NaN" and "Infinity".
    padding = " *" if padded else ""
    return when(
        text.rlike(rf"\A{padding}{pattern}{padding}\z"), text.try_cast(data_type)
    )


def parse_integer(
    text: Column, data_type: str | DataType = "long", padded: bool = False
) -> Column:
    """Parse optionally signed ASCII digits; null if invalid or out of range. ``padded`` allows surrounding spaces."""
    return _cast_if_matches(text, INTEGER, data_type, padded)


def parse_decimal(
    text: Column, data_type: str | DataType = "double", padded: bool = False
) -> Column:
    """Parse a decimal with optional sign and exponent; null if invalid. ``padded`` allows surrounding spaces."""
    return _cast_if_matches(text, DECIMAL_PATTERN, data_type, padded)


def parse_boolean(text: Column, padded: bool = False) -> Column:
    """Parse exactly ``true`` or ``false``; null for anything else."""
    return _cast_if_matches(text, "(?:true|false)", "boolean", padded)


def parse_as(text: Column, data_type: DataType, padded: bool = False) -> Column:
    """Parse a string as the given data type; null if invalid."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type, padded)
    if isinstance(data_type, FractionalType):
        return parse_decimal(text, data_type, padded)
    if isinstance(data_type, BooleanType):
        return parse_boolean(text, padded)
    if isinstance(data_type, DateType):
        return parse_iso_date(text)
    return text.try_cast(data_type)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and positive or negative infinity."""
    return is_true(F.abs(number) < float("inf"))


def is_truthy(value: Column, data_type: DataType) -> Column:
    """Return false for null, false, zero and empty values. The string "0", whitespace and NaN are truthy."""
    if isinstance(data_type, BooleanType):
        return is_true(value)
    if isinstance(data_type, NumericType):
        return is_true(value != 0)
    if isinstance(data_type, (StringType, BinaryType)):
        return is_true(octet_length(value) > 0)
    if isinstance(data_type, (ArrayType, MapType)):
        return is_true(size(value) > 0)
    return value.isNotNull()


def as_number(value: Column, data_type: DataType) -> Column:
    """Cast or parse a value to a double; null if it isn't numeric. NaN becomes null so it never compares equal."""
    if isinstance(data_type, (NumericType, BooleanType)):
        return nanvl(value.cast("double"), lit(None).cast("double"))
    return parse_decimal(value.cast("string"), padded=True)


def as_text(value: Column, data_type: DataType) -> Column:
    """Format a value for string comparison, using ``None`` for null and ``True`` or ``False`` for booleans."""
    text = value.cast("string")
    return coalesce(
        initcap(text) if isinstance(data_type, BooleanType) else text, lit("None")
    )


def as_cell(value: Column, data_type: DataType) -> Column:
    """Convert a value to ``struct(text, number, truthy)`` so that checks can handle all types uniformly."""
    return struct(
        as_text(value, data_type).alias("text"),
        as_number(value, data_type).alias("number"),
        is_truthy(value, data_type).alias("truthy"),
    )


def entries(values: Column | str) -> Column:
    """Return the distinct non-null elements of an array, or an empty array if it is null."""
    return coalesce(array_except(values, array(lit(None))), array())


def array_size_as_long(values: Column | str) -> Column:
    """Return the size of an array as a long, or null if the array is null."""
    return array_size(values).cast("long")


def coalesce_zero(count: Column | str) -> Column:
    """Replace a null count with zero, e.g. for unmatched rows of an outer join."""
    return coalesce(count, lit(0))


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression in a ``select`` so that it is not inlined into downstream filters and projections.

    The optimizer does not inline generator output, so an expensive parse runs only once per row.
    """
    return explode(array(value))
