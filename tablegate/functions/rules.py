"""Pass/fail rules for metrics, shared by table-level and per-watch checks."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, isnan, least, lit, when

from tablegate.functions.values import is_true, parse_decimal

RatioFormula = Callable[[Column, Column], Column]


def parse_expected_number(pass_value: Column) -> Column:
    """Parse the expected value as a number. Return null if it should be compared as text."""
    return parse_decimal(pass_value, padded=True)


def tolerance_bounds(pass_value: Column, tolerance: Column) -> tuple[Column, Column]:
    """Return the lower and upper bounds for an expected number and relative tolerance. A null tolerance means 0."""
    expected = parse_expected_number(pass_value)
    effective_tolerance = coalesce(tolerance, lit(0.0))
    bounds = expected * (1 - effective_tolerance), expected * (1 + effective_tolerance)
    return least(*bounds), greatest(*bounds)


def meets_expectation(cell: Column, pass_value: Column, tolerance: Column) -> Column:
    """Check that a cell is within tolerance (inclusive) of a numeric expected value, or equals a non-numeric one."""
    within_tolerance = cell["number"].between(*tolerance_bounds(pass_value, tolerance))
    is_numeric = parse_expected_number(pass_value).isNotNull()
    return is_true(
        when(is_numeric, within_tolerance).otherwise(cell["text"] == pass_value)
    )


def max_over_min(current: Column, baseline: Column) -> Column:
    """Divide the larger value by the smaller, preserving signs. Return null if either is null or zero."""
    max_value = greatest(current, baseline)
    min_value = least(current, baseline)
    return when((current != 0) & (baseline != 0), max_value.cast("double") / min_value)


def relative_diff(current: Column, baseline: Column) -> Column:
    """Divide the absolute difference by the signed baseline. Return null if either value is null or zero."""
    return when(
        (current != 0) & (baseline != 0),
        F.abs(current.cast("double") - baseline) / baseline,
    )


def is_ratio_below_threshold(
    current: Column,
    baseline: Column,
    ratio: Column,
    threshold: Column,
    ignore_zero: Column,
) -> Column:
    """Check whether a ratio is strictly below its threshold.

    A null value or threshold fails. If either value is zero, the ratio is undefined and the result is ``ignore_zero``.
    """
    return (
        when(current.isNull() | baseline.isNull() | threshold.isNull(), False)
        .when((current == 0) | (baseline == 0), ignore_zero)
        .otherwise((ratio < threshold) & ~isnan(threshold))
    )
