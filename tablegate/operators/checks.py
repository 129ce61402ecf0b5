"""Data quality checks that apply one configuration to a whole table.

Each check takes SQL aggregate expressions and optional grouping columns ``by``, and evaluates all groups in one scan.
Without ``by`` the table is evaluated as a single group. For a table of individually configured checks,
see :mod:`tablegate.operators.watch_checks`.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    sort_array,
    transform_values,
    when,
)

from tablegate.functions import rules
from tablegate.functions.settings import DEFAULT_DAYS_BACK
from tablegate.functions.status import SUCCESS, success_or_error
from tablegate.functions.values import as_cell, array_size_as_long
from tablegate.operators.metrics import Metrics, daily_metrics, compute_metrics


def check_truthy(df: DataFrame, metrics: Metrics, by: Sequence[str] = ()) -> DataFrame:
    """Pass a group only if none of its metrics is null, false, zero or empty."""
    return _check_metric_values(df, metrics, by, lambda cell: cell["truthy"])


def check_value(
    df: DataFrame, metrics: Metrics, pass_value: object, by: Sequence[str] = ()
) -> DataFrame:
    """Pass a group only if every metric equals ``pass_value``, compared as a number if numeric, else as text."""
    return check_tolerance(df, metrics, pass_value, 0.0, by)


def check_tolerance(
    df: DataFrame,
    metrics: Metrics,
    pass_value: object,
    tolerance: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pass a group only if every metric is within the relative ``tolerance`` (a fraction) of ``pass_value``."""
    expected = lit(str(pass_value))
    tolerance_col = lit(tolerance)
    return _check_metric_values(
        df,
        metrics,
        by,
        lambda cell: rules.meets_expectation(cell, expected, tolerance_col),
    )


def _check_metric_values(
    df: DataFrame,
    metrics: Metrics,
    by: Sequence[str],
    predicate: Callable[[Column], Column],
) -> DataFrame:
    failed = map_filter("metrics", lambda _, cell: ~predicate(cell))
    return compute_metrics(df, metrics, by, as_cell).select(
        *by,
        transform_values("metrics", lambda _, cell: cell["text"]).alias("observed"),
        sort_array(map_keys(failed)).alias("failed_metrics"),
        success_or_error(size(failed) == 0).alias("status"),
    )


def check_interval(
    df: DataFrame,
    metrics: Metrics,
    threshold: float | Mapping[str, float],
    date_col: str = "ds",
    by: Sequence[str] = (),
    days_back: int = DEFAULT_DAYS_BACK,
    ignore_zero: bool = True,
    formula: rules.RatioFormula = rules.max_over_min,
    on: date | None = None,
) -> DataFrame:
    """Compare each metric, per group and day, with its value ``days_back`` days earlier.

    ``threshold`` is a single upper bound on the ratio, or one bound per metric. ``formula`` is
    :func:`~tablegate.functions.rules.max_over_min` or :func:`~tablegate.functions.rules.relative_diff`.
    ``on`` checks a single day instead of the whole history, and reads only the two days involved.
    """
    metric_names = list(dict.fromkeys(metrics))
    thresholds = [
        float(threshold[name] if isinstance(threshold, Mapping) else threshold)
        for name in metric_names
    ]
    metric_threshold = map_from_arrays(lit(metric_names), lit(thresholds))[
        col("metric")
    ]
    with_baseline = daily_metrics(df, metrics, date_col, by, days_back, on)
    return evaluate_metric_change(
        with_baseline.withColumnRenamed("metric_value", "current_value"),
        formula,
        metric_threshold,
        ignore_zero,
    )


def evaluate_metric_change(
    df: DataFrame,
    formula: rules.RatioFormula,
    threshold: Column | float,
    ignore_zero: Column | bool,
) -> DataFrame:
    """Add ``ratio`` and ``status`` columns to a DataFrame with ``current_value`` and ``baseline_value``."""
    current = col("current_value")
    baseline = col("baseline_value")
    within_threshold = rules.is_ratio_below_threshold(
        current, baseline, col("ratio"), lit(threshold), lit(ignore_zero)
    )
    return df.withColumn("ratio", formula(current, baseline)).withColumn(
        "status", success_or_error(within_threshold)
    )


def summarize_check_results(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate per-metric results into each group's failure count and failed metric names."""
    failed = col("status") != SUCCESS
    failed_names = sort_array(collect_set(when(failed, col("metric"))))
    return results.groupBy(*by).agg(
        count_if(failed).alias("failed_count"),
        count("*").alias("total_count"),
        array_join(failed_names, ", ").alias("failed_metrics"),
        success_or_error(array_size_as_long(failed_names) == 0).alias("status"),
    )
