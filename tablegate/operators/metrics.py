"""Aggregate metrics of a table, per group and per day."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from tablegate.functions.times import subtract_days
from tablegate.operators.joins import spread_join
from tablegate.sources.workspace import materialize

# SQL aggregate expressions, named by their mapping key or, in a sequence, by the expression itself.
Metrics = Sequence[str] | Mapping[str, str]
MetricConverter = Callable[[Column, DataType], Column]

# Both sketches have under 1% error and merge in fixed memory, regardless of group size.
DISTINCT_SKETCH_BITS = 14
QUANTILE_SKETCH_SIZE = 1024


def unchanged(value: Column, _: DataType) -> Column:
    return value


def compute_metrics(
    df: DataFrame,
    metrics: Metrics,
    by: Sequence[str] = (),
    view: MetricConverter = unchanged,
) -> DataFrame:
    """Compute all metrics in a single pass, returning one row per group with a ``metrics`` map column.

    Map values must share one type, so metrics of mixed types need a ``view`` that converts them to a common type.
    """
    sql_by_name = (
        dict(metrics) if isinstance(metrics, Mapping) else {sql: sql for sql in metrics}
    )
    if not sql_by_name:
        raise ValueError("at least one metric is needed")
    aggregated = df.groupBy(*by).agg(
        *(expr(sql).alias(f"_metric_{i}") for i, sql in enumerate(sql_by_name.values()))
    )
    values = [
        view(col(field.name), field.dataType)
        for field in aggregated.schema.fields[len(by) :]
    ]
    return aggregated.select(
        *by, map_from_arrays(lit(list(sql_by_name)), array(*values)).alias("metrics")
    )


def empty_metrics(
    df: DataFrame, metrics: Metrics, view: MetricConverter = unchanged
) -> Column:
    """Return the metrics for empty input, following SQL semantics: counts are 0; sums, minimums and maximums are null."""
    return compute_metrics(df.limit(0), metrics, view=view).scalar()


def daily_metrics(
    df: DataFrame,
    metrics: Metrics,
    date_col: str,
    by: Sequence[str] = (),
    days_back: int | None = None,
    target_date: date | None = None,
) -> DataFrame:
    """Return ``metric`` and ``metric_value`` for every group on every day on which any group has rows.

    Missing data is the most important case to detect, so a day on which a group has no rows is filled
    with :func:`empty_metrics`. Rows with a null ``date_col`` count toward no day. If ``days_back`` is set,
    the value from that many days earlier is added as ``baseline_value``. The table is scanned once.

    If ``target_date`` is set, only that day is returned, even if it is empty, and only it and its baseline are read.
    """
    if target_date:
        df = df.where(
            col(date_col).isin(
                target_date, target_date - timedelta(days=abs(days_back or 0))
            )
        )
    metrics_by_day = materialize(compute_metrics(df, metrics, [*by, date_col]))
    default_metrics = empty_metrics(df, metrics)
    # The array has one entry per calendar day, regardless of table size.
    dates = (
        lit([target_date])
        if target_date
        else metrics_by_day.agg(collect_set(date_col)).scalar()
    )
    date_spine = (
        metrics_by_day.groupBy(*by).count().select(*by, explode(dates).alias(date_col))
    )

    def join_metrics(
        left: DataFrame, lookup_date: Column, output_col: str
    ) -> DataFrame:
        lookup = metrics_by_day.select(
            *by, col(date_col).alias("_day"), col("metrics").alias(output_col)
        )
        joined = spread_join(
            left.withColumn("_day", lookup_date),
            lookup,
            [*by, "_day"],
            "left",
            nulls_match=True,
        )
        return joined.withColumn(output_col, coalesce(output_col, default_metrics))

    date_spine = join_metrics(date_spine, col(date_col), "_current")
    value_cols = ["metric_value"]
    if days_back is not None:
        date_spine = join_metrics(
            date_spine, subtract_days(col(date_col), days_back), "_baseline"
        )
        value_cols.append(col("_baseline")[col("metric")].alias("baseline_value"))
    exploded = date_spine.select(
        "*", explode("_current").alias("metric", "metric_value")
    )
    return exploded.select(*by, date_col, "metric", *value_cols)


def compute_approx_profile(
    df: DataFrame,
    by: Sequence[str],
    distinct: Mapping[str, str],
    quantiles_of: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the exact ``row_count``, approximate distinct counts and approximate quantiles per group.

    ``distinct`` maps output names to the columns to count. ``quantiles`` maps output names to
    ranks from 0 to 1 in the integer column ``quantiles_of``; each estimate is a value from that column.
    """

    def approx_distinct_count(col_name: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
        return hll_sketch_estimate(hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS))

    def approx_quantile(rank: float) -> Column:
        sketch = kll_sketch_agg_bigint(quantiles_of, QUANTILE_SKETCH_SIZE)
        return when(
            count(quantiles_of) > 0, kll_sketch_get_quantile_bigint(sketch, lit(rank))
        )

    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        *(
            approx_distinct_count(column).alias(name)
            for name, column in distinct.items()
        ),
        *(approx_quantile(rank).alias(name) for name, rank in quantiles.items()),
    )
