"""Data quality checks defined as watches, each with its own dataset, day, metrics and expectations.

A watch evaluates the rows whose ``dataset`` matches its ``scope`` and whose ``ds`` matches its ``check_day``,
formatted as yyyy-MM-dd. Its ``targets`` select from the metrics supplied by the caller; text from the
watches table is never executed as SQL. Rows are aggregated once, regardless of the number of watches.

A ``timely`` check includes only rows whose ``loaded_at`` is at or before its deadline. This is supported for the
metrics in ``ALL_METRICS``, which can be computed as running aggregates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    timestamp_seconds,
)

from tablegate.functions import rules, settings
from tablegate.functions.status import success_or_error
from tablegate.functions.times import subtract_days, next_microsecond
from tablegate.functions.values import as_cell, array_size_as_long, entries
from tablegate.operators.checks import evaluate_metric_change
from tablegate.operators.joins import prefilter_facts, spread_join
from tablegate.operators.metrics import (
    Metrics,
    MetricConverter,
    compute_metrics,
    empty_metrics,
    unchanged,
)
from tablegate.operators.ordering import aggregate_preceding
from tablegate.sources.workspace import materialize

NUMERIC_METRICS = ("COUNT(*)", "COUNT(DISTINCT name)", "SUM(value)", "MIN(value)")
ALL_METRICS = (*NUMERIC_METRICS, "MAX(name)")
DATASET_DAY_KEYS = ["dataset", "ds"]


def selected_metrics(available_metrics: Metrics) -> Column:
    """Return the distinct targets of a watch that are in ``available_metrics``."""
    return array_intersect(entries("targets"), lit(list(available_metrics)))


def evaluate_truthy_watches(
    watches: DataFrame, rows: DataFrame, metrics: Metrics = ALL_METRICS
) -> DataFrame:
    """Check that each watch has metrics and none of them is null, zero or empty."""
    return evaluate_metric_watches(watches, rows, metrics, lambda cell: cell["truthy"])


def evaluate_value_watches(
    watches: DataFrame, rows: DataFrame, metrics: Metrics = ALL_METRICS
) -> DataFrame:
    """Check that each watch has metrics and all equal its ``pass_value``, compared as numbers or strings."""
    return evaluate_tolerance_watches(
        watches.withColumn("tolerance", lit(0.0)), rows, metrics
    ).drop("low", "high")


def evaluate_tolerance_watches(
    watches: DataFrame, rows: DataFrame, metrics: Metrics = ALL_METRICS
) -> DataFrame:
    """Check that each watch has metrics and all are within ``tolerance`` of its ``pass_value``."""
    expected = col("pass_value")
    tolerance = col("tolerance")
    low, high = rules.tolerance_bounds(expected, tolerance)
    return evaluate_metric_watches(
        watches,
        rows,
        metrics,
        lambda cell: rules.meets_expectation(cell, expected, tolerance),
        rules.parse_expected_number(expected).isNotNull().alias("is_numeric"),
        low.alias("low"),
        high.alias("high"),
    )


def evaluate_interval_watches(
    watches: DataFrame,
    rows: DataFrame,
    formula: rules.RatioFormula,
    metrics: Metrics = NUMERIC_METRICS,
    timely: bool = False,
) -> DataFrame:
    """Compare each metric with its value ``days_back`` days earlier, returning one row per watch and metric.

    A metric passes if the ratio is strictly below the watch's ``threshold``; ``ignore_zero`` controls zero handling.
    """
    baseline_day = subtract_days(col("check_day"), settings.days_back())
    add_metrics = _with_metrics_as_of_deadline if timely else _with_metrics
    enriched = add_metrics(
        watches,
        rows,
        metrics,
        unchanged,
        current=col("check_day"),
        baseline=baseline_day,
    )
    metric_pairs = enriched.withColumn(
        "metric", explode(selected_metrics(metrics))
    ).withColumns(
        {
            f"{period}_value": col(period)[col("metric")]
            for period in ("current", "baseline")
        }
    )
    verdicts = evaluate_metric_change(
        metric_pairs, formula, col("threshold"), settings.ignore_zero()
    )
    return verdicts.select(
        "watch_id", "metric", "current_value", "baseline_value", "ratio", "status"
    )


def evaluate_metric_watches(
    watches: DataFrame,
    rows: DataFrame,
    metrics: Metrics,
    predicate: Callable[[Column], Column],
    *extra_cols: Column,
    timely: bool = False,
) -> DataFrame:
    """Check that each watch has metrics and every metric cell satisfies ``predicate``; also output ``extra_cols``."""
    selected = selected_metrics(metrics)
    failed = F.filter(selected, lambda metric: ~predicate(col("cells")[metric]))
    add_metrics = _with_metrics_as_of_deadline if timely else _with_metrics
    counts = add_metrics(
        watches, rows, metrics, as_cell, cells=col("check_day")
    ).select(
        "watch_id",
        *extra_cols,
        array_size_as_long(selected).alias("metric_count"),
        array_size_as_long(failed).alias("failed_count"),
    )
    passed = (col("metric_count") > 0) & (col("failed_count") == 0)
    return counts.withColumn("status", success_or_error(passed))


def _with_metrics(
    watches: DataFrame,
    rows: DataFrame,
    metrics: Metrics,
    view: MetricConverter,
    **days: Column,
) -> DataFrame:
    """Add a map column for each key in ``days``, holding the metrics of the watch's dataset on that day."""
    requested_days = explode(array(*days.values()).cast("array<string>")).alias("ds")
    filtered_rows = prefilter_facts(
        rows,
        watches.select(col("scope").alias("dataset"), requested_days),
        DATASET_DAY_KEYS,
    )
    metrics_df = compute_metrics(filtered_rows, metrics, DATASET_DAY_KEYS, view)
    default_metrics = empty_metrics(rows, metrics, view)
    for name, day in days.items():
        keyed_watches = watches.withColumns(
            {"dataset": col("scope"), "ds": day.cast("string")}
        )
        metrics_lookup = metrics_df.select(
            "dataset", col("ds").cast("string"), col("metrics").alias(name)
        )
        joined = spread_join(keyed_watches, metrics_lookup, DATASET_DAY_KEYS, "left")
        watches = joined.withColumn(name, coalesce(name, default_metrics))
    return watches


def _with_metrics_as_of_deadline(
    watches: DataFrame,
    rows: DataFrame,
    metrics: Metrics,
    view: MetricConverter,
    **days: Column,
) -> DataFrame:
    """Like :func:`_with_metrics`, as of each watch's deadline. Unions deadlines and loads to avoid a range join."""
    as_of_keys = [*DATASET_DAY_KEYS, "loaded_at"]
    watches = watches.withColumns(
        {"dataset": col("scope"), "loaded_at": next_microsecond(settings.deadline())}
    )
    deadlines = watches.withColumn(
        "ds", explode(array(*days.values()).cast("array<string>"))
    ).select(*as_of_keys)
    loaded_at = coalesce("loaded_at", timestamp_seconds(lit(0))).alias("loaded_at")
    loads = rows.select("dataset", col("ds").cast("string"), loaded_at, "value", "name")
    loads = prefilter_facts(loads, deadlines, DATASET_DAY_KEYS)
    loads_by_name = loads.dropna(subset="name").groupBy(
        *DATASET_DAY_KEYS, col("name").alias("debut")
    )
    timeline = (
        loads.withColumn("row", lit(1))
        .unionByName(
            loads_by_name.agg(F.min("loaded_at").alias("loaded_at")),
            allowMissingColumns=True,
        )
        .unionByName(
            deadlines.withColumn("is_asked", lit(True)), allowMissingColumns=True
        )
    )
    metric_aggs = {
        "COUNT(*)": (F.sum, count("row")),
        "COUNT(DISTINCT name)": (F.sum, count("debut")),
        "SUM(value)": (F.sum, F.sum("value")),
        "MIN(value)": (F.min, F.min("value")),
        "MAX(name)": (F.max, F.max("name")),
    }
    aliases = {metric: f"metric_{i}" for i, metric in enumerate(metrics)}
    per_timestamp = timeline.groupBy(*as_of_keys).agg(
        F.max("is_asked").alias("is_asked"),
        *(metric_aggs[metric][1].alias(name) for metric, name in aliases.items()),
    )
    running_aggs = {
        name: (metric_aggs[metric][0], col(name)) for metric, name in aliases.items()
    }
    totals = aggregate_preceding(
        per_timestamp, DATASET_DAY_KEYS, "loaded_at", running_aggs
    ).where("is_asked")
    totals = totals.fillna(
        0, [name for metric, name in aliases.items() if metric.startswith("COUNT")]
    )
    values = array(
        *(view(col(name), totals.schema[name].dataType) for name in aliases.values())
    )
    metrics_df = materialize(
        totals.select(
            *as_of_keys, map_from_arrays(lit(list(aliases)), values).alias("metrics")
        )
    )
    for name, day in days.items():
        keyed_watches = watches.withColumn("ds", day.cast("string"))
        watches = spread_join(
            keyed_watches,
            metrics_df.withColumnRenamed("metrics", name),
            as_of_keys,
            "left",
        )
    return watches
