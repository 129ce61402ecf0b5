"""Data quality check and profiling jobs."""

import tomllib
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when

from tablegate.functions import rules
from tablegate.functions.status import SUCCESS
from tablegate.functions.times import to_utc_date
from tablegate.operators import watch_checks
from tablegate.operators.checks import check_interval, summarize_check_results
from tablegate.operators.metrics import Metrics, daily_metrics, compute_approx_profile
from tablegate.operators.pages import check_first_rows
from tablegate.operators.sql_checks import SqlCheck, run_checks
from tablegate.operators.verdicts import raise_for_status
from tablegate.sources.datasets import read_dated_measurements, read_table, read_watches
from tablegate.sources.tables import save_table
from tablegate.sources.workspace import resolve_output_database

WEEKLY_METRICS = ("COUNT(*)", "COUNT(DISTINCT name)", "SUM(value)")
CHANGE_THRESHOLDS = {"COUNT(*)": 0.5, "SUM(value)": 1.0}


def event_volume_week_check(
    spark: SparkSession, data_dir: str, threshold: float = 1.5
) -> DataFrame:
    """Check each event type's daily row count against the same day a week earlier."""
    events = (
        read_table(spark, data_dir, "events")
        .where(col("ts").isNotNull())
        .withColumn("ds", to_date("ts"))
    )
    verdicts = check_interval(events, ["COUNT(*)"], threshold, by=["event_type"]).drop(
        "metric"
    )
    return verdicts.withColumnsRenamed(
        {"current_value": "current_count", "baseline_value": "baseline_count"}
    )


def delivery_volume_check(
    spark: SparkSession, data_dir: str, threshold: float = 1.5
) -> DataFrame:
    """Check each bucket's daily file count and total bytes against the same day a week earlier.

    A change from or to zero is an error. A zero value passes only if it is zero in both weeks.
    """
    deliveries = read_table(spark, data_dir, "store_objects").select(
        "version_id", "bucket", "size", to_utc_date(col("modified_at")).alias("ds")
    )
    metrics = {"files": "count(*)", "bytes": "coalesce(sum(size), 0)"}
    verdicts = check_interval(
        deliveries.distinct(), metrics, threshold, by=["bucket"], ignore_zero=False
    )
    both_zero = (col("current_value") == 0) & (col("baseline_value") == 0)
    return verdicts.withColumn(
        "status", when(both_zero, SUCCESS).otherwise(col("status"))
    )


def check_failure_report(
    spark: SparkSession, data_dir: str, threshold: float = 1.5
) -> DataFrame:
    """Report failed week-over-week checks per dataset and day across the full history."""
    verdicts = check_interval(
        read_dated_measurements(spark, data_dir),
        WEEKLY_METRICS,
        threshold,
        by=["dataset"],
    )
    return summarize_check_results(verdicts, ["dataset", "ds"])


def daily_change_check(
    spark: SparkSession, data_dir: str, days_back: int = 1
) -> DataFrame:
    """Check each dataset's day-over-day relative change against per-metric thresholds."""
    measurements = read_dated_measurements(spark, data_dir)
    return check_interval(
        measurements,
        list(CHANGE_THRESHOLDS),
        CHANGE_THRESHOLDS,
        by=["dataset"],
        days_back=days_back,
        formula=rules.relative_diff,
    )


def daily_table_metrics(
    spark: SparkSession,
    data_dir: str,
    metrics: Metrics = watch_checks.NUMERIC_METRICS,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the ``daily_metrics`` table with metrics per dataset and day, including days with no rows."""
    metrics_df = daily_metrics(
        read_dated_measurements(spark, data_dir), metrics, "ds", ["dataset"]
    )
    return save_table(
        metrics_df,
        f"{resolve_output_database(spark, 'metrics', database)}.daily_metrics",
        "overwrite",
    )


def check_truthy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no metric of a truthy watch is null, zero or empty."""
    verdicts = watch_checks.evaluate_truthy_watches(
        *_read_check_inputs(spark, data_dir, "truthy")
    )
    return verdicts.withColumnRenamed("failed_count", "falsy_count")


def check_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all metrics of each value watch equal the expected number or string."""
    return watch_checks.evaluate_value_watches(
        *_read_check_inputs(spark, data_dir, "value")
    )


def check_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all metrics of each tolerance watch are within tolerance of the expected value."""
    return watch_checks.evaluate_tolerance_watches(
        *_read_check_inputs(spark, data_dir, "tolerance")
    ).drop("is_numeric", "metric_count")


def check_interval_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each watched metric against its baseline day using the max-over-min ratio."""
    return watch_checks.evaluate_interval_watches(
        *_read_check_inputs(spark, data_dir, "interval_ratio"), rules.max_over_min
    )


def check_relative_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each watched metric against its baseline day using the relative difference."""
    return watch_checks.evaluate_interval_watches(
        *_read_check_inputs(spark, data_dir, "interval_diff"), rules.relative_diff
    )


def query_result_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that every value in the first result row of each completed check query is truthy."""
    verdicts = check_first_rows(read_table(spark, data_dir, "query_jobs"))
    return raise_for_status(verdicts) if strict else verdicts


def sql_check_suite(
    spark: SparkSession, data_dir: str, suite: str | None = None, strict: bool = False
) -> DataFrame:
    """Run a suite of SQL checks on tables in the data directory and evaluate the first row of each result.

    ``suite`` is the path to a TOML file that lists the tables and each check's SQL, expected value and tolerance.
    See the default, ``order_checks.toml`` in this package, for the format.
    """
    suite_path = Path(suite) if suite else files(__package__) / "order_checks.toml"
    config = tomllib.loads(suite_path.read_text(encoding="utf-8"))
    tables = {
        name: read_table(spark, data_dir, name) for name in config.get("tables", [])
    }
    return run_checks(
        spark, [SqlCheck(**check) for check in config["checks"]], tables, strict
    )


def approx_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct name counts and value percentiles per dataset and day, without shuffling raw rows."""
    return compute_approx_profile(
        read_dated_measurements(spark, data_dir).where(col("ds").isNotNull()),
        by=["dataset", "ds"],
        distinct={"distinct_names": "name"},
        quantiles_of="value",
        quantiles={"median_value": 0.5, "p95_value": 0.95},
    )


def approx_bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bucket's file count and size percentiles, to help choose watch thresholds."""
    return compute_approx_profile(
        read_table(spark, data_dir, "store_objects"),
        by=["bucket"],
        distinct={"distinct_keys": "object_key"},
        quantiles_of="size",
        quantiles={"p05_size": 0.05, "median_size": 0.5, "p95_size": 0.95},
    )


def _read_check_inputs(
    spark: SparkSession, data_dir: str, kind: str
) -> tuple[DataFrame, DataFrame]:
    return read_watches(spark, data_dir, kind), read_table(
        spark, data_dir, "measurements"
    )
