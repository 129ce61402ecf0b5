"""Status checks for upstream task and DAG run dependencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    when,
)

from tablegate.functions.status import PENDING, success_or_error
from tablegate.functions.times import add_seconds
from tablegate.functions.values import entries, is_true, coalesce_zero
from tablegate.operators.joins import join_fact_summary

DEFAULT_ALLOWED_STATES = ["success"]

_RUN_DATE_KEYS = ["dag_id", "whole_run", "task_id", "logical_date"]


def get_upstream_status(
    watches: DataFrame, task_runs: DataFrame, whole_run: Column | bool
) -> DataFrame:
    """Check the state of task ``subject`` in DAG ``scope``, or of the DAG run itself, on every required date.

    The required dates are ``logical_dates`` minus ``delta_s`` seconds. A date is ``settled`` once it has
    rows and all are in ``allowed_states`` or ``failed_states``, and ``good`` if all are allowed. A watch
    stays pending while any date is unsettled, even if another has failed; ``ready_at`` is when the last
    date settled. Task runs are first deduplicated to the distinct states per date, so a task with a
    large fan-out does not skew the join.
    """
    whole_run = lit(whole_run)
    task_id = col("task_id")
    ledger = task_runs.withColumns(
        {"whole_run": task_id.isNull(), "task_id": coalesce(task_id, lit(""))}
    )
    allowed_states = when(array_size("allowed_states") > 0, col("allowed_states"))
    required_runs = watches.withColumn(
        "date", explode_outer(entries("logical_dates"))
    ).select(
        "watch_id",
        col("scope").alias("dag_id"),
        whole_run.alias("whole_run"),
        when(whole_run, "").otherwise(col("subject")).alias("task_id"),
        add_seconds(col("date"), -coalesce_zero("delta_s").cast("long")).alias(
            "logical_date"
        ),
        coalesce(allowed_states, lit(DEFAULT_ALLOWED_STATES)).alias("allowed_states"),
        "failed_states",
    )
    is_allowed = is_true(array_contains("allowed_states", col("state")))
    is_failed = is_true(array_contains("failed_states", col("state")))
    status_by_date = (
        join_fact_summary(required_runs, ledger, _RUN_DATE_KEYS, _deduplicate_states)
        .groupBy("watch_id", "logical_date")
        .agg(
            bool_and(is_allowed | is_failed).alias("settled"),
            bool_and(is_allowed).alias("good"),
            F.max("updated_at").alias("updated_at"),
        )
    )
    date_count = count("logical_date")
    settled_count = count_if("settled")
    good_count = count_if("good")
    return status_by_date.groupBy("watch_id").agg(
        date_count.alias("date_count"),
        settled_count.alias("settled_count"),
        good_count.alias("good_count"),
        when(settled_count < date_count, PENDING)
        .otherwise(success_or_error(good_count == date_count))
        .alias("status"),
        when(settled_count == date_count, F.max("updated_at")).alias("ready_at"),
    )


def _deduplicate_states(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(*_RUN_DATE_KEYS, "state").agg(
        F.max("updated_at").alias("updated_at")
    )
