"""Assign statuses, aggregate them per gate, and raise on failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    lit,
    when,
)

from tablegate.functions.status import ERROR, PENDING, SUCCESS, success_or_pending
from tablegate.sources.workspace import materialize

EXAMPLES_IN_MESSAGE = 5


class VerdictError(RuntimeError):
    """Raised when verdicts fail. ``count`` is the number of failures and ``examples`` holds sample rows."""

    def __init__(self, count: int, examples: list[Row]):
        formatted_examples = "".join(f"\n  {example.asDict()}" for example in examples)
        super().__init__(f"{count} verdict(s) failed, such as:{formatted_examples}")
        self.count = count
        self.examples = examples


def with_readiness_status(
    df: DataFrame, is_ready: Column, is_valid: Column | bool = True
) -> DataFrame:
    """Add a readiness ``status`` and replace ``seen_at`` with ``ready_at``, which is set only on success."""
    status = when(lit(is_valid), success_or_pending(is_ready)).otherwise(ERROR)
    ready_at = when(status == SUCCESS, col("seen_at"))
    return df.withColumns({"status": status, "ready_at": ready_at}).drop("seen_at")


def raise_for_status(
    verdicts: DataFrame,
    columns: Sequence[str] = ("status",),
    refuse: Sequence[str] = (ERROR,),
) -> DataFrame:
    """Raise if any status in ``columns`` is in ``refuse``; otherwise return the materialized rows that were checked."""
    materialized = materialize(verdicts)
    failed = materialized.where(arrays_overlap(array(*columns), lit(list(refuse))))
    if examples := failed.take(EXAMPLES_IN_MESSAGE):
        raise VerdictError(failed.count(), examples)
    return materialized


def aggregate_gate_status(verdicts: DataFrame) -> DataFrame:
    """Return one row per ``gate_id`` with its worst watch status and the lowest ``watch_id`` blocking with that status."""
    status = col("status")
    first_error, first_pending = (
        F.min(when(status == value, col("watch_id"))) for value in (ERROR, PENDING)
    )
    worst_status = (
        when(first_error.isNotNull(), ERROR)
        .when(first_pending.isNotNull(), PENDING)
        .otherwise(SUCCESS)
    )
    return verdicts.groupBy("gate_id").agg(
        F.count("*").alias("watch_count"),
        *(
            count_if(status == value).alias(f"{value}_count")
            for value in (SUCCESS, PENDING, ERROR)
        ),
        worst_status.alias("status"),
        coalesce(first_error, first_pending).alias("blocking_watch_id"),
    )
