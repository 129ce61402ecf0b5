"""Derive the outcomes of remote jobs from their poll responses.

``polls`` has one row per response. A job is keyed by ``service`` and ``job_name``, and its polls are ordered
by ``polled_at`` and then ``poll_id``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    struct,
    try_element_at,
    upper,
    when,
)

from tablegate.functions import settings
from tablegate.functions.status import (
    CANCELLED,
    ERROR,
    PENDING,
    SUCCESS,
    success_or_error,
)
from tablegate.functions.times import TimestampLike, timestamp_literal, add_seconds
from tablegate.functions.values import entries, is_true
from tablegate.operators.joins import join_lookup, spread_join
from tablegate.operators.ordering import (
    get_latest_rows,
    forward_asof_join_min,
    with_row_number,
)
from tablegate.sources.workspace import materialize_if_large

JOB = ["service", "job_name"]
POLL_ORDER = ["polled_at", "poll_id"]


@dataclass(frozen=True)
class StateClasses:
    """Mapping from a service's job states to statuses. A null state is always pending.

    ``otherwise`` is the status of an unlisted state. ``by_service`` overrides this mapping for
    specific services.
    """

    success: Sequence[str] = ()
    cancelled: Sequence[str] = ()
    error: Sequence[str] = ()
    pending: Sequence[str] = ()
    otherwise: str = PENDING
    ignore_case: bool = False
    by_service: Mapping[str, "StateClasses"] = field(default_factory=dict)

    def status(self) -> Column:
        """Return the status of each poll. A state listed in several classes takes the first, in field order."""
        state = upper("state") if self.ignore_case else col("state")
        status = when(state.isNull(), PENDING)
        for service, service_classes in self.by_service.items():
            status = status.when(col("service") == service, service_classes.status())
        states_by_status = {
            SUCCESS: self.success,
            CANCELLED: self.cancelled,
            ERROR: self.error,
            PENDING: self.pending,
        }
        for mapped_status, state_names in states_by_status.items():
            normalized_names = [
                name.upper() if self.ignore_case else name for name in state_names
            ]
            status = status.when(state.isin(normalized_names), mapped_status)
        return status.otherwise(self.otherwise)


# Terminal states of the supported services. Only "transform" distinguishes cancelled jobs from failed ones.
_SHARED_STATES = StateClasses(
    success=("SUCCEEDED", "COMPLETED", "DONE", "SUCCESS", "FINISHED"),
    error=(
        "FAILED",
        "ERROR",
        "DEAD",
        "KILLED",
        "ABORTED",
        "CANCELLED",
        "CANCEL_PENDING",
        "CANCEL_STARTED",
    ),
    ignore_case=True,
)
COMMON_STATES = replace(
    _SHARED_STATES,
    by_service={"transform": replace(_SHARED_STATES, cancelled=("CANCELLED",))},
)
TRAINING_STATES = StateClasses(
    error=("Failed",), pending=("InProgress", "Stopping", "Stopped"), otherwise=SUCCESS
)
NOTEBOOK_STATES = StateClasses(
    success=("SUCCESS",), cancelled=("CANCELLED",), error=("FAILED",)
)
STATEMENT_STATES = StateClasses(success=("FINISHED",), error=("FAILED", "ABORTED"))


def terminal_poll_struct(state_classes: StateClasses, *extra_cols: str) -> Column:
    """Return a struct that sorts in poll order for a terminal poll, or null for any other poll."""
    status = state_classes.status()
    return when(
        status != PENDING,
        struct(*POLL_ORDER, status.alias("status"), "state", *extra_cols),
    )


def get_terminal_polls(
    polls: DataFrame, state_classes: StateClasses, *extra_cols: str
) -> DataFrame:
    """Return each job's ``started_at`` and first terminal poll, including the columns in ``extra_cols``.

    A job with no terminal poll has a pending status and nulls in the other poll columns.
    """
    jobs = polls.groupBy(*JOB).agg(
        F.min("polled_at").alias("started_at"),
        F.min(terminal_poll_struct(state_classes, *extra_cols)).alias("final"),
    )
    return jobs.select(*JOB, "started_at", "final.*").fillna({"status": PENDING})


def job_outcomes(
    polls: DataFrame, state_classes: StateClasses = COMMON_STATES
) -> DataFrame:
    """Classify each job by its first terminal state, and count the polls up to and including that one."""
    outcomes = get_terminal_polls(polls, state_classes).withColumnsRenamed(
        {"state": "final_state", "polled_at": "ended_at", "poll_id": "final_id"}
    )
    is_after_terminal = (col("polled_at") > col("ended_at")) | (
        (col("polled_at") == col("ended_at")) & (col("poll_id") > col("final_id"))
    )
    return (
        spread_join(
            polls.select(*JOB, *POLL_ORDER).distinct(),
            materialize_if_large(outcomes),
            JOB,
        )
        .groupBy(*JOB, "status", "final_state", "started_at", "ended_at")
        .agg(count_if(~is_true(is_after_terminal)).alias("poll_count"))
    )


def apply_job_timeout(jobs: DataFrame, timeout: timedelta) -> DataFrame:
    """Apply ``timeout``, measured from each job's first poll, to the output of :func:`get_terminal_polls`.

    ``reason`` is the raw terminal state, or ``timeout``, in which case ``decided_at`` is the deadline.
    """
    deadline = add_seconds(col("started_at"), timeout // timedelta(seconds=1))
    within_deadline = col("polled_at") <= deadline
    return jobs.select(
        *JOB,
        when(within_deadline, col("status")).otherwise(ERROR).alias("status"),
        when(within_deadline, col("state")).otherwise("timeout").alias("reason"),
        least("polled_at", deadline).alias("decided_at"),
    )


def get_job_outcomes(
    polls: DataFrame,
    state_classes: StateClasses,
    timeout: timedelta,
    as_of: TimestampLike,
) -> DataFrame:
    """Return each job's outcome under a timeout. Jobs not decided by ``as_of`` are pending."""
    is_decided = col("decided_at") <= timestamp_literal(as_of)
    outcomes = apply_job_timeout(get_terminal_polls(polls, state_classes), timeout)
    as_of_columns = {
        name: when(is_decided, col(name)) for name in ("status", "reason", "decided_at")
    }
    return outcomes.withColumns(as_of_columns).fillna({"status": PENDING})


def wait_for_jobs(
    watches: DataFrame, polls: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Wait for the job ``subject`` of the service ``scope``, from ``created_at`` to the deadline.

    The first poll in ``allowed_states`` is a success (``reached``). It is an error if a poll is in
    ``failed_states`` (``failed``), the poll count reaches ``max_tries`` (``max_tries``), or ``as_of``
    reaches the deadline (``timeout``).

    Polls are numbered once per job, and each watch looks up only the few poll numbers that can decide it.
    The cost per job is therefore O(watches + polls) rather than O(watches * polls).
    """
    job_watches = watches.withColumns(
        {"service": col("scope"), "job_name": col("subject")}
    )
    watched_polls = join_lookup(
        polls.select(*JOB, *POLL_ORDER, "state"),
        job_watches.select(*JOB).distinct(),
        JOB,
        "left_semi",
    )
    numbered_polls = with_row_number(
        watched_polls.distinct(), JOB, POLL_ORDER, "poll_no"
    )

    last_try_no = when(col("max_tries") >= 1, col("first_no") + col("max_tries") - 1)
    deciding_polls = job_watches.join(
        _get_next_poll_numbers(job_watches, numbered_polls), "watch_id"
    ).withColumn("poll_no", least("allowed_no", "failed_no", last_try_no))
    within_deadline = col("polled_at") <= settings.deadline()
    timed_out = settings.deadline() <= timestamp_literal(as_of)
    reason = (
        when(within_deadline & (col("poll_no") == col("allowed_no")), "reached")
        .when(within_deadline & (col("poll_no") == col("failed_no")), "failed")
        .when(within_deadline, "max_tries")
        .when(timed_out, "timeout")
    )
    return spread_join(
        deciding_polls, numbered_polls, [*JOB, "poll_no"], "left"
    ).select(
        "watch_id",
        when(reason.isNull(), PENDING)
        .otherwise(success_or_error(reason == "reached"))
        .alias("status"),
        reason.alias("reason"),
        when(within_deadline, col("polled_at"))
        .when(timed_out, settings.deadline())
        .alias("decided_at"),
    )


def _get_next_poll_numbers(
    job_watches: DataFrame, numbered_polls: DataFrame
) -> DataFrame:
    """Return the numbers of each watch's first poll, first allowed poll and first failed poll."""

    # Emit each row once per state, plus once with a null state that stands for any state. "lane" is the join key.
    def explode_states(df: DataFrame, states: Column) -> DataFrame:
        exploded = df.withColumn(
            "state", explode(array_append(states, lit(None).cast("string")))
        )
        return exploded.withColumn("lane", struct("state"))

    terminal_states = array_union(entries("allowed_states"), entries("failed_states"))
    probes = explode_states(job_watches, terminal_states).withColumn(
        "polled_at", col("created_at")
    )
    events = explode_states(numbered_polls, array("state"))

    def first_poll_no_in(states_col: str) -> Column:
        return F.min(when(array_contains(states_col, col("state")), col("poll_no")))

    return (
        forward_asof_join_min(probes, events, [*JOB, "lane"], "polled_at", "poll_no")
        .groupBy("watch_id")
        .agg(
            F.min("poll_no").alias("first_no"),
            first_poll_no_in("allowed_states").alias("allowed_no"),
            first_poll_no_in("failed_states").alias("failed_no"),
        )
    )


def get_statement_batch_status(
    polls: DataFrame, state_classes: StateClasses = STATEMENT_STATES
) -> DataFrame:
    """Derive each batch's status from its first statement, in submission order, that has not succeeded.

    A statement is keyed by ``batch_id`` and ``batch_position``, and takes the state of its latest poll. A
    running statement keeps the batch pending even if a later one has failed.
    """
    statement_keys = ["batch_id", "batch_position"]
    statement_polls = polls.dropna(subset=statement_keys).withColumn(
        "status", state_classes.status()
    )
    statements = get_latest_rows(
        statement_polls.select(
            *statement_keys, *POLL_ORDER, "status", "state", "message"
        ),
        statement_keys,
        POLL_ORDER,
    )
    unsuccessful = when(
        col("status") != SUCCESS, struct("batch_position", "status", "state", "message")
    )
    first_unsuccessful = F.min(unsuccessful)
    batch_statuses = statements.groupBy("batch_id").agg(
        first_unsuccessful["batch_position"].alias("deciding_position"),
        first_unsuccessful["state"].alias("deciding_state"),
        when(
            first_unsuccessful["state"] == "FAILED", first_unsuccessful["message"]
        ).alias("message"),
        coalesce(first_unsuccessful["status"], lit(SUCCESS)).alias("status"),
    )
    is_completed = ~is_true(col("batch_position") >= col("deciding_position"))
    return (
        spread_join(
            statements.select(*statement_keys),
            materialize_if_large(batch_statuses),
            ["batch_id"],
        )
        .groupBy(*batch_statuses.columns)
        .agg(
            count("*").alias("statement_count"),
            count_if(is_completed).alias("completed_count"),
        )
        .select(
            "batch_id",
            "statement_count",
            "completed_count",
            *batch_statuses.columns[1:],
        )
    )


def get_failure_reasons(
    polls: DataFrame, state_classes: StateClasses = NOTEBOOK_STATES
) -> DataFrame:
    """Return a reason for each failed or cancelled run.

    A failed run reports the error of its last failed task that has one. Otherwise the run's own message is used.
    """
    unsuccessful_runs = get_terminal_polls(
        polls, state_classes, "message", "tasks"
    ).where(col("status").isin(ERROR, CANCELLED))
    failed_tasks = F.filter(
        "tasks",
        lambda task: (task["result_state"] == "FAILED") & task["error"].isNotNull(),
    )
    last_failed_task = when(
        col("status") == ERROR, try_element_at(failed_tasks, lit(-1))
    )
    return unsuccessful_runs.select(
        *JOB,
        col("state").alias("final_state"),
        last_failed_task["task_key"].alias("failed_task"),
        coalesce(last_failed_task["error"], "message").alias("reason"),
    )
