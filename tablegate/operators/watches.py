"""Validate and evaluate watches of every kind and apply timeouts, producing one verdict per watch."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    forall,
    greatest,
    least,
    lit,
    size,
    when,
)

from tablegate.functions import rules, settings, specs
from tablegate.functions.status import ERROR, PENDING, SUCCESS, success_or_error
from tablegate.functions.times import TimestampLike, timestamp_literal
from tablegate.functions.values import entries, is_true
from tablegate.operators import (
    freshness,
    jobs,
    listings,
    partitions,
    presence,
    upstream,
    watch_checks,
)
from tablegate.operators.verdicts import with_readiness_status
from tablegate.sources.storage import no_rows
from tablegate.sources.workspace import materialize, run_concurrently

EVALUATION_SCHEMA = (
    "watch_id bigint, status string, reason string, decided_at timestamp"
)

_OBJECT_LIST_KINDS = ("wildcard", "prefix", "folder")
_INACTIVITY_KINDS = ("quiet_count", "quiet_set")
_UPSTREAM_KINDS = ("upstream_task", "upstream_run")
_DAILY_CHECK_KINDS = ("truthy", "value", "tolerance")
_INTERVAL_CHECK_KINDS = ("interval_ratio", "interval_diff")
_KINDS_WITH_SUBJECT = (
    "glob",
    "updated",
    "pickup",
    *_INACTIVITY_KINDS,
    "table",
    "upstream_task",
    "job",
)

# Maps each setting to the watch kinds that require it.
REQUIRED_SETTINGS = {
    "scope": (
        *_OBJECT_LIST_KINDS,
        *_KINDS_WITH_SUBJECT,
        "upstream_run",
        *_DAILY_CHECK_KINDS,
        *_INTERVAL_CHECK_KINDS,
    ),
    "subject": (*_KINDS_WITH_SUBJECT, "partition"),
    "cutoff": ("updated",),
    "check_day": (*_DAILY_CHECK_KINDS, *_INTERVAL_CHECK_KINDS),
    "pass_value": ("value", "tolerance"),
    "threshold": _INTERVAL_CHECK_KINDS,
}


@dataclass(frozen=True)
class Facts:
    """The fact tables that watches are evaluated against."""

    store_objects: DataFrame
    listing_polls: DataFrame
    table_partitions: DataFrame
    catalog_columns: DataFrame
    task_runs: DataFrame
    job_polls: DataFrame
    measurements: DataFrame

    def known_at(self, as_of: TimestampLike) -> "Facts":
        """Return a point-in-time snapshot that excludes rows reported after ``as_of``."""

        def filter_as_of(df: DataFrame, timestamp_col: str) -> DataFrame:
            return df.where(
                col(timestamp_col).isNull()
                | (col(timestamp_col) <= timestamp_literal(as_of))
            )

        return replace(
            self,
            store_objects=filter_as_of(self.store_objects, "seen_at"),
            listing_polls=filter_as_of(self.listing_polls, "polled_at"),
            table_partitions=filter_as_of(self.table_partitions, "created_at"),
            task_runs=filter_as_of(self.task_runs, "updated_at"),
            job_polls=filter_as_of(self.job_polls, "polled_at"),
            measurements=filter_as_of(self.measurements, "loaded_at"),
        )


Evaluator = Callable[[DataFrame, Facts, TimestampLike], DataFrame]


def evaluate_watches(
    watches: DataFrame, facts: Facts, as_of: TimestampLike
) -> DataFrame:
    """Return ``status``, ``reason`` and ``decided_at`` for every watch, using the facts known at ``as_of``.

    A watch with invalid settings is an error, and its reason starts with ``invalid``. A watch created after
    ``as_of`` is pending (``not_started``). For a readiness watch, ``decided_at`` comes from the event times in
    the facts, so it does not depend on when the evaluation runs. If that time is after the deadline, or the
    watch is still pending at the deadline, it is an error (``timeout``).

    A quality check includes only rows loaded by its deadline. Until then, a failing check is pending, since
    later rows may make it pass. Checks and missing objects are decided at the earlier of ``as_of`` and the
    deadline. The catalog has no timestamps, so a listed table is treated as present since the watch was created.
    """
    spark = watches.sparkSession
    validated = materialize(watches.withColumn("flaw", flaw()))
    active_watches = validated.where(
        col("flaw").isNull() & (col("created_at") <= timestamp_literal(as_of))
    )
    # Only known kinds pass validation, so this collects just a few rows.
    active_kinds = {
        row.kind for row in active_watches.select("kind").distinct().collect()
    }
    kind_groups = [kinds for kinds in _EVALUATORS if active_kinds.intersection(kinds)]
    facts, empty_df = facts.known_at(as_of), no_rows(spark, EVALUATION_SCHEMA)

    # Run a separate job per group of kinds to keep each query plan small.
    def evaluate_kinds(kinds: tuple[str, ...]) -> DataFrame:
        verdicts = _EVALUATORS[kinds](
            active_watches.where(col("kind").isin(*kinds)), facts, as_of
        )
        return materialize(verdicts.to(empty_df.schema))

    group_verdicts = run_concurrently(
        spark, (partial(evaluate_kinds, kinds) for kinds in kind_groups)
    )
    verdicts = validated.join(
        reduce(DataFrame.unionByName, group_verdicts, empty_df), "watch_id", "left"
    )
    reason = when(col("status").isNull(), "not_started").otherwise(col("reason"))
    return _finalize_verdicts(
        verdicts.withColumn("reason", reason).fillna({"status": PENDING}),
        timestamp_literal(as_of),
    )


def flaw() -> Column:
    """Return the first validation error for a watch, or null if it is valid."""
    kind = col("kind")
    error = when(
        ~is_true(kind.isin([name for kinds in _EVALUATORS for name in kinds])),
        "unknown kind",
    )
    error = error.when(~is_true(col("timeout_s") >= 0), "timeout_s is not zero or more")
    for setting, kinds in REQUIRED_SETTINGS.items():
        error = error.when(
            kind.isin(*kinds) & col(setting).isNull(), f"{setting} is not set"
        )
    partition_names = entries("targets")
    has_valid_names = (size(partition_names) > 0) & forall(
        partition_names, lambda name: name.contains("/")
    )
    metrics = when(
        kind.isin(*_DAILY_CHECK_KINDS),
        watch_checks.selected_metrics(watch_checks.ALL_METRICS),
    ).when(
        kind.isin(*_INTERVAL_CHECK_KINDS),
        watch_checks.selected_metrics(watch_checks.NUMERIC_METRICS),
    )
    return (
        error.when(
            kind.isin(*_INACTIVITY_KINDS) & (col("period_s") < 0),
            "period_s is negative",
        )
        .when(
            (kind == "partition")
            & specs.parse_partition_clause(col("clause")).isNull(),
            "malformed clause",
        )
        .when(
            (kind == "named_partition") & ~has_valid_names,
            "missing or malformed partition name",
        )
        .when(array_size(metrics) == 0, "no known metric")
    )


def _finalize_verdicts(verdicts: DataFrame, now: Column) -> DataFrame:
    is_invalid = col("flaw").isNotNull()
    is_pending = col("status") == PENDING
    timed_out = (is_pending & (settings.deadline() <= now)) | (
        col("decided_at") > settings.deadline()
    )
    reason = when(is_invalid, concat(lit("invalid: "), "flaw")).when(
        timed_out, "timeout"
    )
    decision_time = coalesce("decided_at", least(now, settings.deadline()))
    decided_at = (
        when(is_invalid, now)
        .when(timed_out, settings.deadline())
        .when(~is_pending, decision_time)
    )
    return verdicts.select(
        "watch_id",
        "gate_id",
        "kind",
        when(is_invalid | timed_out, ERROR).otherwise(col("status")).alias("status"),
        reason.otherwise(col("reason")).alias("reason"),
        decided_at.alias("decided_at"),
    )


def _with_reason(verdicts: DataFrame, reason: Column | str) -> DataFrame:
    return verdicts.withColumn("reason", when(col("status") != SUCCESS, reason))


def _with_decided_at(verdicts: DataFrame, watches: DataFrame) -> DataFrame:
    """Set ``decided_at`` to the later of ``ready_at`` and ``created_at`` for watches that are not pending."""
    decided_at = when(col("status") != PENDING, greatest("ready_at", "created_at"))
    return verdicts.join(watches, "watch_id").withColumn("decided_at", decided_at)


def _make_presence_evaluator(
    operator: Callable[[DataFrame, DataFrame], DataFrame], table: str
) -> Evaluator:
    def evaluate(watches: DataFrame, facts: Facts, _: TimestampLike) -> DataFrame:
        return _with_decided_at(
            _with_reason(operator(watches, getattr(facts, table)), "missing"), watches
        )

    return evaluate


def _check_all_folders_present(watches: DataFrame, objects: DataFrame) -> DataFrame:
    per_folder = watches.join(
        presence.check_folders_present(watches, objects), "watch_id", "left"
    )
    per_watch = per_folder.groupBy("watch_id").agg(
        count_if(col("status") == PENDING).alias("missing_count"),
        F.max("ready_at").alias("seen_at"),
    )
    return with_readiness_status(per_watch, col("missing_count") == 0)


def _evaluate_freshness(
    watches: DataFrame, facts: Facts, _: TimestampLike
) -> DataFrame:
    is_update_watch = col("kind") == "updated"
    objects = facts.store_objects
    update_verdicts = freshness.check_updated_after(
        watches.where(is_update_watch), objects
    )
    verdicts = materialize(
        update_verdicts.unionByName(
            freshness.find_pickup_files(watches.where(~is_update_watch), objects), True
        )
    )
    succeeded = watches.join(verdicts.where(col("status") == SUCCESS), "watch_id")
    resolved_watches = succeeded.withColumns(
        {"subject": coalesce("object_key", "subject"), "pattern": lit("")}
    )
    first_fresh_versions = freshness.get_first_fresh_versions(
        resolved_watches, objects
    ).join(watches, "watch_id")
    decision_times = first_fresh_versions.select(
        "watch_id", greatest("modified_at", "created_at").alias("decided_at")
    )
    reason = when(col("modified_at").isNull(), "missing").otherwise("stale")
    return _with_reason(verdicts, reason).join(decision_times, "watch_id", "left")


def _finalize_check_verdicts(
    verdicts: DataFrame, watches: DataFrame, as_of: TimestampLike
) -> DataFrame:
    failed_before_deadline = (col("status") == ERROR) & (
        timestamp_literal(as_of) < settings.deadline()
    )
    status = when(failed_before_deadline, PENDING).otherwise(col("status"))
    return (
        _with_reason(verdicts, "check_failed")
        .join(watches, "watch_id")
        .withColumn("status", status)
    )


def _evaluate_daily_checks(
    watches: DataFrame, facts: Facts, as_of: TimestampLike
) -> DataFrame:
    kind = col("kind")

    def passes_check(cell: Column) -> Column:
        tolerance = when(kind == "tolerance", col("tolerance"))
        matches_expected = rules.meets_expectation(cell, col("pass_value"), tolerance)
        return when(kind == "truthy", cell["truthy"]).otherwise(matches_expected)

    verdicts = watch_checks.evaluate_metric_watches(
        watches, facts.measurements, watch_checks.ALL_METRICS, passes_check, timely=True
    )
    return _finalize_check_verdicts(verdicts, watches, as_of)


def _evaluate_interval_checks(
    watches: DataFrame, facts: Facts, as_of: TimestampLike
) -> DataFrame:
    def compute_ratio(current: Column, baseline: Column) -> Column:
        diff_ratio = when(
            col("kind") == "interval_diff", rules.relative_diff(current, baseline)
        )
        return diff_ratio.otherwise(rules.max_over_min(current, baseline))

    per_metric = watch_checks.evaluate_interval_watches(
        watches, facts.measurements, compute_ratio, timely=True
    )
    watch_status = success_or_error(bool_and(col("status") == SUCCESS))
    return _finalize_check_verdicts(
        per_metric.groupBy("watch_id").agg(watch_status.alias("status")), watches, as_of
    )


def _evaluate_inactivity(
    watches: DataFrame, facts: Facts, _: TimestampLike
) -> DataFrame:
    return listings.check_keys_unchanged(
        watches, facts.listing_polls, col("kind") == "quiet_set"
    )


def _evaluate_upstream(watches: DataFrame, facts: Facts, _: TimestampLike) -> DataFrame:
    verdicts = upstream.get_upstream_status(
        watches, facts.task_runs, col("kind") == "upstream_run"
    )
    reason = when(col("status") == ERROR, "upstream_failed").otherwise("unfinished")
    return _with_decided_at(_with_reason(verdicts, reason), watches)


def _evaluate_tables(watches: DataFrame, facts: Facts, _: TimestampLike) -> DataFrame:
    verdicts = partitions.tables_present(watches, facts.catalog_columns).withColumn(
        "ready_at", lit(None)
    )
    return _with_decided_at(_with_reason(verdicts, "missing"), watches)


def _evaluate_jobs(watches: DataFrame, facts: Facts, as_of: TimestampLike) -> DataFrame:
    return jobs.wait_for_jobs(watches, facts.job_polls, as_of)


# The longest-running evaluators come first.
_EVALUATORS: dict[tuple[str, ...], Evaluator] = {
    ("updated", "pickup"): _evaluate_freshness,
    ("job",): _evaluate_jobs,
    _INACTIVITY_KINDS: _evaluate_inactivity,
    ("glob",): _make_presence_evaluator(presence.match_path_glob, "store_objects"),
    ("wildcard",): _make_presence_evaluator(presence.patterns_present, "store_objects"),
    ("partition",): _make_presence_evaluator(
        partitions.partitions_present, "table_partitions"
    ),
    ("named_partition",): _make_presence_evaluator(
        partitions.named_partitions_present, "table_partitions"
    ),
    ("prefix",): _make_presence_evaluator(presence.prefixes_present, "store_objects"),
    ("folder",): _make_presence_evaluator(_check_all_folders_present, "store_objects"),
    ("keys",): _make_presence_evaluator(presence.keys_present, "store_objects"),
    _UPSTREAM_KINDS: _evaluate_upstream,
    _DAILY_CHECK_KINDS: _evaluate_daily_checks,
    _INTERVAL_CHECK_KINDS: _evaluate_interval_checks,
    ("table",): _evaluate_tables,
}
