"""Gates that release an upload only when its existence, freshness and inactivity checks all pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, explode_outer, when

from tablegate.functions.status import ERROR, PENDING
from tablegate.functions.values import entries, is_true
from tablegate.operators.freshness import min_update_time
from tablegate.operators.joins import join_fact_summary
from tablegate.operators.listings import check_keys_unchanged
from tablegate.operators.objects import (
    OBJECT_KEYS,
    PREFIX_KEYS,
    FIRST_SEEN_COLUMNS,
    current_objects,
    under_prefixes,
    with_match_status,
)


def evaluate_delivery_gate(
    watches: DataFrame, objects: DataFrame, polls: DataFrame, size_threshold: int
) -> DataFrame:
    """Wait until all ``targets`` exist and exceed ``size_threshold``, then for the file count to stop changing."""
    exceeds_threshold = col("size") > size_threshold
    target_checks = _check_all_targets(
        watches, objects, keys_ready=_object_exists(), sizes_ready=exceeds_threshold
    )
    status = when(col("sizes_ready"), col("quiet_status")).otherwise(PENDING)
    return target_checks.join(
        _get_inactivity_status(watches, polls, by_set=False), "watch_id"
    ).withColumn("status", status)


def evaluate_upload_gate(
    watches: DataFrame, objects: DataFrame, polls: DataFrame
) -> DataFrame:
    """Wait for ``targets`` newer than ``cutoff``, a key under the prefix ``subject`` and a stable set of files.

    A missing target or a failed inactivity check is an immediate error.
    """
    is_updated = col("modified_at") >= min_update_time()
    target_checks = _check_all_targets(
        watches, objects, objects_exist=_object_exists(), objects_updated=is_updated
    )
    prefixes = watches.select(
        "watch_id", col("scope").alias("bucket"), col("subject").alias("prefix")
    )
    prefixes = with_match_status(
        prefixes,
        under_prefixes(objects.select(*FIRST_SEEN_COLUMNS), prefixes),
        PREFIX_KEYS,
    )
    prefixes = prefixes.select("watch_id", col("found").alias("prefix_exists"))
    inactivity_status = col("quiet_status")
    status = (
        when((inactivity_status == ERROR) | ~col("objects_exist"), ERROR)
        .when(col("objects_updated") & col("prefix_exists"), inactivity_status)
        .otherwise(PENDING)
    )
    results = target_checks.join(prefixes, "watch_id").join(
        _get_inactivity_status(watches, polls, by_set=True), "watch_id"
    )
    return results.withColumn("status", status)


def _check_all_targets(
    watches: DataFrame, objects: DataFrame, **conditions: Column
) -> DataFrame:
    """Check, per watch, whether each condition holds for every key in ``targets``; true if there are no targets."""
    target_keys = watches.withColumns(
        {"bucket": col("scope"), "object_key": explode_outer(entries("targets"))}
    )
    target_objects = join_fact_summary(
        target_keys, objects, OBJECT_KEYS, current_objects
    )
    no_target = col("object_key").isNull()
    return target_objects.groupBy("watch_id").agg(
        *(
            bool_and(no_target | is_true(condition)).alias(name)
            for name, condition in conditions.items()
        )
    )


def _object_exists() -> Column:
    return col("modified_at").isNotNull()


def _get_inactivity_status(
    watches: DataFrame, polls: DataFrame, by_set: bool
) -> DataFrame:
    return check_keys_unchanged(watches, polls, by_set).select(
        "watch_id", col("status").alias("quiet_status")
    )
