"""Validate a watch's files with a user-supplied callback once all of them have arrived."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col

from tablegate.functions.status import success_or_pending
from tablegate.functions.values import coalesce_zero
from tablegate.operators.joins import join_lookup, spread_join
from tablegate.operators.objects import OBJECT_KEYS, VERSION_ORDER, with_match_status
from tablegate.operators.ordering import get_latest_rows
from tablegate.operators.presence import (
    TARGET_KEYS,
    watch_fingerprint,
    get_required_objects,
    match_targets,
)
from tablegate.operators.user_code import Record, evaluate_groups
from tablegate.sources.workspace import materialize


def check_delivery_acceptance(
    watches: DataFrame, objects: DataFrame, accept: Callable[[Iterator[Record]], bool]
) -> DataFrame:
    """Return each watch's ``file_count``, ``accepted`` flag and status, which is pending until its files are accepted.

    A watch's ``targets`` are keys, prefixes or wildcards depending on its ``kind``, and may be object store URLs. Its
    files are the distinct matching objects whose current size is known. Once every target has a match, ``accept``
    is called once with all the files, as an iterator of dicts with ``bucket``, ``object_key``, ``size`` and
    ``modified_at``. Watches with the same fingerprint share one call. An exception in ``accept`` fails the job.
    """
    fingerprinted = watches.withColumn("question", watch_fingerprint("kind", "scope"))
    required = (
        get_required_objects(fingerprinted, "question")
        .select("question", *TARGET_KEYS)
        .distinct()
    )
    versions = match_targets(
        required, objects.select(*OBJECT_KEYS, "size", *VERSION_ORDER)
    )
    latest = materialize(
        get_latest_rows(versions, [*TARGET_KEYS, "object_key"], VERSION_ORDER)
    )
    files = materialize(
        spread_join(latest.where(col("size").isNotNull()), required, TARGET_KEYS)
        .select("question", *OBJECT_KEYS, "size", "modified_at")
        .distinct()
    )
    all_found = bool_and(col("found") | col("wanted").isNull()).alias("is_complete")
    complete = (
        with_match_status(required, latest, TARGET_KEYS)
        .groupBy("question")
        .agg(all_found)
        .where("is_complete")
    )

    def evaluate_files(records: Iterator[Record]) -> Record:
        return {
            "accepted": bool(
                accept(record for record in records if record["size"] is not None)
            )
        }

    # Add a placeholder row per group so that a complete watch with no files is still evaluated.
    complete_keys = materialize(complete.select("question"))
    callback_input = join_lookup(files, complete_keys, ["question"]).unionByName(
        complete_keys, allowMissingColumns=True
    )
    results = evaluate_groups(
        callback_input, ["question"], evaluate_files, "accepted boolean"
    )
    with_counts = spread_join(
        fingerprinted, files.groupBy("question").count(), ["question"], "left"
    )
    return spread_join(with_counts, results, ["question"], "left").select(
        "watch_id",
        coalesce_zero("count").alias("file_count"),
        "accepted",
        success_or_pending(col("accepted")).alias("status"),
    )
