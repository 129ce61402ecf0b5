"""Freshness checks for watched objects.

``objects`` has one row per version of a key, as in :mod:`tablegate.operators.objects`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, min_by, struct, unix_micros, when

from tablegate.functions.paths import ensure_trailing_delimiter
from tablegate.functions.status import ERROR, success_or_pending
from tablegate.functions.times import (
    timestamp_literal,
    next_microsecond,
    ceil_to_second,
)
from tablegate.functions.values import is_true
from tablegate.operators.joins import join_fact_summary, spread_join
from tablegate.operators.matching import wildcard_join
from tablegate.operators.objects import (
    OBJECT_KEYS,
    VERSION_ORDER,
    modification_times,
    with_folder_and_name,
)
from tablegate.operators.ordering import forward_asof_join_min


def min_update_time() -> Column:
    """Return the earliest timestamp that counts as an update: strictly after ``cutoff``, or null if that is null."""
    return next_microsecond(col("cutoff"))


def min_fresh_time() -> Column:
    """Return ``cutoff`` rounded up to a whole second, or the minimum timestamp if there is no cutoff."""
    return coalesce(ceil_to_second(col("cutoff")), timestamp_literal(datetime.min))


def has_pattern() -> Column:
    """Return whether a watch selects its file by a filename ``pattern`` instead of by path."""
    return is_true(col("pattern") != "")


def with_object_location(watches: DataFrame) -> DataFrame:
    """Add ``bucket`` and ``object_key`` columns from each watch's ``scope`` and ``subject``."""
    return watches.withColumns({"bucket": col("scope"), "object_key": col("subject")})


def check_updated_after(watches: DataFrame, objects: DataFrame) -> DataFrame:
    """Check whether the key ``subject`` was modified strictly after ``cutoff``. A missing key is an error."""
    joined = join_fact_summary(
        with_object_location(watches), objects, OBJECT_KEYS, modification_times
    )
    update_status = success_or_pending(col("modified_at") >= min_update_time())
    status = when(col("modified_at").isNull(), ERROR).otherwise(update_status)
    return joined.select("watch_id", "modified_at", status.alias("status"))


def find_pickup_files(watches: DataFrame, objects: DataFrame) -> DataFrame:
    """Find each watch's file and check its freshness. A missing or stale file is pending.

    The file is the key ``subject`` or, given a ``pattern``, the first matching filename directly in the
    folder ``subject``.
    """
    search_keys = ["bucket", "folder", "pattern"]
    subject = col("subject")
    folder = when(subject == "", subject).otherwise(ensure_trailing_delimiter(subject))
    pattern_watches = watches.where(has_pattern()).withColumns(
        {"bucket": col("scope"), "folder": folder}
    )
    files = with_folder_and_name(objects.select(*OBJECT_KEYS, "modified_at"))
    matched = wildcard_join(
        files,
        pattern_watches.select(*search_keys).distinct(),
        ["bucket", "folder"],
        "name",
    )
    first_key_newest_version = struct("object_key", -unix_micros("modified_at"))
    first_match = min_by(
        struct("object_key", "modified_at"), first_key_newest_version
    ).alias("first")
    by_pattern = spread_join(
        pattern_watches,
        matched.groupBy(*search_keys).agg(first_match).select(*search_keys, "first.*"),
        search_keys,
        "left",
    )
    by_path = join_fact_summary(
        with_object_location(watches.where(~has_pattern())),
        objects,
        OBJECT_KEYS,
        modification_times,
    )
    return by_path.unionByName(by_pattern.drop("folder")).select(
        "watch_id",
        when(col("modified_at").isNotNull(), col("object_key")).alias("object_key"),
        "modified_at",
        success_or_pending(col("modified_at") >= min_fresh_time()).alias("status"),
    )


def get_first_fresh_versions(watches: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the earliest version that satisfies each ``updated`` watch and each path-based ``pickup`` watch.

    Uses an as-of join to avoid a watches-by-versions row explosion on frequently overwritten keys.
    """
    kind = col("kind")
    min_modified_at = when(kind == "updated", min_update_time()).when(
        (kind == "pickup") & ~has_pattern(), min_fresh_time()
    )
    probes = (
        with_object_location(watches)
        .select("watch_id", *OBJECT_KEYS, min_modified_at.alias("modified_at"))
        .dropna()
    )
    versions = objects.withColumn("version", struct(*VERSION_ORDER))
    return (
        forward_asof_join_min(probes, versions, OBJECT_KEYS, "modified_at", "version")
        .select("watch_id", "version.*")
        .dropna()
    )
