"""Object store listings: inventories, and lookups by prefix and wildcard pattern.

``objects`` has one row per version of a ``bucket`` and ``object_key``, like the ``store_objects`` table.
A watch's ``scope`` is the bucket to search, and watches with the same target share one lookup.
Versions are filtered before they are deduplicated by key, so only matching rows are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    substring_index,
)

from tablegate.functions.paths import strip_prefix, key_dirname, key_basename
from tablegate.functions.patterns import wildcard_to_regex
from tablegate.functions.status import PENDING, SUCCESS
from tablegate.functions.values import entries
from tablegate.operators.joins import spread_join
from tablegate.operators.matching import prefix_join, wildcard_join
from tablegate.operators.ordering import get_latest_rows
from tablegate.sources.workspace import materialize_if_large

OBJECT_KEYS = ["bucket", "object_key"]
PREFIX_KEYS = ["bucket", "prefix"]
PATTERN_KEYS = ["bucket", "pattern"]
FIRST_SEEN_COLUMNS = [*OBJECT_KEYS, "modified_at"]
VERSION_ORDER = ["modified_at", "version_id"]


def current_objects(versions: DataFrame, count_versions: bool = False) -> DataFrame:
    """Return the latest version of each key by ``modified_at``, breaking ties by highest ``version_id``."""
    versions = versions.select(*OBJECT_KEYS, "size", "etag", *VERSION_ORDER)
    extra_aggs = []
    if count_versions:
        versions = versions.distinct()
        extra_aggs = [count("*").alias("version_count")]
    return get_latest_rows(versions, OBJECT_KEYS, VERSION_ORDER, *extra_aggs).drop(
        "version_id"
    )


def modification_times(versions: DataFrame) -> DataFrame:
    """Return only the last modification time of each key, which is cheaper than a full inventory."""
    return versions.groupBy(*OBJECT_KEYS).agg(F.max("modified_at").alias("modified_at"))


def get_first_seen(versions: DataFrame) -> DataFrame:
    """Return the earliest ``modified_at`` of each key."""
    return versions.groupBy(*OBJECT_KEYS).agg(F.min("modified_at").alias("modified_at"))


def with_folder_and_name(objects: DataFrame) -> DataFrame:
    """Add ``folder`` and ``name`` columns, and drop keys that are only folder markers."""
    key = col("object_key")
    return objects.withColumns(
        {"folder": key_dirname(key), "name": key_basename(key)}
    ).where(col("name") != "")


def explode_watch_targets(watches: DataFrame, output_col: str) -> DataFrame:
    """Return one row per watch and distinct target, with the watch's ``bucket`` and the target in ``output_col``."""
    targets = explode(entries("targets")).alias(output_col)
    return watches.select("watch_id", col("scope").alias("bucket"), targets)


def under_prefixes(objects: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each object to every distinct ``prefix`` in its bucket that its key starts with."""
    return prefix_join(objects, prefixes.select("bucket", "prefix").distinct())


def under_wildcards(objects: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join each object to every distinct ``pattern`` in its bucket that its key matches."""
    return wildcard_join(objects, patterns.select("bucket", "pattern").distinct())


def with_match_status(
    targets: DataFrame, matches: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``found`` (whether the target has any match) and ``seen_at`` (the time of its earliest match)."""
    match_summary = matches.groupBy(*on).agg(
        lit(True).alias("found"), F.min("modified_at").alias("seen_at")
    )
    return spread_join(targets, match_summary, on, "left").fillna({"found": False})


def match_prefix(watches: DataFrame, objects: DataFrame) -> DataFrame:
    """List the keys under each prefix in a watch's ``targets``. An unmatched prefix yields one pending row."""
    prefixes = explode_watch_targets(watches, "prefix")
    keys = materialize_if_large(
        under_prefixes(objects.select(*OBJECT_KEYS), prefixes).distinct()
    )
    # Use inner and anti joins: an outer join from the prefixes could not split a skewed prefix covering a whole bucket.
    matched = spread_join(keys, prefixes, PREFIX_KEYS).withColumn(
        "status", lit(SUCCESS)
    )
    unmatched = spread_join(
        prefixes, keys.select(*PREFIX_KEYS).distinct(), PREFIX_KEYS, "left_anti"
    )
    combined = matched.unionByName(
        unmatched.withColumn("status", lit(PENDING)), allowMissingColumns=True
    )
    return combined.select("watch_id", "prefix", "object_key", "status")


def match_wildcard(watches: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the current version of every object matching each wildcard in a watch's ``targets``."""
    patterns = explode_watch_targets(watches, "pattern")
    versions = under_wildcards(
        objects.select(*OBJECT_KEYS, "size", *VERSION_ORDER), patterns
    )
    per_watch = spread_join(
        get_latest_rows(versions, [*PATTERN_KEYS, "object_key"], VERSION_ORDER),
        patterns,
        PATTERN_KEYS,
    )
    return per_watch.select("watch_id", "pattern", "object_key", "size", "modified_at")


def list_direct_children(
    watches: DataFrame, objects: DataFrame, delimiter: str = "/"
) -> DataFrame:
    """List the objects directly under each entry of ``targets``, once per entry, skipping null current sizes."""
    prefixes = watches.select(
        "watch_id",
        col("scope").alias("bucket"),
        posexplode("targets").alias("index", "prefix"),
    )
    versions = under_prefixes(
        objects.select(*OBJECT_KEYS, "size", *VERSION_ORDER), prefixes
    )
    latest = get_latest_rows(
        versions.where(~_key_after_prefix().contains(delimiter)),
        [*PREFIX_KEYS, "object_key"],
        VERSION_ORDER,
    )
    per_target = spread_join(
        latest.where(col("size").isNotNull()), prefixes, PREFIX_KEYS
    )
    position = (col("index") + 1).alias("target_position")
    return per_target.select("watch_id", position, "object_key", "size", "modified_at")


def list_common_prefixes(
    watches: DataFrame, objects: DataFrame, delimiter: str = "/"
) -> DataFrame:
    """List the folders one level below each of a watch's ``targets``, with their key counts."""
    prefixes = explode_watch_targets(watches, "prefix")
    folder = concat(
        "prefix", substring_index(_key_after_prefix(), delimiter, 1), lit(delimiter)
    )
    folders = (
        under_prefixes(objects.select(*OBJECT_KEYS), prefixes)
        .where(_key_after_prefix().contains(delimiter))
        .groupBy(*PREFIX_KEYS, folder.alias("folder"))
        .agg(count_distinct("object_key").alias("key_count"))
    )
    return spread_join(folders, prefixes, PREFIX_KEYS).select(
        "watch_id", "prefix", "folder", "key_count"
    )


def find_first_match(objects: DataFrame, pattern: str) -> DataFrame:
    """Return each folder's first file, in name order, that matches a wildcard, along with the match count."""
    # Collect the regex as a literal so it is compiled once per task instead of once per row.
    regex = (
        objects.sparkSession.range(1, numPartitions=1)
        .select(wildcard_to_regex(lit(pattern)))
        .first()[0]
    )
    return (
        with_folder_and_name(objects.select(*OBJECT_KEYS).distinct())
        .where(col("name").rlike(regex))
        .groupBy("bucket", "folder")
        .agg(F.min("object_key").alias("object_key"), count("*").alias("match_count"))
    )


def _key_after_prefix() -> Column:
    return strip_prefix(col("object_key"), col("prefix"))
