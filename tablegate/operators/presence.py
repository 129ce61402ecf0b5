"""Check that required objects exist and meet their conditions, producing one result per watch.

``objects`` has one row per version of a key, as in :mod:`tablegate.operators.objects`. Where a result
includes ``ready_at``, it is the latest first-seen time among the watch's targets.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from tablegate.functions import settings
from tablegate.functions.paths import (
    ensure_trailing_delimiter,
    key_dirname,
    url_bucket,
    url_key,
)
from tablegate.functions.patterns import extract_glob_literals, glob_to_regex
from tablegate.functions.status import success_or_pending
from tablegate.functions.values import entries, is_true, coalesce_zero
from tablegate.operators.joins import join_lookup, prefilter_facts, spread_join
from tablegate.operators.matching import regex_join, explode_ancestors
from tablegate.operators.objects import (
    OBJECT_KEYS,
    PATTERN_KEYS,
    PREFIX_KEYS,
    FIRST_SEEN_COLUMNS,
    VERSION_ORDER,
    under_prefixes,
    under_wildcards,
    explode_watch_targets,
    with_match_status,
)
from tablegate.operators.ordering import get_latest_rows
from tablegate.operators.verdicts import with_readiness_status
from tablegate.sources.workspace import materialize, materialize_if_large

GLOB_KEYS = ["bucket", "subject", "is_recursive"]
TARGET_KEYS = ["kind", "bucket", "wanted"]


def get_required_keys(watches: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per watch and distinct ``target``, resolved to a bucket and key.

    A target is either a ``store://bucket/key`` URL or a key in the ``scope`` bucket. A watch without
    targets yields one row with a null target.
    """
    target = col("target")
    exploded = watches.withColumn("target", explode_outer(entries("targets")))
    bucket = coalesce(url_bucket(target), "scope")
    key = coalesce(url_key(target), target)
    return exploded.select(
        "watch_id",
        "target",
        bucket.alias("bucket"),
        key.alias("object_key"),
        *extra_cols
    )


def get_required_objects(watches: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Like :func:`get_required_keys` for watches of any ``kind``, with the key, prefix or wildcard in ``wanted``."""
    return get_required_keys(watches, "kind", *extra_cols).withColumnRenamed(
        "object_key", "wanted"
    )


def match_targets(required: DataFrame, objects: DataFrame) -> DataFrame:
    """Join each object to every distinct target from :func:`get_required_objects` that it matches."""

    def join_exact_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
        return join_lookup(rows, keys.distinct(), OBJECT_KEYS)

    def match_by_kind(
        kind: str,
        target_col: str,
        join_func: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        matches = join_func(
            objects,
            required.where(col("kind") == kind).select(
                "bucket", col("wanted").alias(target_col)
            ),
        )
        return matches.select(
            *objects.columns, lit(kind).alias("kind"), col(target_col).alias("wanted")
        )

    return (
        match_by_kind("keys", "object_key", join_exact_keys)
        .union(match_by_kind("prefix", "prefix", under_prefixes))
        .union(match_by_kind("wildcard", "pattern", under_wildcards))
    )


def watch_fingerprint(*setting_cols: Column | str) -> Column:
    """Hash a watch's distinct targets and the given settings, so equivalent watches are evaluated only once."""
    payload = struct(*setting_cols, sort_array(entries("targets")).alias("targets"))
    return unhex(sha2(to_json(payload), 256))


def keys_present(watches: DataFrame, objects: DataFrame) -> DataFrame:
    """Check whether every exact key in a watch's ``targets`` exists, and report the first missing one."""
    required = get_required_keys(watches)
    missing_target = when(~col("found"), col("target"))
    counts = (
        with_match_status(
            required, prefilter_facts(objects, required, OBJECT_KEYS), OBJECT_KEYS
        )
        .groupBy("watch_id")
        .agg(
            count("target").alias("required_count"),
            count(missing_target).alias("missing_count"),
            F.min(missing_target).alias("first_missing"),
            F.max("seen_at").alias("seen_at"),
        )
    )
    return with_readiness_status(counts, col("missing_count") == 0)


def missing_keys(watches: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each missing key, with the number of watches and gates it blocks and their earliest deadline."""
    required = get_required_keys(
        watches, "gate_id", settings.deadline().alias("deadline")
    ).dropna(subset=["target"])
    existing_keys = (
        prefilter_facts(objects, required, OBJECT_KEYS).select(*OBJECT_KEYS).distinct()
    )
    return (
        spread_join(required, existing_keys, OBJECT_KEYS, "left_anti")
        .groupBy(*OBJECT_KEYS)
        .agg(
            count_distinct("watch_id").alias("watch_count"),
            count_distinct("gate_id").alias("gate_count"),
            F.min("deadline").alias("first_deadline"),
        )
    )


def patterns_present(watches: DataFrame, objects: DataFrame) -> DataFrame:
    """Check whether every wildcard in a watch's ``targets`` matches at least one object."""
    patterns = explode_watch_targets(watches, "pattern")
    matches = under_wildcards(objects.select(*FIRST_SEEN_COLUMNS), patterns)
    return _check_all_found(
        watches, with_match_status(patterns, matches, PATTERN_KEYS), "pattern_count"
    )


def prefixes_present(watches: DataFrame, objects: DataFrame) -> DataFrame:
    """Check whether every prefix in a watch's ``targets`` matches at least one key."""
    prefixes = explode_watch_targets(watches, "prefix")
    matches = under_prefixes(objects.select(*FIRST_SEEN_COLUMNS), prefixes)
    return _check_all_found(
        watches, with_match_status(prefixes, matches, PREFIX_KEYS), "prefix_count"
    )


def _check_all_found(
    watches: DataFrame, targets: DataFrame, count_col: str
) -> DataFrame:
    counts = targets.groupBy("watch_id").agg(
        count("*").alias(count_col),
        count_if(~col("found")).alias("missing_count"),
        F.max("seen_at").alias("seen_at"),
    )
    per_watch = watches.select("watch_id").join(counts, "watch_id", "left").fillna(0)
    return with_readiness_status(per_watch, col("missing_count") == 0)


def check_folders_present(
    watches: DataFrame, objects: DataFrame, delimiter: str = "/"
) -> DataFrame:
    """Check whether each folder in ``targets`` contains a key at any depth. Return one row per watch and folder."""
    folders = transform(
        "targets", lambda target: ensure_trailing_delimiter(target, delimiter)
    )
    required_folders = explode_watch_targets(
        watches.withColumn("targets", folders), "folder"
    )
    parent = key_dirname(col("object_key"), delimiter).alias("parent")
    parents = objects.groupBy("bucket", parent).agg(
        F.min("modified_at").alias("modified_at")
    )
    folder_matches = with_match_status(
        required_folders,
        explode_ancestors(parents, col("parent"), "folder", delimiter),
        ["bucket", "folder"],
    )
    return with_readiness_status(folder_matches, col("found")).drop("bucket", "found")


def get_watched_globs(watches: DataFrame) -> DataFrame:
    """Return each watch's bucket, path glob and recursive flag."""
    is_recursive = is_true(col("is_recursive")).alias("is_recursive")
    return watches.select(
        "watch_id", col("scope").alias("bucket"), "subject", is_recursive
    )


def match_globs(objects: DataFrame, globs: DataFrame) -> DataFrame:
    """Join each file to every distinct glob in its bucket that matches the file or an ancestor folder."""
    return regex_join(
        objects.where(~col("object_key").endswith("/")),
        globs.select(*GLOB_KEYS).distinct(),
        ["bucket"],
        concat("object_key", lit("/")),
        glob_to_regex(col("subject"), col("is_recursive")),
        extract_glob_literals(col("subject")),
    )


def match_path_glob(watches: DataFrame, objects: DataFrame) -> DataFrame:
    """Check whether the path glob in ``subject`` matches a file, or a folder that contains one.

    ``**`` matches across folders only when the watch's ``is_recursive`` is true.
    """
    globs = get_watched_globs(watches)
    match_summary = (
        match_globs(objects.select(*FIRST_SEEN_COLUMNS), globs)
        .groupBy(*GLOB_KEYS)
        .agg(
            count_distinct("object_key").alias("file_count"),
            F.min("object_key").alias("first_key"),
            F.min("modified_at").alias("seen_at"),
        )
    )
    per_watch = (
        spread_join(globs, match_summary, GLOB_KEYS, "left").drop(*GLOB_KEYS).fillna(0)
    )
    return with_readiness_status(per_watch, col("file_count") > 0)


def check_objects(
    watches: DataFrame, objects: DataFrame, condition: Column
) -> DataFrame:
    """Report whether any, and whether all, current objects matching a watch's wildcards meet a condition.

    Objects for which the condition is null (e.g. on a null size) are not evaluated. A watch succeeds
    once every wildcard in its ``targets`` has a match and no object fails the condition.

    To avoid joining watches to individual objects, objects are pre-aggregated by the set of patterns they
    match. A watch reuses the totals of its broadest pattern and adds only the sets without that pattern.
    """
    fingerprinted = watches.withColumns(
        {"question": watch_fingerprint("scope"), "targets": entries("targets")}
    )
    patterns = fingerprinted.select(
        "question", col("scope").alias("bucket"), explode("targets").alias("pattern")
    ).distinct()
    versions = under_wildcards(
        objects.select(*OBJECT_KEYS, *VERSION_ORDER, condition.alias("met")), patterns
    )
    latest = get_latest_rows(
        versions,
        OBJECT_KEYS,
        VERSION_ORDER,
        sort_array(collect_set("pattern")).alias("matching"),
    )
    pattern_sets = latest.groupBy("bucket", "matching").agg(
        count("met").alias("objects"),
        bool_or("met").alias("any_met"),
        bool_and("met").alias("all_met"),
    )
    exploded_sets = materialize(pattern_sets).withColumn("pattern", explode("matching"))
    condition_aggs = [
        bool_or("any_met").alias("any_met"),
        bool_and("all_met").alias("all_met"),
    ]
    pattern_totals = exploded_sets.groupBy(*PATTERN_KEYS).agg(
        count("*").alias("sets"), F.sum("objects").alias("objects"), *condition_aggs
    )
    per_fingerprint = materialize_if_large(
        spread_join(patterns, pattern_totals, PATTERN_KEYS)
        .groupBy("question")
        .agg(
            count("*").alias("matched"),
            F.max(struct("sets", "objects", "pattern")).alias("broadest"),
            *condition_aggs
        )
    )
    other_patterns = patterns.join(
        per_fingerprint.select("question", "broadest"), "question"
    ).where("pattern != broadest.pattern")
    additional_counts = (
        spread_join(exploded_sets, other_patterns, PATTERN_KEYS)
        .where(~array_contains("matching", col("broadest.pattern")))
        .dropDuplicates(["question", "matching"])
        .groupBy("question")
        .agg(F.sum("objects").alias("further"))
    )
    all_met = coalesce("all_met", lit(True))
    return spread_join(
        fingerprinted,
        per_fingerprint.join(additional_counts, "question", "left"),
        ["question"],
        "left",
    ).select(
        "watch_id",
        (coalesce_zero("broadest.objects") + coalesce_zero("further")).alias(
            "object_count"
        ),
        is_true(col("any_met")).alias("any_met"),
        all_met.alias("all_met"),
        success_or_pending(
            all_met & (coalesce_zero("matched") == size("targets"))
        ).alias("status"),
    )
