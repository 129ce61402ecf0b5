"""Detect when an upload has stopped changing, based on a history of object listings.

``polls`` has one row per listed key: ``watch_id``, ``polled_at`` and ``object_key``. Rows with the same
watch and timestamp form a listing, and an empty listing is a single row with a null key. Listings are
compared key by key in a shuffle, so a large listing is never collected into a single task.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode_outer,
    greatest,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)

from tablegate.functions import settings
from tablegate.functions.status import PENDING, success_or_error
from tablegate.functions.times import timestamp_literal, add_seconds
from tablegate.functions.values import is_true, coalesce_zero
from tablegate.operators.joins import join_lookup, prefilter_facts, spread_join
from tablegate.operators.ordering import aggregate_following, aggregate_preceding
from tablegate.sources.workspace import can_broadcast, is_small, materialize

LISTING_KEYS = ["watch_id", "polled_at"]

# Maximum number of rows of one watch to process in a single task (a few megabytes).
MAX_GATHERED_ROWS = 50_000


def initial_listing_time() -> Column:
    """Return the sentinel timestamp for keys that were known before a watch's first poll."""
    return timestamp_literal(datetime.min)


def diff_listings(polls: DataFrame) -> DataFrame:
    """Return the keys added and deleted in each listing. All keys in a watch's first listing count as added."""
    changed_keys = _build_key_history_adaptive(polls).where(
        col("listed") != col("listed_before")
    )
    change_type = when(col("listed"), "added").otherwise("deleted")
    return changed_keys.select(*LISTING_KEYS, "object_key", change_type.alias("change"))


def check_keys_unchanged(
    watches: DataFrame, polls: DataFrame, by_set: Column | bool
) -> DataFrame:
    """Replay each watch's listings, starting from its ``previous_keys``, until the first success or error.

    A change restarts the quiet period. Changes are detected by comparing key sets where ``by_set`` is
    true, and key counts otherwise. A deletion is an error (``deleted``) unless the watch sets
    ``allow_delete``. A listing that has been unchanged for ``period_s`` is a success (``quiet``) if it
    has at least ``min_objects`` keys, and an error (``too_few``) otherwise.
    """
    watched_polls = prefilter_facts(polls, watches, ["watch_id"]).select(
        *LISTING_KEYS, "object_key"
    )
    return replay_listings(
        watches, build_initial_listings(watches).unionByName(watched_polls), by_set
    ).drop("clock_started_at")


def build_initial_listings(watches: DataFrame) -> DataFrame:
    """Convert each watch's ``previous_keys`` into a baseline listing that precedes all of its polls."""
    object_key = explode_outer("previous_keys").alias("object_key")
    return watches.select(
        "watch_id", initial_listing_time().alias("polled_at"), object_key
    )


def replay_listings(
    watches: DataFrame, polls: DataFrame, by_set: Column | bool
) -> DataFrame:
    """Apply the rules of :func:`check_keys_unchanged`, using each watch's earliest listing as its baseline.

    The baseline itself never produces a success or error. ``clock_started_at`` identifies the listing
    to use as the baseline when resuming a pending watch.
    """
    watch_settings = watches.select(
        "watch_id",
        lit(by_set).alias("by_set"),
        settings.quiet_period_seconds().alias("period_s"),
        settings.min_objects().alias("min_objects"),
        settings.allow_delete().alias("allow_delete"),
    )
    changes = (
        _compute_count_changes(polls)
        if by_set is False
        else _compute_set_changes(polls)
    )

    polled_at = col("polled_at")
    added = col("added")
    deleted = col("deleted")
    has_changed = (added != deleted) | (col("by_set") & (deleted > 0))
    has_deletions = (deleted > added) | (col("by_set") & (deleted > 0))
    actual_poll_at = when(polled_at > initial_listing_time(), polled_at)
    time_aggregates = {
        "previous_at": (F.max, polled_at),
        "first_poll_at": (F.min, actual_poll_at),
        "last_change_at": (F.max, when(has_changed, actual_poll_at)),
    }
    timeline = aggregate_preceding(
        spread_join(changes, watch_settings, ["watch_id"]),
        ["watch_id"],
        "polled_at",
        time_aggregates,
    )

    quiet_since = when(has_changed, polled_at).otherwise(
        coalesce(greatest("first_poll_at", "last_change_at"), polled_at)
    )
    has_min_objects = col("object_count") >= col("min_objects")
    reason = (
        when(col("previous_at").isNull(), None)
        .when(has_changed, when(has_deletions & ~col("allow_delete"), "deleted"))
        .when(
            add_seconds(quiet_since, col("period_s")) <= polled_at,
            when(has_min_objects, "quiet").otherwise("too_few"),
        )
    )
    outcome = when(
        reason.isNotNull(), struct(polled_at, reason.alias("reason"), "object_count")
    )
    watch_outcomes = timeline.groupBy("watch_id").agg(
        F.min(outcome).alias("first"), F.max(quiet_since).alias("started")
    )
    first_outcome = col("first")
    return watch_outcomes.select(
        "watch_id",
        when(first_outcome.isNull(), PENDING)
        .otherwise(success_or_error(first_outcome["reason"] == "quiet"))
        .alias("status"),
        first_outcome["reason"].alias("reason"),
        first_outcome["polled_at"].alias("decided_at"),
        first_outcome["object_count"].alias("object_count"),
        col("started").alias("clock_started_at"),
    )


def _build_key_history(polls: DataFrame) -> DataFrame:
    """Flag, per listing and key, whether the key is in this listing (``listed``) and the previous one (``listed_before``)."""
    listings = polls.select(*LISTING_KEYS).distinct()
    next_listings = aggregate_following(
        listings, ["watch_id"], "polled_at", {"next_at": (F.min, col("polled_at"))}
    )
    # Emit each key for its own listing (step 0) and for the next one (step 1).
    exploded = join_lookup(polls, next_listings, LISTING_KEYS).select(
        "watch_id",
        "object_key",
        posexplode(array("polled_at", "next_at")).alias("step", "polled_at"),
    )
    has_key = col("object_key").isNotNull()
    return (
        exploded.where(col("polled_at").isNotNull())
        .groupBy(*LISTING_KEYS, "object_key")
        .agg(
            bool_or(has_key & (col("step") == 0)).alias("listed"),
            bool_or(has_key & (col("step") == 1)).alias("listed_before"),
        )
    )


def _build_key_history_adaptive(polls: DataFrame) -> DataFrame:
    """Build the key history, reserving the multi-shuffle :func:`_build_key_history` for watches too large for one task."""
    if is_small(polls):
        return _build_key_history(polls)
    polls = polls.select(*LISTING_KEYS, "object_key").dropna(subset=LISTING_KEYS)
    row_counts = polls.groupBy("watch_id").count()
    large_watches = materialize(
        row_counts.where(col("count") > MAX_GATHERED_ROWS).select("watch_id")
    )
    if not can_broadcast(large_watches):
        # Without a broadcast, splitting small from large watches would cost more shuffles than it saves.
        return _build_key_history(polls)
    small_watch_history = _build_key_history_single_shuffle(
        polls.join(large_watches, "watch_id", "left_anti")
    )
    return small_watch_history.unionByName(
        _build_key_history(polls.join(large_watches, "watch_id", "left_semi"))
    )


def _build_key_history_single_shuffle(polls: DataFrame) -> DataFrame:
    """Compute :func:`_build_key_history` in a single shuffle, processing each watch in one task."""
    polled_at = col("polled_at")
    next_at = col("next_at")
    newest_first = Window.partitionBy("watch_id").orderBy(unix_micros(polled_at).desc())
    later_listings = newest_first.rangeBetween(Window.unboundedPreceding, -1)
    key_window = Window.partitionBy("watch_id", "object_key").orderBy(polled_at)
    flagged = polls.withColumn(
        "next_at", F.min(polled_at).over(later_listings)
    ).withColumns(
        {
            "is_repeat": is_true(lag(polled_at).over(key_window) == polled_at),
            "continues": is_true(lag(next_at).over(key_window) == polled_at),
            "is_continued": is_true(lead(polled_at).over(key_window) <= next_at),
        }
    )
    # Emit each key for its own listing (step 0), and for the next one if it is missing there (step 1).
    listing_times = array(
        when(~col("is_repeat"), polled_at), when(~col("is_continued"), next_at)
    )
    exploded = flagged.select(
        "watch_id",
        "object_key",
        "continues",
        posexplode(listing_times).alias("step", "polled_at"),
    )
    has_key = col("object_key").isNotNull()
    is_own_listing = col("step") == 0
    return exploded.where(polled_at.isNotNull()).select(
        *LISTING_KEYS,
        "object_key",
        (has_key & is_own_listing).alias("listed"),
        (has_key & (~is_own_listing | col("continues"))).alias("listed_before"),
    )


def _compute_set_changes(polls: DataFrame) -> DataFrame:
    listed = col("listed")
    listed_before = col("listed_before")
    return (
        _build_key_history(polls)
        .groupBy(*LISTING_KEYS)
        .agg(
            count_if(listed).alias("object_count"),
            count_if(listed & ~listed_before).alias("added"),
            count_if(listed_before & ~listed).alias("deleted"),
        )
    )


def _compute_count_changes(polls: DataFrame) -> DataFrame:
    """Compute the net change in key count per listing, without comparing individual keys."""
    counts = polls.groupBy(*LISTING_KEYS).agg(
        count_distinct("object_key").alias("object_count")
    )
    previous_listing_agg = {"previous": (F.max, struct("polled_at", "object_count"))}
    delta = col("object_count") - coalesce_zero("previous.object_count")
    return aggregate_preceding(
        counts, ["watch_id"], "polled_at", previous_listing_agg
    ).select(
        *LISTING_KEYS,
        "object_count",
        greatest(delta, lit(0)).alias("added"),
        greatest(-delta, lit(0)).alias("deleted"),
    )
