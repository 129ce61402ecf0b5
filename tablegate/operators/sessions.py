"""Group uploads under a watched prefix into sessions separated by inactivity gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    pmod,
    unix_micros,
    when,
)

from tablegate.functions import settings
from tablegate.functions.status import PENDING, success_or_error
from tablegate.functions.times import (
    MICROS_PER_SECOND,
    TimestampLike,
    timestamp_literal,
    add_seconds,
)
from tablegate.operators.joins import spread_join
from tablegate.operators.matching import prefix_join
from tablegate.operators.objects import FIRST_SEEN_COLUMNS

# Watches with the same values in these columns share the same sessions.
UPLOAD_KEYS = ["bucket", "prefix", "period_s"]


def get_watched_uploads(watches: DataFrame) -> DataFrame:
    """Return each watch's bucket (``scope``), prefix (``subject``), quiet period and minimum object count."""
    return watches.select(
        "watch_id",
        col("scope").alias("bucket"),
        col("subject").alias("prefix"),
        settings.quiet_period_seconds().alias("period_s"),
        settings.min_objects().alias("min_objects"),
    )


def arrivals(uploads: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the first-seen time of each key in each upload. Overwrites do not count as arrivals."""
    matched_versions = prefix_join(
        versions.select(*FIRST_SEEN_COLUMNS), uploads.select(*UPLOAD_KEYS).distinct()
    )
    return matched_versions.groupBy(*UPLOAD_KEYS, "object_key").agg(
        F.min("modified_at").alias("arrived_at")
    )


def sessionize_arrivals(
    arrival_events: DataFrame, by: Sequence[str] = tuple(UPLOAD_KEYS)
) -> DataFrame:
    """Split each group's arrivals into sessions at gaps longer than ``period_s`` seconds.

    Arrivals are grouped into time bins one period wide. Arrivals in the same bin always share a session,
    so they are pre-aggregated before the shuffle and the window processes at most one row per period.
    """
    period = col("period_s")
    bin_width = greatest(period.cast("long") * MICROS_PER_SECOND, lit(1))
    arrival_micros = unix_micros("arrived_at")
    time_bins = arrival_events.groupBy(
        *by, (arrival_micros - pmod(arrival_micros, bin_width)).alias("cell")
    ).agg(
        F.min("arrived_at").alias("first_at"),
        F.max("arrived_at").alias("last_at"),
        count("*").alias("object_count"),
    )
    # With a zero period, bins never merge, so each can have its own window partition.
    time_bins = time_bins.withColumn("lane", when(period == 0, col("cell")))
    window = Window.partitionBy(*by, "lane").orderBy("cell")
    is_new_session = col("first_at") > add_seconds(lag("last_at").over(window), period)
    return (
        time_bins.withColumn("opens", is_new_session)
        .withColumn("burst", count_if("opens").over(window))
        .groupBy(*by, "lane", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("object_count").alias("object_count"),
        )
        .drop("lane", "burst")
    )


def session_close_time() -> Column:
    """Return the latest timestamp at which an arrival would still extend the session."""
    return add_seconds(col("last_at"), col("period_s"))


def evaluate_sessions(
    sessions: DataFrame, uploads: DataFrame, is_closed: Column
) -> DataFrame:
    """Return a status per watch and session. A closed session succeeds if it has at least ``min_objects``."""
    closed_status = success_or_error(col("object_count") >= col("min_objects"))
    status = when(is_closed, closed_status).otherwise(PENDING).alias("status")
    return spread_join(sessions, uploads, UPLOAD_KEYS).select(
        "watch_id", "first_at", "last_at", "object_count", status
    )


def upload_sessions(
    watches: DataFrame, versions: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Return every upload session for each watch. Sessions still open at ``as_of`` are pending."""
    uploads = get_watched_uploads(watches)
    return evaluate_sessions(
        sessionize_arrivals(arrivals(uploads, versions)),
        uploads,
        session_close_time() <= timestamp_literal(as_of),
    )
