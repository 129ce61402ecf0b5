"""Jobs that check whether an upload has stabilized and is ready for release."""

from pyspark.sql import DataFrame, SparkSession

from tablegate.functions.times import TimestampLike
from tablegate.operators import deliveries, listings, sessions
from tablegate.operators.verdicts import raise_for_status
from tablegate.sources.datasets import read_table, read_watches


def upload_sessions(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2025-03-28"
) -> DataFrame:
    """Sessionize object arrivals under each watched prefix and check the size of each closed session."""
    watches = read_watches(spark, data_dir, "quiet_count", "quiet_set")
    return sessions.upload_sessions(
        watches, read_table(spark, data_dir, "store_objects"), as_of
    )


def keys_unchanged_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each watch's listings and return the first verdict on whether the file count is stable."""
    polls = read_table(spark, data_dir, "listing_polls")
    return listings.check_keys_unchanged(
        read_watches(spark, data_dir, "quiet_count"), polls, by_set=False
    )


def keys_unchanged_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each watch's listings and return the first verdict on whether the set of files is stable."""
    polls = read_table(spark, data_dir, "listing_polls")
    return listings.check_keys_unchanged(
        read_watches(spark, data_dir, "quiet_set"), polls, by_set=True
    )


def diff_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys added and deleted between consecutive listings."""
    return listings.diff_listings(read_table(spark, data_dir, "listing_polls"))


def bucket_delivery_gate(
    spark: SparkSession, data_dir: str, larger_than: int = 1024, strict: bool = False
) -> DataFrame:
    """Release a delivery once its expected files exist and exceed a size threshold, and the file count is stable."""
    verdicts = deliveries.evaluate_delivery_gate(
        read_watches(spark, data_dir, "quiet_count"),
        read_table(spark, data_dir, "store_objects"),
        read_table(spark, data_dir, "listing_polls"),
        larger_than,
    )
    return raise_for_status(verdicts) if strict else verdicts


def upload_complete_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Release an upload once its objects and prefix exist and are fresh, and the set of files is stable."""
    verdicts = deliveries.evaluate_upload_gate(
        read_watches(spark, data_dir, "quiet_set"),
        read_table(spark, data_dir, "store_objects"),
        read_table(spark, data_dir, "listing_polls"),
    )
    return raise_for_status(verdicts) if strict else verdicts
