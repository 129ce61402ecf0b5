"""Jobs that list object store contents and evaluate watches against them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablegate.operators import freshness, objects, presence
from tablegate.sources.datasets import read_table, read_watches


def current_object_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each key with its version count and the size, ETag and timestamp of its current version."""
    return objects.current_objects(
        _read_object_versions(spark, data_dir), count_versions=True
    )


def match_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys under each watched prefix. A prefix with no keys is pending."""
    return objects.match_prefix(
        read_watches(spark, data_dir, "prefix"), _read_object_versions(spark, data_dir)
    )


def match_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects that match each watched shell wildcard, with their current sizes."""
    matches = objects.match_wildcard(
        read_watches(spark, data_dir, "wildcard"),
        _read_object_versions(spark, data_dir),
    )
    return matches.drop("modified_at")


def match_path_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each watched path glob matches a file or a folder that contains one."""
    watches = read_watches(spark, data_dir, "glob")
    return presence.match_path_glob(
        watches, _read_object_versions(spark, data_dir)
    ).drop("ready_at")


def list_folder_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files of known size directly under each watched prefix."""
    return objects.list_direct_children(
        read_watches(spark, data_dir, "prefix"), _read_object_versions(spark, data_dir)
    )


def common_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the immediate subfolders of each watched prefix."""
    return objects.list_common_prefixes(
        read_watches(spark, data_dir, "prefix"), _read_object_versions(spark, data_dir)
    )


def first_match_per_folder(
    spark: SparkSession, data_dir: str, pattern: str = "*.csv"
) -> DataFrame:
    """Return the first file by name in each folder that matches a wildcard pattern."""
    return objects.find_first_match(_read_object_versions(spark, data_dir), pattern)


def keys_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all of each watch's exact keys exist, and report the first missing key."""
    watches = read_watches(spark, data_dir, "keys")
    return presence.keys_present(watches, _read_object_versions(spark, data_dir)).drop(
        "ready_at"
    )


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the watched keys that are missing, with the downstream impact and deadline of each."""
    return presence.missing_keys(
        read_watches(spark, data_dir, "keys"), _read_object_versions(spark, data_dir)
    )


def patterns_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether every wildcard in each watch matches at least one object."""
    watches = read_watches(spark, data_dir, "wildcard")
    return presence.patterns_present(
        watches, _read_object_versions(spark, data_dir)
    ).drop("ready_at")


def prefixes_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether every prefix in each watch contains an object, without listing the objects."""
    return presence.prefixes_present(
        read_watches(spark, data_dir, "prefix"), _read_object_versions(spark, data_dir)
    )


def folders_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each watched folder exists."""
    watches = read_watches(spark, data_dir, "folder")
    return presence.check_folders_present(
        watches, _read_object_versions(spark, data_dir)
    ).drop("ready_at")


def check_object_sizes(
    spark: SparkSession, data_dir: str, larger_than: int = 1024
) -> DataFrame:
    """Report whether any, and whether all, objects matching each watch's wildcards exceed a size threshold."""
    watches = read_watches(spark, data_dir, "wildcard")
    is_large = col("size") > larger_than
    verdicts = presence.check_objects(
        watches, _read_object_versions(spark, data_dir), is_large
    )
    return verdicts.withColumnsRenamed({"any_met": "any_large", "all_met": "all_large"})


def objects_updated_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each watched object was modified after its cutoff. A missing object is an error."""
    return freshness.check_updated_after(
        read_watches(spark, data_dir, "updated"), _read_object_versions(spark, data_dir)
    )


def remote_file_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each watched file by path or filename pattern and check its freshness."""
    return freshness.find_pickup_files(
        read_watches(spark, data_dir, "pickup"), _read_object_versions(spark, data_dir)
    )


def _read_object_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_objects")
