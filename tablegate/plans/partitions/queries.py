"""Jobs that check for watched tables and partitions and validate registered partitions."""

from pyspark.sql import DataFrame, SparkSession

from tablegate.operators import partitions
from tablegate.sources.datasets import read_table, read_watches


def tables_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each watched table exists in the catalog."""
    catalog = read_table(spark, data_dir, "catalog_columns")
    return partitions.tables_present(read_watches(spark, data_dir, "table"), catalog)


def partitions_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each watched table has a partition that matches the watch's filter clause."""
    table_partitions = read_table(spark, data_dir, "table_partitions")
    return partitions.partitions_present(
        read_watches(spark, data_dir, "partition"), table_partitions
    ).drop("ready_at")


def named_partitions_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all of each watch's named partitions exist. They may span multiple tables."""
    watches = read_watches(spark, data_dir, "named_partition")
    table_partitions = read_table(spark, data_dir, "table_partitions")
    return partitions.named_partitions_present(watches, table_partitions).drop(
        "ready_at"
    )


def partition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges that need a backfill in each day-partitioned table."""
    return partitions.partition_gaps(read_table(spark, data_dir, "table_partitions"))


def partition_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every registered partition has data files and a completion marker at its location."""
    objects = read_table(spark, data_dir, "store_objects")
    return partitions.reconcile_with_files(
        read_table(spark, data_dir, "table_partitions"), objects
    )
