"""Load a folder of postal files into a table partitioned by state."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tablegate.sources import tables
from tablegate.sources.datasets import FEED_SCHEMAS
from tablegate.sources.delimited import read_delimited
from tablegate.sources.workspace import resolve_output_database

log = logging.getLogger(__name__)


def load_by_state(
    spark: SparkSession,
    folder: str,
    awaited_state: str = "QB",
    database: str | None = None,
) -> DataFrame:
    """Stage headerless comma-delimited files, append them to a table partitioned by state, and return it.

    After the load, the ``awaited_state`` partition is looked up in both ways a watch supports, by
    clause and by full name. A warning is logged if either lookup does not find it.
    """
    database = resolve_output_database(spark, "postal", database)
    table = f"{database}.postal_by_state"
    source_df = read_delimited(spark, folder, FEED_SCHEMAS["postal"])
    staged_df = tables.save_table(source_df, f"{database}.postal_staging", "overwrite")
    target_df = tables.save_table(
        tables.encode_partition_column(staged_df, "state"), table, "append", ["state"]
    )

    found_by_clause = tables.has_partition(spark, table, f"state='{awaited_state}'")
    found_by_name = tables.has_named_partition(spark, f"{table}/state={awaited_state}")
    level = logging.INFO if found_by_clause and found_by_name else logging.WARNING
    log.log(
        level,
        "partition %s of %s found by clause: %s, by name: %s",
        awaited_state,
        table,
        found_by_clause,
        found_by_name,
    )
    return tables.decode_partition_column(target_df, "state")
