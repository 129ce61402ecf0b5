"""Exactly-once batch loading, using deterministic load IDs derived from the configuration."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    lit,
    sha2,
    substring,
    substring_index,
    to_json,
)
from pyspark.sql.types import StructType

from tablegate.operators.joins import spread_join
from tablegate.sources.storage import Location
from tablegate.sources.tables import rebalance_for_write
from tablegate.sources.workspace import generate_unique_name
from tablegate.stores.commits import CommitLog, AppendOnlyTable

LOADED = "loaded"
REFUSED = "refused"
RECEIPT_SCHEMA = "batch string, load_id string, outcome string"


class BatchLoader:
    """Stores each batch under a load ID hashed from the ``configuration`` and the batch name.

    A restarted job derives the same IDs and refuses batches that are already loaded. A submission
    that fails partway is never committed, so none of its batches count as loaded.
    """

    def __init__(
        self, root: Location, schema: StructType, configuration: Mapping[str, Any]
    ):
        self.commits = CommitLog(root)
        self.receipts = AppendOnlyTable(self.commits, "receipts", RECEIPT_SCHEMA)
        self.schema = schema
        self.configuration = json.dumps(configuration, sort_keys=True)

    def load_id(self, batch: Column) -> Column:
        """Return the deterministic load ID that a batch gets without ``force_rerun``."""
        digest = sha2(
            to_json(array(lit(self.configuration), batch.cast("string"))), 256
        )
        return concat(lit("load_"), substring(digest, 1, 32))

    def submit(
        self, df: DataFrame, batch: Column, force_rerun: bool = False
    ) -> DataFrame:
        """Load all new batches in one pass, and return one receipt per batch, marked loaded or refused.

        With ``force_rerun``, every batch is reloaded under a new ID and its earlier loads are kept.
        """
        commit = self.commits.begin()
        tagged_df = df.withColumn("_batch", batch.cast("string"))
        suffix = f"_{generate_unique_name('rerun')}" if force_rerun else ""
        batches_df = tagged_df.select(col("_batch").alias("batch")).distinct()
        submitted_df = batches_df.withColumn(
            "load_id", concat(self.load_id(col("batch")), lit(suffix))
        )
        already_loaded_df = self.finished().select(
            "load_id", lit(REFUSED).alias("outcome")
        )
        receipts_df = self.receipts.add(
            commit,
            submitted_df.join(already_loaded_df, "load_id", "left").fillna(
                {"outcome": LOADED}
            ),
        )

        accepted_df = receipts_df.where(col("outcome") == LOADED).select(
            col("batch").alias("_batch"), "load_id"
        )
        new_rows_df = spread_join(
            tagged_df, accepted_df, ["_batch"], nulls_match=True
        ).select(*self.schema.names, "load_id")
        rebalance_for_write(new_rows_df, ["load_id"]).write.partitionBy(
            "load_id"
        ).parquet((commit.folder / "rows").uri)
        commit.finish()
        return receipts_df

    def finished(self) -> DataFrame:
        """Return the ``batch`` and ``load_id`` of every finished load."""
        return self.receipts.read().where(col("outcome") == LOADED).drop("outcome")

    def summary(self) -> DataFrame:
        """Return the number of ``finished_loads`` and their total ``stored_rows`` for each ``batch``."""
        loads_df = self.finished().join(
            self.read().groupBy("load_id").count(), "load_id", "left"
        )
        return loads_df.groupBy("batch").agg(
            count("*").alias("finished_loads"), F.sum("count").alias("stored_rows")
        )

    def read(self) -> DataFrame:
        """Read the rows of all finished loads, with their ``load_id``."""
        df = self.commits.read_all("rows", self.schema)
        partition_value = substring_index(
            substring_index("_metadata.file_path", "/load_id=", -1), "/", 1
        )
        return df.withColumn("load_id", partition_value)
