"""Streaming jobs that upsert into a stored table, updating results as late rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count_if,
    date_add,
    lit,
    posexplode,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from tablegate.functions.rules import max_over_min
from tablegate.functions.times import parse_iso_date
from tablegate.operators.checks import evaluate_metric_change
from tablegate.operators.freshness import get_first_fresh_versions
from tablegate.operators.results import INLINE_LIMIT_BYTES
from tablegate.sources.storage import Location
from tablegate.sources.workspace import short_lived_scratch
from tablegate.stores.keyed import UpsertTable
from tablegate.stores.results import ResultStore
from tablegate.streaming.base import StreamJob


class ObjectUpdates(StreamJob):
    """Track each watched object's earliest version that meets its freshness cutoff.

    The global minimum is the minimum of the per-batch minimums, so the stored table is the only state needed.
    """

    _SCHEMA = "watch_id bigint, version_id bigint, modified_at timestamp, earliness array<bigint>"

    def __init__(self, root: Location, watches: DataFrame):
        super().__init__(root)
        self.watches = watches
        self.answers = UpsertTable(
            root / "answers", self._SCHEMA, keys=["watch_id"], order=["earliness"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            reverse_sort_key = array(
                -unix_micros("modified_at"), bitwise_not("version_id")
            )
            with short_lived_scratch():
                self.answers.merge(
                    get_first_fresh_versions(self.watches, batch_df).withColumn(
                        "earliness", reverse_sort_key
                    )
                )

        return stream_df.writeStream.foreachBatch(upsert_batch)

    def read(self) -> DataFrame:
        return self.answers.read().drop("earliness")


class DailyVolumeCheck(StreamJob):
    """Compare each dataset's daily row count with its count ``days_back`` days earlier.

    The state is two counters per dataset and day. There is no watermark, so an arbitrarily late row updates
    both its own day and the day that uses it as a baseline. Only changed results are written.
    """

    _SCHEMA = """
        dataset string, ds date, current_count bigint, baseline_count bigint, ratio double, status string,
        batch_id bigint
    """

    def __init__(self, root: Location, threshold: float, days_back: int):
        super().__init__(root)
        self.threshold = threshold
        self.days_back = abs(days_back)
        self.verdicts = UpsertTable(
            root / "verdicts", self._SCHEMA, keys=["dataset", "ds"], order=["batch_id"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        dated_df = stream_df.select(
            "dataset", parse_iso_date(col("ds")).alias("day")
        ).where(col("day").isNotNull())
        # Count each row toward both days that it affects to avoid a self-join of the aggregate.
        exploded_days = posexplode(array("day", date_add("day", self.days_back))).alias(
            "role", "ds"
        )
        counts_df = (
            dated_df.select("dataset", exploded_days)
            .groupBy("dataset", "ds")
            .agg(
                count_if(col("role") == 0).alias("current_value"),
                count_if(col("role") == 1).alias("baseline_value"),
            )
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(self._merge)

    def read(self) -> DataFrame:
        return self.verdicts.read().drop("batch_id")

    def _merge(self, updated_counts_df: DataFrame, batch_id: int) -> None:
        evaluated_df = evaluate_metric_change(
            updated_counts_df.where(col("current_value") > 0),
            max_over_min,
            self.threshold,
            True,
        )
        renamed_df = evaluated_df.withColumnsRenamed(
            {"current_value": "current_count", "baseline_value": "baseline_count"}
        )
        self.verdicts.merge(renamed_df.withColumn("batch_id", lit(batch_id)))


class ResultUpsert(StreamJob):
    """Upsert each micro-batch of writes into a result store. Replaying a batch is idempotent."""

    def __init__(self, root: Location, limit: int = INLINE_LIMIT_BYTES):
        super().__init__(root)
        self.store = ResultStore(root / "store", limit)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.store.merge(batch_df)
        )

    def read(self) -> DataFrame:
        return self.store.read().drop("tier")
