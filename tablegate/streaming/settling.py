"""Base classes for jobs whose results are written once and never retracted.

An arbitrarily late row can change a result, so finality cannot be inferred from the data. Instead, the
caller advances a watermark to declare the input complete up to a given time. Until then, each micro-batch
is only summarized and appended to a facts table. Advancing the watermark runs the batch operator over
those facts and writes the results that are now final. The output is therefore independent of batch order.
"""

import logging
import threading
from abc import abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tablegate.functions.times import TimestampLike, epoch_micros, timestamp_literal
from tablegate.operators.joins import anti_join
from tablegate.sources.datasets import SCHEMAS
from tablegate.sources.storage import Location, no_rows
from tablegate.sources.workspace import short_lived_scratch
from tablegate.stores.commits import CommitLog, AppendOnlyTable
from tablegate.streaming.base import StreamJob

log = logging.getLogger(__name__)


class WatermarkedJob(StreamJob):
    """Base class for jobs that finalize results using a caller-supplied watermark.

    Subclasses define the input ``table``, its ``event_time`` column, and the schema and ``key`` of their results.
    """

    table: str
    event_time: str
    verdict_schema = (
        "watch_id bigint, status string, reason string, decided_at timestamp"
    )
    key = ["watch_id"]
    # Whether late rows (at or before the watermark) still count toward results that have not been written yet.
    counts_overdue_rows = True

    def __init__(self, root: Location):
        super().__init__(root)
        fact_schema = (
            self.summarize(no_rows(self.spark, SCHEMAS[self.table]))
            .schema.toNullable()
            .toDDL()
        )
        self.facts = AppendOnlyTable(
            CommitLog(root / "facts"), "facts", fact_schema, fold=self.compact
        )
        self.verdicts = AppendOnlyTable(
            CommitLog(root / "verdicts"), "verdicts", self.verdict_schema
        )
        self.overdue = AppendOnlyTable(
            CommitLog(root / "overdue"), "overdue", SCHEMAS[self.table]
        )
        self._one_step_at_a_time = threading.Lock()

    @abstractmethod
    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch to the facts that must be stored. Storing them twice must not change any result."""

    def compact(self, facts_df: DataFrame) -> DataFrame:
        """Reduce the summaries of multiple batches to the facts that must be retained."""
        return self.summarize(facts_df)

    @abstractmethod
    def due(self, facts_df: DataFrame, watermark: TimestampLike) -> DataFrame:
        """Return the unwritten results that no row after the watermark could change."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.take_batch)

    def read(self) -> DataFrame:
        return self.verdicts.read()

    def read_overdue(self) -> DataFrame:
        """The rows that came although their time had been declared complete. Verdicts may have missed them."""
        return self.overdue.read().distinct()

    def undecided(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key has no result yet."""
        return (
            anti_join(df, self.read().select(*self.key), self.key)
            if self.verdicts.pieces()
            else df
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's facts, skipping batches that were already committed before a restart."""
        with self._one_step_at_a_time, short_lived_scratch():
            if self.facts.commits.note("batch_id", -1) >= batch_id:
                return
            if watermark := self.verdicts.commits.note("complete_until"):
                is_late = col(self.event_time) <= timestamp_literal(watermark)
                if late_count := batch_df.where(is_late).count():
                    log.warning(
                        "%d rows came for times that were declared complete, up to %s",
                        late_count,
                        watermark,
                    )
                    self.overdue.append(batch_df.where(is_late))
                    batch_df = (
                        batch_df
                        if self.counts_overdue_rows
                        else batch_df.where(~is_late)
                    )
            self.facts.append(self.summarize(batch_df), batch_id=batch_id)

    def advance_to(self, watermark: TimestampLike) -> None:
        """Declare all rows up to and including ``watermark`` ingested, and write the results that are now final."""
        with self._one_step_at_a_time, short_lived_scratch():
            watermark = str(
                max(
                    watermark,
                    self.verdicts.commits.note("complete_until", watermark),
                    key=epoch_micros,
                )
            )
            self.verdicts.append(
                self.due(self.facts.read(), watermark), complete_until=watermark
            )

    def close(self) -> None:
        """Mark the end of the stream by advancing the watermark past every deadline."""
        self.advance_to(datetime.max)


class WatchEvaluationJob(WatermarkedJob):
    """Base class for jobs that evaluate watches. Facts are stored separately, so a watch can be added at any time."""

    def __init__(self, root: Location, watches: DataFrame):
        super().__init__(root)
        self.watches = watches
