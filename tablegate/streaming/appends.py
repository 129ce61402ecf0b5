"""Streaming jobs that append each row to an output directory exactly once."""

from abc import abstractmethod
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablegate.operators.joins import anti_join, spread_join
from tablegate.operators.logs import LINE_COLUMNS
from tablegate.operators.objects import (
    OBJECT_KEYS,
    PATTERN_KEYS,
    PREFIX_KEYS,
    under_prefixes,
    under_wildcards,
    explode_watch_targets,
)
from tablegate.operators.presence import GLOB_KEYS, match_globs, get_watched_globs
from tablegate.sources.datasets import SCHEMAS
from tablegate.sources.delimited import parse_lines
from tablegate.sources.storage import Location
from tablegate.sources.tables import (
    encode_partition_column,
    decode_partition_column,
    verbatim_column_name,
)
from tablegate.sources.workspace import materialize_if_large, short_lived_scratch
from tablegate.stores.commits import CommitLog, AppendOnlyTable
from tablegate.streaming.base import StreamJob


class ArrivalJob(StreamJob):
    """Emit each arriving object once for every watch that matches it.

    Each micro-batch's keys are deduplicated before they are joined to the watches. Matches are anti-joined
    against the existing output, so no separate state is needed and replaying a batch is idempotent.
    """

    def __init__(self, root: Location, watches: DataFrame):
        super().__init__(root)
        self.watches = watches
        schema = "watch_id bigint, bucket string, object_key string"
        self.arrivals = AppendOnlyTable(
            CommitLog(root / "arrivals"), "arrivals", schema
        )

    @abstractmethod
    def matches(self, keys_df: DataFrame) -> DataFrame:
        """Return each key with the ``watch_id`` of every matching watch. The result may contain duplicates."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.add(batch_df)
        )

    def add(self, versions_df: DataFrame) -> None:
        with short_lived_scratch():
            keys_df = materialize_if_large(versions_df.select(*OBJECT_KEYS).distinct())
            matched_df = (
                self.matches(keys_df).select("watch_id", *OBJECT_KEYS).distinct()
            )
            self.arrivals.append(anti_join(matched_df, self.read(), matched_df.columns))

    def read(self) -> DataFrame:
        return self.arrivals.read()


class ObjectArrivalJob(ArrivalJob):
    """Emit objects that match a wildcard pattern in a watch's ``targets``."""

    def matches(self, keys_df: DataFrame) -> DataFrame:
        patterns_df = explode_watch_targets(self.watches, "pattern")
        return spread_join(
            under_wildcards(keys_df, patterns_df), patterns_df, PATTERN_KEYS
        )


class PathArrivalJob(ArrivalJob):
    """Emit objects under a ``prefix`` watch's targets and files that match a ``glob`` watch's subject."""

    def matches(self, keys_df: DataFrame) -> DataFrame:
        prefixes_df = explode_watch_targets(
            self.watches.where(col("kind") == "prefix"), "prefix"
        )
        globs_df = get_watched_globs(self.watches.where(col("kind") == "glob"))
        prefix_matches_df = spread_join(
            under_prefixes(keys_df, prefixes_df), prefixes_df, PREFIX_KEYS
        )
        return prefix_matches_df.unionByName(
            spread_join(match_globs(keys_df, globs_df), globs_df, GLOB_KEYS),
            allowMissingColumns=True,
        )


class LogArchive(StreamJob):
    """Archive each log line exactly once, regardless of how late it or its duplicates arrive.

    Keeping every ID in streaming state would make the state as large as the logs, so batches are deduplicated
    against the archive itself. A duplicate has the same ``ingested_at`` as its original. Each archive segment
    records its ingestion time range, so a batch is compared only with the segments and rows that it overlaps.
    """

    def __init__(self, root: Location):
        super().__init__(root)
        # Range filters on a numeric column are pushed down to Parquet regardless of how the session stores timestamps.
        self.lines = AppendOnlyTable(
            CommitLog(root / "archive"),
            "lines",
            f"{SCHEMAS['log_events']}, micros bigint",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.add(batch_df)
        )

    def add(self, events_df: DataFrame) -> None:
        """Append the lines that are not yet archived. Replaying a batch is idempotent."""
        timestamped_df = events_df.withColumn("micros", unix_micros("ingested_at"))
        batch_range, archived_df = self.overlap(timestamped_df)
        if batch_range[0] is None:
            return
        segment_ranges = self.lines.commits.note("spans", {})
        commit = self.lines.commits.begin()
        with short_lived_scratch():
            self.lines.add(
                commit,
                anti_join(
                    timestamped_df.distinct(),
                    archived_df.select("event_id"),
                    ["event_id"],
                ),
            )
        # The single new segment contains this batch and every segment that was compacted with it.
        segments = [segment for tier in commit.notes["lines"] for segment in tier]
        bounds = [
            *batch_range,
            *(
                bound
                for segment in segment_ranges.keys() - segments
                for bound in segment_ranges[segment]
            ),
        ]
        commit.notes["spans"] = {
            segment: segment_ranges.get(segment, [min(bounds), max(bounds)])
            for segment in segments
        }
        commit.finish()

    def overlap(self, timestamped_df: DataFrame) -> tuple[list[int | None], DataFrame]:
        """Return the batch's ``[min, max]`` range of ``micros`` and the archived lines that it could duplicate."""
        micros = col("micros")
        segment_ranges = self.lines.commits.note("spans", {})
        micros_exprs = [
            micros,
            *(
                when(micros.between(*bounds), micros)
                for bounds in segment_ranges.values()
            ),
        ]
        batch_range, *overlap_ranges = timestamped_df.agg(
            *(array(F.min(expr), F.max(expr)) for expr in micros_exprs)
        ).first()
        overlap_by_segment = {
            segment: bounds
            for segment, bounds in zip(segment_ranges, overlap_ranges)
            if bounds[0] is not None
        }
        in_bounds = reduce(
            or_,
            (micros.between(*bounds) for bounds in overlap_by_segment.values()),
            lit(False),
        )
        return batch_range, self.lines.commits.root.load_all(
            list(overlap_by_segment), self.lines.schema
        ).where(in_bounds)

    def read(self) -> DataFrame:
        return self.lines.read().select(*LINE_COLUMNS)


class DelimitedIngest(StreamJob):
    """Load a text stream of headerless delimited files into a table partitioned by one string column."""

    def __init__(
        self, root: Location, schema: str, partition_by: str, delimiter: str = ","
    ):
        super().__init__(root)
        self.schema = schema
        self.partition_by = partition_by
        self.delimiter = delimiter
        self.output = root / "table"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        encoded_df = encode_partition_column(
            parse_lines(stream_df, self.schema, self.delimiter), self.partition_by
        )
        return (
            encoded_df.writeStream.format("parquet")
            .partitionBy(self.partition_by)
            .option("path", self.output.uri)
        )

    def read(self) -> DataFrame:
        stored_df = self.output.load(
            f"{self.schema}, {verbatim_column_name(self.partition_by)} string"
        )
        return decode_partition_column(stored_df, self.partition_by).select(
            *StructType.fromDDL(self.schema).names
        )
