"""Base class for streaming jobs: a root directory with a checkpoint, and background or available-now execution."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablegate.sources.storage import Location


def read_folder_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read the files arriving in a directory and its subdirectories as a stream with an explicit schema."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": max_files_per_trigger}
    return spark.readStream.load(path, format=file_format, schema=schema, **options)


class StreamJob(ABC):
    def __init__(self, root: Location):
        self.root = root
        self.spark = root.spark

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start the query in the background, with an optional trigger such as ``processingTime="1 minute"``."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", (self.root / "checkpoint").uri
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input in micro-batches, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
