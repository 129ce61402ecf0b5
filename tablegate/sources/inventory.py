"""Distributed file listing that runs on the executors.

Spark's built-in file sources skip empty files and names that start with ``_`` or a dot, which are
exactly the marker files that watches wait for.
"""

import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tablegate.sources.storage import Location
from tablegate.sources.workspace import materialize

EntryLister = Callable[[fs.FileSystem, str, str], Iterator[tuple]]

_ENTRY_SCHEMA = pa.schema(
    [
        ("object_key", pa.string()),
        ("size", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
    ]
)
_ENTRIES_PER_BATCH = 10_000
_CALLS_PER_TASK = 10_000

# Map Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop URI."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.strip("/")
    system, path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    )
    return system, path.rstrip("/")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root`` with their relative ``object_key``, ``size`` and ``modified_at``.

    The tree is traversed breadth-first, and each level's folders are repartitioned so that a skewed
    tree is still spread evenly across tasks. On a mounted file system each file needs its own stat
    call, so those calls are also distributed, regardless of parent folder. No file is opened.
    """
    location = Location(spark, root)
    if not location.is_folder():
        raise FileNotFoundError(f"{root} is not a folder")
    uri = location.qualified().uri

    def list_on_executors(
        keys_df: DataFrame, key_count: int, find: EntryLister
    ) -> DataFrame:
        num_partitions = max(
            1,
            min(key_count, spark.sparkContext.defaultParallelism),
            key_count // _CALLS_PER_TASK,
        )
        repartitioned_df = keys_df.select("object_key").repartition(
            num_partitions, "object_key"
        )
        return repartitioned_df.mapInArrow(
            partial(_list_entry_batches, uri, find), from_arrow_schema(_ENTRY_SCHEMA)
        )

    is_folder = col("object_key").endswith("/")
    folders_df = spark.range(1, numPartitions=1).select(lit("").alias("object_key"))
    folder_count = 1
    level_dfs, file_count = [], 0
    while folder_count:
        observation = Observation()
        metrics = count_if(is_folder).alias("folders"), count_if(~is_folder).alias(
            "files"
        )
        level_dfs.append(
            materialize(
                list_on_executors(folders_df, folder_count, _list_children).observe(
                    observation, *metrics
                )
            )
        )
        folders_df = level_dfs[-1].where(is_folder)
        folder_count = observation.get["folders"]
        file_count += observation.get["files"]
    files_df = reduce(DataFrame.unionByName, level_dfs).where(~is_folder)
    return (
        materialize(list_on_executors(files_df, file_count, _stat_file))
        if uri.startswith("file:")
        else files_df
    )


def _list_children(system: fs.FileSystem, base: str, folder: str) -> Iterator[tuple]:
    """Yield the direct children of a folder. Subfolder keys end with a slash."""
    if isinstance(system, fs.LocalFileSystem):
        with suppress(FileNotFoundError), os.scandir(f"{base}/{folder}") as entries:
            for entry in entries:
                yield (folder + entry.name + "/" * entry.is_dir(follow_symlinks=False),)
    else:
        for info in system.get_file_info(
            fs.FileSelector(f"{base}/{folder}", allow_not_found=True)
        ):
            yield folder + info.base_name + "/" * (
                info.type == fs.FileType.Directory
            ), info.size, info.mtime


def _stat_file(system: fs.FileSystem, base: str, key: str) -> Iterator[tuple]:
    info = system.get_file_info(f"{base}/{key}")
    if info.is_file:
        yield key, info.size, info.mtime


def _list_entry_batches(
    uri: str, find: EntryLister, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    system, base = open_file_system(uri)
    keys = (key for batch in batches for key in batch.column(0).to_pylist())
    entries = (
        dict(zip(_ENTRY_SCHEMA.names, entry))
        for key in keys
        for entry in find(system, base, key)
    )
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def to_store_objects(files_df: DataFrame, bucket: str) -> DataFrame:
    """Convert a file listing to the ``store_objects`` schema, for evaluating watches whose ``scope`` is ``bucket``."""
    return files_df.select(
        xxhash64(lit(bucket), "object_key", "modified_at").alias("version_id"),
        lit(bucket).alias("bucket"),
        "object_key",
        "size",
        lit(None).cast("string").alias("etag"),
        "modified_at",
        col("modified_at").alias("seen_at"),
    )
