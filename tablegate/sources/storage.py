"""Folder-level operations on any file system that the Spark session can write to."""

import re
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Location:
    """A path or URI, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri)
        if re.search(r"[*?\[\]{}\\]", self.uri):
            raise ValueError(
                f"Spark would write to {uri!r} literally but read it as a glob"
            )

    def __truediv__(self, relative_path: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{relative_path}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    def _path(self, uri: str) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(uri)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self._path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> "Location":
        """Return the fully qualified location, with mount points resolved. The path must exist."""
        fs, path = self._resolve()
        return Location(self.spark, fs.resolvePath(path).toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def names(self) -> Iterator[str]:
        """Return the entry names of a partitioned folder in sorted order. Each is fetched lazily from the JVM."""
        fs, _ = self._resolve()
        entries = fs.globStatus(self._path(f"{self.uri}/*"))
        return (entry.getPath().getName() for entry in entries)

    def rename(self, target: "Location") -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path):
            raise FileExistsError(target.uri)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(path, target_path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def write_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.uri}.draft")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def save(self, rows: DataFrame, **options: object) -> DataFrame:
        """Write ``rows`` as Parquet and return a DataFrame that reads them back. The path must not already exist."""
        rows.write.options(**options).parquet(self.uri)
        return self.load(rows.schema)

    def load(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.uri)

    def load_all(
        self, subfolders: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        """Recursively read the Parquet files in ``subfolders``, or return an empty DataFrame if none are given."""
        if not subfolders:
            return no_rows(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*((self / subfolder).uri for subfolder in subfolders))


class ManagedFolder(Location):
    """A folder created and owned by this object. The library only ever deletes folders of this type."""

    def __init__(self, place: Location):
        super().__init__(place.spark, place.uri)
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can recognise as empty."""
    return spark.createDataFrame([], schema).limit(0)
