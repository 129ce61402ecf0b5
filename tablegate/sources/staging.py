"""Stage tables in a shared folder to pass them between tasks."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, substring_index, url_decode, when
from pyspark.sql.types import StructType

from tablegate.functions.documents import UNLIMITED_STRING_OPTIONS
from tablegate.sources.storage import Location, ManagedFolder
from tablegate.sources.tables import rebalance_for_write
from tablegate.sources.workspace import run_concurrently, generate_unique_name

# ISO-8601 with microsecond precision. Spark's default format truncates to milliseconds.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class TableAddress:
    """Identifies a staged table by DAG, task, run and key."""

    dag_id: str
    task_id: str
    run_id: str
    key: str

    def __post_init__(self) -> None:
        if not all(astuple(self)):
            raise ValueError(f"no part of an address may be empty: {self}")

    @property
    def path(self) -> str:
        """The relative path ``dag/task/run/key.parquet``. Segments are percent-encoded to prevent path traversal."""
        return (
            "/".join(_encode_folder_name(segment) for segment in astuple(self))
            + ".parquet"
        )


def _encode_folder_name(segment: str) -> str:
    # Spark treats names that start with a dot or an underscore as hidden.
    encoded = quote(segment, safe="")
    return f"%{ord(encoded[0]):02X}{encoded[1:]}" if encoded[0] in "._" else encoded


class TableStage:
    """A staging area for Parquet tables under a root folder, keyed by :class:`TableAddress`.

    Each table is written to a temporary folder and renamed once complete, so readers never see a
    partial write and a table can be overwritten by a query that reads from it. The previous version
    is archived under ``_replaced``.
    """

    def __init__(self, root: Location):
        if not root.is_folder():
            raise FileNotFoundError(f"the staging root {root.uri} is not a folder")
        self.root = root

    def write(self, df: DataFrame, address: TableAddress) -> None:
        temp_folder = ManagedFolder(self.root / generate_unique_name("_draft"))
        df.write.parquet((temp_folder / "table").uri)
        self._place(temp_folder / "table", address)
        temp_folder.remove()

    def write_runs(
        self, df: DataFrame, dag_id: str, task_id: str, run_id: Column, key: str
    ) -> list[TableAddress]:
        """Stage one table per value of the string column ``run_id`` in a single pass, and return their addresses."""
        temp_folder = ManagedFolder(self.root / generate_unique_name("_draft"))
        tables_folder = temp_folder / "tables"
        # Hex-encode the run ID so that any value round-trips through the partition folder name.
        hex_run_id = when(run_id != "", F.hex(run_id)).otherwise(
            raise_error("a row has no run id")
        )
        rebalance_for_write(
            df.withColumn("_run", hex_run_id), ["_run"]
        ).write.partitionBy("_run").parquet(tables_folder.uri)
        partition_names = [
            name for name in tables_folder.names() if name.startswith("_run=")
        ]
        run_ids = (
            bytes.fromhex(name.removeprefix("_run=")).decode()
            for name in partition_names
        )
        addresses = [
            TableAddress(dag_id, task_id, decoded_run_id, key)
            for decoded_run_id in run_ids
        ]
        move_actions = (
            partial(self._place, tables_folder / name, address)
            for name, address in zip(partition_names, addresses)
        )
        run_concurrently(self.root.spark, move_actions)
        temp_folder.remove()
        return addresses

    def read(self, address: TableAddress) -> DataFrame:
        return self.root.spark.read.parquet((self.root / address.path).uri)

    def read_many(self, addresses: Sequence[TableAddress]) -> DataFrame:
        """Read tables that share a schema in a single scan, prepending an ``address`` column."""
        df = self.root.spark.read.parquet(
            *((self.root / address.path).uri for address in addresses)
        )
        relative_path = substring_index(
            substring_index("_metadata.file_path", "/", -5), "/", 4
        )
        return df.select(url_decode(relative_path).alias("address"), "*")

    def _place(self, source: Location, address: TableAddress) -> None:
        target = self.root / address.path
        if target.exists():
            target.rename(
                self.root / "_replaced" / generate_unique_name("table") / address.path
            )
        source.rename(target)


class JsonStage:
    """A staging area for JSON Lines tables under a root folder, each with a unique key."""

    def __init__(self, root: Location):
        self.root = root

    def write(self, df: DataFrame, gzip: bool = False) -> str:
        """Stage a DataFrame under a new key and return the key."""
        key = generate_unique_name("values") + (".json.gz" if gzip else ".json")
        df.write.options(**JSON_TIMESTAMP_OPTIONS).json(
            (self.root / key).uri, compression="gzip" if gzip else "none"
        )
        return key

    @staticmethod
    def is_compressed(key: str) -> bool:
        return key.endswith(".gz")

    def read(self, key: str, schema: StructType | str) -> DataFrame:
        """Read the rows staged under ``key``, failing on any record that does not match the schema."""
        file_glob = "*.json.gz" if self.is_compressed(key) else "*.json"
        reader = self.root.spark.read.options(
            **JSON_TIMESTAMP_OPTIONS,
            **UNLIMITED_STRING_OPTIONS,
            mode="FAILFAST",
            pathGlobFilter=file_glob,
        )
        return reader.schema(schema).json((self.root / key).uri)
