"""A persistent table with one row per key, maintained by upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablegate.operators.joins import prefilter_facts
from tablegate.operators.ordering import get_latest_rows
from tablegate.sources.storage import Location
from tablegate.stores.commits import CommitLog, AppendOnlyTable


class UpsertTable:
    """A merge-on-read table that keeps the latest row for each key according to ``order``.

    Parquet cannot be updated in place, and rewriting a large table for every small merge would be too
    expensive, so a merge only appends its own rows. Superseded rows are filtered out on read and
    dropped during compaction. Merges are idempotent.
    """

    def __init__(
        self, root: Location, schema: str, keys: Sequence[str], order: Sequence[str]
    ):
        self.keys = keys
        self.order = order
        self.pieces = AppendOnlyTable(
            CommitLog(root), "rows", schema, fold=self._winners
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert rows, updating existing keys and inserting new ones."""
        self.pieces.append(updates_df)

    def read(self) -> DataFrame:
        return self._winners(self.pieces.read())

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the given keys, possibly along with rows for other keys.

        For a small set of keys, the table is scanned but not shuffled.
        """
        return self._winners(prefilter_facts(self.pieces.read(), keys_df, self.keys))

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.keys, self.order)
