"""Atomic commits on plain folders.

Each attempt writes its tables to a new numbered folder, followed by a commit marker. Readers only use
committed folders, so a job can fail at any point and be rerun safely. Nothing is ever overwritten.
"""

import json
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablegate.sources.storage import Location, ManagedFolder

_COMMIT_MARKER = "_COMMITTED"


@dataclass
class Commit:
    """A commit attempt: a folder of tables, plus metadata (``notes``) that is stored in its commit marker."""

    name: str
    folder: Location
    notes: dict[str, Any] = field(default_factory=dict)

    def finish(self) -> None:
        (self.folder / _COMMIT_MARKER).write_text(json.dumps(self.notes))


class CommitLog:
    """A log of commit attempts under a root folder, which is created if it does not exist.

    Attempts are numbered consecutively, so the latest is found by binary search without listing the folder.
    """

    def __init__(self, root: Location):
        root.make_folder()
        self.root = root

    def begin(self) -> Commit:
        last_commit = self.last()
        number = self._attempts() + 1
        abandoned = (
            [*last_commit.notes["abandoned"], *range(int(last_commit.name) + 1, number)]
            if last_commit
            else [*range(1, number)]
        )
        return Commit(
            _name(number),
            ManagedFolder(self.root / _name(number)),
            {"abandoned": abandoned},
        )

    def last(self) -> Commit | None:
        for name in map(_name, range(self._attempts(), 0, -1)):
            if (marker := self.root / name / _COMMIT_MARKER).exists():
                return Commit(name, self.root / name, json.loads(marker.read_text()))
        return None

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value from the latest commit, or ``default`` if nothing has been committed."""
        return last_commit.notes[key] if (last_commit := self.last()) else default

    def read_all(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table across all completed commits in a single scan."""
        last_commit = self.last()
        committed = (
            set(range(1, int(last_commit.name) + 1)).difference(
                last_commit.notes["abandoned"]
            )
            if last_commit
            else ()
        )
        return self.root.load_all(
            [f"{_name(number)}/{table}" for number in sorted(committed)], schema
        )

    def read_last(self, table: str, schema: str) -> DataFrame:
        """Read a table from the latest commit, or return an empty DataFrame if nothing has been committed."""
        return self.root.load_all(
            [f"{last_commit.name}/{table}"] if (last_commit := self.last()) else [],
            schema,
        )

    def _attempts(self) -> int:
        def is_unused(number: int) -> bool:
            return not (self.root / _name(number)).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )


def _name(number: int) -> str:
    return f"{number:010d}"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table to which each commit adds one segment.

    Tiered compaction avoids the small files problem: once a tier has ``fold_at`` segments, they are
    compacted into one segment in the next tier. Each row is therefore rewritten only a few times as
    the table grows. Superseded segments written by this instance are not deleted until the next
    compaction, which gives in-flight readers time to finish.
    """

    commits: CommitLog
    name: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] = lambda df: df
    fold_at: int = 16
    write_options: dict[str, Any] = field(default_factory=dict)
    _own_pieces: dict[str, ManagedFolder] = field(default_factory=dict)

    def pieces(self) -> list[str]:
        return [
            segment for tier in self.commits.note(self.name, []) for segment in tier
        ]

    def read(self) -> DataFrame:
        return self.commits.root.load_all(self.pieces(), self.schema)

    def add(self, commit: Commit, df: DataFrame) -> DataFrame:
        """Write a segment that becomes visible when ``commit`` finishes, and return its rows as written."""
        tiers = [*self.commits.note(self.name, []), []]
        segment = f"{commit.name}/{self.name}"
        if len(tiers[0]) + 1 >= self.fold_at:
            for stale_segment in self._own_pieces.keys() - self.pieces():
                self._own_pieces.pop(stale_segment).remove()
        added_df = self._save(segment, df.to(StructType.fromDDL(self.schema)))
        for number, tier in enumerate(tiers, start=1):
            tier.append(segment)
            if len(tier) < self.fold_at:
                break
            segment = f"{commit.name}/{self.name}_folded_{number}"
            self._save(
                segment, self.fold(self.commits.root.load_all(tier, self.schema))
            )
            tier.clear()
        commit.notes[self.name] = tiers if tiers[-1] else tiers[:-1]
        return added_df

    def append(self, df: DataFrame, **metadata: Any) -> DataFrame:
        """Run :meth:`add` in a new commit and finish that commit."""
        commit = self.commits.begin()
        added_df = self.add(commit, df)
        commit.notes.update(metadata)
        commit.finish()
        return added_df

    def _save(self, segment: str, df: DataFrame) -> DataFrame:
        self._own_pieces[segment] = ManagedFolder(self.commits.root / segment)
        return (self._own_pieces[segment] / "rows").save(df, **self.write_options)
