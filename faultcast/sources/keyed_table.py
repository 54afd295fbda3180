"""A merge-on-read Parquet table that supports upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.operators.joins import null_safe_join
from faultcast.operators.ordered import top_n_per_group
from faultcast.sources.storage import BatchDirectories, Folder


class KeyedTable:
    """A table with one row per key, stored as a snapshot plus subsequent deltas.

    An upsert writes only its own rows as a delta, so its cost does not grow with the table. After
    ``max_changes`` deltas, the table is compacted into a new snapshot to keep reads fast.
    Directories older than the latest snapshot are no longer read and can be removed by a retention
    policy.
    """

    def __init__(self, directory: Folder, keys: Sequence[str], max_changes: int = 16):
        self.folder = directory
        self.keys = list(keys)
        self.max_changes = max_changes
        self._snapshots = BatchDirectories(directory / "snapshots", "version")
        self._changes = BatchDirectories(directory / "changes", "version")

    def version(self) -> int:
        """Return the latest committed version, or -1 if nothing has been written."""
        return max(self._snapshots.numbers() + self._changes.numbers(), default=-1)

    def upsert(self, updates: DataFrame, version: int | None = None) -> None:
        """Insert or replace the rows in ``updates``, which must have unique keys.

        An already applied ``version`` is skipped, so replaying a batch is idempotent.
        """
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        if current_version < 0:
            self._snapshots[version].write(updates)
        elif len(self._changes_since_snapshot()) >= self.max_changes:
            self._snapshots[version].write(self._overlaid(self.read(), updates))
        else:
            self._changes[version].write(updates)

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        if self.version() < 0:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")
        snapshot = self._snapshots[self._snapshots.numbers()[-1]].read()
        paths = [
            self._changes[version].path for version in self._changes_since_snapshot()
        ]
        if not paths:
            return snapshot
        reader = self.folder.spark.read.schema(snapshot.schema)
        changes = reader.option("basePath", self._changes.folder.path).parquet(*paths)
        if len(paths) > 1:
            changes = top_n_per_group(changes, self.keys, [F.desc("version")], 1)
        return self._overlaid(snapshot, changes.select(*snapshot.columns))

    def _changes_since_snapshot(self) -> list[int]:
        snapshot_version = self._snapshots.numbers()[-1]
        return [
            version for version in self._changes.numbers() if version > snapshot_version
        ]

    def _overlaid(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = null_safe_join(
            existing, updates.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(updates)
