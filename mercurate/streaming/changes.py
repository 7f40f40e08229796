"""Changes that streams have taken in and that a stored table does not hold yet.

A stream that rewrote its table for every micro-batch would do more work the
larger the table gets. Here a batch only writes its own changes, to a folder of
its own. Whoever reads the table adds them to the stored rows, and so sees a
batch as soon as it is written. Once the changes of some batches have grown as large
as the table, they are folded into its next version. So no reader has to go through
all changes ever made, and all versions together take only a few times what
the changes take.

Each version of the table has its own folder of changes: publishing a version
also turns readers to the changes that came after it, in one step. A batch that
is repeated after a stop writes the same folder again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mercurate.sources.tables import current_version_path, hadoop_fs, list_names, next_version_name, path_exists, publish, scan_table, table_exists

#: Micro-batches whose changes may wait before they may be folded into the stored table.
FOLD_AFTER = 32


@dataclass(frozen=True)
class StreamedTable:
    """A stored table in ``folder`` together with the changes that it lacks."""

    spark: SparkSession
    folder: str

    @property
    def table(self) -> str:
        return f"{self.folder}/stored"

    def stored(self) -> DataFrame | None:
        """The rows of the table's current version, or None before the first."""
        return scan_table(self.spark, self.table) if table_exists(self.spark, self.table) else None

    def changes(self) -> DataFrame | None:
        """The changes that the current version lacks, or None if there are none."""
        folder = self._changes_of(self._version())
        return self.spark.read.parquet(folder).drop("batch") if path_exists(self.spark, folder) else None

    def add(self, changes: DataFrame, batch_id: int, fold: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]) -> None:
        """Write the changes of a micro-batch.

        If many batches wait, and their changes take at least as much space as the
        table, ``fold`` first gets these changes and returns the table's next rows, and the
        changes that should go on waiting, if any.
        Only batches that are known to be done are folded, as a repeated one
        may not be applied to its own result.
        """
        folder, own = self._changes_of(self._version()), f"batch={batch_id}"
        waiting = list_names(self.spark, folder) if path_exists(self.spark, folder) else []
        if own not in waiting and len(waiting) >= FOLD_AFTER and self._size(folder) >= self._size(self._current()):
            rows, rest = fold(self.changes())
            if rest is not None:
                rest.write.mode("overwrite").parquet(f"{self._changes_of(next_version_name(self.spark, self.table))}/batch=-1")
            publish(rows, self.table)
            folder = self._changes_of(self._version())
        changes.write.mode("overwrite").parquet(f"{folder}/{own}")

    def _current(self) -> str | None:
        return current_version_path(self.spark, self.table)

    def _size(self, folder: str | None) -> int:
        """Bytes of the files in ``folder``."""
        if folder is None:
            return 0
        fs, jpath = hadoop_fs(self.spark, folder)
        return fs.getContentSummary(jpath).getLength()

    def _version(self) -> str:
        return (self._current() or "none").rpartition("/")[2]

    def _changes_of(self, version: str) -> str:
        return f"{self.folder}/changes/{version.lstrip('_')}"
