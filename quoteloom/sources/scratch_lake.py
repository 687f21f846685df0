"""A temporary lake that is scoped to the application and can therefore vacuum its own files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from quoteloom.sources.files import TempFolder
from quoteloom.sources.lake import Lake, CommitMetadata, TableWrite
from quoteloom.sources.scratch import get_scratch_root


class ScratchLake(Lake):
    """A new lake in its own temporary folder. Registered external files are never deleted."""

    def __init__(self, spark: SparkSession):
        self._home = TempFolder(spark, get_scratch_root(spark), "lake")
        self._is_sweeping = False
        super().__init__(spark, self._home.path)

    def publish(self, *writes: TableWrite, notes: CommitMetadata | None = None) -> None:
        super().publish(*writes, notes=notes)
        if self._is_sweeping:
            self.sweep()

    @contextmanager
    def sweeping(self) -> Iterator[None]:
        """Run ``sweep`` after each commit in the block. Requires exclusive access to the lake."""
        was_enabled, self._is_sweeping = self._is_sweeping, True
        try:
            yield
        finally:
            self._is_sweeping = was_enabled

    def sweep(self) -> None:
        """Vacuum the lake by deleting old table versions, overwritten months and aborted writes.

        Only safe when no job is writing to the lake and no reader still needs an older version.
        """
        self.catch_up()
        for folder in self.unused_folders(is_idle=True):
            self._home.remove(folder.removeprefix(f"{self.root}/"))
