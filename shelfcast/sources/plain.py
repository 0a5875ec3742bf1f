"""Tables stored as a flat folder of part files, so external tools can read them directly."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import Folder
from shelfcast.sources.stored import LoadId, MissingTableError, TableVersion

_COMMIT_MARKER_FILE = "_receipt.json"


class OverwriteTable:
    """A folder of Parquet files at ``path`` that is fully overwritten on each write.

    New data is written to a staging folder first, so a failed write leaves the existing data intact and the new data
    can be derived from the table itself. The folders are then swapped by renaming: the previous version moves under
    ``_superseded`` next to ``path``, hidden from readers of the table and its parent. A folder containing unrelated
    files is never moved.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        return self._folder.has(_COMMIT_MARKER_FILE)

    def holds(self, load: LoadId | None) -> bool:
        return self.exists() and TableVersion(
            loads=json.loads(self._folder.read_text(_COMMIT_MARKER_FILE))
        ).holds(load)

    def read(self) -> DataFrame:
        if not self.exists():
            raise MissingTableError(f"Nothing has been stored at {self.path} yet")
        return self._scan()

    def replace(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Overwrite the table with ``df``, unless it was last written by this ``load``."""
        if self.holds(load):
            return
        if self._folder.names() and not self.exists():
            raise ValueError(
                f"{self.path} holds other files; name a new or empty folder"
            )
        staging_folder = self._aside("_drafts").child(uuid.uuid4().hex)
        self._save(df, staging_folder.path)
        staging_folder.publish_text(
            _COMMIT_MARKER_FILE, json.dumps({load.writer: load.mark} if load else {})
        )
        if self._folder.exists():
            self._folder.move_to(self._aside("_superseded").child(uuid.uuid4().hex))
        staging_folder.move_to(self._folder)

    def unused_folders(self) -> list[str]:
        """List superseded versions and aborted writes. They are safe to delete while no job is writing to the table."""
        cleanup_roots = self._aside("_superseded"), self._aside("_drafts")
        return [
            f"{folder.path}/{name}"
            for folder in cleanup_roots
            for name in folder.names()
        ]

    def _aside(self, prefix: str) -> Folder:
        return self._folder.parent.child(f"{prefix}/{self._folder.name}")

    def _scan(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)
