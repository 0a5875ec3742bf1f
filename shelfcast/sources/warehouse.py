"""The warehouse directory where jobs store their tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.feeds import (
    ARTICLE_SIZE_KEY,
    EVENT_FEEDS,
    RESPONSE_SCHEMA,
    Feed,
    Histories,
)
from shelfcast.runtime import create_scratch_folder
from shelfcast.sources.csv_table import CsvTable, read_csv
from shelfcast.sources.inputs import InputTables
from shelfcast.sources.model_store import ModelStore
from shelfcast.sources.stored import VersionedTable, TableVersion

# These columns link each streamed record to its source response.
LINEAGE_COLUMNS = {"response_id": "bigint", "date_from": "date"}
SERIES_SCHEMA = "subject string, day date, sum_sales bigint"


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root``.

    Until a feed's history has been written here, reads fall back to the read-only ``seed``.
    A history missing from both reads as empty.
    """

    spark: SparkSession
    root: str
    seed: InputTables | Warehouse | None = None

    @classmethod
    def temporary(cls, seed: InputTables | Warehouse) -> Warehouse:
        """Create a warehouse backed by ``seed`` that lasts until the application exits."""
        return cls(seed.spark, create_scratch_folder(seed.spark), seed)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: str | None = None,
        *,
        keys: Sequence[str] = (),
        dated_by: Sequence[str] = (),
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path(name), schema, keys=keys, dated_by=dated_by
        )

    def history_table(self, feed: Feed, *, tagged: bool = False) -> VersionedTable:
        """Return a feed's history table. ``tagged`` adds ``LINEAGE_COLUMNS``, null for rows written by batch jobs."""
        lineage_ddl = (
            "".join(
                f"{name} {sql_type}, " for name, sql_type in LINEAGE_COLUMNS.items()
            )
            if tagged
            else ""
        )
        return self.table(feed.table, lineage_ddl + feed.schema, dated_by=feed.times)

    def has_history(self, feed: Feed) -> bool:
        return self.history_table(feed).exists() or self._seed_has(feed)

    def history(self, feed: Feed) -> DataFrame:
        table = self.history_table(feed)
        return table.read() if table.exists() else self.seed_history(feed)

    def seed_history(self, feed: Feed) -> DataFrame:
        """Return a feed's history from the seed, or an empty DataFrame if there is none."""
        return (
            self.seed.history(feed)
            if self._seed_has(feed)
            else self.history_table(feed).read(version=TableVersion())
        )

    def histories(self) -> Histories:
        return Histories(*map(self.history, EVENT_FEEDS))

    def import_history(self, feed: Feed) -> None:
        """Copy a history from the seed, unless it is stored already, so that rows can be appended to it."""
        table = self.history_table(feed)
        if not table.exists() and self._seed_has(feed):
            table.replace(self.seed.history(feed), gather=False)

    @property
    def rejected_responses(self) -> VersionedTable:
        schema = f"{RESPONSE_SCHEMA}, status string, reason string, n_records bigint"
        return self.table(
            "rejected_responses", schema, keys=["response_id"], dated_by=["fetched_at"]
        )

    @property
    def mart(self) -> VersionedTable:
        return self.table(
            "daily_mart", keys=[*ARTICLE_SIZE_KEY, "day"], dated_by=["day"]
        )

    @property
    def series(self) -> CsvTable:
        return series_table(self.spark, self.path("training_series"))

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, self.path("models"))

    @property
    def forecasts(self) -> VersionedTable:
        return self.table("forecasts")

    @property
    def wide_forecasts(self) -> VersionedTable:
        return self.table("wide_forecasts")

    def _seed_has(self, feed: Feed) -> bool:
        return self.seed is not None and self.seed.has_history(feed)


def series_table(spark: SparkSession, path: str) -> CsvTable:
    """Return the CSV table of daily training series at ``path``, which need not be in a warehouse."""
    return CsvTable(spark, path, SERIES_SCHEMA)


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """Read daily series from ``path``: either a saved series table or plain CSV files with the same header."""
    return read_csv(spark, SERIES_SCHEMA, [path])
