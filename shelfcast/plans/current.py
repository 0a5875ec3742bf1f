"""Current-state tables that hold only the latest version of each sale or order line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfcast.feeds import Feed
from shelfcast.operators.history import (
    VersioningSpec,
    get_latest_versions,
    get_rows_to_upsert,
)
from shelfcast.plans.ingest import LoadReport, load_feeds
from shelfcast.runtime import run_concurrently, stage
from shelfcast.sources.stored import VersionedTable
from shelfcast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CurrentState:
    """Maintains the latest row per key for one feed. Rows without a key are deduplicated and stored separately.

    ``change_kind`` records how each key has changed since the last ``rebuild``: 'unchanged', 'updated' or 'inserted'.
    """

    warehouse: Warehouse
    versioning: VersioningSpec

    @property
    def table(self) -> VersionedTable:
        feed = self.versioning.feed
        key = self.versioning.key
        schema = f"{feed.schema}, change_kind string"
        return self.warehouse.table(
            f"current_{feed.name}", schema, keys=[key], dated_by=[feed.event_time]
        )

    @property
    def keyless(self) -> VersionedTable:
        feed = self.versioning.feed
        return self.warehouse.table(f"keyless_{feed.name}", feed.schema)

    def rebuild(self) -> None:
        """Rebuild both tables from the feed's full history."""
        history = self.warehouse.history(self.versioning.feed)
        latest_versions = get_latest_versions(history, self.versioning).withColumn(
            "change_kind", lit("unchanged")
        )
        self.keyless.replace(self._without_key(history).distinct())
        self.table.replace(latest_versions)

    def upsert(self, batch: DataFrame) -> None:
        """Insert new keys and update changed ones. Only changes are written, so the operation is idempotent."""
        table, keyless = self.table, self.keyless
        jobs = {
            "current rows": lambda: table.upsert(
                get_rows_to_upsert(batch, table.read(), self.versioning)
            ),
            "rows without a key": lambda: keyless.append(
                self._without_key(batch).subtract(keyless.read())
            ),
        }
        run_concurrently(self.warehouse.spark, jobs)

    def upsert_responses(self, responses: DataFrame) -> LoadReport:
        """Upsert the feed's records from ``responses``, one batch per job. The first run builds the table."""
        if not self.table.exists():
            self.rebuild()

        def upsert_by_job(_: Feed, records: DataFrame) -> str:
            records = stage(records)
            for (job,) in sorted(records.select("job").distinct().collect()):
                self.upsert(records.filter(col("job") == job).drop("job"))
            return "upserted"

        feed_responses = responses.filter(col("feed") == self.versioning.feed.name)
        return load_feeds(self.warehouse, feed_responses, upsert_by_job, tags=["job"])

    def _without_key(self, df: DataFrame) -> DataFrame:
        return df.filter(f"NOT {self.versioning.has_key}")
