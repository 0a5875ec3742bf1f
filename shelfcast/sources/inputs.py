"""Read-only access to a folder of raw Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.feeds import EVENT_FEEDS, RESPONSE_SCHEMA, Feed, Histories
from shelfcast.sources.files import Folder


@dataclass(frozen=True)
class InputTables:
    """A folder with one ``<table>.parquet`` file or subfolder per raw table."""

    spark: SparkSession
    folder: str

    def has_history(self, feed: Feed) -> bool:
        return Folder(self.spark, self.folder).has(f"{feed.table}.parquet")

    def history(self, feed: Feed) -> DataFrame:
        return self.spark.read.schema(feed.schema).parquet(self._path(feed.table))

    def histories(self) -> Histories:
        return Histories(*map(self.history, EVENT_FEEDS))

    def responses(self) -> DataFrame:
        return read_responses(self.spark, self._path("feed_responses"))

    def labels(self) -> DataFrame:
        return read_labels(self.spark, self._path("field_labels"))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the service responses landed under ``path``, one per row."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read the column label mapping from a Parquet table or a ``.json`` file containing a single object."""
    if path.endswith(".json"):
        text_df = spark.read.text(path, wholetext=True)
        label_map_expr = (
            "from_json(value, 'map<string,string>', map('mode', 'FAILFAST'))"
        )
        return text_df.selectExpr(f"explode({label_map_expr}) AS (field_name, label)")
    return spark.read.schema("field_name string, label string").parquet(path)
