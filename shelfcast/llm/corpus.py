"""Read-only access to a folder of corpus tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """A folder with one ``<table>.parquet`` file or subfolder per table."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text`` and any additional columns."""
        return self._table("documents")

    def pages(self) -> DataFrame:
        """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._table("pages")

    def labels(self) -> DataFrame:
        """Read the labels for a subset of documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
        return self._table("labels")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
        return self._table("benchmark")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
