"""Export the raw tables for users and downstream systems: CSV backups, labelled tables and sorted sales."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.feeds import EVENT_FEEDS, FEEDS, SALES, Feed
from shelfcast.operators.explore import sort_for_review
from shelfcast.operators.labels import (
    SHORT_LABEL_LENGTH,
    get_column_labels,
    find_conflicting_labels,
    apply_column_labels,
)
from shelfcast.runtime import try_run_concurrently, run_concurrently
from shelfcast.sources.csv_table import CsvTable
from shelfcast.sources.stored import MissingTableError
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def back_up(
    warehouse: Warehouse, backup_dir: str, feeds: Sequence[Feed] = EVENT_FEEDS
) -> dict[str, BaseException]:
    """Write each feed's history as CSV directly to ``raw_<table>`` under ``backup_dir``, replacing any previous backup.

    A table that fails keeps its previous backup and does not block the others. Returns the exceptions by table name.
    """

    def back_up_feed(feed: Feed) -> None:
        if not warehouse.has_history(feed):
            raise MissingTableError(f"There is no {feed.table} to back up")
        _get_backup_table(warehouse.spark, backup_dir, feed).replace(
            warehouse.history(feed)
        )

    return try_run_concurrently(
        warehouse.spark, {feed.table: partial(back_up_feed, feed) for feed in feeds}
    )


def read_backup(spark: SparkSession, backup_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's history exactly as it was backed up."""
    return _get_backup_table(spark, backup_dir, feed).read()


def restore(
    warehouse: Warehouse, backup_dir: str, feeds: Sequence[Feed] = EVENT_FEEDS
) -> dict[str, BaseException]:
    """Overwrite each feed's history with its backup.

    A table that fails does not block the others. Returns the exceptions by table name.
    """

    def restore_feed(feed: Feed) -> None:
        warehouse.history_table(feed).replace(
            read_backup(warehouse.spark, backup_dir, feed)
        )

    return try_run_concurrently(
        warehouse.spark, {feed.table: partial(restore_feed, feed) for feed in feeds}
    )


def get_feed_labels(data_dictionary: DataFrame) -> dict[str, str]:
    """Look up the column labels for the five raw tables in ``data_dictionary``."""
    return get_column_labels(
        data_dictionary, {column for feed in FEEDS for column in feed.columns}
    )


def publish_labelled(
    warehouse: Warehouse,
    labels: Mapping[str, str],
    max_length: int | None = SHORT_LABEL_LENGTH,
) -> dict[Feed, DataFrame]:
    """Write the five raw tables to ``labelled_<table>`` with human-readable column names, and return them."""
    tables = {feed: warehouse.table(f"labelled_{feed.table}") for feed in FEEDS}

    def publish_feed(feed: Feed) -> None:
        if conflicts := find_conflicting_labels(feed.columns, labels):
            log.warning(
                "Labels refused in %s because they would clash: %s",
                feed.table,
                conflicts,
            )
        tables[feed].replace(
            apply_column_labels(warehouse.history(feed), labels, max_length)
        )

    run_concurrently(
        warehouse.spark, {feed.table: partial(publish_feed, feed) for feed in FEEDS}
    )
    return {feed: table.read() for feed, table in tables.items()}


def export_sorted_sales(warehouse: Warehouse) -> DataFrame:
    """Write the full sales history to ``sorted_sales`` with rows numbered in review order, and return it."""
    table = warehouse.table("sorted_sales")
    table.replace(sort_for_review(warehouse.history(SALES)))
    return table.read()


def _get_backup_table(spark: SparkSession, backup_dir: str, feed: Feed) -> CsvTable:
    return CsvTable(spark, f"{backup_dir}/raw_{feed.table}", feed.schema)
