"""Build the stored mart and refresh it incrementally after appends and merges."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import asdict
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.feeds import (
    ARTICLE_SIZE_KEY,
    EVENT_FEEDS,
    PRODUCT_KEY,
    SUPPLIES,
    Feed,
    Histories,
)
from shelfcast.functions.columns import aliased_columns
from shelfcast.functions.frames import join_null_safe, union_all
from shelfcast.operators.mart import (
    CELL_KEY,
    CLASSIC_RULES,
    MartRules,
    cells_of,
    daily_mart,
)
from shelfcast.operators.products import build_product_dimension
from shelfcast.period import Period
from shelfcast.runtime import stage
from shelfcast.sources.stored import (
    LoadId,
    VersionedTable,
    month_key_sql,
    day_column_name,
    month_column_name,
    build_day_filter,
)
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each build and refresh saves the product dimension here so the next refresh avoids a full scan of the history tables.
_PRODUCTS_TABLE = "mart_products"


def build_mart(
    warehouse: Warehouse,
    period: Period,
    rules: MartRules = CLASSIC_RULES,
    *,
    store: bool = True,
    load: LoadId | None = None,
) -> DataFrame:
    """Build the mart from the full history tables and, if ``store`` is true, overwrite the stored mart."""
    snapshot = _HistorySnapshot(warehouse)
    if not store:
        return daily_mart(snapshot.histories(), period, rules)
    mart = warehouse.mart
    products_table = warehouse.table(_PRODUCTS_TABLE)
    rows = daily_mart(
        snapshot.histories(),
        period,
        rules,
        store_products=partial(_stored, products_table),
    )
    mart.replace(
        rows,
        load,
        {
            **_build_lineage_metadata(snapshot, period, rules),
            "products": products_table.version().number,
        },
    )
    return mart.read()


def refresh_mart(
    warehouse: Warehouse,
    period: Period,
    rules: MartRules = CLASSIC_RULES,
    *,
    load: LoadId | None = None,
) -> DataFrame:
    """Refresh the stored mart to match a full rebuild, recomputing only the cells affected by new records or days.

    The source history versions are committed together with the mart's rows, so an interrupted or repeated
    refresh never double-counts a batch. Falls back to a full rebuild if the rules or the first day changed,
    or if a history table has since been overwritten or is still read from the unversioned seed data.
    """
    mart = warehouse.mart
    snapshot = _HistorySnapshot(warehouse)
    stored_lineage = mart.version().notes
    target_lineage = _build_lineage_metadata(snapshot, period, rules)
    uses_seed = any(
        snapshot.is_seeded(feed)
        for feed in EVENT_FEEDS
        if feed != SUPPLIES or rules.real_deliveries
    )
    is_compatible = (
        not uses_seed
        and stored_lineage.get("basis") == target_lineage["basis"]
        and stored_lineage["last_day"] <= target_lineage["last_day"]
    )
    if is_compatible and all(
        stored_lineage[name] == value for name, value in target_lineage.items()
    ):
        return mart.read()
    split = (
        snapshot.split_at(_HistorySnapshot(warehouse, stored_lineage["histories"]))
        if is_compatible
        else None
    )
    if split is None:
        log.info("The stored mart cannot be patched; building it anew")
        return build_mart(warehouse, period, rules, load=load)
    unchanged, added = split

    # A job interrupted before committing the mart may have saved products that are not in the mart yet.
    products_table = warehouse.table(_PRODUCTS_TABLE)
    products_in_sync = stored_lineage.get("products") == products_table.version().number
    existing_products = (
        products_table.read()
        if products_in_sync
        else build_product_dimension(unchanged)
    )
    products = _stored(products_table, _merge_new_products(existing_products, added))

    affected_cells = [
        _get_record_cells(added),
        _get_product_cells(products.filter("is_new"), mart.read(), snapshot, rules),
    ]
    if n_new_days := (
        period.last - date.fromisoformat(stored_lineage["last_day"])
    ).days:
        affected_cells.append(
            _get_record_cells(
                snapshot.histories(
                    [
                        period.last - timedelta(days=offset)
                        for offset in range(n_new_days)
                    ]
                )
            )
        )
    stale_cells = stage(
        union_all(affected_cells).filter(period.contains("day")).distinct()
    )

    rows = daily_mart(
        _read_cell_records(stale_cells, snapshot),
        period,
        rules,
        products.drop("is_new"),
    )
    mart.upsert(
        rows,
        load,
        cleared=stale_cells,
        notes={**target_lineage, "products": products_table.version().number},
    )
    return mart.read()


class _HistorySnapshot:
    """The history tables pinned to the given version numbers, or to their current versions by default."""

    def __init__(
        self, warehouse: Warehouse, version_numbers: dict[str, int] | None = None
    ) -> None:
        self.warehouse = warehouse
        self.tables = {feed: warehouse.history_table(feed) for feed in EVENT_FEEDS}
        self.versions = {
            feed: table.version(version_numbers[feed.name] if version_numbers else None)
            for feed, table in self.tables.items()
        }

    def is_seeded(self, feed: Feed) -> bool:
        return not self.versions[feed].number and self.warehouse.has_history(feed)

    def read(self, feed: Feed, days: Collection[date] | None = None) -> DataFrame:
        """Read a feed's rows, optionally filtered to the event dates in ``days``."""
        column = feed.event_time
        predicate = "true" if days is None else build_day_filter(column, days)
        if self.versions[feed].number:
            return self.tables[feed].read(predicate, self.versions[feed])
        date_columns = {
            day_column_name(column): f"date({column})",
            month_column_name(column): month_key_sql(column),
        }
        return (
            self.warehouse.seed_history(feed)
            .select("*", *aliased_columns(date_columns))
            .filter(predicate)
            .drop(*date_columns)
        )

    def histories(self, days: Collection[date] | None = None) -> Histories:
        return Histories(*(self.read(feed, days) for feed in EVENT_FEEDS))

    def split_at(
        self, previous: _HistorySnapshot
    ) -> tuple[Histories, Histories] | None:
        """Return rows unchanged since ``previous`` and rows written after it, or None if a table was overwritten."""
        splits = [
            table.split_at(previous.versions[feed], self.versions[feed])
            for feed, table in self.tables.items()
        ]
        return (
            None if None in splits else tuple(Histories(*dfs) for dfs in zip(*splits))
        )


def _build_lineage_metadata(
    snapshot: _HistorySnapshot, period: Period, rules: MartRules
) -> dict:
    """Build the lineage metadata stored with the mart: its period, rules and source history versions."""
    return {
        "basis": {"first_day": period.first.isoformat(), **asdict(rules)},
        "last_day": period.last.isoformat(),
        "histories": {
            feed.name: version.number for feed, version in snapshot.versions.items()
        },
    }


def _stored(table: VersionedTable, df: DataFrame) -> DataFrame:
    table.replace(df)
    return table.read()


def _merge_new_products(existing_products: DataFrame, added: Histories) -> DataFrame:
    """Return all products, with ``is_new`` true for those that appear only in the added records."""
    product_dfs = [
        existing_products.selectExpr(*PRODUCT_KEY, "false AS is_new"),
        build_product_dimension(added).selectExpr("*", "true AS is_new"),
    ]
    return (
        union_all(product_dfs)
        .groupBy(*PRODUCT_KEY)
        .agg(*aliased_columns(is_new="bool_and(is_new)"))
    )


def _get_record_cells(records: Histories) -> DataFrame:
    return union_all(map(cells_of, records, EVENT_FEEDS))


def _get_product_cells(
    products: DataFrame, mart: DataFrame, snapshot: _HistorySnapshot, rules: MartRules
) -> DataFrame:
    """Return the cells that match the new products on article and size, including cells with only deliveries so far."""
    existing_cells = mart.select(*CELL_KEY)
    if rules.real_deliveries:
        existing_cells = existing_cells.unionByName(
            cells_of(snapshot.read(SUPPLIES), SUPPLIES)
        )
    return join_null_safe(existing_cells, products, ARTICLE_SIZE_KEY, "left_semi")


def _read_cell_records(cells: DataFrame, snapshot: _HistorySnapshot) -> Histories:
    """Read the history records for the given cells, pruning the scan to the days those cells cover."""
    days = [day for (day,) in cells.select("day").distinct().collect()]

    def read_feed_records(feed: Feed) -> DataFrame:
        records = snapshot.read(feed, days).selectExpr(
            "*", f"date({feed.event_time}) AS day"
        )
        return join_null_safe(records, cells, CELL_KEY, "left_semi").drop("day")

    return Histories(*map(read_feed_records, EVENT_FEEDS))
