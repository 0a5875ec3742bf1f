"""Copy tables between the warehouse and a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.feeds import Feed
from shelfcast.operators.conform import conform_to_schema
from shelfcast.sources.database import Database
from shelfcast.sources.warehouse import Warehouse


def import_history(
    warehouse: Warehouse,
    feed: Feed,
    database: Database,
    table: str,
    partition_column: str | None = None,
) -> DataFrame:
    """Overwrite the feed's history with the contents of a database table.

    The table is read in parallel by ranges of the integer ``partition_column``, which defaults to the marketplace's
    article number.
    """
    if partition_column is None:
        dtypes = database.read_table(warehouse.spark, table).dtypes
        integer_columns = (
            name for name, sql_type in dtypes if sql_type.endswith("int")
        )
        partition_column = next(
            (name for name in integer_columns if name.lower() in ("nmid", "nm_id")),
            None,
        )
    history = warehouse.history_table(feed)
    history.replace(
        conform_to_schema(
            database.read_table(warehouse.spark, table, partition_column), feed
        )
    )
    return history.read()


def publish_table(
    warehouse: Warehouse,
    source_table: str,
    database: Database,
    target_table: str | None = None,
) -> None:
    """Overwrite a database table with a warehouse table for SQL dashboards. The target defaults to the source name."""
    database.replace(warehouse.table(source_table).read(), target_table or source_table)
