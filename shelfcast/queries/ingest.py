"""Queries that read, validate and load landed responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.feeds import (
    EVENT_FEEDS,
    FEEDS,
    ORDERS,
    SALES,
    SETTLEMENT,
    STOCK,
    SUPPLIES,
    Feed,
)
from shelfcast.operators import history, responses
from shelfcast.operators.conform import parse_dates
from shelfcast.period import Period
from shelfcast.plans import ingest
from shelfcast.plans.current import CurrentState
from shelfcast.queries.defaults import FETCH_DATE, FETCHED_PERIOD
from shelfcast.sources.inputs import InputTables
from shelfcast.sources.warehouse import Warehouse

SETTLEMENT_PERIOD = Period(date(2022, 1, 1), FETCH_DATE)


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's validation status and record count. Rejected responses are quarantined."""
    inputs = InputTables(spark, data_dir)
    validated = ingest.validate(Warehouse.temporary(inputs), inputs.responses())
    return validated.select("response_id", "feed", "status", "n_records")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's observed field names and JSON types to detect new fields, renames and type changes."""
    return responses.detect_schema_drift(InputTables(spark, data_dir).responses())


def read_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed sales and returns from all valid responses."""
    return _read_landed_records(spark, data_dir, SALES)


def read_orders_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed customer orders from all valid responses."""
    return _read_landed_records(spark, data_dir, ORDERS)


def read_stock_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed stock snapshots from all valid responses."""
    return _read_landed_records(spark, data_dir, STOCK)


def read_supplies_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed delivery lines from all valid responses."""
    return _read_landed_records(spark, data_dir, SUPPLIES)


def read_settlement_feed(
    spark: SparkSession, data_dir: str, period: Period = SETTLEMENT_PERIOD
) -> DataFrame:
    """Parse typed settlement lines from all valid responses, keeping the lines booked in ``period``."""
    return responses.filter_by_booking_period(
        _read_landed_records(spark, data_dir, SETTLEMENT), period
    )


def settlement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each settlement line's order, sale and booking date strings into timestamps."""
    timestamp_columns = ["order_dt", "sale_dt", "rr_dt"]
    return parse_dates(
        InputTables(spark, data_dir).history(SETTLEMENT), also=timestamp_columns
    ).select("rrd_id", "rid", *timestamp_columns)


def backfill_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a full re-fetch of the five feeds and return an audit row for each table."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(inputs)
    report = ingest.run_audited_load(
        warehouse, lambda: ingest.backfill(warehouse, inputs.responses())
    )
    return report.drop("responses_used")


def daily_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the daily fetches of the five feeds and return an audit row for each table."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(inputs)
    report = ingest.run_audited_load(
        warehouse, lambda: ingest.append_daily(warehouse, inputs.responses())
    )
    return report.selectExpr(
        "feed",
        "action",
        "responses_used",
        "rows_before",
        "batch_rows AS rows_appended",
        "rows_after",
        "amount_after",
    )


def merge_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales history after merging the re-fetched sales and removing exact duplicates."""
    return _run_merge(spark, data_dir, SALES)


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order history after merging the re-fetched orders and removing exact duplicates."""
    return _run_merge(spark, data_dir, ORDERS)


def merge_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock history after merging the re-fetched snapshots and removing exact duplicates."""
    return _run_merge(spark, data_dir, STOCK)


def merge_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery history after merging the re-fetched lines and removing exact duplicates."""
    return _run_merge(spark, data_dir, SUPPLIES)


def upsert_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every sale and return after upserting the landed batches."""
    return _run_upsert(spark, data_dir, history.SALES_VERSIONING).drop("change_kind")


def upsert_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version and change type of every order line after upserting the landed batches."""
    return _run_upsert(spark, data_dir, history.ORDERS_VERSIONING)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns and distinct rows in the five raw tables to reveal duplicates from repeated loads."""
    inputs = InputTables(spark, data_dir)
    return history.compute_table_shapes(
        {feed.table: inputs.history(feed) for feed in FEEDS}
    )


def late_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure days from event to update for sales and orders, showing the late updates that a daily fetch misses."""
    inputs = InputTables(spark, data_dir)
    return history.compute_change_delays(
        {feed.name: inputs.history(feed) for feed in (SALES, ORDERS)}
    )


def load_gap_audit(
    spark: SparkSession, data_dir: str, period: Period = FETCHED_PERIOD
) -> DataFrame:
    """Find days with missing, partial or duplicate loads in the history tables, which would distort the forecasts."""
    inputs = InputTables(spark, data_dir)
    return history.detect_load_gaps(
        {feed.name: inputs.history(feed) for feed in EVENT_FEEDS}, period
    )


def _read_landed_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    validated = responses.with_validation_status(
        _read_feed_responses(InputTables(spark, data_dir), feed)
    )
    return responses.parse_feed_records(validated, feed, "response_id", "record_no")


def _run_merge(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(inputs)
    ingest.backfill(warehouse, _read_feed_responses(inputs, feed)).raise_failures()
    return warehouse.history(feed)


def _run_upsert(
    spark: SparkSession, data_dir: str, versioning: history.VersioningSpec
) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    state = CurrentState(Warehouse.temporary(inputs), versioning)
    state.upsert_responses(inputs.responses()).raise_failures()
    return state.table.read()


def _read_feed_responses(inputs: InputTables, feed: Feed) -> DataFrame:
    return inputs.responses().filter(col("feed") == feed.name)
