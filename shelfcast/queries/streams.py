"""Streaming queries that replay the raw tables, with one stop and restart partway through."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.feeds import FEEDS, ORDERS, SALES, STOCK, Feed
from shelfcast.functions import measures
from shelfcast.functions.columns import aliased_columns
from shelfcast.functions.frames import union_all
from shelfcast.operators.stock import STOCK_KEY
from shelfcast.queries.forecasting import forecast_fixed_order
from shelfcast.runtime import create_scratch_folder
from shelfcast.sources.inputs import InputTables
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import jobs
from shelfcast.streaming.replay import replay

# Streams restart after processing the records fetched, or last changed, before these dates.
RESPONSES_RESTART = date(2022, 2, 12)
HISTORY_RESTART = date(2022, 1, 15)

_ARRIVAL_TIME_COLUMN = "lastchangedate"


def daily_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily responses into empty tables exactly once and return totals per feed and request date."""
    warehouse = _create_empty_warehouse(spark)
    responses = InputTables(spark, data_dir).responses()
    replay(
        partial(jobs.ingest_responses, warehouse),
        [responses],
        "fetched_at",
        RESPONSES_RESTART,
    )
    ingested_df = union_all(
        warehouse.history_table(feed, tagged=True)
        .read()
        .selectExpr(
            f"'{feed.name}' AS feed",
            "date_from",
            "response_id",
            f"{feed.amount} AS amount",
        )
        for feed in FEEDS
    )
    return ingested_df.groupBy("feed", "date_from").agg(
        *aliased_columns(
            responses="count(DISTINCT response_id)",
            records="count(*)",
            amount=measures.money_total("amount"),
        )
    )


def stream_merge_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales into an empty history table, dropping exact duplicates."""
    return _run_replay(
        jobs.merge_sales,
        _create_empty_warehouse(spark),
        InputTables(spark, data_dir).history(SALES),
    )


def stream_subject_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily units, returns and payout per subject from the sales stream."""
    sales = _read_replay_input(
        spark, data_dir, SALES, "subject", "date", "quantity", "forpay"
    )
    return _run_replay(jobs.total_subject_days, _create_empty_warehouse(spark), sales)


def stream_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest stock per barcode and warehouse from a stream of out-of-order snapshots."""
    stock = _read_replay_input(
        spark, data_dir, STOCK, *STOCK_KEY, "quantity", "quantityfull", "price"
    )
    return _run_replay(jobs.track_stock, _create_empty_warehouse(spark), stock)


def stream_order_sale_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed orders to sales within 30 days and compute the time from order to sale."""
    orders = _read_replay_input(spark, data_dir, ORDERS, "odid", "date")
    sales = _read_replay_input(spark, data_dir, SALES, "odid", "date", "saleid")
    return _run_replay(jobs.match_orders, _create_empty_warehouse(spark), orders, sales)


def stream_forecast_monitor(
    spark: SparkSession, data_dir: str, train_end_date: date = date(2021, 12, 31)
) -> DataFrame:
    """Store a baseline forecast, then flag the days on which streamed sales fall outside its confidence interval."""
    warehouse = _create_empty_warehouse(spark)
    warehouse.forecasts.replace(forecast_fixed_order(spark, data_dir, train_end_date))
    sales = _read_replay_input(spark, data_dir, SALES, "subject", "date", "quantity")
    return _run_replay(jobs.monitor_forecasts, warehouse, sales)


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark))


def _read_replay_input(
    spark: SparkSession, data_dir: str, feed: Feed, *columns: str
) -> DataFrame:
    """Select the arrival time and ``columns`` from a feed's history, so the replay does not write unused columns."""
    return (
        InputTables(spark, data_dir)
        .history(feed)
        .select(_ARRIVAL_TIME_COLUMN, *columns)
    )


def _run_replay(
    job: Callable[..., DataFrame], warehouse: Warehouse, *tables: DataFrame
) -> DataFrame:
    return replay(
        partial(job, warehouse), tables, _ARRIVAL_TIME_COLUMN, HISTORY_RESTART
    )
