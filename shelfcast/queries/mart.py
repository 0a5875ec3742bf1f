"""Queries for the daily mart, its input aggregates, and the time series and dashboards derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.feeds import ORDERS, SALES, STOCK, SUPPLIES
from shelfcast.operators import daily, dashboards, mart, series
from shelfcast.period import Period
from shelfcast.plans.forecasting import save_training_series
from shelfcast.plans.ingest import append_daily
from shelfcast.plans.mart import build_mart, refresh_mart
from shelfcast.queries.defaults import DASHBOARD_SUBJECTS, FETCHED_PERIOD, PERIOD
from shelfcast.runtime import run_concurrently
from shelfcast.sources.inputs import InputTables
from shelfcast.sources.stored import LoadId
from shelfcast.sources.warehouse import Warehouse


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily units, revenue, returns and mean prices per product, for each of the four price columns."""
    return daily.daily_sales(InputTables(spark, data_dir).history(SALES))


def daily_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily units ordered and mean list price per product."""
    return daily.daily_orders(InputTables(spark, data_dir).history(ORDERS))


def daily_product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily stock, goods in transit, mean price and mean discount per barcode across warehouses."""
    return daily.daily_stock(InputTables(spark, data_dir).history(STOCK))


def daily_product_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily units in inbound delivery lines per barcode."""
    return daily.daily_supplies(InputTables(spark, data_dir).history(SUPPLIES))


def daily_mart(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Build and store the product-by-day mart under the classic rules."""
    return build_mart(
        Warehouse.temporary(InputTables(spark, data_dir)), period, mart.CLASSIC_RULES
    )


def daily_mart_corrected(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Build and store the mart without double counting, including actual deliveries and order-only days."""
    return build_mart(
        Warehouse.temporary(InputTables(spark, data_dir)), period, mart.CORRECTED_RULES
    )


def mart_incremental_refresh(
    spark: SparkSession, data_dir: str, period: Period = FETCHED_PERIOD
) -> DataFrame:
    """Build the mart, append the daily batches, refresh it incrementally, and compare both versions by day."""
    inputs = InputTables(spark, data_dir)
    feeds = {feed.name: feed for feed in (SALES, ORDERS, STOCK)}
    warehouse = Warehouse.temporary(inputs)
    run_concurrently(
        spark,
        {name: partial(warehouse.import_history, feed) for name, feed in feeds.items()},
    )
    initial_mart = build_mart(warehouse, period)
    responses = inputs.responses().filter(col("feed").isin(*feeds))
    append_daily(
        warehouse, responses, LoadId(f"daily fetches to {period.last}")
    ).raise_failures()
    return mart.compare_by_day(initial_mart, refresh_mart(warehouse, period))


def mart_inflation_audit(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Compare mart units with raw sales per subject to measure inflation from join fan-out and duplicate loads."""
    return mart.audit_unit_inflation(InputTables(spark, data_dir).histories(), period)


def subject_history(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return the mart's daily units sold and mean payout per subject."""
    return mart.classic_subject_days(
        InputTables(spark, data_dir).histories(), period
    ).drop("mart_rows")


def dashboard_subject_matrix(
    spark: SparkSession, data_dir: str, subjects: Sequence[str] = DASHBOARD_SUBJECTS
) -> DataFrame:
    """Pivot daily units sold by subject, keeping only the days on which the first subject was active."""
    return dashboards.pivot_units_by_subject(subject_history(spark, data_dir), subjects)


def training_series(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Write each subject's gap-filled daily units to CSV and read them back."""
    warehouse = Warehouse.temporary(InputTables(spark, data_dir))
    return save_training_series(
        subject_history(spark, data_dir, period), warehouse.series
    )


def series_for_subjects(
    spark: SparkSession,
    data_dir: str,
    subjects: Sequence[str] = ("lanterns", "sundials"),
) -> DataFrame:
    """Return gap-filled daily units for the given subjects over the date range in which they were active."""
    return series.unpack(
        series.pack(
            series.filter_by_subjects(subject_history(spark, data_dir), subjects)
        )
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each subject's training series: length, date range, total units and days without sales."""
    return series.summarize_series(series.pack(subject_history(spark, data_dir)))


def series_head(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return the first rows of the training series, ordered by subject and day."""
    return (
        series.unpack(series.pack(subject_history(spark, data_dir)))
        .orderBy("subject", "day")
        .limit(num_rows)
    )


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each subject's first differences by lag, to help choose a seasonal period."""
    return series.compute_autocorrelation(series.pack(subject_history(spark, data_dir)))
