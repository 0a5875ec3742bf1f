"""Exploratory queries for spot-checking the sales history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.feeds import SALES
from shelfcast.operators import explore
from shelfcast.queries.defaults import FEATURED_SUBJECT
from shelfcast.sources.inputs import InputTables


def sales_lookup(
    spark: SparkSession,
    data_dir: str,
    barcode: str = "2900000000001",
    day: date = date(2021, 9, 2),
) -> DataFrame:
    """Return all sales and return lines for the given barcode and day."""
    return explore.filter_by_barcode_and_day(
        InputTables(spark, data_dir).history(SALES), barcode, day
    )


def sales_since(
    spark: SparkSession,
    data_dir: str,
    subject: str = "aprons",
    size: str = "XL",
    since: date = date(2021, 11, 1),
) -> DataFrame:
    """Return all sales and return lines for the given subject and size on or after ``since``."""
    return explore.filter_item_sales_since(
        InputTables(spark, data_dir).history(SALES), subject, size, since
    )


def daily_by_sale_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily signed units and mean paid price by barcode and sale type (sale, return, surcharge or other)."""
    return explore.aggregate_daily_by_sale_type(
        InputTables(spark, data_dir).history(SALES)
    )


def item_price_series(
    spark: SparkSession,
    data_dir: str,
    subject: str = FEATURED_SUBJECT,
    size: str = "0",
    sale_types: Sequence[str] = explore.CHARTED_TYPES,
) -> DataFrame:
    """Return one item's daily units and prices for charting its sales and returns."""
    return explore.build_item_price_series(
        InputTables(spark, data_dir).history(SALES), subject, size, sale_types
    )


def sample_item_series(spark: SparkSession, data_dir: str, seed: int = 20) -> DataFrame:
    """Return daily units and prices for one subject and size, sampled deterministically using ``seed``."""
    return explore.sample_item_series(InputTables(spark, data_dir).history(SALES), seed)
