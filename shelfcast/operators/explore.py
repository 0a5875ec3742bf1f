"""Lookups and chart data for manual inspection of the sales history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    expr,
    lit,
    md5,
    to_date,
)

from shelfcast.functions import measures
from shelfcast.functions.columns import all_not_null, aliased_columns
from shelfcast.operators.ordering import with_row_number
from shelfcast.period import day_literal

CHARTED_TYPES = ("sale", "return")


def filter_by_barcode_and_day(sales: DataFrame, barcode: str, day: date) -> DataFrame:
    """Return all sales lines for the given barcode and day."""
    return sales.filter(col("barcode") == barcode).filter(
        f"date(date) = {day_literal(day)}"
    )


def filter_item_sales_since(
    sales: DataFrame, subject: str, size: str, start_date: date
) -> DataFrame:
    """Return all sales lines for the given subject and size on or after ``start_date``."""
    return _filter_by_item(sales, subject, size).filter(
        f"date(date) >= {day_literal(start_date)}"
    )


def with_sale_type(sales: DataFrame) -> DataFrame:
    """Add ``sale_type`` ('sale', 'return', 'surcharge' or 'other') based on the first letter of ``saleid``."""
    return sales.withColumn("sale_type", expr(measures.SALE_TYPE))


def aggregate_daily_by_sale_type(sales: DataFrame) -> DataFrame:
    """Aggregate net units and mean paid price per barcode, subject, day, size and sale type, excluding null keys."""
    return (
        _filter_complete_sales(sales)
        .groupBy(
            "barcode", "subject", to_date("date").alias("day"), "techsize", "sale_type"
        )
        .agg(
            *aliased_columns(
                quantity=measures.NET_UNITS,
                avg_finishedprice=measures.money_mean("finishedprice"),
            )
        )
    )


def build_item_price_series(
    sales: DataFrame, subject: str, size: str, sale_types: Sequence[str] = CHARTED_TYPES
) -> DataFrame:
    """Return daily units and absolute mean price for one subject and size, per barcode and sale type."""
    if not set(sale_types) <= set(CHARTED_TYPES):
        raise ValueError(
            f"sale_types must be among {CHARTED_TYPES}, not {sale_types!r}"
        )
    daily = aggregate_daily_by_sale_type(_filter_by_item(sales, subject, size)).filter(
        col("sale_type").isin(*sale_types)
    )
    return daily.selectExpr(
        "sale_type",
        "day",
        "barcode",
        "quantity",
        "abs(avg_finishedprice) AS price",
        "quantity > 0 AS is_positive",
    )


def sample_item_series(sales: DataFrame, seed: int) -> DataFrame:
    """Return daily units and price for one (subject, size) pair with sales, sampled uniformly using ``seed``."""
    sold = _filter_complete_sales(sales).filter("sale_type = 'sale'")
    sample_hash = md5(concat_ws(":", lit(str(seed)), "subject", "techsize"))
    sampled_item = (
        sold.select("subject", "techsize")
        .distinct()
        .orderBy(sample_hash, "subject")
        .first()
    )
    daily = aggregate_daily_by_sale_type(
        _filter_by_item(sold, *sampled_item) if sampled_item else sold
    )
    return daily.selectExpr(
        "subject",
        "techsize",
        "day",
        "barcode",
        "quantity",
        "abs(avg_finishedprice) AS price",
    )


def sort_for_review(sales: DataFrame) -> DataFrame:
    """Order all lines by barcode, day, change time and sale ID (nulls last) and number them in ``row_no``."""
    sort_keys = ["barcode", to_date("date"), "lastchangedate", "saleid"]
    return with_row_number(sales, [asc_nulls_last(key) for key in sort_keys])


def _filter_by_item(sales: DataFrame, subject: str, size: str) -> DataFrame:
    return sales.filter((col("subject") == subject) & (col("techsize") == size))


def _filter_complete_sales(sales: DataFrame) -> DataFrame:
    return with_sale_type(
        sales.filter(all_not_null("barcode", "subject", "date", "techsize"))
    )
