"""Queries for stock levels over time and in relation to orders, deliveries and forecast demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.feeds import ORDERS, SALES, STOCK, SUPPLIES
from shelfcast.operators import stock
from shelfcast.period import Period
from shelfcast.queries.defaults import PERIOD
from shelfcast.queries.forecasting import forecast_fixed_order
from shelfcast.sources.inputs import InputTables


def stock_forward_fill(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Forward-fill the stock level of each barcode and warehouse over days without a snapshot."""
    return stock.forward_fill_stock(InputTables(spark, data_dir).history(STOCK), period)


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stockout periods for each barcode and warehouse."""
    return stock.find_stockout_periods(InputTables(spark, data_dir).history(STOCK))


def orders_with_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each order line to the last reported stock level and price for its barcode and warehouse."""
    inputs = InputTables(spark, data_dir)
    return stock.join_orders_with_stock(inputs.history(ORDERS), inputs.history(STOCK))


def delivery_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sell-through rate and sold-out date of each accepted delivery line."""
    inputs = InputTables(spark, data_dir)
    return stock.compute_delivery_sell_through(
        inputs.history(SUPPLIES), inputs.history(SALES)
    )


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subject's stock with its baseline forecast to estimate the stockout date and shortfall."""
    demand = forecast_fixed_order(spark, data_dir)
    return stock.compute_stock_cover(
        InputTables(spark, data_dir).history(STOCK), demand, PERIOD.last
    )


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly stock changes with deliveries and sales to find unrecorded losses or gains."""
    inputs = InputTables(spark, data_dir)
    return stock.reconcile_stock(
        inputs.history(STOCK), inputs.history(SUPPLIES), inputs.history(SALES)
    )
