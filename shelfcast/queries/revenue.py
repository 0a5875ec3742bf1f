"""Queries for order outcomes, pricing, revenue and settlement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.feeds import ORDERS, SALES, SETTLEMENT
from shelfcast.operators import orders, pricing, revenue
from shelfcast.queries.defaults import PERIOD
from shelfcast.sources.inputs import InputTables


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returned, kept, cancelled and pending orders per subject and month, with buy-out rate and time to sale."""
    inputs = InputTables(spark, data_dir)
    return orders.summarize_order_outcomes(
        inputs.history(ORDERS), inputs.history(SALES)
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each barcode's price elasticity from daily units sold and the price paid."""
    return pricing.estimate_price_elasticity(
        InputTables(spark, data_dir).history(SALES)
    )


def regional_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly units, returns and revenue by country, district and region, with subtotals."""
    return revenue.rollup_sales_by_region(InputTables(spark, data_dir).history(SALES))


def top_articles(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the top ``places`` articles per subject and month, ranked by payout net of returns."""
    return revenue.get_top_articles(InputTables(spark, data_dir).history(SALES), places)


def settlement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, commission, delivery costs and net payout per settlement report and subject."""
    return revenue.compute_settlement_totals(
        InputTables(spark, data_dir).history(SETTLEMENT)
    )


def settlement_reconciliation(
    spark: SparkSession, data_dir: str, month: date = PERIOD.last
) -> DataFrame:
    """Reconcile expected payouts for a month's sales with the settled amounts, per order line."""
    inputs = InputTables(spark, data_dir)
    return revenue.reconcile_payouts(
        inputs.history(SALES), inputs.history(SETTLEMENT), month
    )
