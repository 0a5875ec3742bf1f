"""Customer order outcomes and order-to-sale matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from shelfcast.functions import measures
from shelfcast.functions.columns import all_not_null, aliased_columns
from shelfcast.operators.asof import asof_join

# A sale is attributed to an order if it occurs within this many days after the order.
PURCHASE_WINDOW_DAYS = 30
OUTCOMES = ("returned", "kept", "cancelled", "pending")


def summarize_order_outcomes(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Count order lines by outcome per subject and month, with the buyout rate and mean days to sale."""
    order_lines = (
        orders.filter("odid IS NOT NULL")
        .groupBy("odid")
        .agg(
            *aliased_columns(
                day="date(min(date))",
                subject="min(subject)",
                cancelled="bool_or(iscancel)",
            )
        )
    )
    sales_by_order = (
        sales.filter("odid IS NOT NULL")
        .groupBy("odid")
        .agg(
            *aliased_columns(
                returned=f"bool_or({measures.IS_RETURN})",
                sold=f"bool_or({measures.IS_SALE})",
                sale_day=f"date(min(if({measures.IS_SALE}, date, NULL)))",
            )
        )
    )
    outcome_sql = """
        CASE WHEN returned THEN 'returned' WHEN sold THEN 'kept' WHEN cancelled THEN 'cancelled'
             ELSE 'pending' END
    """
    return (
        order_lines.join(sales_by_order, "odid", "left")
        .withColumn("outcome", expr(outcome_sql))
        .groupBy("subject", trunc("day", "month").alias("order_month"))
        .agg(
            *aliased_columns(
                n_orders="count(*)",
                **{
                    f"n_{outcome}": f"count_if(outcome = '{outcome}')"
                    for outcome in OUTCOMES
                },
                buyout_rate="count_if(outcome = 'kept') / count(*)",
                avg_days_to_sale="avg(datediff(sale_day, day))",
            )
        )
    )


def build_order_events(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Union orders and sales into events with ``odid``, ``at`` and ``is_order``. Supports batch and streaming input."""
    order_events = orders.selectExpr("odid", "date AS at", "true AS is_order")
    sale_events = sales.filter(measures.IS_SALE).selectExpr(
        "odid", "date AS at", "false AS is_order"
    )
    return order_events.unionByName(sale_events).filter(all_not_null("odid", "at"))


def match_purchases(events: DataFrame) -> DataFrame:
    """Match each order to its first sale within the purchase window, if any.

    ``events`` must be the deduplicated output of ``build_order_events``.
    """
    order_events, sale_events = (
        events.filter(condition).select("odid", "at")
        for condition in ("is_order", "NOT is_order")
    )
    within_window = f"match.at <= at + INTERVAL {PURCHASE_WINDOW_DAYS} DAYS"
    return (
        asof_join(order_events, sale_events, ["odid"], "at", forward=True)
        .selectExpr(
            "odid",
            "at AS ordered_at",
            f"if({within_window}, match.at, NULL) AS sold_at",
        )
        .selectExpr("*", "(sold_at - ordered_at) DIV INTERVAL 1 SECOND AS wait_seconds")
    )
