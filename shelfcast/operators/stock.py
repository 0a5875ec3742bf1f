"""Inventory analysis: stock levels, stockouts, sell-through, stock cover and reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    expr,
    lag,
    lead,
    to_date,
    trunc,
)

from shelfcast.functions.columns import all_not_null, aliased_columns
from shelfcast.functions.frames import union_all
from shelfcast.operators.asof import asof_join
from shelfcast.period import Period, day_literal
from shelfcast.runtime import stage

# Stock is tracked per barcode and warehouse.
STOCK_KEY = ["barcode", "warehousename"]
_IS_VALID_SNAPSHOT = all_not_null(*STOCK_KEY, "lastchangedate", "quantity")


def current_stock(stock: DataFrame) -> DataFrame:
    """Return the latest snapshot and last in-stock time per stock key. Supports batch and streaming input."""
    return (
        stock.filter(_IS_VALID_SNAPSHOT)
        .groupBy(*STOCK_KEY)
        .agg(
            *aliased_columns(
                latest="max(struct(lastchangedate, quantity, quantityfull, price))",
                last_in_stock="max(if(quantity > 0, lastchangedate, NULL))",
            )
        )
        .select(*STOCK_KEY, "latest.*", "last_in_stock")
    )


def forward_fill_stock(stock: DataFrame, period: Period) -> DataFrame:
    """Return each stock key's daily closing quantity and snapshot age over ``period``, from its first snapshot onward.

    Snapshots are first reduced to the latest per day, then forward-filled until the next one.
    """
    first_day = day_literal(period.first)
    last_day = day_literal(period.last)
    closing_snapshots = (
        stock.filter(f"{_IS_VALID_SNAPSHOT} AND date(lastchangedate) <= {last_day}")
        .groupBy(
            *STOCK_KEY,
            *aliased_columns(since=f"greatest(date(lastchangedate), {first_day})"),
        )
        .agg(*aliased_columns(closing="max(struct(lastchangedate, quantity))"))
    )
    next_snapshot_day = lead("since").over(
        Window.partitionBy(*STOCK_KEY).orderBy("since")
    )
    intervals = closing_snapshots.withColumn(
        "until", coalesce(date_sub(next_snapshot_day, 1), expr(last_day))
    )
    return intervals.selectExpr(
        "*", "explode(sequence(since, until)) AS day"
    ).selectExpr(
        *STOCK_KEY,
        "day",
        "closing.quantity",
        "datediff(day, date(closing.lastchangedate)) AS age_days",
    )


def find_stockout_periods(stock: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-stock snapshots per stock key, grouped by the next in-stock snapshot."""
    snapshots = (
        stock.filter(_IS_VALID_SNAPSHOT)
        .groupBy(*STOCK_KEY, "lastchangedate")
        .agg(*aliased_columns(held="max(quantity)"))
    )
    out_of_stock = snapshots.filter("held <= 0").drop("held")
    in_stock = snapshots.filter("held > 0").drop("held")
    return (
        asof_join(out_of_stock, in_stock, STOCK_KEY, "lastchangedate", forward=True)
        .groupBy(*STOCK_KEY, col("match.lastchangedate").alias("ended_at"))
        .agg(*aliased_columns(started_at="min(lastchangedate)", n_snapshots="count(*)"))
        .select(*STOCK_KEY, "started_at", "ended_at", "n_snapshots")
    )


def join_orders_with_stock(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Join each distinct order line to the latest stock quantity and price as of the order time."""
    order_lines = orders.selectExpr("odid", "date AS at", *STOCK_KEY).distinct()
    snapshots = stock.selectExpr(
        *STOCK_KEY, "lastchangedate AS at", "quantity", "price"
    )
    return asof_join(order_lines, snapshots, STOCK_KEY, "at").selectExpr(
        "odid",
        "at AS ordered_at",
        *STOCK_KEY,
        "match.at AS snapshot_at",
        "match.quantity AS stock_quantity",
        "match.price AS stock_price",
    )


def compute_delivery_sell_through(supplies: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute units delivered, net units sold, sell-through rate and sell-out date per accepted delivery line."""
    delivery_keys = ["incomeid", "barcode"]
    deliveries = (
        supplies.filter(f"status = 'accepted' AND {all_not_null(*delivery_keys)}")
        .groupBy(*delivery_keys)
        .agg(
            *aliased_columns(delivered="max(struct(lastchangedate, quantity)).quantity")
        )
    )
    daily_sales = (
        sales.filter(all_not_null(*delivery_keys, "date", "quantity"))
        .distinct()
        .groupBy(*delivery_keys, to_date("date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .withColumn(
            "so_far",
            F.sum("units").over(Window.partitionBy(*delivery_keys).orderBy("day")),
        )
    )
    return (
        deliveries.join(daily_sales, delivery_keys, "left")
        .groupBy(*delivery_keys, "delivered")
        .agg(
            *aliased_columns(
                net_sold="coalesce(sum(units), 0)",
                sell_through="if(delivered > 0, coalesce(sum(units), 0) / delivered, NULL)",
                sold_out_day="min(if(delivered > 0 AND so_far >= delivered, day, NULL))",
            )
        )
    )


def compute_stock_cover(
    stock: DataFrame, forecasts: DataFrame, as_of: date
) -> DataFrame:
    """Project each forecast subject's stockout date and shortfall from its stock on hand at the end of ``as_of``."""
    latest_snapshots = (
        stock.filter(f"{_IS_VALID_SNAPSHOT} AND subject IS NOT NULL")
        .filter(f"date(lastchangedate) <= {day_literal(as_of)}")
        .groupBy(*STOCK_KEY)
        .agg(*aliased_columns(latest="max(struct(lastchangedate, quantity, subject))"))
    )
    on_hand = latest_snapshots.groupBy("latest.subject").agg(
        *aliased_columns(on_hand="sum(greatest(latest.quantity, 0))")
    )
    cumulative_demand = forecasts.withColumn(
        "so_far", F.sum("forecast").over(Window.partitionBy("subject").orderBy("day"))
    )
    return (
        cumulative_demand.join(on_hand, "subject", "left")
        .fillna({"on_hand": 0})
        .groupBy("subject", "on_hand")
        .agg(
            *aliased_columns(
                demand="max_by(so_far, day)",
                runout_day="min(if(so_far > on_hand, day, NULL))",
            )
        )
        .withColumn("shortfall", expr("greatest(demand - on_hand, 0)"))
    )


def reconcile_stock(
    stock: DataFrame, supplies: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute units received, units sold and the unexplained change between each stock key's monthly closing balances.

    A month's closing balance is its latest ``quantityfull`` snapshot. Before sorting, movements are aggregated into two
    buckets per month (``turn``): up to that snapshot and after it. This limits each window partition to two rows per
    month, even for hot keys.
    """
    bucket_sql = "2 * (year(at) * 12 + month(at)) AS turn"
    snapshots = (
        stock.selectExpr(*STOCK_KEY, "lastchangedate AS at", "quantityfull AS units")
        .dropna()
        .selectExpr("*", bucket_sql)
    )
    closing_balances = stage(
        snapshots.groupBy(*STOCK_KEY, "turn").agg(
            *aliased_columns(counted="max(struct(at, units))")
        )
    )
    accepted = supplies.filter(
        f"status = 'accepted' AND incomeid IS NOT NULL AND {_IS_VALID_SNAPSHOT}"
    ).groupBy(*STOCK_KEY, "incomeid")
    deliveries = accepted.agg(
        *aliased_columns(
            latest="max(struct(lastchangedate AS at, quantity AS received))"
        )
    )
    sales_lines = sales.filter(all_not_null(*STOCK_KEY, "date", "quantity")).distinct()
    sales_lines = sales_lines.selectExpr(*STOCK_KEY, "date AS at", "quantity AS sold")
    movements = union_all(
        [deliveries.select(*STOCK_KEY, "latest.*"), sales_lines]
    ).selectExpr("*", bucket_sql)
    movements = movements.join(closing_balances, [*STOCK_KEY, "turn"], "left")
    movements = movements.selectExpr(
        *STOCK_KEY, "turn + if(at > counted.at, 1, 0) AS turn", "received", "sold"
    )
    buckets = union_all([movements, closing_balances]).groupBy(*STOCK_KEY, "turn")
    metrics = aliased_columns(
        received="nvl(sum(received), 0)", net_sold="nvl(sum(sold), 0)"
    )
    buckets = buckets.agg(
        *aliased_columns(closed_at="max(counted.at)", closing="max(counted.units)"),
        *metrics,
    )

    window = Window.partitionBy(*STOCK_KEY).orderBy("turn")
    running_totals = buckets.withColumns(
        {name: F.sum(name).over(window) for name in ("received", "net_sold")}
    )
    intervals = running_totals.filter("closed_at IS NOT NULL").select(
        *STOCK_KEY,
        trunc(to_date("closed_at"), "month").alias("month"),
        lag("closed_at").over(window).alias("opened_at"),
        "closed_at",
        lag("closing").over(window).alias("opening"),
        "closing",
        *(
            (col(name) - lag(name).over(window)).alias(name)
            for name in ("received", "net_sold")
        ),
    )
    unexplained = expr("closing - opening - received + net_sold")
    return intervals.filter("opened_at IS NOT NULL").withColumn(
        "unexplained", unexplained
    )
