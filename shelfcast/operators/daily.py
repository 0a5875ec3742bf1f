"""Daily aggregates for each feed. Duplicate and revised rows are all counted, and null keys are grouped together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from shelfcast.feeds import BARCODED_ITEM_KEY, PRODUCT_KEY
from shelfcast.functions import measures
from shelfcast.functions.columns import aliased_columns

# Price columns of a sales line: list price, price after agreed discounts, seller payout, price paid by the customer.
PRICES = ["totalprice", "pricewithdisc", "forpay", "finishedprice"]
# Stock snapshot counts and flags that are summed across warehouses.
STOCK_COUNTS = [
    "quantity",
    "issupply",
    "isrealization",
    "quantityfull",
    "quantitynotinorders",
    "inwaytoclient",
    "inwayfromclient",
    "daysonsite",
]

SALES_MEANS = {
    f"avg_{price}": measures.mean_price_per_sale_line(price) for price in PRICES
}
SALES_UNITS = {
    "sum_sales": measures.UNITS_SOLD,
    "sum_returned": measures.UNITS_RETURNED,
}
SALES_VALUES = {
    **{f"sum_q_{price}": measures.value_sold(price) for price in PRICES},
    **{f"sum_q_{price}_returned": measures.value_returned(price) for price in PRICES},
}
STOCK_SUMS = {f"sum_{count}_storage": f"sum(bigint({count}))" for count in STOCK_COUNTS}
STOCK_MEANS = {
    "avg_price_storage": measures.money_mean("price"),
    "avg_discount_storage": "avg(discount)",
}


def daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate mean prices and the units and value of sales and returns per product and day."""
    by_day = sales.groupBy(*PRODUCT_KEY, to_date("date").alias("day"))
    return by_day.agg(*aliased_columns({**SALES_MEANS, **SALES_UNITS, **SALES_VALUES}))


def daily_orders(orders: DataFrame) -> DataFrame:
    """Aggregate units ordered (including cancelled orders) and the mean positive list price per product and day."""
    return orders.groupBy(*PRODUCT_KEY, to_date("date").alias("day")).agg(
        *aliased_columns(
            sum_q_purchased=measures.UNITS_SOLD,
            avg_totalprice_purchased=measures.money_mean(
                "if(totalprice > 0, totalprice, NULL)"
            ),
        )
    )


def daily_stock(stock: DataFrame) -> DataFrame:
    """Sum all stock snapshots and average their price and discount per barcoded item and day."""
    by_day = stock.groupBy(*BARCODED_ITEM_KEY, to_date("lastchangedate").alias("day"))
    return by_day.agg(*aliased_columns({**STOCK_SUMS, **STOCK_MEANS}))


def daily_supplies(supplies: DataFrame) -> DataFrame:
    """Sum delivery line units, regardless of status, per barcoded item and last change date."""
    by_day = supplies.groupBy(
        *BARCODED_ITEM_KEY, to_date("lastchangedate").alias("day")
    )
    return by_day.agg(F.sum("quantity").alias("sum_q_supplies"))


def aggregate_daily_units(sales: DataFrame, key: str) -> DataFrame:
    """Sum units sold per ``key`` and day directly from the sales lines."""
    sold = sales.filter("quantity > 0")
    return sold.groupBy(key, to_date("date").alias("day")).agg(
        F.sum("quantity").alias("sum_sales")
    )


def subject_totals(sales: DataFrame) -> DataFrame:
    """Aggregate line count, units sold and returned, and payout per subject and non-null day (batch or streaming)."""
    by_day = sales.filter("date IS NOT NULL").groupBy(
        "subject", to_date("date").alias("day")
    )
    return by_day.agg(
        *aliased_columns(
            n_lines="count(*)",
            **SALES_UNITS,
            sum_q_forpay=measures.value_sold("forpay"),
        )
    )
