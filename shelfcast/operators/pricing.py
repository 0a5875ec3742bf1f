"""Price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions import measures
from shelfcast.functions.columns import all_not_null, aliased_columns

# Slopes below this magnitude are treated as floating-point noise.
_MIN_SLOPE = 1e-9


def estimate_price_elasticity(sales: DataFrame) -> DataFrame:
    """Compute the least-squares slope of log units on log price paid for each barcode whose daily price varied.

    An ``elasticity`` of -2 means that a 1% lower price is associated with 2% more units sold. Days without sales
    have no price and are excluded. The fitted line passes through ``typical_price`` and ``typical_units``.
    """
    # Round the mean to the nearest cent with integer division; a decimal average would lose precision before rounding.
    mean_cents_sql = "(200 * sum(finishedprice) + count(*)) DIV (2 * count(*))"
    daily_sales = (
        sales.filter(
            f"{measures.IS_SALE} AND {all_not_null('barcode', 'date')} AND quantity > 0 AND finishedprice > 0"
        )
        .groupBy("barcode", *aliased_columns(day="date(date)"))
        .agg(*aliased_columns(units="sum(quantity)", cents=mean_cents_sql))
        .selectExpr("*", "ln(units) AS log_units", "ln(cents / 100) AS log_price")
    )
    slope_sql = "regr_slope(log_units, log_price)"
    return (
        daily_sales.groupBy("barcode")
        .agg(
            *aliased_columns(
                n_days="count(*)",
                elasticity=f"if(min(units) < max(units) AND abs({slope_sql}) >= {_MIN_SLOPE}, {slope_sql}, 0)",
                typical_price="exp(avg(log_price))",
                typical_units="exp(avg(log_units))",
                repriced="min(cents) < max(cents)",
            )
        )
        .filter("repriced")
        .drop("repriced")
    )
