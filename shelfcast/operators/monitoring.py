"""Monitoring of actual daily sales against forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.operators.daily import aggregate_daily_units
from shelfcast.operators.forecasts import FORECAST_VALUES
from shelfcast.period import Period

FORECAST_KEY = ["subject", "day"]


def check_forecast_bounds(
    forecasts: DataFrame, sales: DataFrame, period: Period
) -> DataFrame:
    """Classify each forecast day with sales in ``period`` as 'below', 'within' or 'above' its prediction interval.

    Supports batch and streaming sales. Streaming state is one total per subject and day in the period.
    """
    actuals = aggregate_daily_units(
        sales.filter(period.contains("date(date)")), "subject"
    )
    return _with_bound_check(actuals.join(forecasts, FORECAST_KEY))


def build_initial_bound_checks(forecasts: DataFrame) -> DataFrame:
    """Return the initial bound check for every forecast day, assuming zero sales."""
    return _with_bound_check(forecasts.selectExpr("*", "0L AS sum_sales"))


def _with_bound_check(df: DataFrame) -> DataFrame:
    # The upper bound can be negative. Clamp it to 0 so that zero sales are never classified as 'above'.
    verdict_sql = """
        CASE WHEN sum_sales < confint_lower THEN 'below'
             WHEN sum_sales > greatest(confint_upper, 0) THEN 'above' ELSE 'within' END
    """
    return df.selectExpr(
        *FORECAST_KEY,
        *FORECAST_VALUES,
        "sum_sales AS actual",
        "sum_sales - forecast AS forecast_error",
        f"{verdict_sql} AS verdict",
    )
