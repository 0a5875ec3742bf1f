"""Reshape sales and forecast tables for dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.columns import aliased_columns, quoted
from shelfcast.operators.forecasts import FORECAST_VALUES
from shelfcast.operators.series import filter_by_subjects

# Maps each forecast column to its suffix in the wide table, where columns are named <subject>_<suffix>.
WIDE_SUFFIXES = {
    "forecast": "forecast",
    "confint_lower": "forecast_confint_lower",
    "confint_upper": "forecast_confint_upper",
}


def pivot_units_by_subject(
    subject_days: DataFrame, subjects: Sequence[str], *, anchored: bool = True
) -> DataFrame:
    """Pivot daily units sold by subject. If ``anchored``, keep only days where the first subject has data."""
    _check_column_names(["day", *subjects])
    pivoted = (
        filter_by_subjects(subject_days, subjects)
        .groupBy("day")
        .pivot("subject", list(subjects))
        .sum("sum_sales")
    )
    return (
        pivoted.filter(col(quoted(subjects[0])).isNotNull()) if anchored else pivoted
    ).fillna(0)


def wide_forecasts(forecasts: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Pivot forecasts to one row per day and three columns per listed subject, with nulls for missing forecasts."""
    _check_column_names(subjects)
    aggs = aliased_columns(
        {suffix: f"max({name})" for name, suffix in WIDE_SUFFIXES.items()}
    )
    return forecasts.groupBy("day").pivot("subject", list(subjects)).agg(*aggs)


def extract_subject_forecast(wide_df: DataFrame, subject: str) -> DataFrame:
    """Extract one subject's daily forecast and interval bounds from the wide table."""
    columns = [
        col(quoted(f"{subject}_{suffix}")).alias(name)
        for name, suffix in WIDE_SUFFIXES.items()
    ]
    return wide_df.select("day", *columns).filter("forecast IS NOT NULL")


def join_history_with_forecast(
    subject_days: DataFrame, forecasts: DataFrame, subject: str
) -> DataFrame:
    """Full outer join one subject's daily units and mean payout with its forecast on ``day``."""
    history = filter_by_subjects(subject_days, [subject]).select(
        "day", "sum_sales", "avg_forpay"
    )
    return history.join(
        filter_by_subjects(forecasts, [subject]).select("day", *FORECAST_VALUES),
        "day",
        "full",
    )


def _check_column_names(names: Sequence[str]) -> None:
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(
            f"Column names ignore case, so these cannot stand side by side: {list(names)}"
        )
