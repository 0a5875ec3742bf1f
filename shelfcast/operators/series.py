"""Gap-filled daily time series of units sold.

A series has two formats. *Daily*: one row per key and ``day``, with ``sum_sales``. *Packed*: one row per
key, with ``first_day``, ``last_day`` and the array ``units``. A packed row holds one value per calendar day,
regardless of sales volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, expr, lit, struct

from shelfcast.functions.arrays import (
    differences,
    sum_of_squares,
    array_sum,
    zip_with_lag,
)
from shelfcast.functions.columns import all_not_null, compute_once, aliased_columns
from shelfcast.period import Period, day_literal
from shelfcast.runtime import checkpoint


def filter_by_subjects(df: DataFrame, subjects: Sequence[str] | None) -> DataFrame:
    """Return the rows for the given subjects, or all rows if ``subjects`` is None."""
    return df if subjects is None else df.filter(col("subject").isin(list(subjects)))


def pack(
    daily: DataFrame, key: str = "subject", period: Period | None = None
) -> DataFrame:
    """Pack daily totals into one array per key, filling missing days with 0.

    Expects at most one row per key and day, and drops rows where either is null. All series share one date range:
    ``period`` if given, otherwise the earliest to the latest day across all keys.
    """
    daily = daily.filter(all_not_null(key, "day"))
    entries = aliased_columns(
        _entries="sort_array(collect_list(struct(day, coalesce(sum_sales, 0) AS units)))"
    )
    if period:
        sparse = daily.filter(period.contains("day")).groupBy(key).agg(*entries)
        date_range = struct(
            *aliased_columns(
                first_day=day_literal(period.first), last_day=day_literal(period.last)
            )
        )
    else:
        sparse = checkpoint(daily.groupBy(key).agg(*entries))
        bounds = "min(_entries[0].day) AS first_day, max(element_at(_entries, -1).day) AS last_day"
        date_range = sparse.selectExpr(f"struct({bounds})").scalar()
    gap_before = (
        "datediff(entry.day, coalesce(get(_entries, i - 1).day + 1, first_day))"
    )
    units = f"""
        concat(
            flatten(transform(_entries, (entry, i) -> array_append(array_repeat(0L, {gap_before}), entry.units))),
            array_repeat(0L, datediff(last_day, element_at(_entries, -1).day)))
    """
    with_date_range = sparse.withColumn("_span", date_range).select(
        key, "_span.*", "_entries"
    )
    return compute_once(with_date_range, units=units).drop("_entries")


def get_shared_span(daily: DataFrame, key: str = "subject") -> Period | None:
    """Return the date range that ``pack`` would use for all series, or None if there are none.

    Use it to pack a subset of the series over the same range.
    """
    first_day, last_day = (
        daily.filter(all_not_null(key, "day"))
        .selectExpr("min(day)", "max(day)")
        .first()
    )
    return first_day and Period(first_day, last_day)


def unpack(series: DataFrame, key: str = "subject") -> DataFrame:
    exploded = series.selectExpr(
        key, "first_day", "posexplode(units) AS (position, sum_sales)"
    )
    return exploded.selectExpr(key, "first_day + position AS day", "sum_sales")


def reindex_by_subjects(series: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Return one packed row per requested subject. Missing subjects get the shared date range and empty ``units``."""
    date_range = series.agg(
        *aliased_columns(first_day="min(first_day)", last_day="max(last_day)")
    )
    subject_names = array_distinct(lit(list(subjects)).cast("array<string>"))
    requested = date_range.select(explode(subject_names).alias("subject"), "*")
    joined = requested.join(
        filter_by_subjects(series, subjects).select("subject", "units"),
        "subject",
        "left",
    )
    return joined.withColumn("units", expr("coalesce(units, array())"))


def truncate_after(series: DataFrame, cutoff: date) -> DataFrame:
    """Drop the days after ``cutoff`` from each packed series."""
    return _truncate_series(series, f"least(last_day, {day_literal(cutoff)})")


def drop_last_days(series: DataFrame, days: int) -> DataFrame:
    return _truncate_series(series, f"last_day - {days}")


def summarize_series(series: DataFrame, key: str = "subject") -> DataFrame:
    """Return each packed series' length, date range, total units, count of zero-sales days and first sale date."""
    return series.select(
        key,
        *aliased_columns(
            n_days="bigint(size(units))",
            first_day="first_day",
            last_day="last_day",
            span_days="datediff(last_day, first_day)",
            units=array_sum("units", zero="0L"),
            zero_days="bigint(size(filter(units, sold -> sold = 0)))",
            first_sale_day="first_day + int(nullif(array_position(transform(units, n -> n > 0), true), 0) - 1)",
        ),
    )


def compute_autocorrelation(
    series: DataFrame, key: str = "subject", max_lag: int = 28
) -> DataFrame:
    """Compute the autocorrelation of each packed series' first differences at lags of 1 to ``max_lag`` days."""
    differenced = compute_once(series, changes=differences("units", 1))
    differenced = compute_once(
        differenced, mean=f"try_divide({array_sum('changes')}, size(changes))"
    )
    centred = compute_once(
        differenced, centred="transform(changes, change -> change - mean)"
    )
    centred = compute_once(centred, spread=sum_of_squares("centred"))
    lags = centred.selectExpr(
        key, "centred", "spread", f"explode(sequence(1, {max_lag})) AS lag_days"
    )
    lagged_products = zip_with_lag("centred", "lag_days", "later * earlier")
    return lags.select(
        key,
        "lag_days",
        *aliased_columns(
            n_pairs="bigint(greatest(size(centred) - lag_days, 0))",
            autocorrelation=f"if(size(centred) > lag_days, try_divide({array_sum(lagged_products)}, spread), NULL)",
        ),
    )


def _truncate_series(series: DataFrame, last_day_sql: str) -> DataFrame:
    truncated = series.withColumn("last_day", expr(last_day_sql)).filter(
        "last_day >= first_day"
    )
    return truncated.withColumn(
        "units", expr("slice(units, 1, datediff(last_day, first_day) + 1)")
    )
