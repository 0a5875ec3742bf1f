"""As-of joins that avoid both range-join row explosion and processing a key's entire history in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, desc_nulls_first, expr, when

from shelfcast.functions.columns import all_not_null
from shelfcast.functions.frames import union_all


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Add a ``match`` struct holding the latest event for each row's key at or before its ``time_col``.

    Both DataFrames must have the join ``keys`` and the timestamp ``time_col``; nulls in these never match. The struct
    holds the event timestamp followed by its other columns, and timestamp ties resolve to the greatest struct.
    With ``forward``, the earliest event at or after the row matches instead, and ties resolve to the smallest struct.

    Each key is bucketed by hour. A window over the hourly aggregates finds the match carried into each bucket,
    and a second window resolves matches within the bucket, so a hot key spreads over thousands of window partitions.
    """
    nearest_agg, sort_order = (
        (F.min, desc_nulls_first) if forward else (F.max, asc_nulls_first)
    )
    is_joinable = all_not_null(*keys, time_col)
    hour_bucket = f"unix_date(date({time_col})) * 24L + hour({time_col})"
    payload_cols = [name for name in events.columns if name not in (*keys, time_col)]

    candidates = events.filter(is_joinable).selectExpr(
        *keys,
        time_col,
        f"{hour_bucket} AS _hour",
        f"struct({', '.join([time_col, *payload_cols])}) AS match",
    )
    candidates = candidates.groupBy(*keys, "_hour", time_col).agg(
        nearest_agg("match").alias("match")
    )
    left_buckets = df.filter(is_joinable).selectExpr(
        *keys, f"{hour_bucket} AS _hour", "true AS _asks"
    )
    hourly = union_all([candidates.drop(time_col), left_buckets]).groupBy(
        *keys, "_hour"
    )
    hourly = hourly.agg(
        nearest_agg("match").alias("match"), F.max("_asks").alias("_asks")
    )
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = hourly.withColumn("match", nearest_agg("match").over(carry_window))
    carryover = carryover.filter("_asks AND match IS NOT NULL").drop("_asks")

    # Salt rows that have a null key or timestamp with a row hash to avoid skew on null.
    bucket = f"if({is_joinable}, {hour_bucket}, xxhash64({', '.join(df.columns)}))"
    timeline = union_all(
        [
            df.selectExpr("*", f"{bucket} AS _hour", "true AS _asks"),
            candidates,
            carryover,
        ]
    )
    nearest_match = nearest_agg("match").over(
        Window.partitionBy(*keys, "_hour").orderBy(sort_order(time_col))
    )
    matched = timeline.withColumn("match", when(expr(is_joinable), nearest_match))
    return matched.filter("_asks").select(*df.columns, "match")
