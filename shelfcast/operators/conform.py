"""Conform tables from external systems to the schemas that the jobs expect."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.feeds import Feed
from shelfcast.functions.columns import quoted


def conform_to_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Select, order and cast columns to match the feed's schema. Names are matched case-insensitively.

    Extra columns are dropped. Missing columns and values that cannot be cast raise an error.
    """
    source_cols = {name.lower(): name for name in df.columns}
    if missing := [name for name in feed.columns if name not in source_cols]:
        raise ValueError(
            f"Rows of the {feed.name} feed lack the columns {', '.join(missing)}"
        )
    return df.selectExpr(
        *(
            f"cast({quoted(source_cols[name])} AS {sql_type}) AS {name}"
            for name, sql_type in feed.types.items()
        )
    )


def parse_dates(df: DataFrame, also: Collection[str] = ()) -> DataFrame:
    """Parse ISO timestamps in string columns that have 'date' in their name or are listed in ``also``.

    Wall-clock time is preserved and any time zone suffix is ignored. Unparseable values become null.
    """
    string_cols = [name for name, sql_type in df.dtypes if sql_type == "string"]
    date_cols = [name for name in string_cols if "date" in name.lower() or name in also]
    return df.withColumns(
        {name: col(quoted(name)).try_cast("timestamp_ntz") for name in date_cols}
    )
