"""Merge batches into history tables, select the latest record versions, and audit loaded data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    lit,
    percentile,
    struct,
    to_date,
    xxhash64,
)

from shelfcast.feeds import ORDERS, SALES, Feed
from shelfcast.functions.columns import aliased_columns
from shelfcast.functions.frames import (
    join_null_safe,
    build_duplicate_bitmap,
    split_duplicate_candidates,
    union_all,
)
from shelfcast.period import Period
from shelfcast.runtime import stage


@dataclass(frozen=True)
class VersioningSpec:
    """Defines how versions of a record are identified and ranked.

    The latest version has the greatest ``precedence`` values, with ties broken by the feed's columns in order.
    Nulls rank lowest. This is a total ordering, so the result does not depend on arrival order.
    """

    feed: Feed
    key: str
    precedence: tuple[str, ...]

    @property
    def has_key(self) -> str:
        not_blank = (
            f" AND {self.key} != ''" if self.feed.types[self.key] == "string" else ""
        )
        return f"({self.key} IS NOT NULL{not_blank})"

    @property
    def ranking(self) -> list[str]:
        return [
            name
            for name in dict.fromkeys([*self.precedence, *self.feed.columns])
            if name != self.key
        ]


SALES_VERSIONING = VersioningSpec(SALES, "saleid", ("lastchangedate",))
ORDERS_VERSIONING = VersioningSpec(ORDERS, "odid", ("lastchangedate", "iscancel"))


def merge_distinct(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union ``history`` and ``batch`` and drop exact duplicates. All versions of a revised record are kept."""
    return history.unionByName(batch).distinct()


def split_for_merge(
    history: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``history`` into rows known to be unique across both inputs and duplicate candidates to compare."""
    row_hash = _row_hash(history)
    # Stage the bitmap: Spark does not reuse exchanges above a cached batch, so each side would rebuild it.
    bitmap = stage(
        build_duplicate_bitmap(
            [history, batch.to(history.schema.toNullable())], row_hash
        )
    )
    return split_duplicate_candidates(history, row_hash, bitmap)


def find_new_rows(
    batch: DataFrame, history: DataFrame, metadata_cols: Sequence[str] = ()
) -> DataFrame:
    """Return distinct ``batch`` rows not in ``history``. Unlike ``subtract``, this deduplicates before the shuffle.

    ``metadata_cols`` are not compared. Their values come from the duplicate with the lowest first metadata column.
    """
    compare_cols = [name for name in batch.columns if name not in metadata_cols]
    grouped = union_all(
        [batch, history.selectExpr(*compare_cols, "true AS _stored")]
    ).groupBy(*compare_cols)
    deduplicated = grouped.agg(
        *aliased_columns(
            {name: f"min_by({name}, {metadata_cols[0]})" for name in metadata_cols},
            _stored="max(_stored)",
        )
    )
    return deduplicated.filter("_stored IS NULL").drop("_stored")


def find_duplicate_candidates(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``history`` rows whose hash matches a ``batch`` row. A small batch only needs comparing with these."""
    row_hash = _row_hash(batch)
    batch_hashes = batch.select(row_hash.alias("_hash")).distinct()
    return join_null_safe(
        history.withColumn("_hash", row_hash), batch_hashes, ["_hash"], "left_semi"
    ).drop("_hash")


def get_latest_versions(df: DataFrame, versioning: VersioningSpec) -> DataFrame:
    """Return the latest version for each key. Rows without a key are dropped."""
    latest = df.filter(versioning.has_key).groupBy(versioning.key)
    latest = latest.agg(F.max(struct(*versioning.ranking)).alias("_winner"))
    return latest.select(versioning.key, "_winner.*").select(*versioning.feed.columns)


def get_rows_to_upsert(
    batch: DataFrame, current: DataFrame, versioning: VersioningSpec
) -> DataFrame:
    """Return the ``batch`` rows to upsert into ``current``, with ``change_kind`` set to 'inserted' or 'updated'.

    ``current`` has the feed's columns plus ``change_kind``. A key marked 'inserted' stays 'inserted' when revised.
    """
    key = versioning.key
    rank = struct(*versioning.ranking)
    incoming = get_latest_versions(batch, versioning)
    existing = current.join(batch.select(key).distinct(), key, "left_semi")
    existing = existing.select(
        key, rank.alias("_rival"), col("change_kind").alias("_kind")
    )
    return (
        incoming.join(existing, key, "left")
        .filter(col("_rival").isNull() | (rank > col("_rival")))
        .selectExpr(
            *versioning.feed.columns,
            "if(_kind != 'inserted', 'updated', 'inserted') AS change_kind",
        )
    )


def compute_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, columns and distinct rows of each named table."""
    return union_all(
        df.groupBy(*df.columns)
        .agg(*aliased_columns(_copies="count(*)"))
        .select(
            lit(name).alias("table_name"),
            *aliased_columns(
                n_rows="coalesce(sum(_copies), 0)",
                n_columns=str(len(df.columns)),
                n_distinct_rows="count(*)",
            ),
        )
        for name, df in tables.items()
    )


def compute_change_delays(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct rows per feed and delay in days from event to last change, with the cumulative share."""
    delay = datediff(to_date("lastchangedate"), to_date("date")).alias("delay_days")
    delays = union_all(
        df.distinct().select(lit(name).alias("feed"), delay)
        for name, df in feeds.items()
    )
    counts = delays.groupBy("feed", "delay_days").agg(
        *aliased_columns(n_rows="count(*)")
    )
    non_null_count = F.sum(expr("if(delay_days IS NULL, NULL, n_rows)"))
    feed_window = Window.partitionBy("feed")
    return counts.withColumn(
        "share_within",
        non_null_count.over(feed_window.orderBy("delay_days"))
        / non_null_count.over(feed_window),
    )


def detect_load_gaps(
    feeds: Mapping[str, DataFrame], period: Period, lookback_days: int = 28
) -> DataFrame:
    """Compare each feed's row counts per last change date with the median distinct count of the prior ``lookback_days``.

    ``status`` is 'missing' for no rows despite a positive median, 'thin' for a distinct count under half the median,
    'doubled' if rows are stored at least twice on average, and 'normal' otherwise. Every day in ``period`` is reported.
    """
    scan_period = Period(period.first - timedelta(days=lookback_days), period.last)

    def count_row_occurrences(name: str, df: DataFrame) -> DataFrame:
        grouped = df.filter(scan_period.contains("date(lastchangedate)")).groupBy(
            *df.columns
        )
        counts = grouped.agg(*aliased_columns(copies="count(*)")).selectExpr(
            "date(lastchangedate) AS day", "copies"
        )
        date_spine = df.sparkSession.sql(f"SELECT explode({scan_period.days()}) AS day")
        return union_all([counts, date_spine]).withColumn("feed", lit(name))

    daily = union_all(
        count_row_occurrences(name, df) for name, df in feeds.items()
    ).groupBy("feed", "day")
    daily = daily.agg(
        *aliased_columns(n_rows="coalesce(sum(copies), 0)", n_distinct="count(copies)")
    )
    lookback_window = (
        Window.partitionBy("feed").orderBy("day").rowsBetween(-lookback_days, -1)
    )
    status = """
        CASE WHEN n_rows = 0 AND usual > 0 THEN 'missing' WHEN 2 * n_distinct < usual THEN 'thin'
             WHEN n_rows > 0 AND n_rows >= 2 * n_distinct THEN 'doubled' ELSE 'normal' END
    """
    with_median = daily.withColumn(
        "usual", percentile("n_distinct", 0.5).over(lookback_window)
    ).filter(period.contains("day"))
    return with_median.withColumn("status", expr(status))


def _row_hash(df: DataFrame) -> Column:
    """Return a hash shared by equal rows. Doubles are excluded: 0.0 and -0.0 are equal but may hash differently."""
    return xxhash64(*(name for name, sql_type in df.dtypes if sql_type != "double"))
