"""Exact per-column profiling statistics.

Most are derived from ``value_counts``, which scans the table once with map-side aggregation, so even a
heavily skewed value is shuffled as only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    row_number,
    spark_partition_id,
    try_divide,
)
from pyspark.sql.types import DecimalType, IntegralType, NumericType

from shelfcast.functions.columns import (
    finite_or_null,
    aliased_columns,
    quoted,
    string_array_literal,
    text_literal,
)
from shelfcast.functions.frames import union_all
from shelfcast.runtime import checkpoint

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, sql_type in df.dtypes if sql_type == "string"]


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def value_counts(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``n_rows`` for named SQL expressions of one type, including nulls."""
    unpivoted = df.select(*aliased_columns(exprs)).unpivot(
        [], list(map(quoted, exprs)), "column_name", "value"
    )
    return unpivoted.groupBy("column_name", "value").agg(
        *aliased_columns(n_rows="count(*)")
    )


def string_cast_exprs(df: DataFrame) -> dict[str, str]:
    """Return SQL that casts each column to string while preserving equality, including between 0.0 and -0.0."""
    return {
        name: (
            f"string({quoted(name)} + 0)"
            if sql_type in ("float", "double")
            else f"string({quoted(name)})"
        )
        for name, sql_type in df.dtypes
    }


def compute_column_completeness(df: DataFrame) -> DataFrame:
    """Count the rows, nulls, empty strings and distinct values in every column."""
    return completeness_from_counts(value_counts(df, string_cast_exprs(df)), df.columns)


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column counts for reconciling a copy: rows, nulls, distinct values and, for strings, characters."""
    n_chars_sql = f"if({column_filter_sql(get_string_columns(df))}, coalesce(sum(n_rows * length(value)), 0), NULL)"
    stats = completeness_from_counts(
        value_counts(df, string_cast_exprs(df)), df.columns, n_chars=n_chars_sql
    )
    return stats.select("column_name", "n_rows", "n_null", "n_distinct", "n_chars")


def completeness_from_counts(
    counts: DataFrame, columns: Sequence[str], **extra_aggregates: str
) -> DataFrame:
    """Derive the ``compute_column_completeness`` result from string ``value_counts``, plus any ``extra_aggregates``."""
    return (
        union_all([counts, _build_placeholder_rows(counts, columns)])
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                n_rows="coalesce(sum(n_rows), 0)",
                n_null="coalesce(sum(if(value IS NULL, n_rows, 0)), 0)",
                n_empty="sum(if(value = '', n_rows, 0))",
                n_distinct="count(value)",
                **extra_aggregates,
            )
        )
        .withColumn("null_share", try_divide("n_null", "n_rows"))
    )


def column_filter_sql(columns: Sequence[str]) -> str:
    """Return a SQL predicate that matches rows whose ``column_name`` is in ``columns``."""
    return (
        f"column_name IN ({', '.join(map(text_literal, columns))})"
        if columns
        else "false"
    )


def get_top_values(df: DataFrame, columns: Sequence[str], top_n: int = 10) -> DataFrame:
    """Return each string column's most frequent non-null values and their shares, breaking ties in code point order."""
    return top_values_from_counts(
        value_counts(df, {name: quoted(name) for name in columns}), top_n
    )


def top_values_from_counts(counts: DataFrame, top_n: int) -> DataFrame:
    """Derive the ``get_top_values`` result from string ``value_counts``."""
    non_null = counts.filter("value IS NOT NULL")
    # Spark applies the top-N limit per task before the shuffle. Computing the total with a window would prevent that.
    rank_window = Window.partitionBy("column_name").orderBy(desc("n_rows"), "value")
    top_values = non_null.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    totals = non_null.groupBy("column_name").agg(F.sum("n_rows").alias("n_filled"))
    return top_values.join(totals, "column_name").selectExpr(
        "column_name",
        "place",
        "value AS column_value",
        "n_rows",
        "n_rows / n_filled AS share",
    )


def compute_numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the range, exact interpolated quantiles and moments of each numeric column's finite values."""
    return numeric_summary_from_counts(
        value_counts(df, {name: finite_or_null(name) for name in columns}), columns
    )


def numeric_summary_from_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Derive the ``compute_numeric_summary`` result from ``value_counts`` of doubles."""

    def value_at_rank_sql(rank: str) -> str:
        return f"max(if(rows_below <= {rank}, value, NULL))"

    def quantile_sql(fraction: float) -> str:
        position = f"{fraction}D * (n - 1)"
        lower = value_at_rank_sql(f"floor({position})")
        upper = value_at_rank_sql(f"ceil({position})")
        return f"{lower} + max({position} % 1) * ({upper} - {lower})"

    def moment_sql(power: int) -> str:
        return f"(sum(n_rows * pow(value - mean, {power})) / max(n))"

    has_variance = "min(value) < max(value)"
    ranked = union_all(
        [
            _ranked(counts.filter("value IS NOT NULL")),
            _build_placeholder_rows(counts, columns),
        ]
    )
    return ranked.groupBy("column_name").agg(
        *aliased_columns(
            n="coalesce(max(n), 0)",
            n_zero="sum(if(value = 0, n_rows, 0))",
            min_value="min(value)",
            **{name: quantile_sql(fraction) for name, fraction in QUANTILES.items()},
            max_value="max(value)",
            mean=f"if({has_variance}, max(mean), min(value))",
            std_dev=f"sqrt(try_divide(if({has_variance}, {moment_sql(2)}, 0) * max(n), max(n) - 1))",
            skew=f"if({has_variance}, try_divide({moment_sql(3)}, pow({moment_sql(2)}, 1.5)), NULL)",
            excess_kurtosis=f"if({has_variance}, try_divide({moment_sql(4)}, pow({moment_sql(2)}, 2)) - 3, NULL)",
        )
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram from each numeric column's minimum to its maximum, including empty bins.

    Integers and decimals are binned with exact arithmetic, so a value on an inner edge goes to the upper bin.
    """
    exact_columns = [
        name
        for name in columns
        if isinstance(df.schema[name].dataType, (IntegralType, DecimalType))
    ]
    float_columns = [name for name in columns if name not in exact_columns]
    expr_groups = [
        {name: quoted(name) for name in exact_columns},
        {name: finite_or_null(name) for name in float_columns},
    ]
    return union_all(
        histograms_from_counts(checkpoint(value_counts(df, exprs)), bins)
        for exprs in expr_groups
        if exprs
    )


def histograms_from_counts(counts: DataFrame, bins: int) -> DataFrame:
    """Derive the ``compute_histograms`` result from numeric ``value_counts``."""
    value_type = counts.schema["value"].dataType
    if isinstance(value_type, IntegralType):
        counts = counts.withColumn("value", col("value").cast("decimal(20,0)"))
    division_op = "DIV" if isinstance(value_type, (IntegralType, DecimalType)) else "/"
    bin_index_sql = f"if(value = high, last_bin, least(last_bin, int({bins} * (value - low) {division_op} (high - low))))"
    non_null = counts.filter("value IS NOT NULL")
    ranges = non_null.groupBy("column_name").agg(
        *aliased_columns(
            low="min(value)",
            high="max(value)",
            last_bin=f"if(min(value) < max(value), {bins - 1}, 0)",
        )
    )
    # The ranges are safe to broadcast: there is only one row per column.
    binned = non_null.join(broadcast(ranges), "column_name").withColumn(
        "bin_no", expr(bin_index_sql)
    )
    all_bins = ranges.selectExpr("*", "explode(sequence(0, last_bin)) AS bin_no")

    def bin_edge_sql(index: str) -> str:
        return f"double({bins} * low + {index} * (high - low)) / {bins}"

    return (
        union_all([binned, all_bins])
        .groupBy("column_name", "bin_no", "low", "high")
        .agg(
            *aliased_columns(
                lower_edge=bin_edge_sql("bin_no"),
                upper_edge=bin_edge_sql("(bin_no + 1)"),
                n_rows="coalesce(sum(n_rows), 0)",
            )
        )
        .drop("low", "high")
    )


def _ranked(counts: DataFrame) -> DataFrame:
    """Add ``rows_below`` (the number of rows with a smaller value in that column) and the column's ``n`` and ``mean``.

    Values are range-partitioned, and a checkpoint pins the partitions. One window runs over the partition totals
    and another within each partition, so no single task has to process all values of a column.
    """
    partitioned = checkpoint(
        counts.repartitionByRange("column_name", "value").withColumn(
            "block", spark_partition_id()
        )
    )
    column_window = Window.partitionBy("column_name")
    partition_window = Window.partitionBy("column_name", "block")
    partition_totals = partitioned.groupBy("column_name", "block").agg(
        *aliased_columns(size="sum(n_rows)", mass="sum(n_rows * value)")
    )
    offsets = partition_totals.select(
        "column_name",
        "block",
        (F.sum("size").over(column_window.orderBy("block")) - col("size")).alias(
            "offset"
        ),
        F.sum("size").over(column_window).alias("n"),
        (F.sum("mass").over(column_window) / F.sum("size").over(column_window)).alias(
            "mean"
        ),
    )
    running_count = F.sum("n_rows").over(
        partition_window.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = partitioned.join(offsets, ["column_name", "block"])
    return with_offsets.withColumn(
        "rows_below", expr("offset - n_rows") + running_count
    )


def _build_placeholder_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one placeholder row per column so that columns with no values still appear in grouped results."""
    return df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode({string_array_literal(columns)}) AS column_name"
    )
