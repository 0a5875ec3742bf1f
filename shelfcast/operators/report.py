"""Data profiling report for any flat table, with every statistic that each column's type supports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from shelfcast.functions.columns import finite_or_null, string_array_literal
from shelfcast.functions.frames import union_all
from shelfcast.operators import associations, profile
from shelfcast.runtime import checkpoint, stage

# A numeric column with at most this many distinct values is classified as categorical.
MAX_CATEGORICAL_CARDINALITY = 10
# An integer column whose values all have at least this many digits is classified as an identifier.
MIN_IDENTIFIER_DIGITS = 7
# A string column is free text or a key, not categorical, if its ratio of distinct values to non-null rows exceeds this.
NEAR_UNIQUE_RATIO = 0.9
# Above this ratio of distinct values to rows, a column's associations use a sort-based method. The results are the same.
_KEY_DISTINCT_RATIO = 0.1

# Statistics computed in one pass over the value counts, for all columns and for string columns respectively.
_COMMON_STATS = ["n_rows", "n_null", "n_distinct", "null_share", "entropy"]
_STRING_STATS = ["n_empty", "min_length", "mean_length", "max_length"]
_NOT_NULL_FILTER = "FILTER (WHERE value IS NOT NULL)"
_AGGREGATES = {
    "entropy": f"greatest(ln(sum(n_rows) {_NOT_NULL_FILTER}) - sum(n_rows * ln(n_rows)) {_NOT_NULL_FILTER} / sum(n_rows) {_NOT_NULL_FILTER}, 0)",
    "min_length": "min(length(value))",
    "mean_length": f"sum(n_rows * length(value)) / sum(n_rows) {_NOT_NULL_FILTER}",
    "max_length": "max(length(value))",
    "earliest": "min(if(_temporal, try_cast(value AS timestamp_ntz), NULL))",
    "latest": "max(if(_temporal, try_cast(value AS timestamp_ntz), NULL))",
}


def build_profile_report(
    df: DataFrame, *, top_n: int = 10, bins: int = 10, with_associations: bool = False
) -> DataFrame:
    """Return one row per ``column_name``, ``statistic`` and ``place``, with its ``kind``, ``label`` and ``value``.

    Every column gets row, null and distinct counts, entropy and its most frequent values. Numeric columns also get
    range, quantiles, moments and a histogram; string columns get lengths; temporal columns get earliest and latest values.
    The inferred kind (numeric, categorical, identifier, text, temporal or empty) does not suppress any of these.

    The table is scanned once. ``with_associations`` adds a few scans, plus a few per key-like column, to compute
    pairwise associations between all but the temporal and empty columns, regardless of cardinality. Associations are
    ranked strongest first, but identifiers and free text rank after all categorical columns, because a near-unique
    column is spuriously associated with every other column.
    """
    counts = stage(profile.value_counts(df, profile.string_cast_exprs(df)))
    is_temporal = profile.column_filter_sql(
        [
            name
            for name, sql_type in df.dtypes
            if sql_type.startswith(("date", "timestamp"))
        ]
    )
    column_stats = profile.completeness_from_counts(
        counts.withColumn("_temporal", expr(is_temporal)), df.columns, **_AGGREGATES
    )
    column_stats = checkpoint(
        column_stats.withColumn("kind", expr(_column_kind_sql(df, is_temporal)))
    )
    column_metadata = column_stats.selectExpr(
        "column_name", "kind", "try_divide(n_distinct, n_rows)"
    ).collect()
    kinds = {name: kind for name, kind, _ in column_metadata}
    distinct_ratios = {name: ratio for name, _, ratio in column_metadata}

    def get_columns_by_kind(*selected_kinds: str) -> list[str]:
        return [name for name in df.columns if kinds[name] in selected_kinds]

    sections = [
        _unpivot_stats(column_stats, profile.get_string_columns(df)),
        column_stats.filter("kind = 'temporal'").selectExpr(
            "column_name",
            "stack(2, 'earliest', string(earliest), 'latest', string(latest)) AS (statistic, label)",
        ),
        profile.top_values_from_counts(counts, top_n).selectExpr(
            "column_name",
            "'frequent_value' AS statistic",
            "place",
            "column_value AS label",
            "n_rows AS value",
        ),
    ]
    if numeric_columns := profile.get_numeric_columns(df):
        numeric_counts = counts.filter(
            profile.column_filter_sql(numeric_columns)
        ).withColumn("value", expr("try_cast(value AS double)"))
        numeric_counts = numeric_counts.withColumn(
            "value", expr(finite_or_null("value"))
        )
        numeric_stats = profile.numeric_summary_from_counts(
            numeric_counts, numeric_columns
        ).unpivot("column_name", None, "statistic", "value")
        sections += [
            numeric_stats.filter("value IS NOT NULL"),
            _build_histogram_rows(numeric_counts, bins),
        ]
    if with_associations:
        measures = [
            name
            for name in get_columns_by_kind("numeric", "categorical")
            if name in numeric_columns
        ]
        dimensions = get_columns_by_kind("categorical", "identifier", "text")
        sections += _compute_associations(
            df,
            dimensions,
            measures,
            distinct_ratios,
            last=get_columns_by_kind("identifier", "text"),
        )
    kind_map_sql = f"map_from_arrays({string_array_literal(kinds)}, {string_array_literal(kinds.values())})"
    return union_all(sections).selectExpr(
        "column_name",
        f"{kind_map_sql}[column_name] AS kind",
        "statistic",
        "coalesce(place, 1) AS place",
        "label",
        "double(value) AS value",
    )


def _column_kind_sql(df: DataFrame, is_temporal: str) -> str:
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    id_columns = [
        name for name in integer_columns if name.lower().split("_")[-1] == "id"
    ]
    return f"""
        CASE WHEN n_distinct = 0 THEN 'empty'
             WHEN {is_temporal} THEN 'temporal'
             WHEN n_distinct <= {MAX_CATEGORICAL_CARDINALITY} THEN 'categorical'
             WHEN {profile.column_filter_sql(id_columns)} THEN 'identifier'
             WHEN {profile.column_filter_sql(integer_columns)} AND min_length >= {MIN_IDENTIFIER_DIGITS} THEN 'identifier'
             WHEN {profile.column_filter_sql(profile.get_numeric_columns(df))} THEN 'numeric'
             WHEN n_distinct <= {NEAR_UNIQUE_RATIO} * (n_rows - n_null) THEN 'categorical'
             ELSE 'text' END
    """


def _unpivot_stats(column_stats: DataFrame, string_columns: Sequence[str]) -> DataFrame:
    """Unpivot ``column_stats`` to one row per statistic, keeping those that apply to each column's type."""
    unpivoted = column_stats.unpivot(
        "column_name", [*_COMMON_STATS, *_STRING_STATS], "statistic", "value"
    )
    is_applicable = f"{profile.column_filter_sql(string_columns)} OR array_contains({string_array_literal(_COMMON_STATS)}, statistic)"
    return unpivoted.filter(f"value IS NOT NULL AND ({is_applicable})")


def _build_histogram_rows(numeric_counts: DataFrame, bins: int) -> DataFrame:
    return profile.histograms_from_counts(numeric_counts, bins).selectExpr(
        "column_name",
        "'histogram' AS statistic",
        "bin_no + 1 AS place",
        "concat(lower_edge, ' to ', upper_edge) AS label",
        "n_rows AS value",
    )


def _compute_associations(
    df: DataFrame,
    categorical_columns: Sequence[str],
    numeric_columns: Sequence[str],
    distinct_ratios: Mapping[str, float],
    last: Sequence[str],
) -> list[DataFrame]:
    key_columns = sorted(
        (
            name
            for name in categorical_columns
            if distinct_ratios[name] > _KEY_DISTINCT_RATIO
        ),
        key=distinct_ratios.get,
        reverse=True,
    )
    cluster_column = max(
        (name for name in categorical_columns if name not in key_columns),
        key=distinct_ratios.get,
        default=None,
    )
    results = {}
    if len(numeric_columns) > 1:
        symmetric_pairs_sql = "stack(2, column_a, column_b, column_b, column_a)"
        results["correlation"] = associations.correlations(
            df, numeric_columns
        ).selectExpr(symmetric_pairs_sql, "correlation")
    if len(categorical_columns) > 1:
        coefficients = associations.uncertainty_coefficients(
            df, categorical_columns, key_columns, cluster_by=cluster_column
        )
        results["uncertainty"] = coefficients.drop("target_entropy")
    if numeric_columns and categorical_columns:
        ratios = associations.correlation_ratios(
            df, categorical_columns, numeric_columns, key_columns
        )
        ratios = ratios.filter("numeric_column != category_column")
        results["correlation_ratio"] = ratios.select(
            "numeric_column", "category_column", "ratio"
        )
    order_by_sql = (
        f"array_contains({string_array_literal(last)}, label), abs(value) DESC, label"
    )
    rank_sql = (
        f"row_number() OVER (PARTITION BY column_name ORDER BY {order_by_sql}) AS place"
    )
    return [
        pairs.toDF("column_name", "label", "value").selectExpr(
            "*", f"'{statistic}' AS statistic", rank_sql
        )
        for statistic, pairs in results.items()
    ]
