"""Map column names to display labels using a data dictionary."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import string_array_literal

# Maximum label length for a table header.
SHORT_LABEL_LENGTH = 50


def get_column_labels(dictionary: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Look up labels in ``dictionary`` by exact column name, returning at most one per column."""
    entries = dictionary.filter(
        f"array_contains({string_array_literal(columns)}, field_name)"
    )
    return dict(entries.groupBy("field_name").agg(F.min("label")).collect())


def find_conflicting_labels(
    columns: Sequence[str], labels: Mapping[str, str]
) -> dict[str, str]:
    """Return the labels that collide case-insensitively with another column's name or label."""

    def has_conflict(column: str) -> bool:
        other_cols = [other for other in columns if other != column]
        used_names = {
            name.lower()
            for other in other_cols
            for name in (other, labels.get(other) or other)
        }
        return labels[column].lower() in used_names

    return {
        column: labels[column]
        for column in columns
        if labels.get(column) and has_conflict(column)
    }


def resolve_display_names(
    columns: Sequence[str], labels: Mapping[str, str], max_length: int | None = None
) -> list[str]:
    """Return each column's label, falling back to its name if the label is missing, empty, conflicting or too long."""
    conflicts = find_conflicting_labels(columns, labels)
    valid_labels = {
        column: label
        for column, label in labels.items()
        if label
        and column not in conflicts
        and (max_length is None or len(label) <= max_length)
    }
    return [valid_labels.get(column, column) for column in columns]


def apply_column_labels(
    df: DataFrame, labels: Mapping[str, str], max_length: int | None = None
) -> DataFrame:
    return df.toDF(*resolve_display_names(df.columns, labels, max_length))
