"""Helpers for comparing query results regardless of row order."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Floats are compared last so rounding errors do not reorder rows."""
    table = _to_arrow(result)
    table = table.select(columns) if columns else table
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (0,) if row[i] is None else (2,) if row[i] != row[i] else (1, row[i])
            for i in sort_indices
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_tables_equal(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows (including duplicates), ignoring row order."""
    found = _to_arrow(found)
    expected = _to_arrow(expected)
    assert found.column_names == expected.column_names
    assert found.schema.types == expected.schema.types
    assert found.num_rows == expected.num_rows
    for found_row, expected_row in zip(rows_of(found), rows_of(expected)):
        assert found_row == expected_row or all(
            map(_values_match, found_row, expected_row)
        ), (found_row, expected_row)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected
