"""Helpers for quoting and aliasing columns and building their expressions as SQL strings.

A SQL string reaches the JVM in a single call, whereas the equivalent tree of ``Column`` objects takes dozens.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return ``text`` as a SQL string literal. Dollar signs are escaped because Spark would expand ``${name}``."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array_literal(values: Iterable[str]) -> str:
    """Return ``values`` as a SQL ``array<string>`` literal."""
    return f"cast(array({', '.join(map(text_literal, values))}) AS array<string>)"


def aliased_columns(
    expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[Column]:
    """Build columns from SQL expressions, using each key as the alias."""
    return [
        expr(f"{sql} AS {quoted(name)}")
        for name, sql in {**(expressions or {}), **named_exprs}.items()
    ]


def all_not_null(*names: str) -> str:
    """Return a SQL predicate requiring all columns to be non-null. Unlike ``dropna``, it is pushed down to the scan."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) + ")"


def finite_or_null(name: str) -> str:
    """Return SQL that casts a numeric column to double, replacing NaN and infinities with null."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` in ``body``. The value is evaluated once, even if used in a loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def compute_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, regardless of downstream filters.

    Predicate pushdown copies a projection's expressions into the filter. Spark does not do this for
    generators, so the columns are produced by a single-row generator.
    """
    fields = ", ".join(f"{sql} AS {quoted(name)}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")
