"""Null-safe, skew-tolerant helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfcast.functions.columns import aliased_columns, quoted

# Maximum number of 64-bit words in a duplicate bitmap, regardless of table size. Must be a power of two.
BITMAP_WORDS = 1 << 19


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join the DataFrames on ``keys`` in a single shuffle, returning one row per key."""
    unioned_df = union_all(dfs)
    agg_exprs = {
        name: f"max({quoted(name)})" for name in unioned_df.columns if name not in keys
    }
    return unioned_df.groupBy(*keys).agg(*aliased_columns(agg_exprs))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left-sided join on ``keys``, keeping one copy of the key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(join_condition), how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Add group aggregates to each row, without sending the whole group to one task as a window would.

    The aggregates are computed separately and joined back. The null-safe join reshuffles both sides, which
    adaptive query execution requires in order to split a skewed group across tasks.
    """
    return join_null_safe(
        df, df.groupBy(*keys).agg(*aliased_columns(agg_exprs)), keys, "inner"
    )


def build_duplicate_bitmap(dfs: Iterable[DataFrame], fingerprint: Column) -> DataFrame:
    """Build a fixed-size bitmap with a bit set for each 64-bit ``fingerprint`` that occurs more than once in ``dfs``.

    Only fingerprints are shuffled.
    """
    hashes_df = union_all(df.select(fingerprint.alias("_hash")) for df in dfs)
    duplicates_df = hashes_df.groupBy("_hash").count().filter("count > 1")
    word_index, bit_mask = _bitmap_position()
    return duplicates_df.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bit_mask})")
    )


def split_duplicate_candidates(
    df: DataFrame, fingerprint: Column, bitmap: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``fingerprint`` is guaranteed unique and rows that may be duplicates.

    Broadcasts ``bitmap``, which may also cover other DataFrames and defaults to ``build_duplicate_bitmap`` over ``df``.
    Bit collisions only cause false positives, so a saturated bitmap costs time but never misses a duplicate.
    """
    bitmap = build_duplicate_bitmap([df], fingerprint) if bitmap is None else bitmap
    word_index, bit_mask = _bitmap_position()
    joined_df = df.withColumn("_hash", fingerprint).join(
        broadcast(bitmap), expr(f"_word = ({word_index})"), "left"
    )
    is_unique = expr(f"(nvl(_bits, 0) & {bit_mask}) = 0")
    return tuple(
        joined_df.filter(condition).drop("_hash", "_word", "_bits")
        for condition in (is_unique, ~is_unique)
    )


def _bitmap_position() -> tuple[str, str]:
    """Return SQL for the word index and bit mask of ``_hash`` in the bitmap."""
    return (
        f"shiftright(_hash, 6) & {BITMAP_WORDS - 1}",
        "shiftleft(1L, int(_hash & 63))",
    )
