"""Pairwise association measures for numeric, categorical and mixed column pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import combinations, combinations_with_replacement, permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, try_divide

from shelfcast.functions.columns import (
    finite_or_null,
    aliased_columns,
    quoted,
    text_literal,
)
from shelfcast.functions.frames import split_duplicate_candidates, union_all
from shelfcast.runtime import ship_modules_with_tasks

# Large sums accumulate rounding error, so a variance ratio within this tolerance of 1 is treated as exactly 1.
_ROUNDING_TOLERANCE = 1e-11


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric columns, using rows where both are finite."""
    pairs = list(combinations(sorted(columns), 2))
    pair_values = _unpivot(
        df.select(*aliased_columns({name: finite_or_null(name) for name in columns})),
        ["pair", "a", "b"],
        ((str(pair_id), quoted(a), quoted(b)) for pair_id, (a, b) in enumerate(pairs)),
    )
    coefficient = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    stats = pair_values.filter("a IS NOT NULL AND b IS NOT NULL").groupBy("pair")
    stats = stats.agg(
        *aliased_columns(
            n="count(*)",
            r=f"if(min(a) < max(a) AND min(b) < max(b), {coefficient}, NULL)",
        )
    )
    pairs_df = _build_column_pairs(
        df,
        ["pair", "column_a", "column_b"],
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    return pairs_df.join(stats, "pair", "left").select(
        "column_a",
        "column_b",
        *aliased_columns(n="coalesce(n, 0)", correlation=_clamp("r", -1)),
    )


def uncertainty_coefficients(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    cluster_by: str | None = None,
) -> DataFrame:
    """Compute Theil's U, the fraction of target entropy explained, for each ordered pair of categorical columns.

    Null is treated as its own category. ``keys`` and ``cluster_by`` are performance hints that do not affect results.
    ``keys`` lists near-unique columns, whose pairs gain little from pre-aggregation: their rows are sorted once per key
    instead of shuffled once per pair. ``cluster_by`` co-locates similar rows for the remaining pairs and should be the
    non-key column with the highest cardinality.
    """
    if len(columns) < 2:
        raise ValueError("There are too few columns to make a pair")
    non_keys = sorted(
        (name for name in columns if name not in keys),
        key=lambda name: name != cluster_by,
    )
    # Pairing a column with itself gives its marginal entropy.
    pairs = dict(enumerate(combinations_with_replacement([*keys, *non_keys], 2)))
    pair_ids = {frozenset(pair): pair_id for pair_id, pair in pairs.items()}

    def pairs_starting_with(*names: str) -> dict[int, tuple[str, str]]:
        return {pair_id: pair for pair_id, pair in pairs.items() if pair[0] in names}

    # Skip rows with a unique key: their contingency cells have size 1 and contribute 0 to both sums below.
    counts = [
        _count_contingency_cells(
            _split_by_key_uniqueness(df, key)[1], pairs_starting_with(key), key
        )
        for key in keys
    ]
    if non_keys:
        counts.append(
            _count_contingency_cells(
                df,
                pairs_starting_with(*non_keys),
                cluster_by if cluster_by in non_keys else None,
            )
        )
    cells = (
        union_all(counts)
        .groupBy("pair", "a", "b", "final_size")
        .agg(*aliased_columns(n="sum(n)"))
    )
    sizes = cells.selectExpr(
        "pair", "nvl(final_size, n) AS size", "nvl2(final_size, n, 1) AS cells"
    )
    sums = sizes.groupBy("pair").agg(
        *aliased_columns(
            repeats="sum(cells * (size - 1))", mass="sum(cells * size * ln(size))"
        )
    )
    sums_by_pair = sums.selectExpr(
        "map_from_entries(collect_list(struct(pair, struct(repeats, mass)))) AS found"
    )
    pairs_df = _build_column_pairs(
        df,
        ["target_column", "given_column", "target", "given", "joint"],
        [
            (a, b, *(pair_ids[frozenset(cols)] for cols in ([a], [b], [a, b])))
            for a, b in permutations(columns, 2)
        ],
    )
    n_rows = f"{df.count()}L"

    def cardinality_sql(pair_col: str) -> str:
        return f"({n_rows} - nvl(found[int({pair_col})].repeats, 0))"

    target_entropy, given_entropy, joint_entropy = (
        f"if({cardinality_sql(pair_col)} > 1, ln({n_rows}) - try_divide(nvl(found[int({pair_col})].mass, 0), {n_rows}), 0)"
        for pair_col in ("target", "given", "joint")
    )
    coefficient = _clamp(
        f"try_divide({target_entropy} + {given_entropy} - {joint_entropy}, {target_entropy})",
        0,
    )
    return pairs_df.crossJoin(broadcast(sums_by_pair)).select(
        "target_column",
        "given_column",
        *aliased_columns(
            target_entropy=target_entropy,
            uncertainty=f"if({cardinality_sql('joint')} > {cardinality_sql('given')}, {coefficient}, 1)",
        ),
    )


def correlation_ratios(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the correlation ratio, sqrt(between-category / total variance), per categorical-numeric column pair.

    ``keys`` lists near-unique categorical columns. This hint does not affect results, but avoids shuffling rows
    whose category occurs only once.
    """
    if not (categorical_cols and numeric_cols):
        raise ValueError("There are too few columns to make a pair")
    pair_cols = ["category_column", "numeric_column"]
    value_exprs = {
        f"_x{i}": finite_or_null(name) for i, name in enumerate(numeric_cols)
    }

    def build_stat_columns(**templates: str) -> list[Column]:
        return aliased_columns(
            {
                f"{x}_{stat}": sql.format(x)
                for x in value_exprs
                for stat, sql in templates.items()
            }
        )

    # Every row has a category, so a numeric column's mean and variance are the same for all categorical columns.
    global_aggs = build_stat_columns(
        mean="avg({})",
        squares="if(min({0}) < max({0}), count({0}) * var_pop({0}), NULL)",
    )
    global_stats = df.select(*aliased_columns(value_exprs)).select(*global_aggs).first()
    deviations = [
        (expr(sql) - lit(global_stats[f"{x}_mean"])).alias(x)
        for x, sql in value_exprs.items()
    ]

    def unpivot_categories(source_df: DataFrame, names: Sequence[str]) -> DataFrame:
        stack_args = ", ".join(
            f"{text_literal(name)}, string({quoted(name)})" for name in names
        )
        stack_expr = f"stack({len(names)}, {stack_args}) AS (category_column, category)"
        return source_df.select(*map(quoted, names), *deviations).selectExpr(
            stack_expr, *value_exprs
        )

    splits = {key: _split_by_key_uniqueness(df, key) for key in keys}
    to_aggregate = [
        unpivot_categories(candidates_df, [key])
        for key, (_, candidates_df) in splits.items()
    ]
    if non_keys := [name for name in categorical_cols if name not in keys]:
        to_aggregate.append(unpivot_categories(df, non_keys))
    per_category = union_all(to_aggregate).groupBy("category_column", "category")
    group_stats = [
        per_category.agg(*build_stat_columns(n="count({})", sum="sum({})")).drop(
            "category"
        )
    ]
    singleton_stats = build_stat_columns(n="nvl2({}, 1L, 0L)", sum="{}")
    group_stats += [
        unpivot_categories(unique_df, [key]).select("category_column", *singleton_stats)
        for key, (unique_df, _) in splits.items()
    ]
    totals = build_stat_columns(
        n="sum({}_n)",
        groups="count_if({}_n > 0)",
        between="sum({0}_sum * try_divide({0}_sum, {0}_n))",
    )
    per_column = union_all(group_stats).groupBy("category_column").agg(*totals)
    variance_ratios = {
        f"{x}_share": try_divide(f"{x}_between", lit(global_stats[f"{x}_squares"]))
        for x in value_exprs
    }
    stats = _unpivot(
        per_column.withColumns(variance_ratios),
        [*pair_cols, "n", "n_groups", "share"],
        (
            (
                "category_column",
                text_literal(name),
                f"{x}_n",
                f"{x}_groups",
                f"{x}_share",
            )
            for name, x in zip(numeric_cols, value_exprs)
        ),
    )
    stats = stats.withColumn(
        "ratio", expr(f"if(abs(share - 1) < {_ROUNDING_TOLERANCE}, 1, sqrt(share))")
    ).drop("share")
    pairs_df = _build_column_pairs(
        df, pair_cols, list(product(categorical_cols, numeric_cols))
    )
    return pairs_df.join(stats, pair_cols, "left").fillna(0, ["n", "n_groups"])


def _split_by_key_uniqueness(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    return split_duplicate_candidates(df, expr(f"xxhash64(string({quoted(key)}))"))


def _count_contingency_cells(
    df: DataFrame, pairs: Mapping[int, tuple[str, str]], sort_by: str | None
) -> DataFrame:
    """Return partial counts ``n`` per ``pair``: rows with values ``a`` and ``b``, or complete cells of ``final_size``.

    Sorting makes rows with the same value contiguous. Skewed values are split across tasks by source partition.
    """
    ship_modules_with_tasks(__name__)
    names = list(dict.fromkeys(name for pair in pairs.values() for name in pair))
    strings_df = df.select(
        *aliased_columns(
            {f"_{i}": f"string({quoted(name)})" for i, name in enumerate(names)}
        )
    )
    lead = None if sort_by is None else names.index(sort_by)
    if lead is not None:
        strings_df = strings_df.select(
            "*",
            *aliased_columns(run=f"xxhash64(_{lead})", source="spark_partition_id()"),
        )
        strings_df = (
            strings_df.repartitionByRange("run", "source")
            .sortWithinPartitions("run")
            .drop("source")
        )
    pair_indices = {
        pair_id: tuple(map(names.index, pair)) for pair_id, pair in pairs.items()
    }
    count_fn = partial(_count_batches, pairs=pair_indices, lead=lead)
    return strings_df.mapInArrow(
        count_fn, "pair long, a string, b string, final_size long, n long"
    )


def _count_batches(
    batches: Iterator[pa.RecordBatch],
    pairs: Mapping[int, tuple[int, int]],
    lead: int | None,
) -> Iterator[pa.RecordBatch]:
    """Count cells per batch. Only the first and last ``lead`` runs can span batches, so other runs' cells are final."""
    names = ["pair", "a", "b", "final_size", "n"]
    col_indices = {i for pair in pairs.values() for i in pair}
    for batch in filter(len, batches):
        encoded = {
            i: batch[i].dictionary_encode(null_encoding="encode") for i in col_indices
        }
        codes = {
            i: column.indices.to_numpy().astype(np.int64)
            for i, column in encoded.items()
        }
        if lead is not None:
            runs = batch["run"].to_numpy()
            boundary_codes = np.unique(
                codes[lead][(runs == runs[0]) | (runs == runs[-1])]
            )
        for pair_id, (a, b) in pairs.items():
            dict_a = encoded[a].dictionary
            dict_b = encoded[b].dictionary
            cells, sizes = np.unique(
                codes[a] * len(dict_b) + codes[b], return_counts=True
            )
            if a == lead:
                is_partial = np.isin(cells // len(dict_b), boundary_codes)
                final_sizes, n_cells = np.unique(sizes[~is_partial], return_counts=True)
                nulls = pa.nulls(len(n_cells), dict_a.type)
                yield pa.record_batch(
                    [
                        np.full(len(n_cells), pair_id),
                        nulls,
                        nulls,
                        final_sizes,
                        n_cells,
                    ],
                    names,
                )
                cells = cells[is_partial]
                sizes = sizes[is_partial]
            values = dict_a.take(cells // len(dict_b)), dict_b.take(cells % len(dict_b))
            yield pa.record_batch(
                [
                    np.full(len(cells), pair_id),
                    *values,
                    pa.nulls(len(cells), pa.int64()),
                    sizes,
                ],
                names,
            )


def _unpivot(
    df: DataFrame, names: Sequence[str], row_exprs: Iterable[Sequence[str]]
) -> DataFrame:
    """Expand each row into one row per entry of ``row_exprs``. Each entry has one SQL expression per output column."""
    row_exprs = [", ".join(exprs) for exprs in row_exprs]
    if not row_exprs:
        raise ValueError("There are too few columns to make a pair")
    return df.selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(names)})"
    )


def _build_column_pairs(
    df: DataFrame, names: Sequence[str], pairs: Sequence[tuple]
) -> DataFrame:
    """Build a DataFrame of all column pairs to report, so pairs without data still appear in the output."""
    return df.sparkSession.createDataFrame(pa.table(dict(zip(names, zip(*pairs)))))


def _clamp(value: str, lower_bound: int) -> str:
    """Return SQL that clamps ``value`` to [``lower_bound``, 1] to absorb floating-point error. Preserves nulls."""
    return f"CASE WHEN {value} < {lower_bound} THEN {lower_bound} WHEN {value} > 1 THEN 1 ELSE {value} END"
