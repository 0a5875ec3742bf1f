"""DuckDB reference SQL for the exact profiling queries, computed from the raw tables."""

from collections.abc import Iterable
from itertools import combinations, permutations

from shelfcast.feeds import SALES
from shelfcast.queries.profiling import CATEGORIES, EXACT_MEASURES, MEASURES

_STRING_COLUMNS = [
    name for name, sql_type in SALES.types.items() if sql_type == "string"
]


def _unpivot_sql(
    columns: Iterable[str], sql_type: str, extra_columns_sql: str = ""
) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name}::{sql_type} AS x {extra_columns_sql} FROM sale_history"
        for name in columns
    )


COLUMN_COMPLETENESS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, n_rows - count(x) AS n_null,
           count(*) FILTER (x::VARCHAR = '') AS n_empty, count(DISTINCT x) AS n_distinct,
           n_null / nullif(n_rows, 0) AS null_share
    FROM (SELECT {"date::DATE" if name == "date" else name} AS x FROM sale_history)
    """ for name in SALES.columns)

MEASURE_DISTRIBUTIONS = f"""
WITH cells AS (SELECT column_name, if(isfinite(x), x, NULL) AS x FROM ({_unpivot_sql(MEASURES, "DOUBLE")})),
centred AS (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS d FROM cells)
SELECT column_name, count(x) AS n, count(*) FILTER (x = 0) AS n_zero, min(x) AS min_value,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, max(x) AS max_value,
       avg(x) AS mean, stddev_samp(x) AS std_dev,
       if(min(x) < max(x), avg(d ^ 3) / avg(d ^ 2) ^ 1.5, NULL) AS skew,
       if(min(x) < max(x), avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3, NULL) AS excess_kurtosis
FROM (SELECT unnest({MEASURES}) AS column_name) LEFT JOIN centred USING (column_name)
GROUP BY column_name
"""

TEXT_VALUE_COUNTS = f"""
SELECT column_name, x AS column_value, count(*) AS n_rows, sum(n_rows) OVER (PARTITION BY column_name) AS n_filled
FROM ({_unpivot_sql(_STRING_COLUMNS, "VARCHAR")}) WHERE x IS NOT NULL GROUP BY column_name, x
"""

MOST_FREQUENT_VALUES = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, column_value)::INT AS place,
       column_value, n_rows, n_rows / n_filled AS share
FROM ({TEXT_VALUE_COUNTS}) QUALIFY place <= 10
"""

HISTOGRAMS = f"""
WITH cents AS (
    SELECT column_name, (x * 100)::HUGEINT AS x FROM ({_unpivot_sql(EXACT_MEASURES, "DECIMAL(30, 2)")}) WHERE x IS NOT NULL
),
bins AS (
    SELECT column_name, min(x) AS low, max(x) - min(x) AS width,
           unnest(range(if(min(x) = max(x), 1, 10)))::INT AS bin_no
    FROM cents GROUP BY column_name
)
SELECT column_name, bin_no, (10 * low + bin_no * width) / 1000 AS lower_edge,
       (10 * low + (bin_no + 1) * width) / 1000 AS upper_edge,
       count(*) FILTER (bin_no = least(9, 10 * (x - low) // greatest(width, 1))) AS n_rows
FROM bins JOIN cents USING (column_name) GROUP BY ALL
"""

PEARSON_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
           if(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL) AS correlation
    FROM sale_history WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)
    """ for a, b in combinations(sorted(MEASURES), 2))

UNCERTAINTY_COEFFICIENTS = " UNION ALL ".join(f"""
    SELECT '{target}' AS target_column, '{given}' AS given_column, coalesce(avg(surprise), 0) AS target_entropy,
           if(target_entropy = 0, 1, 1 - avg(surprise_left) / target_entropy) AS uncertainty
    FROM (
        SELECT ln(count(*) OVER () / count(*) OVER (PARTITION BY {target})) AS surprise,
               ln(count(*) OVER (PARTITION BY {given}) / count(*) OVER (PARTITION BY {given}, {target}))
                   AS surprise_left
        FROM sale_history
    )
    """ for target, given in permutations(CATEGORIES, 2))

_MEASURES_BY_CATEGORY = " UNION ALL ".join(
    _unpivot_sql(MEASURES, "DOUBLE", f", '{name}' AS category_column, {name} AS class")
    for name in CATEGORIES
)

CORRELATION_RATIOS = f"""
WITH cells AS (
    SELECT *, avg(x) OVER (PARTITION BY category_column, column_name) AS overall,
           avg(x) OVER (PARTITION BY category_column, column_name, class) AS expected
    FROM ({_MEASURES_BY_CATEGORY}) WHERE isfinite(x)
)
SELECT category_column, column_name AS numeric_column, count(x) AS n,
       count(DISTINCT [class]) FILTER (x IS NOT NULL) AS n_groups,
       if(min(x) < max(x), sqrt(sum((expected - overall) ^ 2) / sum((x - overall) ^ 2)), NULL) AS ratio
FROM (SELECT *, unnest({MEASURES}) AS column_name FROM (SELECT unnest({CATEGORIES}) AS category_column))
LEFT JOIN cells USING (category_column, column_name)
GROUP BY category_column, column_name
"""

# Exact reference values for the sketch-based estimates.
DISTINCT_COUNTS = """
SELECT if(grouping(subject) = 1, 'all', 'subject') AS scope, subject, count(*) AS n_rows,
       count(DISTINCT gnumber) AS baskets, count(DISTINCT odid) AS order_lines, count(DISTINCT barcode) AS barcodes
FROM sale_history GROUP BY ROLLUP (subject)
"""

MONTHLY_PRICES = """
SELECT subject, date_trunc('month', date)::DATE AS sale_month, list(finishedprice ORDER BY finishedprice) AS prices
FROM sale_history WHERE quantity > 0 AND date IS NOT NULL AND finishedprice IS NOT NULL GROUP BY ALL
"""
