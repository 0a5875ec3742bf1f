"""DuckDB reference SQL for the product queries, computed from the raw tables."""

PRODUCT_COLUMNS = "supplierarticle, techsize, subject, category, brand, barcode"


def calendar_sql(last_day: str = "2022-01-31") -> str:
    return f"SELECT unnest(generate_series(DATE '2021-01-01', DATE '{last_day}', INTERVAL 1 DAY))::DATE AS day"


_PRODUCT_ATTRIBUTES = " UNION ALL ".join(
    f"SELECT {PRODUCT_COLUMNS} FROM {table}"
    for table in ("sale_history", "order_history", "stock_history")
)

PRODUCTS = f"SELECT DISTINCT * FROM ({_PRODUCT_ATTRIBUTES})"

PRODUCT_DAYS = f"SELECT *, unnest((SELECT list(day) FROM ({calendar_sql()}))) AS day FROM ({PRODUCTS})"

SUBJECTS_AND_SIZES = """
SELECT subject, techsize, count(*) AS n_lines,
       (SELECT count(*) FROM (SELECT DISTINCT subject FROM sale_history)) AS n_subjects, count(*) OVER () AS n_pairs
FROM sale_history GROUP BY subject, techsize
"""

BARCODE_CONFLICTS = """
SELECT barcode, count(DISTINCT subject) AS n_subjects, count(subject) AS n_lines, count(*) OVER () AS n_conflicts
FROM sale_history WHERE barcode IS NOT NULL GROUP BY barcode HAVING n_subjects > 1
"""

SPELLING_VARIANTS = f"""
SELECT *, first_value(spelling) OVER (alike ORDER BY n_rows DESC, spelling) AS usual_spelling
FROM (
    SELECT column_name, spelling, count(*) AS n_rows
    FROM (UNPIVOT ({_PRODUCT_ATTRIBUTES}) ON supplierarticle, subject, brand INTO NAME column_name VALUE spelling)
    GROUP BY ALL
)
WINDOW alike AS (PARTITION BY column_name, trim(lower(nfc_normalize(spelling)), ' '))
QUALIFY count(*) OVER alike > 1
"""

_ITEMS = " UNION ".join(
    f"SELECT supplierarticle, techsize, barcode FROM {table}"
    for table in ("sale_history", "order_history", "stock_history", "supply_history")
)

IDENTITY_GROUPS = f"""
WITH RECURSIVE items AS (FROM ({_ITEMS}) WHERE supplierarticle <> '' AND techsize <> '' AND barcode <> ''),
reachable (barcode, reached) AS (
    SELECT barcode, barcode FROM items
    UNION
    SELECT reachable.barcode, sibling.barcode
    FROM reachable
    JOIN items ON items.barcode = reached
    JOIN items AS sibling USING (supplierarticle, techsize)
)
SELECT items.*, group_barcode, count(*) OVER (PARTITION BY group_barcode) AS group_size
FROM items JOIN (SELECT barcode, min(reached) AS group_barcode FROM reachable GROUP BY barcode) USING (barcode)
"""
