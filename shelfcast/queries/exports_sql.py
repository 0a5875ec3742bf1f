"""Reference DuckDB SQL for the export queries, run against the raw tables."""

from shelfcast.feeds import EVENT_FEEDS, FEEDS

COLUMN_CONTROL_TOTALS = " UNION ALL ".join(f"""
    SELECT '{feed.table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
           count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct,
           {f"coalesce(sum(length({name})), 0)" if sql_type == "string" else "NULL"}::BIGINT AS n_chars
    FROM {feed.table}
    """ for feed in EVENT_FEEDS for name, sql_type in feed.types.items())

_POPULATED_VALUES = " UNION ALL ".join(f"""
    SELECT '{feed.table}' AS table_name, '{name}' AS column_name, {position} AS column_no, count({name}) AS n_filled
    FROM {feed.table}
    """ for feed in FEEDS for position, name in enumerate(feed.columns, start=1))

COLUMN_LABELS = f"""
WITH labelled AS (FROM ({_POPULATED_VALUES}) LEFT JOIN field_labels ON field_name = column_name),
checked AS (
    SELECT *, EXISTS (
        FROM labelled AS other
        WHERE other.table_name = own.table_name AND other.column_no <> own.column_no
          AND lower(own.label) IN (other.column_name, lower(other.label))
    ) AS clashes
    FROM labelled AS own
)
SELECT table_name, column_name, column_no, if(label <> '' AND NOT clashes, label, column_name) AS full_name,
       if(length(full_name) > 50, column_name, full_name) AS short_name, n_filled
FROM checked
"""

SALES_IN_REVIEW_ORDER = """
SELECT row_number() OVER (ORDER BY barcode, date::DATE, lastchangedate, saleid) AS row_no,
       barcode, date::DATE AS day, lastchangedate, saleid
FROM sale_history
"""

SUBJECT_CONTROL_TOTALS = """
SELECT subject, count(*) AS n_rows, sum(quantity)::BIGINT AS units, sum(forpay) AS payout,
       max(lastchangedate) AS last_change, count(*) FILTER (quantity < 0) AS n_returns
FROM sale_history GROUP BY subject
"""
