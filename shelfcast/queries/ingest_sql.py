"""DuckDB reference SQL for the ingest queries, computed from the raw tables."""

from shelfcast.feeds import (
    EVENT_FEEDS,
    FEEDS,
    ORDERS,
    SALES,
    SETTLEMENT,
    STOCK,
    SUPPLIES,
    Feed,
)

_EXPECTED_COLUMNS = " UNION ALL ".join(
    f"SELECT '{feed.name}' AS feed, column_name, column_type FROM (DESCRIBE {feed.table})"
    for feed in FEEDS
)

PARSED_RESPONSES = rf"""
WITH agreed AS ({_EXPECTED_COLUMNS}),
arrays AS (
    SELECT * EXCLUDE (body), json_extract(body, '$[*]') AS elements
    FROM (SELECT * REPLACE (try_cast(body AS JSON) AS body) FROM feed_responses)
    WHERE json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
),
records AS (
    SELECT * EXCLUDE (elements), generate_subscripts(elements, 1)::INT AS record_no, unnest(elements) AS record
    FROM arrays
),
fields AS (
    SELECT * EXCLUDE (record), generate_subscripts(json_keys(record), 1) AS field_no,
           unnest(json_keys(record)) AS field_name, unnest(json_extract_string(record, '$.*')) AS sent,
           unnest(json_type(record, '$.*')) AS sent_type
    FROM records
),
cells AS MATERIALIZED (
    SELECT response_id, record_no, column_name, column_type, arg_max_null(sent, field_no) AS sent
    FROM fields JOIN agreed ON fields.feed = agreed.feed AND lower(field_name) = column_name
    GROUP BY ALL
),
findings AS (
    SELECT response_id, count(DISTINCT column_name) AS columns_named, bool_and(sent IS NULL OR coalesce(CASE
        WHEN column_type = 'VARCHAR' THEN true
        WHEN column_type = 'BOOLEAN' THEN sent IN ('true', 'false')
        WHEN column_type = 'TIMESTAMP' THEN try_cast(sent AS TIMESTAMP) IS NOT NULL
            AND regexp_full_match(sent, '\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?')
        WHEN NOT regexp_full_match(sent, '-?\d+(\.\d+)?([eE][+-]?\d+)?') THEN false
        WHEN column_type = 'DOUBLE' THEN isfinite(try_cast(sent AS DOUBLE))
        WHEN column_type LIKE 'DECIMAL%' THEN try_cast(sent AS DECIMAL(18, 2)) IS NOT NULL
        WHEN try_cast(sent AS DOUBLE) % 1 <> 0 THEN false
        WHEN column_type = 'INTEGER' THEN try_cast(sent AS INTEGER) IS NOT NULL
        ELSE try_cast(sent AS BIGINT) IS NOT NULL END, false)) AS all_fit
    FROM cells GROUP BY ALL
),
verdicts AS MATERIALIZED (
    SELECT response_id, landed.feed, landed.job,
           CASE WHEN width IS NULL THEN 'unknown_feed'
                WHEN body IS NULL OR body = '' OR len(elements) = 0 THEN 'empty'
                WHEN elements IS NULL THEN 'malformed'
                WHEN landed.feed <> 'settlement' AND coalesce(columns_named, 0) < width THEN 'missing_field'
                WHEN NOT all_fit THEN 'bad_value'
                ELSE 'ok' END AS status,
           CASE status WHEN 'unknown_feed' THEN NULL WHEN 'empty' THEN 0 ELSE len(elements) END AS n_records
    FROM feed_responses AS landed
    LEFT JOIN (SELECT feed, count(*) AS width FROM agreed GROUP BY feed) USING (feed)
    LEFT JOIN (SELECT response_id, elements FROM arrays) USING (response_id)
    LEFT JOIN findings USING (response_id)
)
"""


def typed_records_sql(feed: Feed) -> str:
    """Build SQL for the typed records in the feed's valid responses. Requires the ``PARSED_RESPONSES`` CTEs."""
    columns = ", ".join(
        f"try_cast(max(sent) FILTER (column_name = '{name}') AS {sql_type.removesuffix('_ntz')}) AS {name}"
        for name, sql_type in feed.types.items()
    )
    return f"""
        SELECT job, date_from, response_id, record_no, {columns}
        FROM records LEFT JOIN cells USING (response_id, record_no)
        WHERE feed = '{feed.name}' AND response_id IN (SELECT response_id FROM verdicts WHERE verdicts.status = 'ok')
        GROUP BY job, date_from, response_id, record_no
    """


def _numbered_records_sql(feed: Feed) -> str:
    return f"{PARSED_RESPONSES} SELECT * EXCLUDE (job, date_from) FROM ({typed_records_sql(feed)})"


def batch_sql(feed: Feed, job: str) -> str:
    return f"SELECT {', '.join(feed.columns)} FROM ({typed_records_sql(feed)}) WHERE job = '{job}'"


def backfill_sql(feed: Feed) -> str:
    load_sql = (
        "FROM fetched" if feed.statement else f"FROM {feed.table} UNION FROM fetched"
    )
    return f"""
        WITH fetched AS ({batch_sql(feed, "backfill")})
        FROM ({load_sql}) WHERE EXISTS (FROM fetched) UNION ALL FROM {feed.table} WHERE NOT EXISTS (FROM fetched)
    """


def append_sql(feed: Feed) -> str:
    return f"FROM {feed.table} UNION ALL {batch_sql(feed, 'daily')}"


def _load_totals_sql(feed: Feed, job: str, result_sql: str) -> str:
    return f"""
        SELECT '{feed.name}' AS feed, (SELECT count(*) FROM {feed.table}) AS rows_before, *
        FROM (
            SELECT count(*) FILTER (status = 'ok') AS responses_used,
                   count(*) FILTER (status NOT IN ('ok', 'empty')) AS rejected,
                   coalesce(sum(n_records) FILTER (status = 'ok'), 0)::BIGINT AS batch_rows
            FROM verdicts WHERE verdicts.feed = '{feed.name}' AND job = '{job}'
        ) POSITIONAL JOIN (
            SELECT count(*) AS rows_after, coalesce(sum({feed.amount}), 0)::DECIMAL(38, 2) AS amount_after
            FROM ({result_sql})
        )
    """


def _latest_versions_sql(
    feed: Feed, source_sql: str, key: str, *order_columns: str
) -> str:
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in (*order_columns, *feed.columns)
    )
    return f"""
        SELECT {", ".join(feed.columns)} FROM ({source_sql})
        WHERE {key}::VARCHAR <> '' QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1
    """


def _all_versions_sql(feed: Feed) -> str:
    return f"FROM {feed.table} UNION ALL BY NAME {typed_records_sql(feed)}"


RESPONSE_STATUSES = (
    f"{PARSED_RESPONSES} SELECT response_id, feed, status, n_records FROM verdicts"
)

SCHEMA_DRIFT = f"""{PARSED_RESPONSES}
SELECT fields.feed, field_name,
       CASE WHEN sent_type = 'VARCHAR' THEN 'string'
            WHEN sent_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(sent_type) END AS json_type,
       count(*) AS n_records, count(DISTINCT response_id) AS n_responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(column_name) > 0 AS known
FROM (FROM fields QUALIFY field_no = max(field_no) OVER (PARTITION BY response_id, record_no, field_name)) AS fields
LEFT JOIN agreed ON fields.feed = agreed.feed AND lower(field_name) = column_name
GROUP BY ALL
"""

SALES_RECORDS = _numbered_records_sql(SALES)
ORDER_RECORDS = _numbered_records_sql(ORDERS)
STOCK_RECORDS = _numbered_records_sql(STOCK)
SUPPLY_RECORDS = _numbered_records_sql(SUPPLIES)
SETTLEMENT_RECORDS = f"""{_numbered_records_sql(SETTLEMENT)}
WHERE left(rr_dt, 10) IN (SELECT strftime(unnest(generate_series(
    DATE '2022-01-01', DATE '2022-02-15', INTERVAL 1 DAY)), '%Y-%m-%d'))
"""

SETTLEMENT_TIMES = """
SELECT rrd_id, rid, try_cast(order_dt AS TIMESTAMP) AS order_dt, try_cast(sale_dt AS TIMESTAMP) AS sale_dt,
       try_cast(rr_dt AS TIMESTAMP) AS rr_dt
FROM settlement_lines
"""

MERGED_SALES = f"{PARSED_RESPONSES} FROM ({backfill_sql(SALES)})"
MERGED_ORDERS = f"{PARSED_RESPONSES} FROM ({backfill_sql(ORDERS)})"
MERGED_STOCK = f"{PARSED_RESPONSES} FROM ({backfill_sql(STOCK)})"
MERGED_SUPPLIES = f"{PARSED_RESPONSES} FROM ({backfill_sql(SUPPLIES)})"

BACKFILL_REPORT = f"""{PARSED_RESPONSES}
SELECT feed,
       CASE WHEN batch_rows = 0 THEN 'unchanged' WHEN feed = 'settlement' THEN 'replaced' ELSE 'merged' END AS action,
       rejected, batch_rows, rows_before, rows_after, amount_after
FROM ({" UNION ALL ".join(_load_totals_sql(feed, "backfill", backfill_sql(feed)) for feed in FEEDS)})
"""

APPEND_REPORT = f"""{PARSED_RESPONSES}
SELECT feed, CASE WHEN batch_rows = 0 THEN 'skipped' ELSE 'appended' END AS action,
       responses_used, rows_before, batch_rows AS rows_appended, rows_after, amount_after
FROM ({" UNION ALL ".join(_load_totals_sql(feed, "daily", append_sql(feed)) for feed in FEEDS)})
"""

CURRENT_SALES = f"{PARSED_RESPONSES} {_latest_versions_sql(SALES, _all_versions_sql(SALES), 'saleid', 'lastchangedate')}"

CURRENT_ORDERS = f"""{PARSED_RESPONSES},
earlier AS ({_latest_versions_sql(ORDERS, "FROM order_history", "odid", "lastchangedate", "iscancel")}),
later AS ({_latest_versions_sql(ORDERS, _all_versions_sql(ORDERS), "odid", "lastchangedate", "iscancel")})
SELECT *, CASE WHEN odid NOT IN (SELECT odid FROM earlier) THEN 'inserted'
               WHEN odid IN (SELECT odid FROM (FROM later INTERSECT FROM earlier)) THEN 'unchanged'
               ELSE 'updated' END AS change_kind
FROM later
"""

TABLE_SHAPES = " UNION ALL ".join(f"""
    SELECT '{feed.table}' AS table_name, (SELECT count(*) FROM {feed.table}) AS n_rows,
           (SELECT count(*)::INT FROM (DESCRIBE {feed.table})) AS n_columns,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed.table})) AS n_distinct_rows
    """ for feed in FEEDS)

CHANGE_DELAYS = """
WITH delays AS (
    SELECT feed, (lastchangedate::DATE - date::DATE)::INT AS delay_days, count(*) AS n_rows
    FROM (SELECT DISTINCT 'sales' AS feed, * FROM sale_history
          UNION ALL BY NAME SELECT DISTINCT 'orders' AS feed, * FROM order_history)
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(n_rows) FILTER (other.delay_days <= own.delay_days) / sum(n_rows)
    FROM delays AS other WHERE other.feed = own.feed AND other.delay_days IS NOT NULL
) AS share_within
FROM delays AS own
"""

_ROWS_PER_DAY = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, day,
           (SELECT count(*) FROM {feed.table} WHERE lastchangedate::DATE = day) AS n_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed.table}) WHERE lastchangedate::DATE = day) AS n_distinct
    FROM (SELECT range::DATE AS day FROM range(DATE '2020-12-01', DATE '2022-02-15', INTERVAL 1 DAY))
    """ for feed in EVENT_FEEDS)

LOAD_GAPS = f"""
WITH days AS MATERIALIZED ({_ROWS_PER_DAY})
SELECT *, CASE WHEN n_rows = 0 AND usual > 0 THEN 'missing' WHEN n_distinct < usual / 2 THEN 'thin'
               WHEN n_rows > 0 AND n_rows >= 2 * n_distinct THEN 'doubled' ELSE 'normal' END AS status
FROM (
    SELECT *, (
        SELECT median(n_distinct) FROM days AS other
        WHERE other.feed = own.feed AND other.day BETWEEN own.day - 28 AND own.day - 1
    ) AS usual
    FROM days AS own WHERE day >= DATE '2021-01-01'
)
"""
