"""DuckDB reference queries that compute the final output of each streaming job from the raw tables."""

from shelfcast.feeds import FEEDS
from shelfcast.queries.forecasting_sql import baseline_forecast_sql
from shelfcast.queries.ingest_sql import PARSED_RESPONSES, typed_records_sql
from shelfcast.queries.stock_sql import VALID_SNAPSHOTS

DAILY_LOAD_TOTALS = PARSED_RESPONSES + " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, date_from, count(DISTINCT response_id) AS responses, count(*) AS records,
           coalesce(sum({feed.amount}), 0)::DECIMAL(38, 2) AS amount
    FROM ({typed_records_sql(feed)}) WHERE job = 'daily' GROUP BY date_from
    """ for feed in FEEDS)

DISTINCT_SALES = "SELECT DISTINCT * FROM sale_history"

SUBJECT_DAY_TOTALS = """
SELECT subject, date::DATE AS day, count(*) AS n_lines, sum(if(quantity > 0, quantity, 0))::BIGINT AS sum_sales,
       sum(if(quantity < 0, -quantity, 0))::BIGINT AS sum_returned,
       coalesce(sum(quantity * forpay) FILTER (quantity > 0), 0) AS sum_q_forpay
FROM sale_history WHERE date IS NOT NULL GROUP BY ALL
"""

CURRENT_STOCK = f"""
SELECT barcode, warehousename, lastchangedate, quantity, quantityfull, price,
       max(lastchangedate) FILTER (quantity > 0) OVER shelf AS last_in_stock
FROM ({VALID_SNAPSHOTS})
WINDOW shelf AS (PARTITION BY barcode, warehousename)
QUALIFY 1 = row_number() OVER (
    shelf ORDER BY lastchangedate DESC, quantity DESC, quantityfull DESC NULLS LAST, price DESC NULLS LAST)
"""

ORDERS_WITH_FIRST_SALE = """
SELECT placed.odid, ordered_at, if(date <= ordered_at + INTERVAL 30 DAY, date, NULL) AS sold_at,
       (epoch_us(sold_at) - epoch_us(ordered_at)) // 1000000 AS wait_seconds
FROM (SELECT DISTINCT odid, date AS ordered_at FROM order_history WHERE odid IS NOT NULL AND date IS NOT NULL) AS placed
ASOF LEFT JOIN (FROM sale_history WHERE saleid[1] IN ('S', 's')) AS sold
    ON sold.odid = placed.odid AND ordered_at <= date
"""

FORECAST_BOUND_CHECKS = f"""
SELECT subject, day, forecast, confint_lower, confint_upper, coalesce(sum_sales, 0) AS actual,
       actual - forecast AS forecast_error,
       CASE WHEN actual < confint_lower THEN 'below' WHEN actual > confint_upper AND actual > 0 THEN 'above'
            ELSE 'within' END AS verdict
FROM ({baseline_forecast_sql("2021-12-31")}) LEFT JOIN ({SUBJECT_DAY_TOTALS}) USING (subject, day)
"""
