"""DuckDB reference SQL for the stock queries, computed from the raw tables."""

from shelfcast.queries.forecasting_sql import BASELINE_FORECASTS
from shelfcast.queries.products_sql import calendar_sql

VALID_SNAPSHOTS = """
FROM stock_history
WHERE barcode IS NOT NULL AND warehousename IS NOT NULL AND lastchangedate IS NOT NULL AND quantity IS NOT NULL
"""

_LEVELS = f"""
SELECT barcode, warehousename, lastchangedate AS taken, max(quantity) AS quantity FROM ({VALID_SNAPSHOTS}) GROUP BY ALL
"""

DAILY_LEVELS = f"""
SELECT barcode, warehousename, day, arg_max(quantity, taken) AS quantity, (day - max(taken)::DATE)::INT AS age_days
FROM ({_LEVELS}) JOIN ({calendar_sql()}) ON taken::DATE <= day
GROUP BY barcode, warehousename, day
"""

STOCKOUT_PERIODS = f"""
SELECT barcode, warehousename, min(taken) AS started_at, arg_max_null(following, taken) AS ended_at,
       count(*) AS n_snapshots
FROM (
    SELECT *, lead(taken) OVER shelf AS following, sum((quantity > 0)::INT) OVER shelf AS spell
    FROM ({_LEVELS}) WINDOW shelf AS (PARTITION BY barcode, warehousename ORDER BY taken)
)
WHERE quantity <= 0 GROUP BY barcode, warehousename, spell
"""

STOCK_AT_ORDER_TIME = """
SELECT odid, date AS ordered_at, line.barcode, line.warehousename,
       lastchangedate AS snapshot_at, quantity AS stock_quantity, price AS stock_price
FROM (SELECT DISTINCT odid, date, barcode, warehousename FROM order_history) AS line
ASOF LEFT JOIN (
    SELECT DISTINCT ON (barcode, warehousename, lastchangedate) * FROM stock_history
    ORDER BY quantity DESC NULLS LAST, price DESC NULLS LAST
) AS shelf ON shelf.barcode = line.barcode AND shelf.warehousename = line.warehousename AND date >= lastchangedate
"""

DELIVERY_SELL_THROUGH = """
WITH deliveries AS (
    SELECT DISTINCT ON (incomeid, barcode) incomeid, barcode, quantity AS delivered
    FROM supply_history WHERE status = 'accepted' AND incomeid IS NOT NULL AND barcode IS NOT NULL
    ORDER BY lastchangedate DESC NULLS LAST, quantity DESC NULLS LAST
),
lines AS (
    SELECT *, sum(quantity) OVER (PARTITION BY incomeid, barcode ORDER BY date::DATE) AS by_nightfall
    FROM (SELECT DISTINCT * FROM sale_history WHERE date IS NOT NULL AND quantity IS NOT NULL)
)
SELECT incomeid, barcode, delivered, coalesce(sum(quantity), 0)::BIGINT AS net_sold,
       if(delivered > 0, net_sold / delivered, NULL) AS sell_through,
       min(date::DATE) FILTER (delivered > 0 AND by_nightfall >= delivered) AS sold_out_day
FROM deliveries LEFT JOIN lines USING (incomeid, barcode)
GROUP BY incomeid, barcode, delivered
"""

STOCK_COVER = f"""
WITH shelves AS (
    SELECT DISTINCT ON (barcode, warehousename) subject, quantity
    FROM ({VALID_SNAPSHOTS}) WHERE subject IS NOT NULL AND lastchangedate < '2022-02-01'
    ORDER BY lastchangedate DESC, quantity DESC, subject DESC
),
days AS (
    SELECT *, sum(forecast) OVER (PARTITION BY subject ORDER BY day) AS needed,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM shelves
            WHERE shelves.subject = ahead.subject AND quantity > 0) AS on_hand
    FROM ({BASELINE_FORECASTS}) AS ahead
)
SELECT subject, on_hand, sum(forecast) AS demand, min(day) FILTER (needed > on_hand) AS runout_day,
       greatest(demand - on_hand, 0) AS shortfall
FROM days GROUP BY subject, on_hand
"""

STOCK_RECONCILIATION = """
WITH counts AS (
    SELECT barcode, warehousename, date_trunc('month', lastchangedate)::DATE AS month,
           lastchangedate AS closed_at, quantityfull AS closing
    FROM stock_history
    WHERE barcode IS NOT NULL AND warehousename IS NOT NULL AND lastchangedate IS NOT NULL AND quantityfull IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY barcode, warehousename, month ORDER BY closed_at DESC, closing DESC) = 1
),
spans AS (
    SELECT barcode, warehousename, month, lag(closed_at) OVER shelf AS opened_at, closed_at,
           lag(closing) OVER shelf AS opening, closing
    FROM counts WINDOW shelf AS (PARTITION BY barcode, warehousename ORDER BY month)
    QUALIFY opened_at IS NOT NULL
),
deliveries AS (
    FROM supply_history
    WHERE status = 'accepted' AND incomeid IS NOT NULL AND lastchangedate IS NOT NULL AND quantity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY barcode, warehousename, incomeid ORDER BY lastchangedate DESC, quantity DESC) = 1
),
moved AS (
    SELECT *, (
        SELECT coalesce(sum(quantity), 0)::BIGINT FROM deliveries AS own
        WHERE own.barcode = spans.barcode AND own.warehousename = spans.warehousename
          AND lastchangedate > opened_at AND lastchangedate <= closed_at
    ) AS received, (
        SELECT coalesce(sum(quantity), 0)::BIGINT FROM (SELECT DISTINCT * FROM sale_history) AS own
        WHERE own.barcode = spans.barcode AND own.warehousename = spans.warehousename
          AND own.date > opened_at AND own.date <= closed_at
    ) AS net_sold
    FROM spans
)
SELECT *, closing - opening - received + net_sold AS unexplained FROM moved
"""
