"""Reference DuckDB SQL for the exploratory queries, run against the raw tables."""

SALES_BY_BARCODE_AND_DAY = """
FROM sale_history WHERE barcode = '2900000000001' AND date >= '2021-09-02' AND date < '2021-09-03'
"""

RECENT_ITEM_SALES = "FROM sale_history WHERE subject = 'aprons' AND techsize = 'XL' AND date >= '2021-11-01'"

DAILY_BY_SALE_TYPE = """
SELECT barcode, subject, date::DATE AS day, techsize,
       CASE WHEN regexp_matches(saleid, '^[Ss]') THEN 'sale' WHEN regexp_matches(saleid, '^[Rr]') THEN 'return'
            WHEN regexp_matches(saleid, '^[Dd]') THEN 'surcharge' ELSE 'other' END AS sale_type,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, avg(finishedprice) AS avg_finishedprice
FROM sale_history
WHERE barcode IS NOT NULL AND subject IS NOT NULL AND date IS NOT NULL AND techsize IS NOT NULL
GROUP BY ALL
"""

FEATURED_ITEM_PRICES = f"""
SELECT sale_type, day, barcode, quantity, abs(avg_finishedprice) AS price, quantity > 0 AS is_positive
FROM ({DAILY_BY_SALE_TYPE}) WHERE subject = 'kettles' AND techsize = '0' AND sale_type IN ('sale', 'return')
"""

SAMPLED_ITEM_PRICES = f"""
SELECT subject, techsize, day, barcode, quantity, abs(avg_finishedprice) AS price
FROM ({DAILY_BY_SALE_TYPE}) WHERE sale_type = 'sale'
QUALIFY rank() OVER (ORDER BY md5('20:' || subject || ':' || techsize), subject) = 1
"""
