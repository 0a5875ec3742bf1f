"""DuckDB reference SQL for the order and revenue queries, computed from the raw tables."""

ORDER_OUTCOMES = """
WITH placed AS (
    SELECT odid, min(date)::DATE AS day, min(subject) AS subject, bool_or(iscancel) AS flagged
    FROM order_history WHERE odid IS NOT NULL GROUP BY odid
),
sold AS (SELECT odid, min(date)::DATE AS sale_day FROM sale_history WHERE saleid[1] IN ('S', 's') GROUP BY odid),
followed AS (
    SELECT subject, day, sale_day,
           CASE WHEN odid IN (SELECT odid FROM sale_history WHERE saleid[1] IN ('R', 'r')) THEN 'returned'
                WHEN sold.odid IS NOT NULL THEN 'kept' WHEN flagged THEN 'cancelled' ELSE 'pending' END AS outcome
    FROM placed LEFT JOIN sold USING (odid)
)
SELECT subject, date_trunc('month', day)::DATE AS order_month, count(*) AS n_orders,
       count(*) FILTER (outcome = 'returned') AS n_returned, count(*) FILTER (outcome = 'kept') AS n_kept,
       count(*) FILTER (outcome = 'cancelled') AS n_cancelled, count(*) FILTER (outcome = 'pending') AS n_pending,
       n_kept / n_orders AS buyout_rate, avg(sale_day - day) AS avg_days_to_sale
FROM followed GROUP BY subject, order_month
"""

PRICE_ELASTICITIES = """
WITH days AS (
    SELECT barcode, sum(quantity) AS units, floor((sum(finishedprice) * 100)::HUGEINT / count(*) + 0.5) / 100 AS price
    FROM sale_history
    WHERE saleid[1] IN ('S', 's') AND barcode IS NOT NULL AND date IS NOT NULL AND quantity > 0 AND finishedprice > 0
    GROUP BY barcode, date::DATE
)
SELECT * REPLACE (if(abs(elasticity) < 1e-9, 0, elasticity) AS elasticity)
FROM (
    SELECT barcode, count(*) AS n_days, covar_pop(ln(units), ln(price)) / var_pop(ln(price)) AS elasticity,
           geomean(price) AS typical_price, geomean(units) AS typical_units
    FROM days GROUP BY barcode HAVING count(DISTINCT price) > 1
)
"""

REGIONAL_TOTALS = """
SELECT date_trunc('month', date)::DATE AS sale_month,
       (3 - grouping(countryname) - grouping(oblastokrugname) - grouping(regionname))::INT AS geo_level,
       countryname, oblastokrugname, regionname,
       sum(if(quantity > 0, quantity, 0))::BIGINT AS units_sold,
       sum(if(quantity < 0, -quantity, 0))::BIGINT AS units_returned,
       coalesce(sum(quantity * finishedprice) FILTER (quantity > 0), 0) AS revenue,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM sale_history WHERE date IS NOT NULL
GROUP BY sale_month, ROLLUP (countryname, oblastokrugname, regionname)
"""

TOP_ARTICLES = """
SELECT subject, sale_month, row_number() OVER (rivals ORDER BY net_payout DESC, supplierarticle)::INT AS place,
       supplierarticle, net_units, net_payout, sum(net_payout) OVER rivals AS subject_payout
FROM (
    SELECT subject, date_trunc('month', date)::DATE AS sale_month, supplierarticle,
           coalesce(sum(quantity), 0)::BIGINT AS net_units,
           coalesce(sum(quantity * forpay) FILTER (quantity > 0), 0)
               - coalesce(abs(sum(quantity * forpay) FILTER (quantity < 0)), 0) AS net_payout
    FROM sale_history WHERE subject IS NOT NULL AND supplierarticle IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
WINDOW rivals AS (PARTITION BY subject, sale_month) QUALIFY place <= 5
"""

SETTLEMENT_TOTALS = """
SELECT realizationreport_id, subject_name, count(*) AS n_lines,
       sum(direction * coalesce(retail_amount, 0)) AS takings,
       sum(direction * coalesce(ppvz_sales_commission, 0)) AS commission,
       sum(direction * coalesce(ppvz_for_pay, 0)) AS payout, sum(coalesce(delivery_rub, 0)) AS delivery_cost,
       payout - delivery_cost AS net_payout
FROM (SELECT DISTINCT *, if(doc_type_name = 'return', -1, 1)::BIGINT AS direction FROM settlement_lines)
GROUP BY realizationreport_id, subject_name
"""

PAYOUT_RECONCILIATION = """
WITH latest AS (
    SELECT DISTINCT ON (saleid) * FROM sale_history WHERE saleid[1] IN ('S', 's', 'R', 'r')
    ORDER BY lastchangedate DESC NULLS LAST, forpay DESC NULLS LAST, quantity DESC NULLS LAST,
             date DESC NULLS LAST, odid DESC NULLS LAST
),
promised AS (
    SELECT odid, coalesce(sum(abs(quantity) * forpay), 0) AS expected
    FROM latest WHERE odid IS NOT NULL AND date >= '2022-01-01' AND date < '2022-02-01' GROUP BY odid
),
paid AS (
    SELECT rid AS odid, coalesce(sum(if(supplier_oper_name = 'sale', ppvz_for_pay, -ppvz_for_pay)), 0) AS settled
    FROM (SELECT DISTINCT * FROM settlement_lines)
    WHERE rid IS NOT NULL AND supplier_oper_name IN ('sale', 'return') AND sale_dt LIKE '2022-01-%' GROUP BY rid
)
SELECT odid, expected, settled, coalesce(settled, 0) - coalesce(expected, 0) AS difference,
       CASE WHEN settled IS NULL THEN 'not_settled' WHEN expected IS NULL THEN 'not_in_sales'
            WHEN difference = 0 THEN 'matched' ELSE 'differs' END AS status
FROM promised FULL JOIN paid USING (odid)
"""
