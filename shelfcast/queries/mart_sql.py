"""DuckDB reference SQL for the mart queries, computed from the raw tables.

The mart is built naively from the full product-by-day spine, and downstream results are derived from its rows.
"""

from shelfcast.feeds import ORDERS, SALES, STOCK
from shelfcast.operators.daily import PRICES, STOCK_COUNTS
from shelfcast.operators.mart import CLASSIC_RULES, CORRECTED_RULES, MartRules
from shelfcast.queries.defaults import DASHBOARD_SUBJECTS
from shelfcast.queries.ingest_sql import PARSED_RESPONSES, append_sql
from shelfcast.queries.products_sql import PRODUCT_COLUMNS, calendar_sql


def _format_and_join(names: list[str], template: str, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in names)


def _daily_sales_sql(table: str) -> str:
    return f"""
        SELECT {PRODUCT_COLUMNS}, date::DATE AS day,
               {_format_and_join(PRICES, "sum(if(quantity > 0, {0}, 0))::DOUBLE / nullif(count_if(quantity > 0), 0) AS avg_{0}")},
               sum(if(quantity > 0, quantity, 0))::BIGINT AS sum_sales,
               sum(if(quantity < 0, -quantity, 0))::BIGINT AS sum_returned,
               {_format_and_join(PRICES, "coalesce(sum(quantity * {0}) FILTER (quantity > 0), 0) AS sum_q_{0}")},
               {_format_and_join(PRICES, "coalesce(abs(sum(quantity * {0}) FILTER (quantity < 0)), 0) AS sum_q_{0}_returned")}
        FROM {table} GROUP BY ALL
    """


def _daily_orders_sql(table: str) -> str:
    return f"""
        SELECT {PRODUCT_COLUMNS}, date::DATE AS day, sum(if(quantity > 0, quantity, 0))::BIGINT AS sum_q_purchased,
               avg(totalprice) FILTER (totalprice > 0) AS avg_totalprice_purchased
        FROM {table} GROUP BY ALL
    """


def _daily_stock_sql(table: str) -> str:
    return f"""
        SELECT supplierarticle, techsize, barcode, lastchangedate::DATE AS day,
               {_format_and_join(STOCK_COUNTS, "sum({0}::BIGINT)::BIGINT AS sum_{0}_storage")},
               avg(price) AS avg_price_storage, avg(discount) AS avg_discount_storage
        FROM {table} GROUP BY ALL
    """


def _daily_supplies_sql(table: str) -> str:
    return f"""
        SELECT supplierarticle, techsize, barcode, lastchangedate::DATE AS day, sum(quantity)::BIGINT AS sum_q_supplies
        FROM {table} GROUP BY ALL
    """


def mart(
    rules: MartRules = CLASSIC_RULES,
    last_day: str = "2022-01-31",
    tables: tuple[str, str, str] = (SALES.table, ORDERS.table, STOCK.table),
) -> str:
    """Build SQL for the daily mart from the sales, orders and stock tables named in ``tables``."""
    sales, orders, stock = tables
    product_keys = PRODUCT_COLUMNS.split(", ")
    item_keys = ["supplierarticle", "techsize", "barcode"]

    def left_join_sql(totals_sql: str, alias: str, full_keys: list[str]) -> str:
        join_keys, equality_op = (
            (full_keys, "IS NOT DISTINCT FROM")
            if rules.whole_key
            else (item_keys[:2], "=")
        )
        join_condition = " AND ".join(
            f"spine.{key} {equality_op} {alias}.{key}" for key in [*join_keys, "day"]
        )
        return f"LEFT JOIN ({totals_sql}) AS {alias} ON {join_condition}"

    amount_columns = [
        *(f"sum_q_{price}" for price in PRICES),
        *(f"sum_q_{price}_returned" for price in PRICES),
    ]
    stock_columns = [f"sum_{name}_storage" for name in STOCK_COUNTS]
    unit_columns = ["sum_sales", "sum_returned", "sum_q_purchased"]
    activity_columns = [
        *(unit_columns if rules.order_only_days else unit_columns[:2]),
        "sum_q_supplies",
        *amount_columns,
        *stock_columns,
    ]
    return f"""
        SELECT spine.*, {_format_and_join(PRICES, "avg_{0}")}, {_format_and_join(unit_columns, "coalesce({0}, 0) AS {0}")}, sum_q_supplies,
               {_format_and_join([*amount_columns, *stock_columns, "avg_price_storage", "avg_discount_storage"], "coalesce({0}, 0) AS {0}")}
        FROM (
            SELECT *, unnest((SELECT list(day) FROM ({calendar_sql(last_day)}))) AS day
            FROM ({" UNION ".join(f"SELECT {PRODUCT_COLUMNS} FROM {table}" for table in tables)})
        ) AS spine
        {left_join_sql(_daily_sales_sql(sales), "sold", product_keys)}
        {left_join_sql(_daily_orders_sql(orders), "ordered", product_keys)}
        {left_join_sql(_daily_stock_sql(stock), "held", item_keys)}
        {left_join_sql(_daily_supplies_sql("supply_history" if rules.real_deliveries else stock), "supplied", item_keys)}
        WHERE {_format_and_join(activity_columns, "{0} <> 0", " OR ")}
    """


def series(mart_sql: str) -> str:
    """Build SQL for the gap-filled daily units of each subject in ``mart_sql``."""
    return f"""
        WITH known AS (SELECT subject, day, sum_sales FROM ({mart_sql}) WHERE subject IS NOT NULL)
        SELECT subject, day, coalesce(sum(sum_sales), 0)::BIGINT AS sum_sales
        FROM (
            SELECT subject, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM known))::DATE AS day
            FROM (SELECT DISTINCT subject FROM known)
        ) LEFT JOIN known USING (subject, day)
        GROUP BY ALL
    """


DAILY_SALES = _daily_sales_sql("sale_history")
DAILY_ORDERS = _daily_orders_sql("order_history")
DAILY_STOCK = _daily_stock_sql("stock_history")
DAILY_SUPPLIES = _daily_supplies_sql("supply_history")

CLASSIC_MART = mart(CLASSIC_RULES)
CORRECTED_MART = mart(CORRECTED_RULES)

MART_BEFORE_AND_AFTER_APPENDS = f"""{PARSED_RESPONSES},
more_sales AS ({append_sql(SALES)}), more_orders AS ({append_sql(ORDERS)}), more_stock AS ({append_sql(STOCK)}),
versions AS (
    SELECT 1 AS was, 0 AS now, * FROM ({mart(CLASSIC_RULES, "2022-02-14")})
    UNION ALL SELECT 0, 1, * FROM ({mart(CLASSIC_RULES, "2022-02-14", ("more_sales", "more_orders", "more_stock"))})
)
SELECT day, sum(was)::BIGINT AS rows_before, sum(now)::BIGINT AS rows_after,
       sum(was * sum_sales)::BIGINT AS sales_before, sum(now * sum_sales)::BIGINT AS sales_after,
       sum(now * sum_returned)::BIGINT AS returned_after, sum(now * sum_q_purchased)::BIGINT AS ordered_after,
       sum(now * sum_quantity_storage)::BIGINT AS stock_after, sum(now * sum_q_forpay) AS payout_after
FROM versions GROUP BY day
"""

MART_INFLATION = f"""
WITH sold AS (FROM sale_history WHERE quantity > 0 AND date >= '2021-01-01' AND date < '2022-02-01')
SELECT subject, coalesce(sum(loaded), 0)::BIGINT AS raw_units, coalesce(sum(once), 0)::BIGINT AS distinct_units,
       count(sum_sales) AS mart_rows, coalesce(sum(sum_sales), 0)::BIGINT AS mart_units,
       mart_units / nullif(distinct_units, 0) AS inflation
FROM (
    SELECT subject, quantity AS loaded FROM sold
    UNION ALL BY NAME SELECT subject, quantity AS once FROM (SELECT DISTINCT * FROM sold)
    UNION ALL BY NAME SELECT subject, sum_sales FROM ({CLASSIC_MART})
)
GROUP BY subject
"""

SUBJECT_DAYS = f"""
SELECT subject, day, sum(sum_sales)::BIGINT AS sum_sales, avg(avg_forpay) AS avg_forpay
FROM ({CLASSIC_MART}) GROUP BY ALL
"""

SUBJECT_MATRIX = f"""
SELECT day, {_format_and_join(DASHBOARD_SUBJECTS, "sum(if(subject = '{0}', sum_sales, 0))::BIGINT AS {0}")}
FROM ({CLASSIC_MART}) GROUP BY day HAVING bool_or(subject = 'lanterns')
"""

TRAINING_SERIES = series(CLASSIC_MART)

SELECTED_SUBJECT_SERIES = series(
    f"FROM ({CLASSIC_MART}) WHERE subject IN ('lanterns', 'sundials')"
)

SERIES_SUMMARY = f"""
SELECT subject, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day,
       (max(day) - min(day))::INT AS span_days, sum(sum_sales)::BIGINT AS units,
       count(*) FILTER (sum_sales = 0) AS zero_days, min(day) FILTER (sum_sales > 0) AS first_sale_day
FROM ({TRAINING_SERIES}) GROUP BY subject
"""

FIRST_SERIES_ROWS = f"FROM ({TRAINING_SERIES}) ORDER BY subject, day LIMIT 5"

AUTOCORRELATIONS = f"""
WITH changes AS (
    SELECT subject, day, sum_sales - lag(sum_sales) OVER (PARTITION BY subject ORDER BY day) AS change
    FROM ({TRAINING_SERIES})
),
centred AS (SELECT subject, day, change - avg(change) OVER (PARTITION BY subject) AS deviation FROM changes)
SELECT later.subject, lag_days, count(earlier.deviation) AS n_pairs,
       sum(later.deviation * earlier.deviation) / nullif(sum(later.deviation ^ 2), 0) AS autocorrelation
FROM (SELECT *, unnest(range(1, 29))::INT AS lag_days FROM centred) AS later
LEFT JOIN centred AS earlier ON earlier.subject = later.subject AND earlier.day = later.day - lag_days
GROUP BY ALL
"""
