"""Partial reference DuckDB SQL for the forecasting queries, run against the raw tables.

The coefficient-free baseline has a closed form. For models chosen by order search, only pre-fit steps are covered.
"""

from shelfcast.feeds import ORDERS, SALES, STOCK
from shelfcast.queries.defaults import DASHBOARD_SUBJECTS
from shelfcast.queries.ingest_sql import PARSED_RESPONSES, backfill_sql
from shelfcast.queries.mart_sql import TRAINING_SERIES, mart, series
from shelfcast.queries.products_sql import calendar_sql


def _series_stats_sql(series_sql: str, key: str = "subject") -> str:
    return f"""
        SELECT {key}, min(day) AS min_train_date, max(day) AS max_train_date, count(*) AS n_days,
               sum(y)::BIGINT AS units, avg(w ^ 2) AS baseline_mse,
               CASE WHEN n_days < 14 THEN 'too_short' WHEN baseline_mse = 0 THEN 'constant' ELSE 'ok' END AS status,
               list(y ORDER BY day) AS sold
        FROM (
            SELECT {key}, day, y, y - lag(y, 1) OVER days - lag(y, 12) OVER days + lag(y, 13) OVER days AS w
            FROM (SELECT *, sum_sales AS y FROM ({series_sql})) WINDOW days AS (PARTITION BY {key} ORDER BY day)
        )
        GROUP BY {key}
    """


def baseline_forecast_sql(cutoff: str, series_sql: str = TRAINING_SERIES) -> str:
    """Build the SQL for the coefficient-free baseline forecast, using data through ``cutoff``."""
    return f"""
        SELECT subject, max_train_date + step AS day, step, greatest(point, 0)::DOUBLE AS forecast,
               point - margin AS confint_lower, point + margin AS confint_upper
        FROM (
            SELECT *, (step + 11) // 12 AS seasons,
                   sold[n_days + step - 12 * seasons] + seasons * (sold[n_days] - sold[n_days - 12]) AS point,
                   1.959963984540054 * sqrt(
                       baseline_mse * sum(((step + 11) // 12) ^ 2) OVER (PARTITION BY subject ORDER BY step)) AS margin
            FROM (
                SELECT *, unnest(range(1, 31))::INT AS step
                FROM ({_series_stats_sql(f"FROM ({series_sql}) WHERE day <= '{cutoff}'")}) WHERE n_days >= 14
            )
        )
    """


def _model_set_sql(calc_date: str, cutoff: str, kept: str = "true") -> str:
    return f"""
        SELECT DATE '{calc_date}' AS calc_date, subject, min_train_date, max_train_date, baseline_mse AS sigma2,
               forecast AS next_day_forecast
        FROM ({_series_stats_sql(f"FROM daily WHERE day <= '{cutoff}'")})
        JOIN ({baseline_forecast_sql(cutoff, "FROM daily")}) USING (subject)
        WHERE step = 1 AND {kept}
    """


BASELINE_FORECASTS = baseline_forecast_sql("2022-01-31")

_WIDE_COLUMNS = ", ".join(
    f"max({column}) FILTER (subject = '{subject}') AS {subject}_forecast{suffix}"
    for subject in DASHBOARD_SUBJECTS
    for column, suffix in [
        ("forecast", ""),
        ("confint_lower", "_confint_lower"),
        ("confint_upper", "_confint_upper"),
    ]
)

WIDE_FORECASTS = f"SELECT day, {_WIDE_COLUMNS} FROM ({BASELINE_FORECASTS}) GROUP BY day"

FEATURED_FORECAST = f"SELECT * EXCLUDE (subject, step) FROM ({BASELINE_FORECASTS}) WHERE subject = 'kettles'"

RETAINED_MODEL_SETS = f"""
WITH daily AS MATERIALIZED ({TRAINING_SERIES})
SELECT *, calc_date = '2022-02-01' AS is_latest
FROM (
    {_model_set_sql("2021-12-01", "2021-11-30")}
    UNION ALL {_model_set_sql("2022-01-01", "2021-12-31", "subject IN ('kettles', 'aprons')")}
    UNION ALL {_model_set_sql("2022-02-01", "2022-01-31")}
)
"""

SUBJECT_SERIES_STATS = _series_stats_sql(TRAINING_SERIES)

_ARTICLE_SERIES = f"""
SELECT supplierarticle, day, coalesce(sum(quantity), 0) AS sum_sales
FROM (
    SELECT supplierarticle, unnest((SELECT list(day) FROM ({calendar_sql()}))) AS day
    FROM (SELECT DISTINCT supplierarticle FROM sale_history WHERE supplierarticle IS NOT NULL)
)
LEFT JOIN (SELECT *, date::DATE AS day FROM sale_history WHERE quantity > 0) USING (supplierarticle, day)
GROUP BY ALL
"""

ARTICLE_SERIES_STATS = _series_stats_sql(_ARTICLE_SERIES, "supplierarticle")

REFRESHED_SERIES_STATS = f"""{PARSED_RESPONSES},
all_sales AS ({backfill_sql(SALES)}), all_orders AS ({backfill_sql(ORDERS)}), all_stock AS ({backfill_sql(STOCK)}),
refreshed AS MATERIALIZED ({mart(last_day="2022-02-14", tables=("all_sales", "all_orders", "all_stock"))})
SELECT subject, mart_rows, n_days, max_train_date AS last_day, units, status,
       if(status = 'ok', 30, 0)::BIGINT AS forecast_days, sold
FROM ({_series_stats_sql(series("FROM refreshed"))})
JOIN (SELECT subject, count(*) AS mart_rows FROM refreshed GROUP BY subject) USING (subject)
"""
