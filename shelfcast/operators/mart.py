"""The product-by-day mart of sales, returns, orders and stock, and its aggregates per subject."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from shelfcast.feeds import (
    ARTICLE_SIZE_KEY,
    BARCODED_ITEM_KEY,
    ORDERS,
    PRODUCT_KEY,
    SALES,
    STOCK,
    Feed,
    Histories,
)
from shelfcast.functions.columns import aliased_columns
from shelfcast.functions.frames import join_null_safe, full_outer_join_all, union_all
from shelfcast.functions.measures import UNITS_SOLD
from shelfcast.operators import daily
from shelfcast.period import Period
from shelfcast.runtime import repartition_for_parallelism, stage, get_parallelism

# A cell is one (article, size, day). A mart row depends only on the records in its cell and on the products
# that share the cell's article and size.
CELL_KEY = [*ARTICLE_SIZE_KEY, "day"]

MEASURES = [
    *daily.SALES_MEANS,
    *daily.SALES_UNITS,
    "sum_q_purchased",
    "sum_q_supplies",
    *daily.SALES_VALUES,
    *daily.STOCK_SUMS,
    *daily.STOCK_MEANS,
]
_NULLABLE_MEASURES = {*daily.SALES_MEANS, "sum_q_supplies"}
_PRODUCT_AGGREGATES = {
    SALES: {**daily.SALES_MEANS, **daily.SALES_UNITS, **daily.SALES_VALUES},
    ORDERS: {"sum_q_purchased": UNITS_SOLD},
    STOCK: {**daily.STOCK_SUMS, **daily.STOCK_MEANS},
}

# Target products per salt bucket. Kept small because a cell's row count grows with the fifth power of its product count.
_PRODUCTS_PER_SALT_BUCKET = 2
# Salt buckets are hash-partitioned across tasks, so more buckets per task would barely improve parallelism.
_SALT_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class MartRules:
    """Opt-in corrections to the classic rules. Existing dashboards and models are calibrated on the classic rules.

    ``whole_key``: join daily totals null-safely on all their product columns. The classic rules join on
    article and size only, so a second barcode or a renamed brand causes join fan-out.
    ``real_deliveries``: compute ``sum_q_supplies`` from deliveries. The classic rules copy the stock quantity.
    ``order_only_days``: keep days on which a product had only orders. The classic rules drop them.
    """

    whole_key: bool = False
    real_deliveries: bool = False
    order_only_days: bool = False


CLASSIC_RULES = MartRules()
CORRECTED_RULES = MartRules(whole_key=True, real_deliveries=True, order_only_days=True)


def daily_mart(
    histories: Histories,
    period: Period,
    rules: MartRules = CLASSIC_RULES,
    products: DataFrame | None = None,
    *,
    store_products: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Build the mart with one row per product, active day in ``period`` and combination of matching daily totals.

    Each history is scanned once and aggregated before the join, reducing a high-volume product to one row per day.
    Products are joined only to days that have records, never cross-joined with the calendar. Pass ``products`` when
    ``histories`` covers only some cells and therefore lacks some products. Otherwise the product dimension is
    derived once, and ``store_products`` writes it and returns the stored copy.
    """
    totals = _DailyTotals.of(histories, period)
    if rules.real_deliveries:
        supplies = stage(
            daily.daily_supplies(histories.supplies).filter(period.contains("day"))
        )
    else:
        supplies = totals.stock.selectExpr(
            *BARCODED_ITEM_KEY, "day", "sum_quantity_storage AS sum_q_supplies"
        )
    daily_totals = Histories(totals.sales, totals.orders, totals.stock, supplies)
    full_build = products is None
    if full_build:
        products = store_products(totals.products)
    joined = (
        _join_on_full_key(daily_totals, products)
        if rules.whole_key
        else _join_on_cell_key(daily_totals, products, rules, full_build)
    )

    # Monetary measures are non-zero only when units are, so they need no separate check.
    activity_columns = [*daily.SALES_UNITS, "sum_q_supplies", *daily.STOCK_SUMS]
    if rules.order_only_days:
        activity_columns.append("sum_q_purchased")
    measure_exprs = [
        name if name in _NULLABLE_MEASURES else f"coalesce({name}, 0) AS {name}"
        for name in MEASURES
    ]
    return joined.filter(_any_non_zero_sql(activity_columns)).selectExpr(
        *PRODUCT_KEY, "day", *measure_exprs
    )


def cells_of(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the cell key (article, size, day) of each feed record."""
    return records.selectExpr(*ARTICLE_SIZE_KEY, f"date({feed.event_time}) AS day")


def aggregate_by_subject_day(mart: DataFrame) -> DataFrame:
    """Aggregate the mart by subject and day: row count, units sold and the unweighted mean of ``avg_forpay``."""
    return mart.groupBy("subject", "day").agg(
        *aliased_columns(
            mart_rows="count(*)",
            sum_sales="sum(sum_sales)",
            avg_forpay="avg(avg_forpay)",
        )
    )


def classic_subject_days(histories: Histories, period: Period) -> DataFrame:
    """Compute ``aggregate_by_subject_day`` for the classic mart without building the mart.

    Within a cell, each product joins to every combination of one sales, order, stock and supply total, except those
    where sales, stock and supply are all inactive. Counting the combinations gives the same result as materializing
    them, and the cost stays linear regardless of how many barcodes share an article and size.
    """
    totals = _DailyTotals.of(
        histories,
        period,
        [*daily.SALES_UNITS, "avg_forpay", "sum_q_purchased", *daily.STOCK_SUMS],
    )
    flagged_totals = union_all(
        [
            totals.sales.selectExpr(
                *CELL_KEY,
                "1 AS sales",
                f"{_inactive_flag_sql(daily.SALES_UNITS)} AS idle_sales",
                "sum_sales",
                "avg_forpay",
            ),
            totals.orders.selectExpr(*CELL_KEY, "1 AS orders"),
            totals.stock.selectExpr(
                *CELL_KEY,
                "1 AS stocks",
                f"{_inactive_flag_sql(daily.STOCK_SUMS)} AS idle_stocks",
                f"{_inactive_flag_sql(['sum_quantity_storage'])} AS idle_supplies",
            ),
        ]
    )
    # Counts default to 1 because an unmatched left join still produces one inactive row of nulls.
    count_columns = [
        "sales",
        "orders",
        "stocks",
        "idle_sales",
        "idle_stocks",
        "idle_supplies",
    ]
    cells = (
        flagged_totals.groupBy(*CELL_KEY)
        .agg(
            *aliased_columns(
                {column: f"coalesce(sum({column}), 1)" for column in count_columns}
            ),
            *aliased_columns(
                units="coalesce(sum(sum_sales), 0)",
                payouts="sum(avg_forpay)",
                paid="count(avg_forpay)",
            ),
        )
        .selectExpr(
            "*",
            "orders * stocks * stocks AS copies",
            "orders * (sales * stocks * stocks - idle_sales * idle_stocks * idle_supplies) AS active_rows",
        )
        .filter("active_rows > 0")
    )
    product_counts = totals.products.groupBy(*ARTICLE_SIZE_KEY, "subject").agg(
        *aliased_columns(products="count(*)")
    )
    return (
        cells.join(product_counts, ARTICLE_SIZE_KEY)
        .groupBy("subject", "day")
        .agg(
            *aliased_columns(
                mart_rows="sum(products * active_rows)",
                sum_sales="sum(products * copies * units)",
                avg_forpay="try_divide(sum(products * copies * payouts), sum(products * copies * paid))",
            )
        )
    )


def audit_unit_inflation(histories: Histories, period: Period) -> DataFrame:
    """Compare the classic mart's units sold with the raw and deduplicated source units, per subject."""
    sales = histories.sales.filter("quantity > 0").filter(period.contains("date(date)"))
    distinct_sales = sales.groupBy(*sales.columns).agg(
        *aliased_columns(copies="count(*)")
    )
    sources = [
        distinct_sales.selectExpr(
            "subject", "quantity * copies AS raw_units", "quantity AS distinct_units"
        ),
        classic_subject_days(histories, period).selectExpr(
            "subject", "mart_rows", "sum_sales AS mart_units"
        ),
    ]
    metrics = ["raw_units", "distinct_units", "mart_rows", "mart_units"]
    return (
        union_all(sources)
        .groupBy("subject")
        .agg(
            *aliased_columns(
                {metric: f"coalesce(sum({metric}), 0)" for metric in metrics}
            )
        )
        .withColumn("inflation", try_divide("mart_units", "distinct_units"))
    )


def compare_by_day(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute daily control totals for two versions of the mart."""
    before_exprs = {"rows_before": "1", "sales_before": "sum_sales"}
    after_exprs = {"rows_after": "1", "sales_after": "sum_sales"}
    detail_exprs = {
        "returned_after": "sum_returned",
        "ordered_after": "sum_q_purchased",
        "stock_after": "sum_quantity_storage",
        "payout_after": "sum_q_forpay",
    }
    combined = union_all(
        [
            before.select("day", *aliased_columns(before_exprs)),
            after.select("day", *aliased_columns(after_exprs | detail_exprs)),
        ]
    )
    metrics = [
        "rows_before",
        "rows_after",
        "sales_before",
        "sales_after",
        *detail_exprs,
    ]
    return combined.groupBy("day").agg(
        *aliased_columns({metric: f"coalesce(sum({metric}), 0)" for metric in metrics})
    )


class _DailyTotals(NamedTuple):
    """The full product dimension and a period's daily totals: stock per barcoded item, sales and orders per product."""

    products: DataFrame
    sales: DataFrame
    orders: DataFrame
    stock: DataFrame

    @classmethod
    def of(
        cls,
        histories: Histories,
        period: Period,
        measure_names: Collection[str] | None = None,
    ) -> _DailyTotals:
        """Aggregate each history in a single scan, computing all measures or only those in ``measure_names``.

        Records outside ``period`` contribute only to the product dimension.
        """

        def select_measures(measures: dict[str, str]) -> dict[str, str]:
            return {
                name: sql
                for name, sql in measures.items()
                if measure_names is None or name in measure_names
            }

        def aggregate_feed(df: DataFrame, feed: Feed) -> DataFrame:
            day_sql = f"date({feed.event_time})"
            with_day = df.withColumn(
                "day", expr(f"if({period.contains(day_sql)}, {day_sql}, NULL)")
            )
            if feed == STOCK:
                by_day = with_day.groupingSets(
                    [[*BARCODED_ITEM_KEY, "day"], PRODUCT_KEY], *PRODUCT_KEY, "day"
                )
                has_product_key = "grouping(subject) = 0"
            else:
                by_day = with_day.groupBy(*PRODUCT_KEY, "day")
                has_product_key = "true"
            return by_day.agg(
                *aliased_columns(
                    select_measures(_PRODUCT_AGGREGATES[feed]),
                    described=has_product_key,
                    feed=f"'{feed.name}'",
                )
            )

        totals = stage(union_all(map(aggregate_feed, histories, _PRODUCT_AGGREGATES)))
        sales, orders, stock = (
            totals.filter(f"feed = '{feed.name}' AND day IS NOT NULL").select(
                *PRODUCT_KEY, "day", *select_measures(measures)
            )
            for feed, measures in _PRODUCT_AGGREGATES.items()
        )
        stock = stock.drop(
            *(name for name in PRODUCT_KEY if name not in BARCODED_ITEM_KEY)
        )
        return cls(
            totals.filter("described").select(*PRODUCT_KEY).distinct(),
            sales,
            orders,
            stock,
        )


def _join_on_cell_key(
    daily_totals: Histories, products: DataFrame, rules: MartRules, full_build: bool
) -> DataFrame:
    """Join each product to every combination of daily totals in the cells for its article and size.

    To mitigate skew, article/size keys with many products are salted (the ``lane`` column), and the cell's totals
    are replicated to each salt bucket.
    """
    cell_sources = [daily_totals.sales, daily_totals.stock]
    if rules.order_only_days:
        cell_sources.append(daily_totals.orders)
    if rules.real_deliveries:
        cell_sources.append(daily_totals.supplies)
    cells = union_all(totals.select(*CELL_KEY) for totals in cell_sources).distinct()
    max_salt_buckets = _SALT_BUCKETS_PER_TASK * get_parallelism(products.sparkSession)
    bucket_count_sql = (
        f"int(least(ceil(count(*) / {_PRODUCTS_PER_SALT_BUCKET}), {max_salt_buckets}))"
    )
    # Staging tells the optimizer how small this table is, so it can broadcast it instead of shuffling the totals.
    skewed_keys = stage(
        products.groupBy(*ARTICLE_SIZE_KEY)
        .agg(*aliased_columns(lanes=bucket_count_sql))
        .filter("lanes > 1")
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.join(skewed_keys, ARTICLE_SIZE_KEY, "left")
            .withColumn("lane", expr(salt_sql))
            .drop("lanes")
        )

    # Join products first, while the rows are still narrow. The four wide joins then share one partitioning.
    salted_products = add_salt(
        products, f"pmod(hash({', '.join(PRODUCT_KEY)}), nvl(lanes, 1))"
    )
    if full_build:
        # Unlike a broadcast join, a sort-merge join keeps an article's days adjacent, which improves shuffle compression.
        salted_products = salted_products.hint("merge")
    joined = repartition_for_parallelism(
        cells.join(salted_products, ARTICLE_SIZE_KEY), *CELL_KEY, "lane"
    )
    attribute_columns = [column for column in PRODUCT_KEY if column not in CELL_KEY]
    for totals in (
        daily_totals.supplies,
        daily_totals.orders,
        daily_totals.stock,
        daily_totals.sales,
    ):
        replicated_totals = add_salt(
            totals.drop(*attribute_columns), "explode(sequence(0, nvl(lanes, 1) - 1))"
        )
        joined = joined.join(replicated_totals, [*CELL_KEY, "lane"], "left")
    return joined


def _join_on_full_key(daily_totals: Histories, products: DataFrame) -> DataFrame:
    """Join sales and orders on the full product key, and stock and deliveries on the barcoded item key."""
    item_inventory = full_outer_join_all(
        [daily_totals.stock, daily_totals.supplies], [*BARCODED_ITEM_KEY, "day"]
    )
    product_inventory = join_null_safe(
        item_inventory, products, BARCODED_ITEM_KEY, "inner"
    )
    return full_outer_join_all(
        [daily_totals.sales, daily_totals.orders, product_inventory],
        [*PRODUCT_KEY, "day"],
    )


def _any_non_zero_sql(columns: Iterable[str]) -> str:
    return " OR ".join(f"{column} != 0" for column in columns)


def _inactive_flag_sql(columns: Iterable[str]) -> str:
    return f"if({_any_non_zero_sql(columns)}, 0, 1)"
