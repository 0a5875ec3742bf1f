"""Revenue by region and article, settlement totals and payout reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from shelfcast.functions import measures
from shelfcast.functions.columns import all_not_null, aliased_columns
from shelfcast.functions.frames import union_all
from shelfcast.period import day_literal
from shelfcast.runtime import checkpoint

# Geographic hierarchy, from coarsest to finest: country, district, region.
GEO_COLUMNS = ["countryname", "oblastokrugname", "regionname"]
_MONTH = "trunc(date(date), 'month')"


def rollup_sales_by_region(sales: DataFrame) -> DataFrame:
    """Roll up monthly units, returns and revenue at each geographic level; ``geo_level`` 0 is the monthly total."""
    # Pre-aggregate by region so the grouping sets do not expand every sales line once per level.
    region_totals = (
        sales.filter("date IS NOT NULL")
        .groupBy(*aliased_columns(sale_month=_MONTH), *GEO_COLUMNS)
        .agg(
            *aliased_columns(
                sold=measures.UNITS_SOLD,
                returned=measures.UNITS_RETURNED,
                earned=measures.value_sold("finishedprice"),
            )
        )
    )
    grouping_sets = [
        ["sale_month", *GEO_COLUMNS[:depth]] for depth in range(len(GEO_COLUMNS) + 1)
    ]
    metrics = {
        "units_sold": "sum(sold)",
        "units_returned": "sum(returned)",
        "revenue": "sum(earned)",
        "return_rate": "try_divide(sum(returned), sum(sold))",
    }
    return (
        region_totals.groupingSets(grouping_sets, "sale_month", *GEO_COLUMNS)
        .agg(
            *aliased_columns(
                metrics, geo_level=f"{len(GEO_COLUMNS)} - bit_count(grouping_id())"
            )
        )
        .select("sale_month", "geo_level", *GEO_COLUMNS, *metrics)
    )


def get_top_articles(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` articles by net payout per subject and month, along with the subject's total payout."""
    group_keys = ["subject", "sale_month"]
    net_payout = (
        f"{measures.value_sold('forpay')} - {measures.value_returned('forpay')}"
    )
    article_totals = checkpoint(
        sales.filter(all_not_null("subject", "supplierarticle", "date"))
        .groupBy("subject", *aliased_columns(sale_month=_MONTH), "supplierarticle")
        .agg(*aliased_columns(net_units=measures.NET_UNITS, net_payout=net_payout))
    )
    # Spark applies the top-N limit within each task before the shuffle. A window sum for the total would prevent that.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("net_payout"), "supplierarticle"
    )
    top_articles = article_totals.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    subject_totals = article_totals.groupBy(*group_keys).agg(
        F.sum("net_payout").alias("subject_payout")
    )
    return top_articles.join(subject_totals, group_keys).select(
        *group_keys,
        "place",
        "supplierarticle",
        "net_units",
        "net_payout",
        "subject_payout",
    )


def compute_settlement_totals(settlement: DataFrame) -> DataFrame:
    """Sum revenue, commission, payout and delivery cost per report and subject, after dropping exact duplicates."""

    def signed_total_sql(amount_column: str) -> str:
        return measures.money_total(
            f"if(doc_type_name = 'return', -{amount_column}, {amount_column})"
        )

    return (
        settlement.distinct()
        .groupBy("realizationreport_id", "subject_name")
        .agg(
            *aliased_columns(
                n_lines="count(*)",
                takings=signed_total_sql("retail_amount"),
                commission=signed_total_sql("ppvz_sales_commission"),
                payout=signed_total_sql("ppvz_for_pay"),
                delivery_cost=measures.money_total("delivery_rub"),
            )
        )
        .selectExpr("*", "payout - delivery_cost AS net_payout")
    )


def reconcile_payouts(
    sales: DataFrame, settlement: DataFrame, month: date
) -> DataFrame:
    """Compare expected and settled payouts per order line for ``month``, using the latest version of each sale."""
    expected_payouts = (
        sales.filter(f"{measures.IS_SALE} OR {measures.IS_RETURN}")
        .groupBy("saleid")
        .agg(
            *aliased_columns(
                latest="max(struct(lastchangedate, forpay, quantity, date, odid))"
            )
        )
        .select("latest.*")
        .filter(f"{_MONTH} = {day_literal(month.replace(day=1))}")
        .selectExpr("odid", "coalesce(abs(quantity) * forpay, 0) AS expected")
    )
    settled_payouts = (
        settlement.filter(
            f"supplier_oper_name IN ('sale', 'return') AND startswith(sale_dt, '{month:%Y-%m}-')"
        )
        .distinct()
        .selectExpr(
            "rid AS odid",
            "coalesce(if(supplier_oper_name = 'return', -ppvz_for_pay, ppvz_for_pay), 0) AS settled",
        )
    )
    status = """
        CASE WHEN settled IS NULL THEN 'not_settled' WHEN expected IS NULL THEN 'not_in_sales'
             WHEN settled = expected THEN 'matched' ELSE 'differs' END
    """
    return (
        union_all([expected_payouts, settled_payouts])
        .filter("odid IS NOT NULL")
        .groupBy("odid")
        .agg(
            *aliased_columns(
                expected="sum(expected)", settled="cast(sum(settled) AS decimal(38,2))"
            )
        )
        .select(
            "*",
            *aliased_columns(
                difference="coalesce(settled, 0) - coalesce(expected, 0)", status=status
            ),
        )
    )
