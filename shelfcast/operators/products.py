"""The product dimension derived from the feeds, with consistency checks and entity resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.feeds import ARTICLE_SIZE_KEY, BARCODED_ITEM_KEY, PRODUCT_KEY, Histories
from shelfcast.functions.columns import aliased_columns
from shelfcast.functions.frames import union_all, with_group_aggregates
from shelfcast.functions.text import normalize_text
from shelfcast.operators.components import find_component_roots
from shelfcast.period import Period
from shelfcast.runtime import checkpoint, repartition_for_parallelism


def build_product_dimension(histories: Histories) -> DataFrame:
    """Return the distinct products in sales, orders and stock. Deliveries lack the full product key and are excluded."""
    return _union_product_attributes(histories, PRODUCT_KEY).distinct()


def build_product_calendar(products: DataFrame, period: Period) -> DataFrame:
    """Return one row per product and day in ``period``."""
    return repartition_for_parallelism(products).selectExpr(
        "*", f"explode({period.days()}) AS day"
    )


def summarize_assortment(sales: DataFrame) -> DataFrame:
    """Count sales lines per subject and size, plus distinct subjects and subject/size pairs. Null counts as a value."""
    pair_counts = checkpoint(
        sales.groupBy("subject", "techsize").agg(*aliased_columns(n_lines="count(*)"))
    )
    return pair_counts.withColumns(
        {
            "n_subjects": pair_counts.select("subject")
            .distinct()
            .selectExpr("count(*)")
            .scalar(),
            "n_pairs": pair_counts.selectExpr("count(*)").scalar(),
        }
    )


def find_barcode_conflicts(sales: DataFrame) -> DataFrame:
    """Return the barcodes sold under more than one subject, with the total number of such barcodes."""
    pair_counts = (
        sales.filter("barcode IS NOT NULL AND subject IS NOT NULL")
        .groupBy("barcode", "subject")
        .count()
    )
    barcode_counts = pair_counts.groupBy("barcode").agg(
        *aliased_columns(n_subjects="count(*)", n_lines="sum(count)")
    )
    conflicts = checkpoint(barcode_counts.filter("n_subjects > 1"))
    return conflicts.withColumn(
        "n_conflicts", conflicts.selectExpr("count(*)").scalar()
    )


def find_spelling_variants(
    histories: Histories,
    columns: Sequence[str] = ("supplierarticle", "subject", "brand"),
) -> DataFrame:
    """Find values that differ only in case, surrounding spaces or Unicode form, with their most frequent spelling."""
    unpivoted = _union_product_attributes(histories, columns).unpivot(
        [], list(columns), "column_name", "spelling"
    )
    by_spelling = unpivoted.filter("spelling IS NOT NULL").groupBy(
        "column_name", "spelling"
    )
    spelling_counts = checkpoint(
        by_spelling.agg(*aliased_columns(n_rows="count(*)")).withColumn(
            "plain", normalize_text("spelling")
        )
    )
    most_frequent_sql = "min_by(spelling, struct(-n_rows, spelling))"
    variants = with_group_aggregates(
        spelling_counts,
        ["column_name", "plain"],
        ways="count(*)",
        usual_spelling=most_frequent_sql,
    )
    return variants.filter("ways > 1").select(
        "column_name", "spelling", "n_rows", "usual_spelling"
    )


def resolve_product_identities(histories: Histories) -> DataFrame:
    """Group barcoded items that represent the same physical product, using connected components.

    Items are linked transitively if they share a barcode, or an article and size. Each barcode gets an edge
    only to the minimum barcode of its article and size, which avoids generating all pairs.
    """
    items = union_all(df.select(*BARCODED_ITEM_KEY) for df in histories)
    items = checkpoint(
        items.filter(
            " AND ".join(f"{name} != ''" for name in BARCODED_ITEM_KEY)
        ).distinct()
    )
    edges = with_group_aggregates(
        items, ARTICLE_SIZE_KEY, hub="min(barcode)", barcodes="count(*)"
    ).filter("barcodes > 1")
    roots = find_component_roots(edges, "barcode", "hub").withColumnRenamed(
        "node", "barcode"
    )
    grouped = items.join(roots, "barcode", "left")
    grouped = grouped.selectExpr(
        *BARCODED_ITEM_KEY, "coalesce(root, barcode) AS group_barcode"
    )
    return with_group_aggregates(grouped, ["group_barcode"], group_size="count(*)")


def _union_product_attributes(
    histories: Histories, columns: Sequence[str]
) -> DataFrame:
    return union_all(
        df.select(*columns)
        for df in (histories.sales, histories.orders, histories.stock)
    )
