"""Test built-in queries against hand-computed results on small datasets covering ties, nulls and boundary values."""

import hashlib
from datetime import date, datetime, timedelta

import pytest

from shelfcast.feeds import FEED_BY_NAME
from shelfcast.queries import (
    explore,
    forecasting,
    ingest,
    mart,
    products,
    revenue,
    stock,
)
from tests.support.compare import rows_of
from tests.support.tables import write_tables

STOCK_KEY = {"barcode": "1", "warehousename": "North"}
CUPS_PRODUCT = {"supplierarticle": "A", "techsize": "0", "subject": "cups"}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, *columns, **feeds):
        write_tables(
            tmp_path, {FEED_BY_NAME[name].table: rows for name, rows in feeds.items()}
        )
        return rows_of(query(spark, str(tmp_path)), *columns)

    return run_query


def table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def jan(day: int, hour: int | None = None):
    """Return the date for ``day``, where day 1 is 2022-01-01, or a datetime if ``hour`` is given."""
    timestamp = datetime(2022, 1, 1, hour or 0) + timedelta(days=day - 1)
    return timestamp.date() if hour is None else timestamp


def test_stock_is_forward_filled_but_not_backfilled(answer):
    snapshots = table(
        "lastchangedate quantity",
        *[
            (jan(28, 8), 9),
            (jan(28, 9), 2),
            (jan(28, 9), 3),
            (jan(29, 9), None),
            (jan(31, 23), -1),
            (jan(32, 0), 50),
        ],
        **STOCK_KEY,
    )
    snapshots += table(
        "lastchangedate quantity", ("2020-12-30", 7), barcode="", warehousename="North"
    )
    snapshots += table("lastchangedate quantity", (jan(1, 0), 7), barcode="1")
    rows = answer(
        stock.stock_forward_fill,
        "barcode",
        "day",
        "quantity",
        "age_days",
        stock=snapshots * 2,
    )
    assert rows[0] == ("", date(2021, 1, 1), 7, 2) and rows[395] == (
        "",
        jan(31),
        7,
        397,
    )
    assert rows[396:] == [
        ("1", jan(28), 3, 0),
        ("1", jan(29), 3, 1),
        ("1", jan(30), 3, 2),
        ("1", jan(31), -1, 0),
    ]


def test_stockout_period_runs_from_first_out_of_stock_snapshot_to_restock(answer):
    levels = [(1, 5), (2, 0), (2, 0), (20, -2), (21, 0), (21, 1), (22, None), (23, 0)]
    snapshots = table(
        "lastchangedate quantity",
        *((jan(day, 0), units) for day, units in levels),
        **STOCK_KEY,
    )
    assert answer(
        stock.stockout_spells, "started_at", "ended_at", "n_snapshots", stock=snapshots
    ) == [
        (jan(2, 0), jan(21, 0), 2),
        (jan(23, 0), None, 1),
    ]


def test_delivery_sell_through_uses_end_of_day_totals(answer):
    supplies = table(
        "incomeid status lastchangedate quantity",
        *[
            (1, "accepted", jan(1, 0), 9),
            (1, "accepted", jan(2, 0), 3),
            (1, "accepted", jan(2, 0), 4),
        ],
        *[(1, "accepted", None, 99), (1, "planned", jan(3, 0), 50)],
        *[
            (2, "accepted", jan(1, 0), 0),
            (3, "Accepted", jan(1, 0), 5),
            (4, "accepted", jan(1, 0), 5),
        ],
        barcode="1",
    )
    lines = [
        (1, jan(5, 1), 4),
        (1, jan(5, 2), -1),
        (1, jan(6, 1), 1),
        (1, jan(6, 1), 1),
        (1, jan(7, 1), 1),
    ]
    sales = table(
        "incomeid date quantity", *lines, (1, None, 8), (2, jan(5, 1), 2), barcode="1"
    )
    assert answer(stock.delivery_sell_through, supplies=supplies, sales=sales) == [
        (1, "1", 4, 5, 1.25, jan(6)),
        (2, "1", 0, 2, None, None),
        (4, "1", 5, 0, 0, None),
    ]


def test_stockout_date_is_first_day_cumulative_demand_exceeds_stock(answer):
    constant_sales = [
        (jan(day, 9), 2, subject, subject)
        for day in range(18, 32)
        for subject in ("cups", "bags", "hats")
    ]
    snapshots = table(
        "barcode lastchangedate quantity subject",
        *[
            ("1", jan(1, 0), 99, "cups"),
            ("1", jan(31, 23), 6, "cups"),
            ("1", jan(31, 23), 6, "bags"),
        ],
        *[
            ("1", jan(31, 23), 5, "hats"),
            ("1", jan(32, 0), 99, "cups"),
            ("2", jan(9, 0), -4, "cups"),
        ],
        ("3", "2020-01-01", 60, "bags"),
        warehousename="North",
    )
    sales = table(
        "date quantity subject supplierarticle", *constant_sales, techsize="0"
    )
    assert answer(stock.stock_cover, sales=sales, stock=snapshots) == [
        ("bags", 60, 60, None, 0),
        ("cups", 6, 60, date(2022, 2, 4), 54),
        ("hats", 0, 60, date(2022, 2, 1), 60),
    ]


def test_stock_reconciliation_window_excludes_start_and_includes_end(answer):
    counts = [(jan(3, 0), 99), (jan(10, 0), 20), (jan(10, 0), 19)]
    counts += [(jan(70, 0), 21), (jan(71, 0), None), (jan(95, 0), 21)]
    supplies = table(
        "incomeid status lastchangedate quantity",
        *[
            (1, "accepted", jan(9, 0), 50),
            (1, "accepted", jan(40, 0), 8),
            (1, "accepted", jan(40, 0), 7),
        ],
        *[(1, "planned", jan(41, 0), 70), (None, "accepted", jan(40, 0), 70)],
        **STOCK_KEY,
    )
    lines = [
        (jan(10, 0), 100),
        (jan(10, 1), 5),
        (jan(10, 1), 5),
        (jan(70, 0), -1),
        (jan(70, 1), 2),
        (jan(96, 0), 100),
    ]
    assert answer(
        stock.stock_reconciliation,
        stock=table("lastchangedate quantityfull", *counts, **STOCK_KEY),
        supplies=supplies,
        sales=table("date quantity", *lines, **STOCK_KEY),
    ) == [
        ("1", "North", date(2022, 3, 1), jan(10, 0), jan(70, 0), 20, 21, 8, 4, -3),
        ("1", "North", date(2022, 4, 1), jan(70, 0), jan(95, 0), 21, 21, 0, 2, 2),
    ]


def test_order_outcome_precedence_is_return_then_sale_then_cancellation(answer):
    orders = table(
        "odid date subject iscancel",
        *[
            (1, jan(31, 23), "cups", False),
            (1, jan(32, 0), "pots", True),
            (2, jan(5, 0), "cups", None),
        ],
        *[
            (3, jan(5, 0), "cups", True),
            (3, None, None, False),
            (4, jan(5, 0), "cups", False),
        ],
        *[(5, None, None, None), (None, jan(5, 0), "cups", False)],
    )
    sales = table(
        "odid saleid date",
        *[
            (1, "s1", jan(32, 0)),
            (1, "S2", jan(40, 0)),
            (2, "S3", jan(1, 0)),
            (2, "r1", None),
            (4, "D1", jan(6, 0)),
        ],
    )
    assert answer(revenue.order_outcomes, orders=orders * 2, sales=sales) == [
        (None, None, 1, 0, 0, 0, 1, 0, None),
        ("cups", jan(1), 4, 1, 1, 1, 1, 0.25, -1.5),
    ]


def test_rollup_distinguishes_null_region_from_subtotal(answer):
    lines = [
        ("X", jan(1, 0), 2, 10),
        ("X", jan(31, 23), 2, None),
        (None, jan(2, 0), -1, -10),
        ("X", None, 9, 9),
    ]
    sales = table(
        "regionname date quantity finishedprice",
        *lines,
        countryname="C",
        oblastokrugname="",
    )
    assert [row[1:] for row in answer(revenue.regional_sales_rollup, sales=sales)] == [
        (0, None, None, None, 4, 1, 20, 0.25),
        (1, "C", None, None, 4, 1, 20, 0.25),
        (2, "C", "", None, 4, 1, 20, 0.25),
        (3, "C", "", None, 0, 1, 0, None),
        (3, "C", "", "X", 4, 0, 20, 0),
    ]


def test_top_articles_break_ties_by_code_point_and_total_includes_articles_below_cutoff(
    answer,
):
    lines = [
        ("a", 1, 10),
        ("B", 2, 5),
        ("c", 3, 10),
        ("c", -1, 4),
        ("d", 1, None),
        ("f", -1, -1),
        ("e", -1, 1),
    ]
    sales = table(
        "supplierarticle quantity forpay",
        *lines,
        (None, 9, 9),
        subject="cups",
        date=jan(9, 0),
    )
    assert [row[2:] for row in answer(revenue.top_articles, sales=sales)] == [
        (1, "c", 2, 26, 44),
        (2, "B", 2, 10, 44),
        (3, "a", 1, 10, 44),
        (4, "d", 1, 0, 44),
        (5, "e", -1, -1, 44),
    ]


def test_only_exact_return_doc_type_negates_amounts_except_delivery_costs(answer):
    lines = table(
        "rrd_id doc_type_name retail_amount ppvz_sales_commission ppvz_for_pay delivery_rub",
        *[
            (1, "sale", 100, 10, 80, 5),
            (2, "return", 30, 3, 24, 2),
            (3, "Return", 1, None, 1, None),
        ],
        (4, None, None, 1, None, None),
    )
    assert answer(revenue.settlement_totals, settlement=lines * 2) == [
        (None, None, 4, 71, 8, 57, 7, 50)
    ]


def test_settlement_reconciliation_uses_latest_version_of_each_sale(answer):
    sales = table(
        "saleid odid lastchangedate date quantity forpay",
        *[
            ("S1", 1, jan(2, 0), jan(1, 0), 2, 10),
            ("S1", 1, jan(2, 0), jan(1, 0), 3, 9),
        ],
        *[("S1", 1, None, jan(1, 0), 1, 99), ("D5", 5, None, jan(2, 0), 1, 5)],
        *[
            ("r2", 2, jan(2, 0), jan(31, 23), -1, -7),
            ("S3", 3, jan(2, 0), jan(2, 0), 1, None),
        ],
        *[
            ("S4", 4, jan(2, 0), jan(2, 0), 1, 5),
            ("S4", 4, jan(3, 0), jan(32, 0), 1, 5),
        ],
    )
    lines = table(
        "rid supplier_oper_name sale_dt ppvz_for_pay",
        *[
            (1, "sale", "2022-01-01", 20),
            (2, "return", "2022-01-31T23:00:00Z", 6),
            (4, "sale", "2022-01-02", 5),
        ],
        *[(3, "logistics", "2022-01-02", 1), (3, "sale", "2022-02-01", 1)],
    )
    assert answer(
        revenue.settlement_reconciliation, sales=sales, settlement=lines * 2
    ) == [
        (1, 20, 20, 0, "matched"),
        (2, -7, -6, 1, "differs"),
        (3, 0, None, 0, "not_settled"),
        (4, None, 5, 5, "not_in_sales"),
    ]


def test_delays_are_counted_in_calendar_days_over_distinct_rows(answer):
    times = [(jan(1, 23), jan(2, 0))] * 3 + [
        (jan(1, 0), jan(1, 23)),
        (jan(1, 1), jan(1, 2)),
        (jan(3, 0), jan(1, 0)),
    ]
    sales = table("date lastchangedate", *times, (None, jan(1, 0)))
    orders = table("date", (jan(1, 0),))
    assert answer(ingest.late_change_audit, sales=sales, orders=orders) == [
        ("orders", None, 1, None),
        ("sales", None, 1, None),
        ("sales", -2, 1, 0.25),
        ("sales", 0, 2, 0.75),
        ("sales", 1, 1, 1),
    ]


def test_load_gap_audit_compares_daily_volume_to_trailing_four_week_median(answer):
    ids_by_day = dict.fromkeys(range(1, 29), [1, 2, 3, 4])
    ids_by_day |= {30: [1], 31: [1, 2], 32: [1, 1, 2, 2], 33: [1, 1, 2], 34: [1, 1]}
    sales = table(
        "lastchangedate odid",
        *((jan(day, 9), odid) for day, ids in ids_by_day.items() for odid in ids),
    )
    rows = answer(ingest.load_gap_audit, sales=[*sales, {"odid": 1}])
    audit = {day: tuple(metrics) for feed, day, *metrics in rows if feed == "sales"}
    assert (
        len(rows) == 4 * 410
        and audit[jan(0)] == (0, 0, 0, "normal")
        and audit[jan(15)] == (4, 4, 2, "normal")
    )
    assert [audit[jan(day)][-1] for day in range(29, 35)] == [
        "missing",
        "thin",
        "normal",
        "doubled",
        "normal",
        "thin",
    ]


def test_nulls_count_in_assortment_but_not_as_barcode_conflicts(answer):
    lines = [
        ("1", "cups", "0"),
        ("1", "cups", "0"),
        ("1", "Cups", None),
        ("1", None, None),
        ("2", "cups", "L"),
    ]
    sales = table(
        "barcode subject techsize",
        *lines,
        ("2", None, None),
        (None, "cups", "0"),
        (None, "Cups", None),
    )
    assert answer(products.assortment, sales=sales) == [
        (None, None, 2, 3, 4),
        ("Cups", None, 2, 3, 4),
        ("cups", "0", 3, 3, 4),
        ("cups", "L", 1, 3, 4),
    ]
    assert answer(products.barcode_conflicts, sales=sales) == [("1", 2, 3, 1)]


def test_canonical_spelling_is_most_frequent_across_tables_with_lexicographic_tiebreak(
    answer,
):
    sales = table(
        "brand subject",
        ("café", "b"),
        (" CAFÉ", "B"),
        ("cafe", "b\t"),
        ("ca fé", None),
    )
    assert answer(
        products.spelling_variants, sales=sales, stock=table("brand", ("café",))
    ) == [
        ("brand", " CAFÉ", 1, "café"),
        ("brand", "café", 2, "café"),
        ("subject", "B", 1, "B"),
        ("subject", "b", 1, "B"),
    ]


def test_product_calendar_covers_full_date_range_for_every_product(answer):
    feeds = {
        "sales": [{"barcode": "1", "date": "2019-01-01"}],
        "orders": [{"barcode": "1"}],
        "stock": [{}],
    }
    rows = answer(
        products.product_calendar,
        "barcode",
        "day",
        supplies=[{"barcode": "2"}],
        **feeds,
    )
    assert rows == [
        (barcode, date(2021, 1, 1) + timedelta(days))
        for barcode in (None, "1")
        for days in range(396)
    ]


def test_series_summary_uses_shared_date_range_and_counts_zero_sales_days(answer):
    sales = table(
        "date quantity",
        (jan(27, 0), -1),
        (jan(28, 0), 3),
        (jan(30, 0), 2),
        (jan(32, 0), 9),
        **CUPS_PRODUCT,
    )
    unsold = table(
        "lastchangedate quantity",
        (jan(31, 23), 5),
        supplierarticle="B",
        techsize="0",
        subject="bags",
    )
    assert answer(mart.series_summary, sales=sales, stock=unsold) == [
        ("bags", 5, jan(27), jan(31), 4, 0, 5, None),
        ("cups", 5, jan(27), jan(31), 4, 5, 3, jan(28)),
    ]


def test_autocorrelation_of_alternating_and_linear_series(answer):
    # The first differences (2, -1, 2, -1) deviate from their mean by +/-1.5.
    sales = table(
        "date quantity",
        *((jan(day, 0), units) for day, units in enumerate([1, 3, 2, 4, 3], 1)),
        **CUPS_PRODUCT,
    )
    bags_product = {**CUPS_PRODUCT, "supplierarticle": "B", "subject": "bags"}
    sales += table(
        "date quantity", *((jan(day, 0), day) for day in range(1, 6)), **bags_product
    )
    rows = answer(mart.series_autocorrelation, sales=sales)
    assert len(rows) == 56 and rows[0] == ("bags", 1, 3, None)
    assert rows[28:32] == [
        ("cups", 1, 3, -0.75),
        ("cups", 2, 2, 0.5),
        ("cups", 3, 1, -0.25),
        ("cups", 4, 0, None),
    ]


def test_mart_overcounts_with_multiple_barcodes_and_undercounts_with_null_size(answer):
    lines = [
        ("1", jan(1, 0), 1),
        ("1", jan(1, 0), 1),
        ("2", jan(1, 0), 3),
        ("1", jan(32, 0), 9),
        ("1", jan(2, 0), -1),
    ]
    sales = table("barcode date quantity", *lines, **CUPS_PRODUCT) + table(
        "date quantity", ("2021-01-01", 5)
    )
    assert answer(mart.mart_inflation_audit, sales=sales) == [
        (None, 5, 5, 0, 0, 0),
        ("cups", 5, 4, 6, 10, 2.5),
    ]


def test_subject_forecast_selects_requested_subject_from_wide_table(spark, tmp_path):
    sales = table(
        "date quantity", *((jan(day, 0), 2) for day in range(1, 15)), **CUPS_PRODUCT
    )
    write_tables(tmp_path, {"sale_history": sales})
    assert rows_of(forecasting.subject_forecast(spark, str(tmp_path), "cups"))[0] == (
        jan(15),
        2,
        2,
        2,
    )


def test_sampling_selects_item_with_lowest_hash_regardless_of_sales_volume(answer):
    returns_only, sampled, popular = sorted(
        "abc", key=lambda name: hashlib.md5(f"20:{name}:0".encode()).hexdigest()
    )
    lines = [
        (returns_only, "R1", -1, -5),
        (sampled, "s1", 1, -30),
        (sampled, "S2", None, 10),
        (sampled, "S3", 2, None),
    ]
    sales = table(
        "subject saleid quantity finishedprice", *lines, *[(popular, "S4", 1, 1)] * 20
    )
    sales = [
        row | {"techsize": "0", "barcode": "1", "date": jan(1, 5)} for row in sales
    ]
    assert answer(explore.sample_item_series, sales=sales) == [
        (sampled, "0", jan(1), "1", 3, 10)
    ]


def test_lookups_filter_by_calendar_day_and_exact_string_match(answer):
    times = [
        "2021-09-01 23:59:59.999999",
        "2021-09-02 00:00:00",
        "2021-09-02 23:59:59.999999",
        "2021-09-03",
        None,
    ]
    sales = table(
        "odid date", *enumerate(times), (1, times[1]), barcode="2900000000001"
    )
    sales += table("odid barcode", (8, "2900000000001 "), (9, None), date=times[1])
    assert answer(explore.sales_lookup, "odid", sales=sales) == [(1,), (1,), (2,)]

    times = ["2021-10-31 23:59:59.999999", "2021-11-01 00:00:00", "2030-01-01", None]
    sales = table(
        "odid date", *enumerate(times), (1, times[1]), subject="aprons", techsize="XL"
    )
    unmatched_rows = [(7, "Aprons", "XL"), (8, "aprons", "xl"), (9, "aprons", None)]
    sales += table("odid subject techsize", *unmatched_rows, date=times[1])
    assert answer(explore.sales_since, "odid", sales=sales) == [(1,), (1,), (2,)]
