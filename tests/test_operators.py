"""Tests for the general-purpose operators, using brute-force references and small hand-computed cases."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from shelfcast.feeds import ORDERS, SALES
from shelfcast.functions.columns import quoted, string_array_literal
from shelfcast.operators import associations, explore, profile
from shelfcast.operators.asof import asof_join
from shelfcast.operators.components import find_component_roots
from shelfcast.operators.ordering import with_row_number
from shelfcast.operators.orders import match_purchases, build_order_events
from shelfcast.operators.pricing import estimate_price_elasticity
from shelfcast.operators.report import build_profile_report
from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.compare import rows_of
from tests.support.tables import create_df


def test_string_literals_and_identifiers_round_trip_through_sql_parser(spark):
    name = "a.`b` c"
    assert spark.sql(
        f"SELECT {string_array_literal(EDGE_CASE_TEXTS)} AS {quoted(name)}"
    ).first().asDict() == {name: EDGE_CASE_TEXTS}


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force(spark, forward):
    choice = random.Random(3).choice
    timestamps = [
        None,
        *(
            datetime(1969, 12, 31, 20) + timedelta(minutes=20 * step)
            for step in range(40)
        ),
    ]
    rows, events = (
        [
            {"key": choice(["a", "b", "c", None]), "at": choice(timestamps), name: i}
            for i in range(count)
        ]
        for name, count in [("id", 200), ("level", 50)]
    )

    def find_expected_level(row):
        if row["key"] is None or row["at"] is None:
            return None
        key_events = [
            (event["at"], event["level"])
            for event in events
            if event["key"] == row["key"] and event["at"]
        ]
        candidates = [
            event
            for event in key_events
            if (event[0] >= row["at"] if forward else event[0] <= row["at"])
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    left_df = create_df(spark, "key string, at timestamp_ntz, id int", rows)
    right_df = create_df(spark, "key string, at timestamp_ntz, level int", events)
    joined_df = asof_join(left_df, right_df, ["key"], "at", forward=forward)
    assert rows_of(joined_df.select("id", "match.level")) == [
        (row["id"], find_expected_level(row)) for row in rows
    ]


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, leaf) for leaf in range(1000, 1500)),
        (2001, 2002),
        (2002, 2000),
    ]
    edges += [(2000, 2001), (3000, 3000)]
    roots = find_component_roots(
        create_df(spark, "a int, b int", [{"a": a, "b": b} for a, b in edges]), "a", "b"
    )
    nodes = {node for edge in edges for node in edge}
    assert rows_of(roots, "node", "root") == [
        (node, node // 1000 * 1000) for node in sorted(nodes) if node % 1000
    ]


def test_row_numbers_are_contiguous_when_ties_span_partitions(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 7, id) AS key", "uuid() AS filler"
    )
    numbered = (
        with_row_number(df, [desc("key")])
        .withColumn("task", spark_partition_id())
        .drop("filler")
        .toPandas()
    )
    numbered = numbered.sort_values("row_no")
    assert (
        list(numbered.row_no) == list(range(1, 300_001))
        and numbered.key.is_monotonic_decreasing
    )
    assert numbered[numbered.key == 7].task.nunique() > 1


def test_sale_matches_order_within_inclusive_thirty_day_window(spark):
    orders = create_df(
        spark,
        ORDERS,
        [{"odid": odid, "date": "2021-03-01 12:00:00"} for odid in range(5)],
    )
    sold_at = [
        "03-01 11:59:59",
        "03-01 12:00:00",
        "03-01 12:00:01.9",
        "03-31 12:00:00",
        "03-31 12:00:00.000001",
    ]
    sales = [
        {"odid": odid, "date": f"2021-{time}", "saleid": "s"}
        for odid, time in enumerate(sold_at)
    ]
    matches = match_purchases(
        build_order_events(orders, create_df(spark, SALES, sales))
    )
    assert rows_of(matches, "odid", "wait_seconds") == list(
        enumerate([None, 0, 1, 30 * 86_400, None])
    )


def test_elasticity_equals_power_law_exponent(spark):
    sales = [("falls", 1, "10", 400), ("falls", 2, "20", 100), ("falls", 3, "40", 25)]
    sales += [("steady", 1, "10", 3), ("steady", 2, "11", 3)]
    sales += [
        ("one price", 1, "10.01", 1),
        ("one price", 2, "10.00", 1),
        ("one price", 2, "10.01", 5),
    ]
    rows = [
        {
            "barcode": barcode,
            "date": f"2021-01-0{day}",
            "finishedprice": price,
            "quantity": units,
            "saleid": "S",
        }
        for barcode, day, price, units in sales
    ]
    elastic, inelastic = rows_of(
        estimate_price_elasticity(create_df(spark, SALES, rows))
    )
    assert elastic == pytest.approx(("falls", 3, -2, 20, 100))
    assert inelastic[:3] == ("steady", 2, 0)


def test_sale_types_are_classified_and_price_series_rejects_surcharges(spark):
    sale_types = {
        "S1": "sale",
        "r2": "return",
        "D3": "surcharge",
        "A4": "other",
        " S": "other",
        "": "other",
        None: "other",
    }
    sales = create_df(spark, SALES, [{"saleid": saleid} for saleid in sale_types])
    assert (
        dict(rows_of(explore.with_sale_type(sales), "saleid", "sale_type"))
        == sale_types
    )
    with pytest.raises(ValueError, match="surcharge"):
        explore.build_item_price_series(sales, "cups", "0", ["surcharge"])


def test_histogram_assigns_inner_edge_values_to_upper_bin(spark):
    rows = [{"price": price, "same": 4} for price in ("0.10", "0.30", "0.70", "1.10")]
    df = create_df(spark, "price decimal(18,2), same int, none double", rows)
    bins = profile.compute_histograms(df, df.columns).where("n_rows > 0")
    expected = [
        ("price", 0, 1),
        ("price", 2, 1),
        ("price", 6, 1),
        ("price", 9, 1),
        ("same", 0, 4),
    ]
    assert rows_of(bins, "column_name", "bin_no", "n_rows") == expected


def test_quantiles_are_exact_across_partitions(spark):
    df = spark.range(400_001).selectExpr("id * 0.5D AS x")
    assert rows_of(profile.compute_numeric_summary(df, ["x"]), *profile.QUANTILES) == [
        (1e4, 5e4, 1e5, 1.5e5, 1.9e5)
    ]


def test_constant_column_has_null_skewness_and_correlation(spark):
    df = spark.range(7).selectExpr(
        "0.1D AS same", "1e9 + id AS far", "-id AS near", "string(id % 2) AS kind"
    )
    assert rows_of(
        profile.compute_numeric_summary(df, ["same"]), "mean", "std_dev", "skew"
    ) == [(0.1, 0, None)]
    assert rows_of(
        associations.correlations(df, ["same", "far", "near"]),
        "column_a",
        "column_b",
        "correlation",
    ) == [
        ("far", "near", pytest.approx(-1)),
        ("far", "same", None),
        ("near", "same", None),
    ]
    assert rows_of(
        associations.correlation_ratios(df, ["kind"], ["same"]), "n_groups", "ratio"
    ) == [(2, None)]


def test_profile_infers_column_kinds_and_computes_statistics(spark):
    df = spark.range(600).selectExpr(
        "id * 1.5 AS `net. price`",
        "600 - id AS units",
        "id % 3 AS code",
        "concat('region ', id % 30) AS region",
        "concat('remark ', id) AS remark",
        "9000000000 + id AS parcel",
        "id AS line_id",
        "DATE '2021-01-01' + int(id) AS day",
        "string(NULL) AS unused",
    )
    report = (
        build_profile_report(df, with_associations=True)
        .toPandas()
        .set_index(["column_name", "statistic", "place"])
    )
    kinds = report.kind.groupby("column_name").first()[df.columns]
    assert list(kinds) == [
        *["numeric"] * 2,
        *["categorical"] * 2,
        "text",
        *["identifier"] * 2,
        "temporal",
        "empty",
    ]
    assert report.value["units", "p50", 1] == 300.5
    assert report.value["remark", "max_length", 1] == 10
    assert report.label["day", "earliest", 1] == "2021-01-01 00:00:00"
    assert report.label["units", "correlation", 1] == "net. price"
    assert report.value["code", "uncertainty", 1] == 1
    assert (report.value["code", "mean", 1], report.value["line_id", "mean", 1]) == (
        1,
        299.5,
    )

    def get_reported_statistics(input_df):
        return set(rows_of(build_profile_report(input_df), "column_name", "statistic"))

    assert get_reported_statistics(df.where("line_id < 40")) == get_reported_statistics(
        df
    )


def test_associations_are_reported_regardless_of_cardinality(spark):
    df = spark.range(4000).selectExpr(
        "concat('subject ', id % 1000) AS subject",
        "concat('brand ', id % 20) AS brand",
        "concat('receipt ', id) AS receipt",
        "id % 500 AS article_id",
        "id % 1000 * 1.5 AS price",
    )

    def get_associations(input_df):
        report = build_profile_report(input_df, with_associations=True).where(
            "statistic IN ('uncertainty', 'correlation_ratio')"
        )
        return {(row.column_name, row.label): row for row in report.collect()}

    actual = get_associations(df)
    assert actual["subject", "brand"].kind == "categorical"
    assert actual["subject", "brand"].value == pytest.approx(
        math.log(20) / math.log(1000)
    )
    for column in ("brand", "price"):
        assert (actual[column, "subject"].place, actual[column, "subject"].value) == (
            1,
            pytest.approx(1),
        )
    assert actual["price", "receipt"].place == 3
    assert actual["brand", "article_id"].value == 1
    assert get_associations(df.limit(100)).keys() == actual.keys()
    assert get_associations(df.drop("receipt")).keys() == {
        pair for pair in actual if "receipt" not in pair
    }
