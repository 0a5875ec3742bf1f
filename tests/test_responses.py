"""Tests for response validation and parsing. The response bodies are synthetic, and many are deliberately malformed."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from shelfcast.feeds import ORDERS, SALES, SETTLEMENT
from shelfcast.operators.conform import conform_to_schema, parse_dates
from shelfcast.operators.responses import (
    filter_by_booking_period,
    with_validation_status,
    parse_feed_records,
    detect_schema_drift,
)
from shelfcast.period import Period
from tests.support.compare import assert_tables_equal, rows_of
from tests.support.tables import body, create_df, responses

REJECTED = object()

STATUS_CASES = {
    None: ("empty", 0),
    "": ("empty", 0),
    " [\n] ": ("empty", 0),
    "[{}, {}]": ("ok", 2),
    '\n[{"unknown": {"deep": [1, {"rid": "x"}]}}]\t': ("ok", 1),
    '[{"rid": "x", "RID": 1}]': ("ok", 1),
    '[{"rid": "x", "rid": null}]': ("ok", 1),
    '[{"rid": 1, "rid": "x"}]': ("bad_value", 1),
    '[{"rid": 1}, {"r\\u0069d": "x"}]': ("bad_value", 2),
    **dict.fromkeys(
        [
            " ",
            "null",
            "7",
            '"[]"',
            '""',
            "{}",
            "[{}",
            '[{"rid": "cut',
            "[{}] and more",
            "[{}][{}]",
            "[{}],[{}]",
            "[{}]]",
            "[],[]",
            "[{},]",
            '[{"rid": 1,}]',
            "[{}, null]",
            "[{}, 1]",
            '[{}, ""]',
            "[{}, []]",
            "[[{}]]",
            "[{'rid': 1}]",
            "[{rid: 1}]",
            '[{"rid": 01}]',
            '[{"rid": 01.5}]',
            '[{"rid": 1.5.2}]',
            '[{"rid": 1.}]',
            '[{"other": NaN}]',
            '[{"other": "raw\ttab"}]',
            '[{"other": "\\q"}]',
            "[{}] // remark",
            "﻿[{}]",
        ],
        ("malformed", None),
    ),
}

VALUE_CASES = [
    ("quantity", '"-3"', -3),
    ("quantity", "2.0", 2),
    ("quantity", "1e3", 1000),
    ("quantity", "9223372036854775807", 2**63 - 1),
    ("quantity", "9223372036854775808", REJECTED),
    ("quantity", "2.5", REJECTED),
    ("quantity", "1e-30", REJECTED),
    ("quantity", "1e-400", REJECTED),
    ("quantity", "1.00000000000000000000000001", REJECTED),
    ("quantity", "9007199254740993e0", 9007199254740993),
    ("quantity", "1200e-2", 12),
    ("quantity", "1250e-2", REJECTED),
    ("quantity", "0.0e-999999999", 0),
    ("quantity", "1e999999999", REJECTED),
    ("quantity", "-0", 0),
    ("quantity", '""', REJECTED),
    ("quantity", '" 1"', REJECTED),
    ("quantity", "true", REJECTED),
    ("quantity", "[1]", REJECTED),
    ("isstorno", "2147483648", REJECTED),
    ("forpay", "1.005", Decimal("1.01")),
    ("forpay", '"-2.675"', Decimal("-2.68")),
    ("forpay", "1.5E+2", Decimal("150.00")),
    ("forpay", "123456789012345678e-2", Decimal("1234567890123456.78")),
    ("forpay", "1e-999999999", Decimal("0.00")),
    ("forpay", "1e-9", Decimal("0.00")),
    ("forpay", "1.00499999999999999999", Decimal("1.00")),
    ("forpay", "9999999999999999.99", Decimal("9999999999999999.99")),
    ("forpay", "9999999999999999.995", REJECTED),
    ("forpay", '"1,5"', REJECTED),
    ("spp", '"0.1"', 0.1),
    ("spp", "0.30000000000000004", 0.1 + 0.2),
    ("spp", "1e999", REJECTED),
    ("spp", '"NaN"', REJECTED),
    ("spp", '"1d"', REJECTED),
    ("issupply", '"true"', True),
    ("issupply", "false", False),
    ("issupply", "1", REJECTED),
    ("issupply", '"yes"', REJECTED),
    ("date", '"2021-03-14T02:30:00.25Z"', datetime(2021, 3, 14, 2, 30, 0, 250_000)),
    (
        "date",
        '"2020-02-29T23:59:59.1234567"',
        datetime(2020, 2, 29, 23, 59, 59, 123_456),
    ),
    ("date", '"0001-01-01T00:00:00"', datetime.min),
    ("date", '"2021-02-29T00:00:00"', REJECTED),
    ("date", '"2021-01-01T24:00:00"', REJECTED),
    ("date", '"2021-01-01T23:59:60"', REJECTED),
    ("date", '"2021-01-01 10:00:00"', REJECTED),
    ("date", '"2021-01-01T10:00:00+03:00"', REJECTED),
    ("date", '"2021-01-01T10:00:00\\n"', REJECTED),
    ("date", '"2021-01-01"', REJECTED),
    ("barcode", '"007"', "007"),
    ("techsize", "42.50", "42.50"),
    ("techsize", "1E2", "1E2"),
    ("barcode", "2900000000001.0", "2900000000001.0"),
    ("barcode", "2900000000001", "2900000000001"),
    ("barcode", '" \\u0401\\"\\\\\\ud83c\\udf75"', ' Ё"\\\U0001f375'),
    ("barcode", '"a\\": 1.23456789012345678"', 'a": 1.23456789012345678'),
    ("barcode", '{"a": [true]}', '{"a":[true]}'),
    ("barcode", '"null"', "null"),
    ("barcode", "null", None),
]


def test_body_must_be_single_complete_json_array_of_objects(spark):
    validated_df = with_validation_status(
        responses(spark, *(("settlement", "daily", text) for text in STATUS_CASES))
    )
    actual = {
        text: (status, count)
        for text, status, count in rows_of(validated_df, "body", "status", "n_records")
    }
    assert actual == STATUS_CASES


def test_values_are_cast_strictly(spark):
    raw_responses = [
        ("sales", "daily", body(SALES, {name: "?"}).replace('"?"', raw))
        for name, raw, _ in VALUE_CASES
    ]
    records = parse_feed_records(
        with_validation_status(responses(spark, *raw_responses, first_id=0)),
        SALES,
        "response_id",
    )
    parsed = {record["response_id"]: record for record in records.toArrow().to_pylist()}
    actual = [
        (name, raw, parsed[i][name] if i in parsed else REJECTED)
        for i, (name, raw, _) in enumerate(VALUE_CASES)
    ]
    assert actual == VALUE_CASES


def test_first_validation_failure_sets_status_and_reason(spark):
    complete = dict.fromkeys(ORDERS.columns)
    partial = {name: None for name in ORDERS.columns if name not in ("odid", "brand")}
    raw_responses = [
        ("Orders", "daily", ""),
        ("orders", "daily", json.dumps([partial | {"quantity": "many"}])),
        ("orders", "daily", json.dumps([partial, complete | {"quantity": "many"}])),
        ("orders", "daily", json.dumps([partial, {"ODID": 1}, {"Brand": None}])),
    ]
    assert rows_of(
        with_validation_status(responses(spark, *raw_responses)),
        "response_id",
        "status",
        "n_records",
        "reason",
    ) == [
        (1, "unknown_feed", None, "no such feed"),
        (2, "missing_field", 1, "no record has odid, brand"),
        (3, "bad_value", 2, "a value does not fit quantity"),
        (4, "ok", 3, None),
    ]


def test_large_body_is_parsed_without_truncation(spark):
    records = [{"rid": rid, "sa_name": "x"} for rid in range(20_000)] + [
        {"sa_name": 'y"\\' * 300_000}
    ]
    responses_df = responses(spark, ("settlement", "daily", json.dumps(records)))
    parsed_df = parse_feed_records(
        with_validation_status(responses_df), SETTLEMENT, "record_no"
    )
    assert rows_of(parsed_df.selectExpr("max(record_no)", "max(length(sa_name))")) == [
        (20_001, 900_000)
    ]
    assert rows_of(detect_schema_drift(responses_df), "field_name", "n_records") == [
        ("rid", 20_000),
        ("sa_name", 20_001),
    ]


def test_settlement_lines_require_valid_booking_date_in_period(spark):
    booking_dates = [
        "2022-01-01",
        "2022-02-15T23:00:00Z",
        "2022-01-05?",
        "2022-01-32",
        "2022-1-5",
        "2022-02-16",
        "",
        None,
    ]
    settlement_df = create_df(
        spark, SETTLEMENT, [{"rr_dt": text} for text in booking_dates]
    )
    filtered_df = filter_by_booking_period(
        settlement_df, Period(date(2022, 1, 1), date(2022, 2, 15))
    )
    assert {text for (text,) in rows_of(filtered_df, "rr_dt")} == set(booking_dates[:3])


def test_schema_drift_distinguishes_case_and_type_and_uses_last_duplicate_key(spark):
    first_body = '[{"odid": 1, "odid": "1", "ODID": null, "a b": [], "": {}}, {"odid": "true", "new": true}]'
    responses_df = responses(
        spark,
        *(
            ("orders", "daily", text)
            for text in [first_body, '[{"odid": "2"}]', '[{"odid": 3}']
        ),
    )
    assert rows_of(
        detect_schema_drift(responses_df),
        "field_name",
        "json_type",
        "n_records",
        "n_responses",
        "known",
    ) == [
        ("", "object", 1, 1, False),
        ("ODID", "null", 1, 1, True),
        ("a b", "array", 1, 1, False),
        ("new", "boolean", 1, 1, False),
        ("odid", "string", 3, 2, True),
    ]


def test_external_tables_are_projected_and_cast_to_feed_schema(spark):
    orders = create_df(
        spark,
        ORDERS,
        [
            {
                "odid": 5,
                "totalprice": "1.50",
                "iscancel": True,
                "date": "2021-03-14 02:30:00",
            }
        ],
    )
    cast_exprs = (
        f"string({name}) AS {name.upper()}" for name in reversed(ORDERS.columns)
    )
    external_df = orders.selectExpr("0 AS index", *cast_exprs)
    assert_tables_equal(conform_to_schema(external_df, ORDERS), orders)
    with pytest.raises(ValueError, match="lack the columns odid"):
        conform_to_schema(external_df.drop("ODID"), ORDERS)


def test_date_columns_are_detected_by_name_or_listed_explicitly(spark):
    row = {
        "dateClose": "2021-01-02T03:04:05Z",
        "lastChangeDate": "never",
        "a_dt": "2021-01-02",
        "b_dt": "2021-01-02",
    }
    df = create_df(spark, ", ".join(f"{name} string" for name in row), [row])
    assert rows_of(parse_dates(df, also=["b_dt"])) == [
        (datetime(2021, 1, 2, 3, 4, 5), None, "2021-01-02", datetime(2021, 1, 2))
    ]
