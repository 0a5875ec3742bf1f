"""Synthetic raw tables containing edge cases and deliberately corrupted data.

Values are sampled from small pools to produce duplicate keys, tied timestamps and nulls in every column.
"""

import json
import random
from datetime import datetime, timedelta

from shelfcast.feeds import FEEDS, PRODUCT_KEY, Feed
from tests.support.tables import response_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "\\N",
    "007",
    'say "hi", twice',
    '""',
    "it's",
    "back\\slash\\",
    "two\nlines",
    "cr\rand\r\nboth",
    "#remark",
    "${spark.app.name}",
    "Ёлка",
    "Ёлка ",
    "\U0001f375",
    "Ａ",
]
_TIMES = [
    "2020-12-31T23:59:59.999999",
    "2021-01-01T00:00:00",
    "2021-03-14T02:30:00",
    "2021-09-02T10:00:00",
    "2021-09-02T10:00:00.500000",
    "2021-09-02T10:45:00",
    "2021-10-02T10:00:00",
    "2021-11-01T00:00:00",
    "2021-11-07T01:30:00",
    "2022-01-10T12:00:00",
    "2022-01-20T08:00:00",
    "2022-01-31T23:59:59",
    "2022-02-01T00:00:00",
    "2022-02-10T09:00:00",
]
_VALUES_BY_TYPE = {
    "string": EDGE_CASE_TEXTS,
    "bigint": [-2, -1, 0, 0, 0, 1, 1, 2, 5],
    "int": [0, 10, 25, 50, 100],
    "boolean": [True, False, False],
    "double": [0.0, -0.0, 1.5, 14.0, float("nan"), float("inf"), float("-inf")],
    "decimal(18,2)": [
        "0.00",
        "0.01",
        "10.00",
        "10.01",
        "-10.00",
        "99.99",
        "-250.50",
        "1234567.89",
    ],
}
_VALUES_BY_COLUMN = {
    "warehousename": ["north", "North", ""],
    "saleid": ["", *(f"{prefix}{i}" for prefix in "SSSsRrDAB " for i in range(25))],
    "odid": range(60),
    "rid": range(30, 90),
    "incomeid": range(4),
    "status": ["accepted", "accepted", "planned", "Accepted"],
    "doc_type_name": ["sale", "return", "Return"],
    "supplier_oper_name": ["sale", "return", "logistics"],
    "sale_dt": ["2022-01-05T10:00:00Z", "2022-01-31", "2022-02-01T00:00:00", ""],
    "order_dt": ["2021-12-30T10:00:00", ""],
    "rr_dt": [
        "2021-12-31",
        "2022-01-01T00:00:00Z",
        "2022-02-15",
        "2022-02-16",
        "2022-01-32",
        "soon",
        "",
    ],
}
_PRODUCT_POOLS = {
    "supplierarticle": ["A", "a ", "B", "C", "D", "Ёж", "Ёж", "", 'q"\n,'],
    "techsize": ["0", "0", "XL", ""],
    "subject": [
        "kettles",
        "KETTLES",
        "aprons",
        "lanterns",
        "rugs ",
        "",
        "NULL",
        '#a,"b"\r\n',
    ],
    "category": ["home", "wear"],
    "brand": ["Acme", "acme", "Ёлка"],
    "barcode": ["", *(f"0{i}" for i in range(16))],
}
_FIXED_PRODUCTS = [
    ("K", "0", "kettles", "home", "Acme", "2900000000001"),
    ("P", "XL", "aprons", "wear", "Acme", "21"),
    ("L", "0", "lanterns", "home", "Acme", "22"),
]
_BROKEN_BODIES = [
    None,
    "",
    " ",
    "[]",
    "[ ]",
    "null",
    "{}",
    '{"error": "busy"}',
    "<html>",
    "[1]",
    "[null]",
    "[{}]",
]
_LABELS = {
    "date": "Дата. Время, `UTC`",
    "barcode": "Code",
    "saleid": "CODE",
    "brand": "Subject",
    "techsize": "TechSize",
    "quantity": "",
    "ForPay": "Payout",
    "nmid": "x" * 50,
    "odid": "y" * 51,
    "status": "it's ${spark.app.name}",
}


def awkward_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    tables = {feed.table: generator.rows(feed, 400) for feed in FEEDS}
    responses = [("Sales", "daily", "[]"), ("prices", "backfill", "[{}]")]
    for feed in FEEDS:
        for job in ("daily", "backfill"):
            valid = [generator.body(feed, tables[feed.table]) for _ in range(4)]
            corrupted = [
                valid[0][:-1],
                valid[1] + "]",
                valid[2].replace("-01T", "-32T").replace("99.99", '"n/a"'),
            ]
            responses += [
                (feed.name, job, payload)
                for payload in [*valid, valid[3], *corrupted, *_BROKEN_BODIES]
            ]
    labels = [{"field_name": name, "label": label} for name, label in _LABELS.items()]
    return {
        **tables,
        "feed_responses": response_rows(responses),
        "field_labels": labels,
    }


class _DataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        random_products = [
            tuple(self.pick(_PRODUCT_POOLS[name]) for name in PRODUCT_KEY)
            for _ in range(30)
        ]
        self.products = [
            dict(zip(PRODUCT_KEY, values))
            for values in _FIXED_PRODUCTS + random_products
        ]

    def pick(self, pool):
        return None if self.random.random() < 0.1 else self.random.choice(pool)

    def rows(self, feed: Feed, count: int, num_products: int = 25) -> list[dict]:
        """Generate rows for the first ``num_products`` products, with a third on one hot key and 10% duplicated."""
        rows = [
            self._row(feed, self.random.randrange(num_products) if i % 3 else 0)
            for i in range(count)
        ]
        return [
            *rows,
            *self.random.sample(rows, count // 10),
            dict.fromkeys(feed.columns),
        ]

    def body(self, feed: Feed, existing_rows: list[dict]) -> str:
        """Build a JSON body of new and existing records with random key casing and order, plus an extra field."""
        records = []
        for row in self.rows(feed, 12, len(self.products)) + self.random.sample(
            existing_rows, 5
        ):
            columns = self.random.sample(feed.columns, len(feed.columns))
            convert_case = self.random.choice([str.lower, str.upper, str.title])
            record = {
                convert_case(name): _json_value(row[name], feed.types[name])
                for name in columns
            }
            records.append(
                record | {"extra": self.pick([[1], {"a": "b"}, "12", 12, True])}
            )
        return json.dumps(
            records,
            indent=self.pick([None, 1]),
            ensure_ascii=self.random.random() < 0.5,
        )

    def _row(self, feed: Feed, product_index: int) -> dict:
        key = self.products[product_index]
        return {
            name: key[name] if name in key else self._value(name, dtype)
            for name, dtype in feed.types.items()
        }

    def _value(self, name: str, sql_type: str):
        if sql_type == "timestamp_ntz":
            random_day = (
                datetime(2021, 1, 1) + timedelta(days=self.random.randrange(400))
            ).isoformat()
            return self.pick([*_TIMES, *[random_day] * 10])
        return self.pick(_VALUES_BY_COLUMN.get(name) or _VALUES_BY_TYPE[sql_type])


def _json_value(value, sql_type: str):
    if value is None or sql_type == "double" and not abs(value) < float("inf"):
        return None
    return float(value) if sql_type.startswith("decimal") else value
