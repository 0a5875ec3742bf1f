"""Definitions and expected schemas of the five marketplace feeds."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

# Product keys, from coarsest to finest grain.
ARTICLE_SIZE_KEY = ["supplierarticle", "techsize"]
BARCODED_ITEM_KEY = [*ARTICLE_SIZE_KEY, "barcode"]
PRODUCT_KEY = [*ARTICLE_SIZE_KEY, "subject", "category", "brand", "barcode"]

# Fetch job types: an incremental fetch of yesterday's records, or a full backfill.
DAILY_JOB = "daily"
BACKFILL_JOB = "backfill"

RESPONSE_SCHEMA = """
    response_id bigint, request_id bigint, attempt int, feed string, job string, date_from date, flag int,
    fetched_at timestamp_ntz, body string
"""


@dataclass(frozen=True)
class Feed:
    """A marketplace API feed and its history table.

    ``event_time`` is the event timestamp column and ``amount`` is the column summed in load reports. A ``statement``
    feed is a report rather than an event log: it may omit fields, and a full fetch overwrites its table.
    """

    name: str
    table: str
    schema: str
    event_time: str | None
    amount: str = "quantity"
    statement: bool = False

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in re.split(r",\s", self.schema))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def times(self) -> list[str]:
        """The names of the event-time and last-modified timestamp columns."""
        return (
            list(dict.fromkeys([self.event_time, "lastchangedate"]))
            if self.event_time
            else []
        )


# Column names and order match the API's records.
SALES = Feed(
    name="sales",
    table="sale_history",
    event_time="date",
    schema="""
        date timestamp_ntz, lastchangedate timestamp_ntz, supplierarticle string, techsize string,
        barcode string, quantity bigint, totalprice decimal(18,2), discountpercent int, issupply boolean,
        isrealization boolean, orderid bigint, promocodediscount double, warehousename string,
        countryname string, oblastokrugname string, regionname string, incomeid bigint, saleid string,
        odid bigint, spp double, forpay decimal(18,2), finishedprice decimal(18,2),
        pricewithdisc decimal(18,2), nmid bigint, subject string, category string, brand string,
        isstorno int, gnumber string
    """,
)
ORDERS = Feed(
    name="orders",
    table="order_history",
    event_time="date",
    schema="""
        date timestamp_ntz, lastchangedate timestamp_ntz, supplierarticle string, techsize string,
        barcode string, quantity bigint, totalprice decimal(18,2), discountpercent int,
        warehousename string, oblast string, incomeid bigint, odid bigint, nmid bigint, subject string,
        category string, brand string, iscancel boolean, cancel_dt string, gnumber string
    """,
)
STOCK = Feed(
    name="stock",
    table="stock_history",
    event_time="lastchangedate",
    schema="""
        lastchangedate timestamp_ntz, supplierarticle string, techsize string, barcode string,
        quantity bigint, issupply boolean, isrealization boolean, quantityfull bigint,
        quantitynotinorders bigint, warehousename string, inwaytoclient bigint, inwayfromclient bigint,
        nmid bigint, subject string, category string, daysonsite bigint, brand string, sccode string,
        price decimal(18,2), discount int
    """,
)
SUPPLIES = Feed(
    name="supplies",
    table="supply_history",
    event_time="lastchangedate",
    schema="""
        incomeid bigint, number string, date timestamp_ntz, lastchangedate timestamp_ntz,
        supplierarticle string, techsize string, barcode string, quantity bigint, totalprice decimal(18,2),
        dateclose timestamp_ntz, warehousename string, nmid bigint, status string
    """,
)
SETTLEMENT = Feed(
    name="settlement",
    table="settlement_lines",
    event_time=None,
    amount="ppvz_for_pay",
    statement=True,
    schema="""
        realizationreport_id bigint, suppliercontract_code string, rid bigint, rr_dt string, rrd_id bigint,
        gi_id bigint, subject_name string, nm_id bigint, brand_name string, sa_name string, ts_name string,
        doc_type_name string, retail_price decimal(18,2), retail_amount decimal(18,2), sale_percent double,
        commission_percent double, office_name string, supplier_oper_name string, order_dt string,
        sale_dt string, shk_id bigint, retail_price_withdisc_rub decimal(18,2), delivery_amount bigint,
        return_amount bigint, delivery_rub decimal(18,2), gi_box_type_name string,
        product_discount_for_report double, supplier_promo double, ppvz_spp_prc double,
        ppvz_kvw_prc_base double, ppvz_kvw_prc double, ppvz_sales_commission decimal(18,2),
        ppvz_for_pay decimal(18,2), ppvz_reward decimal(18,2), ppvz_vw decimal(18,2),
        ppvz_vw_nds decimal(18,2), ppvz_office_id bigint, ppvz_office_name string, ppvz_supplier_id bigint,
        ppvz_supplier_name string, ppvz_inn string
    """,
)

EVENT_FEEDS = (SALES, ORDERS, STOCK, SUPPLIES)
FEEDS = (*EVENT_FEEDS, SETTLEMENT)
FEED_BY_NAME = {feed.name: feed for feed in FEEDS}


class Histories(NamedTuple):
    """History DataFrames for the four event feeds, in ``EVENT_FEEDS`` order."""

    sales: DataFrame
    orders: DataFrame
    stock: DataFrame
    supplies: DataFrame
