"""Streaming jobs must match batch results despite out-of-order input and mid-batch failures."""

import random
from contextlib import nullcontext
from datetime import date
from pathlib import Path
from uuid import UUID

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.feeds import ORDERS, RESPONSE_SCHEMA, SALES, STOCK
from shelfcast.operators.daily import subject_totals
from shelfcast.operators.orders import match_purchases, build_order_events
from shelfcast.operators.stock import current_stock
from shelfcast.streaming import jobs
from shelfcast.streaming.runner import read_parquet_stream
from tests.support.awkward import awkward_tables
from tests.support.compare import assert_tables_equal, rows_of
from tests.support.faults import stopping_at
from tests.support.tables import arrow_table, body, create_df, response_rows


def append_to_stream(spark, source_dir: Path, schema: str, rows: list[dict]):
    """Write ``rows`` to a new Parquet file in ``source_dir`` and return a stream over that directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(schema, rows),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )
    return read_parquet_stream(spark, str(source_dir), schema, files_per_batch=1)


def matched_at_once(orders, sales):
    return match_purchases(build_order_events(orders, sales).distinct())


@pytest.mark.parametrize(
    ("job", "table", "feeds", "in_one_batch"),
    [
        (jobs.merge_sales, SALES.table, [SALES], lambda sales: sales.distinct()),
        (jobs.total_subject_days, "subject_day_totals", [SALES], subject_totals),
        (jobs.track_stock, "current_stock", [STOCK], current_stock),
        (jobs.match_orders, "order_matches", [ORDERS, SALES], matched_at_once),
    ],
    ids=["merge", "totals", "stock", "matches"],
)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, warehouse, tmp_path, job, table, feeds, in_one_batch
):
    rows = {
        feed: random.Random(1).choices(awkward_tables()[feed.table], k=450)
        for feed in feeds
    }
    for batch, published in enumerate([False, True, None]):
        streams = [
            append_to_stream(
                spark, tmp_path / feed.name, feed.schema, rows[feed][batch::3]
            )
            for feed in feeds
        ]
        if published is not None:
            with stopping_at(table, published=published), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                job(warehouse, *streams)
    expected = in_one_batch(
        *(create_df(spark, feed, rows[feed]) for feed in feeds)
    ).toArrow()
    assert_tables_equal(job(warehouse, *streams), expected)

    version = warehouse.table(table).version()
    spark_conf = spark.conf.getAll
    (writer,) = version.loads
    assert UUID(writer.removeprefix("stream "))
    job(warehouse, *streams)
    assert (
        warehouse.table(table).version() == version and spark.conf.getAll == spark_conf
    )


def test_responses_are_ingested_exactly_once_after_partial_batch_failure(
    spark, warehouse, tmp_path
):
    responses = [
        ("sales", "daily", body(SALES, {}, {})),
        ("orders", "daily", body(ORDERS, {})),
        ("orders", "daily", "made up to be malformed"),
        ("orders", "backfill", body(ORDERS, {})),
    ]
    for first_id, should_fail in [(1, True), (11, False)]:
        stream = append_to_stream(
            spark,
            tmp_path / "landed",
            RESPONSE_SCHEMA,
            response_rows(responses, first_id),
        )
        with stopping_at(SALES.table if should_fail else "no table"):
            with (
                pytest.raises(StreamingQueryException) if should_fail else nullcontext()
            ):
                jobs.ingest_responses(warehouse, stream)
    stored = [
        rows_of(warehouse.history_table(feed, tagged=True).read(), "response_id")
        for feed in (SALES, ORDERS)
    ]
    assert stored == [[(1,), (1,), (11,), (11,)], [(2,), (12,)]]
    assert rows_of(warehouse.rejected_responses.read(), "response_id") == [(3,), (13,)]
    assert warehouse.history(SALES).columns == SALES.columns


def test_late_sales_update_verdict_and_new_forecast_triggers_recompute(
    spark, warehouse, tmp_path
):
    def write_forecast(lower, upper):
        schema = "subject string, day date, forecast double, confint_lower double, confint_upper double"
        row = {"subject": "cups", "day": date(2022, 1, 1), "forecast": 0}
        warehouse.forecasts.replace(
            create_df(
                spark, schema, [{**row, "confint_lower": lower, "confint_upper": upper}]
            )
        )

    def add_sale_and_monitor(subject, quantity):
        sale = {"subject": subject, "date": "2022-01-01 10:00:00", "quantity": quantity}
        sales = append_to_stream(spark, tmp_path / "sales", SALES.schema, [sale])
        return rows_of(jobs.monitor_forecasts(warehouse, sales), "actual", "verdict")

    write_forecast(2, 4)
    assert add_sale_and_monitor("bags", 3) == [(0, "below")]
    assert add_sale_and_monitor("cups", 4) == [(4, "within")]
    assert add_sale_and_monitor("cups", 1) == [(5, "above")]
    write_forecast(6, 9)
    assert add_sale_and_monitor("cups", -1) == [(5, "below")]
