"""Tests for ingesting synthetic responses, including deliberately corrupted ones, into a warehouse."""

import logging
from datetime import date
from pathlib import Path

import duckdb
import pytest

from shelfcast.feeds import EVENT_FEEDS, ORDERS, SALES, SETTLEMENT, STOCK, SUPPLIES
from shelfcast.operators.history import ORDERS_VERSIONING, SALES_VERSIONING
from shelfcast.plans import exports
from shelfcast.plans.current import CurrentState
from shelfcast.plans.ingest import append_daily, run_audited_load, backfill, validate
from shelfcast.runtime import JobsFailedError
from shelfcast.sources.inputs import InputTables
from shelfcast.sources.stored import LoadId, build_day_filter
from shelfcast.sources.warehouse import Warehouse
from tests.support.compare import assert_tables_equal, rows_of
from tests.support.faults import stopping_at
from tests.support.tables import body, create_df, responses, write_tables


@pytest.fixture
def seeded(spark, tmp_path):
    """Return a warehouse whose five history tables are each seeded with two identical rows."""
    rows = {
        feed.table: [{"quantity": 1, "rrd_id": 1}] * 2
        for feed in (*EVENT_FEEDS, SETTLEMENT)
    }
    return Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        InputTables(spark, str(write_tables(tmp_path, rows))),
    )


def sample_responses(spark, job):
    return responses(
        spark,
        ("sales", job, body(SALES, {"quantity": 1}, {"quantity": 2})),
        ("orders", job, body(ORDERS, {"quantity": 3})),
        ("orders", job, "<html>"),
        ("stock", job, "[]"),
        ("settlement", job, body(SETTLEMENT, {"rrd_id": 9}, {"rrd_id": 9})),
        ("supplies", "another job", body(SUPPLIES, {"quantity": 4})),
    )


def read_quantities(warehouse, feed):
    return [quantity for (quantity,) in rows_of(warehouse.history(feed), "quantity")]


def test_backfill_merges_replaces_or_skips_each_feed_and_is_idempotent(spark, seeded):
    for _ in range(2):
        report = backfill(seeded, sample_responses(spark, "backfill"))
        assert list(report.actions.values()) == [
            "merged",
            "merged",
            "unchanged",
            "unchanged",
            "replaced",
        ]
        assert [read_quantities(seeded, feed) for feed in EVENT_FEEDS] == [
            [1, 2],
            [1, 3],
            [1, 1],
            [1, 1],
        ]
        assert rows_of(seeded.history(SETTLEMENT), "rrd_id") == [(9,), (9,)]
        assert rows_of(seeded.rejected_responses.read(), "body", "status") == [
            ("<html>", "malformed")
        ]


def test_merge_is_insert_only_until_an_append_may_have_added_duplicates(spark, seeded):
    def merge_sales(*quantities):
        payload = body(SALES, *({"quantity": quantity} for quantity in quantities))
        backfill(
            seeded, responses(spark, ("sales", "backfill", payload))
        ).raise_failures()
        return read_quantities(seeded, SALES), len(
            seeded.history_table(SALES).version().folders
        )

    assert merge_sales(2, None) == ([None, 1, 2], 1)
    assert merge_sales(2, 3, 3, None) == ([None, 1, 2, 3], 2)
    append_daily(
        seeded, responses(spark, ("sales", "daily", body(SALES, {"quantity": 1})))
    )
    assert merge_sales(4) == ([None, 1, 2, 3, 4], 1)


def test_merge_rewrites_only_appended_month_partitions_and_preserves_tags(
    spark, warehouse
):
    def build_responses(job, *months):
        records = (
            {"date": f"2021-{month:02}-05T10:00:00", "quantity": month}
            for month in months
        )
        return responses(spark, ("sales", job, body(SALES, *records)), first_id=7)

    table = warehouse.history_table(SALES, tagged=True)
    backfill(warehouse, build_responses("backfill", 1, 2, 3)).raise_failures()
    january, february, _ = table.version().folders
    append_daily(
        warehouse, build_responses("daily", 3, 3, 4), tagged=True
    ).raise_failures()
    backfill(warehouse, build_responses("backfill", 1, 2, 3, 4, 5)).raise_failures()
    assert (
        table.version().folders[:2] == [january, february]
        and len(table.version().folders) == 5
    )
    assert rows_of(table.read(), "quantity", "response_id") == [
        (1, None),
        (2, None),
        (3, 7),
        (4, 7),
        (5, None),
    ]

    day_df = table.read(build_day_filter("date", [date(2021, 3, 5)]))
    assert len(day_df.collect()) == 1
    assert (
        day_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .longMetric("numFiles")
        .value()
        == 1
    )


def test_missing_history_is_treated_as_empty(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        InputTables(spark, str(tmp_path / "nowhere")),
    )
    backfill(warehouse, sample_responses(spark, "backfill")).raise_failures()
    assert [read_quantities(warehouse, feed) for feed in EVENT_FEEDS] == [
        [1, 2],
        [3],
        [],
        [],
    ]


def test_interrupted_feed_leaves_table_unchanged_and_rerun_completes_load(
    spark, seeded
):
    with stopping_at(SALES.table):
        report = backfill(seeded, sample_responses(spark, "backfill"))
    with pytest.raises(JobsFailedError, match="sales"):
        report.raise_failures()
    assert (read_quantities(seeded, SALES), read_quantities(seeded, ORDERS)) == (
        [1, 1],
        [1, 3],
    )
    backfill(seeded, sample_responses(spark, "backfill")).raise_failures()
    assert (read_quantities(seeded, SALES), read_quantities(seeded, ORDERS)) == (
        [1, 2],
        [1, 3],
    )


def test_unreadable_history_fails_only_its_own_feed(spark, seeded):
    Path(seeded.seed.folder, "sale_history.parquet").write_text("not Parquet")
    report_df = run_audited_load(
        seeded, lambda: backfill(seeded, sample_responses(spark, "backfill"))
    )
    assert rows_of(report_df, "feed", "action", "rows_after")[:2] == [
        ("orders", "merged", 2),
        ("sales", "failed", None),
    ]


def test_daily_append_is_idempotent_only_with_load_id(spark, seeded):
    for load_id in (LoadId("monday"), LoadId("monday"), None):
        report = append_daily(seeded, sample_responses(spark, "daily"), load_id)
    assert read_quantities(seeded, SALES) == [1, 1, 1, 1, 2, 2]
    assert (
        report.actions["stock"] == "skipped"
        and not Path(seeded.path(STOCK.table)).exists()
    )


def test_validation_stores_only_rejected_responses(spark, warehouse):
    assert validate(warehouse, sample_responses(spark, "daily")).count() == 6
    assert rows_of(warehouse.rejected_responses.read(), "body", "reason") == [
        ("<html>", "not one complete JSON array of objects")
    ]


@pytest.mark.parametrize("batch_order", [(0, 1), (1, 0, 1)])
def test_orders_upsert_is_idempotent_and_independent_of_batch_order(
    spark, warehouse, batch_order
):
    def make_row(odid, day, cancelled=False):
        return {
            "odid": odid,
            "lastchangedate": f"2022-01-0{day}",
            "iscancel": cancelled,
            "quantity": day,
        }

    warehouse.history_table(ORDERS).replace(
        create_df(spark, ORDERS, [make_row(1, 5), make_row(2, 5), make_row(None, 1)])
    )
    batches = [
        [make_row(1, 4), make_row(3, 1), make_row(None, 2)],
        [make_row(2, 5, cancelled=True), make_row(3, 2), make_row(1, 5)],
    ]
    state = CurrentState(warehouse, ORDERS_VERSIONING)
    state.rebuild()
    for batch_index in batch_order:
        state.upsert(create_df(spark, ORDERS, batches[batch_index]))
    assert rows_of(
        state.table.read(), "odid", "quantity", "iscancel", "change_kind"
    ) == [
        (1, 5, False, "unchanged"),
        (2, 5, True, "updated"),
        (3, 2, False, "inserted"),
    ]
    assert rows_of(state.keyless.read(), "quantity") == [(1,), (2,)]


def test_interrupted_upsert_preserves_previous_state(spark, warehouse):
    state = CurrentState(warehouse, SALES_VERSIONING)
    state.upsert(
        create_df(
            spark,
            SALES,
            [{"saleid": "S1", "quantity": 1}, {"saleid": "", "quantity": 7}],
        )
    )
    with stopping_at("current_sales"), pytest.raises(JobsFailedError):
        state.upsert(create_df(spark, SALES, [{"saleid": "S1", "quantity": 2}]))
    assert rows_of(state.table.read(), "saleid", "quantity") == [("S1", 1)]


def test_backup_overwrites_previous_backup_and_isolates_table_failures(
    spark, seeded, tmp_path
):
    backup_dir = str(tmp_path / "backup")
    assert exports.back_up(seeded, backup_dir) == {}
    seeded.history_table(ORDERS).replace(create_df(spark, ORDERS, [{"quantity": 5}]))
    Path(seeded.seed.folder, "sale_history.parquet").write_text("not Parquet")
    assert list(exports.back_up(seeded, backup_dir)) == [SALES.table]
    for feed, expected in [(SALES, [1, 1]), (ORDERS, [5]), (STOCK, [1, 1])]:
        for glob in ("*.csv", "**/*.csv"):
            result = duckdb.sql(
                f"SELECT quantity FROM read_csv('{backup_dir}/raw_{feed.table}/{glob}', header = true)"
            )
            assert [quantity for (quantity,) in result.fetchall()] == expected

    restored = Warehouse(spark, str(tmp_path / "restored"))
    assert exports.restore(restored, backup_dir) == {}
    assert [read_quantities(restored, feed) for feed in EVENT_FEEDS] == [
        [1, 1],
        [5],
        [1, 1],
        [1, 1],
    ]


def test_labelled_tables_preserve_rows_and_log_column_name_collisions(seeded, caplog):
    labels = {"quantity": "Штук, `net`.", "brand": "SUBJECT", "odid": "n" * 51}
    with caplog.at_level(logging.WARNING):
        orders_df = exports.publish_labelled(seeded, labels)[ORDERS]
    assert set(orders_df.columns) - set(ORDERS.columns) == {"Штук, `net`."}
    assert_tables_equal(orders_df.toDF(*ORDERS.columns), seeded.history(ORDERS))
    assert "'brand': 'SUBJECT'" in caplog.text
