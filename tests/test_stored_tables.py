from datetime import date
from pathlib import Path

import pytest

from shelfcast.feeds import SALES
from shelfcast.sources import stored
from shelfcast.sources.csv_table import CsvTable
from shelfcast.sources.files import Folder
from shelfcast.sources.stored import (
    LoadId,
    MissingTableError,
    VersionedTable,
    build_day_filter,
)
from shelfcast.sources.warehouse import read_series
from tests.support.awkward import EDGE_CASE_TEXTS, awkward_tables
from tests.support.compare import assert_tables_equal, rows_of
from tests.support.faults import InjectedFailureError, inject_task_failure, stopping_at
from tests.support.tables import create_df

SCHEMA = "key string, amount int"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(
        spark, SCHEMA, [{"key": key, "amount": amount} for key, amount in rows]
    )


def test_unwritten_table_is_empty_with_schema_and_missing_without(warehouse):
    assert rows_of(warehouse.table("declared", SCHEMA).read()) == []
    with pytest.raises(MissingTableError, match="undeclared"):
        warehouse.table("undeclared").read()


def test_table_can_be_overwritten_from_its_own_snapshot(warehouse, pairs):
    table = warehouse.table("totals")
    table.replace(pairs(("a", 1)))
    snapshot_df = table.read()
    table.replace(table.read().selectExpr("key", "amount + 1 AS amount"))
    assert rows_of(table.read()) == [("a", 2)]
    assert rows_of(snapshot_df) == [("a", 1)]


def test_failed_or_interrupted_write_leaves_table_unchanged(warehouse, pairs):
    table = warehouse.table("totals")
    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(inject_task_failure(pairs(("b", 2))))
    with stopping_at("totals"), pytest.raises(InjectedFailureError):
        table.append(pairs(("c", 3)))
    assert rows_of(table.read()) == [("a", 1)]
    assert table.unused_folders() and not any(
        name in table.unused_folders()[0] for name in table.version().folders
    )


def test_append_with_load_id_is_idempotent(warehouse, pairs):
    table = warehouse.table("log")
    for load_id in (
        LoadId("nightly", 0),
        LoadId("nightly", 1),
        LoadId("nightly", 1),
        LoadId("nightly", 0),
        LoadId("by hand"),
    ):
        table.append(pairs((load_id.writer, load_id.mark)), load_id)
    assert rows_of(table.read()) == [("by hand", 0), ("nightly", 0), ("nightly", 1)]


def test_append_rejects_batch_with_missing_column(warehouse, pairs):
    table = warehouse.table("log")
    table.append(pairs(("a", 1)))
    with pytest.raises(Exception, match="amount"):
        table.append(pairs(("b", 2)).drop("amount"))


def test_rows_are_cast_to_declared_schema_on_write(spark, warehouse):
    table = warehouse.table("totals", SCHEMA)
    table.replace(spark.sql("SELECT 7L AS amount, 'a' AS key"))
    assert rows_of(table.read()) == [("a", 7)]


def test_upserts_replace_and_delete_by_key_before_and_after_compaction(
    warehouse, pairs, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_PATCHES", 2)
    table = warehouse.table("totals", keys=["key"])
    table.upsert(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(pairs(("a", 6), (None, 7)), cleared=pairs(("a", 0), ("b", 0)))
    table.upsert(pairs(("a", 8), ("a", 8)))
    expected = [(None, 7), ("a", 8), ("a", 8), ("c", 4)]
    assert rows_of(VersionedTable(table.spark, table.path).read()) == expected

    table.upsert(pairs(("d", 9)))
    assert not table.version().patches
    assert rows_of(table.read()) == [*expected, ("d", 9)]


def test_repeated_upserts_do_not_rewrite_unaffected_month_partitions(spark, warehouse):
    table = warehouse.table(
        "totals", "key int, day date", keys=["key"], dated_by=["day"]
    )
    table.upsert(
        spark.range(4).selectExpr(
            "int(id) AS key", "add_months(DATE '2021-01-15', int(id)) AS day"
        )
    )
    january, _, _, april = table.version().folders
    for day in range(1, 21):
        table.upsert(spark.sql(f"SELECT 1 AS key, DATE '2021-03-{day}' AS day"))
    assert {january, april} < set(table.version().folders) and len(
        table.version().patches
    ) == 3
    actual = rows_of(table.read().selectExpr("key", "month(day)", "day(day)"))
    assert actual == [(0, 1, 15), (1, 3, 20), (2, 3, 15), (3, 4, 15)]
    assert {
        name.rpartition("/")[2] for name in table.unused_folders() if "month" in name
    } == {
        "_day_month=202102",
        "_day_month=202103",
    }


def test_changes_since_version_are_available_unless_table_was_replaced(
    warehouse, pairs
):
    table = warehouse.table("log")
    table.append(pairs(("a", 1)))
    first_version = table.version()
    table.append(pairs(("b", 2)))
    assert list(map(rows_of, table.split_at(first_version, table.version()))) == [
        [("a", 1)],
        [("b", 2)],
    ]
    table.compact()
    assert list(map(rows_of, table.split_at(first_version, table.version()))) == [
        [],
        [("a", 1), ("b", 2)],
    ]
    table.replace(pairs(("b", 2)))
    assert table.split_at(first_version, table.version()) is None


@pytest.mark.parametrize("column", SALES.times)
def test_day_filter_prunes_files_for_other_days(spark, warehouse, column):
    table = warehouse.history_table(SALES)
    for timestamp, count in [
        ("2021-03-01 23:59:59", 1),
        ("2021-03-02", 500),
        (None, 2),
    ]:
        table.append(create_df(spark, SALES, [{column: timestamp}] * count))
    filtered_df = table.read(build_day_filter(column, [date(2021, 3, 1), None]))
    assert filtered_df.columns == SALES.columns and len(filtered_df.collect()) == 3
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.longMetric("numOutputRows").value() == 3


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    # Synthetic edge-case strings, chosen to stress CSV serialization.
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "\r",
        "\n",
        '"',
        "\x00",
        "a\x00b",
        "﻿mark",
        "\t pad \t",
        "long" * 20_000,
    ]
    rows = awkward_tables()[SALES.table] + [
        {"brand": text, "gnumber": text} for text in texts
    ]
    rows += [
        {
            "date": "0001-01-01",
            "lastchangedate": "9999-12-31 23:59:59.999999",
            "spp": 0.1 + 0.2,
        }
    ]
    sales = create_df(spark, SALES, rows).selectExpr("brand", "* EXCEPT (brand)")
    table = CsvTable(spark, str(tmp_path / "sales"), sales.schema.toDDL())
    table.replace(sales)
    assert_tables_equal(table.read(), sales)


def test_csv_replace_rejects_folder_with_unrelated_files(spark, tmp_path, pairs):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="other files"):
        CsvTable(spark, str(tmp_path), SCHEMA).replace(pairs(("a", 1)))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_read_series_reads_plain_csv_and_validates_header(spark, tmp_path):
    path = Path(tmp_path, "series.csv")
    path.write_text("subject,day,sum_sales\nrugs,2021-01-01,3\n")
    assert rows_of(read_series(spark, str(path))) == [("rugs", date(2021, 1, 1), 3)]
    path.write_text("brand,day,sum_sales\nrugs,2021-01-01,3\n")
    with pytest.raises(Exception, match="header"):
        read_series(spark, str(path)).collect()
