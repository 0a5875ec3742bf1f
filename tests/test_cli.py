"""End-to-end CLI tests against a file-backed mock API."""

import json

import pytest
from shelfcast.cli import main
from shelfcast.feeds import FEEDS, SALES, SETTLEMENT
from tests.support.compare import rows_of
from tests.support.tables import body


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


@pytest.fixture
def fetched(spark, tmp_path):
    def fetch(job):
        product = {"supplierarticle": "A", "techsize": "0", "subject": "cups"}
        records = [
            {
                **product,
                "date": f"2021-01-{day:02}T10:00:00",
                "quantity": 1 + day * day % 5,
                "odid": day,
            }
            for day in range(1, 32)
        ]
        for feed in FEEDS:
            (tmp_path / f"{feed.name}.json").write_text(body(feed, *records))
        urls_path = tmp_path / "urls.json"
        urls_path.write_text(
            json.dumps(
                {feed.name: (tmp_path / f"{feed.name}.json").as_uri() for feed in FEEDS}
            )
        )
        assert (
            main(
                [
                    "fetch",
                    job,
                    "--urls",
                    str(urls_path),
                    "--responses",
                    str(tmp_path / job),
                ]
            )
            == 0
        )
        return tmp_path / job

    return fetch


def test_pipeline_from_fetch_to_dashboard(
    spark, warehouse, tmp_path, run, fetched, capsys
):
    assert run("backfill", "--responses", fetched("backfill")) == 0
    assert "sales: merged; 31 records" in capsys.readouterr().out
    assert run("mart", "--last-day", "2021-01-30") == 0
    assert run("train", "--no-train", "--series-folder", tmp_path / "series") == 0
    assert run("forecast") == 1
    assert (
        run(
            "train",
            "--from-csv",
            tmp_path / "series",
            "--run-date",
            "2021-02-01",
            "--max-order",
            1,
        )
        == 0
    )
    assert "fit_seconds" in capsys.readouterr().out
    assert run("forecast", "--no-store") == 0 and not warehouse.forecasts.exists()
    assert (
        run("forecast", "--model-set", "2021-02-01", "--horizon", 7, "--wide", "cups")
        == 0
    )
    assert warehouse.wide_forecasts.read().count() == 7
    assert run("subject-matrix", "cups", "bags") == 0
    assert run("subject-outlook", "cups", "--output", tmp_path / "outlook") == 0
    outlook_df = spark.read.parquet(str(tmp_path / "outlook"))
    assert rows_of(outlook_df.selectExpr("count(sum_sales)", "count(forecast)")) == [
        (30, 7)
    ]


def test_fetch_with_broken_url_lands_other_feeds_and_exits_nonzero(
    spark, tmp_path, fetched, capsys
):
    fetched("daily")
    urls = json.loads((tmp_path / "urls.json").read_text()) | {
        "stock": (tmp_path / "nowhere").as_uri()
    }
    (tmp_path / "urls.json").write_text(json.dumps(urls))
    assert (
        main(
            [
                "fetch",
                "daily",
                "--urls",
                str(tmp_path / "urls.json"),
                "--responses",
                str(tmp_path / "again"),
            ]
        )
        == 1
    )
    assert (
        "outage" in capsys.readouterr().out
        and spark.read.parquet(str(tmp_path / "again")).count() == 5
    )


def test_fetch_settlement_paginates_to_last_page(warehouse, tmp_path, run):
    for cursor, page in {
        0: [{"rrd_id": 1}, {"rrd_id": 4}],
        4: [{"rrd_id": 6}],
        6: [],
    }.items():
        (tmp_path / f"2021-01-03-{cursor}-2").write_text(json.dumps(page))
    (tmp_path / "urls.json").write_text(
        json.dumps({"settlement": tmp_path.as_uri() + "/{date_to}-{cursor}-{limit}"})
    )
    path_args = "--urls", tmp_path / "urls.json", "--responses", tmp_path / "pages"
    assert (
        run(
            "fetch-settlement",
            *path_args,
            "--last-day",
            "2021-01-03",
            "--page-limit",
            2,
        )
        == 0
    )
    assert (
        run(
            "fetch-settlement",
            *path_args,
            "--last-day",
            "2021-01-04",
            "--page-limit",
            2,
        )
        == 1
    )
    assert rows_of(warehouse.history(SETTLEMENT), "rrd_id") == [(1,), (4,), (6,)]


def test_refresh_runs_full_pipeline(warehouse, run, fetched):
    assert (
        run(
            "refresh",
            "--responses",
            fetched("backfill"),
            "--run-date",
            "2021-02-01",
            "--season",
            7,
        )
        == 0
    )
    assert run("forecast-articles", "--last-day", "2021-01-31") == 0
    assert (
        warehouse.forecasts.read().count()
        == warehouse.table("article_forecasts").read().count()
        == 30
    )


def test_daily_load_and_maintenance_commands(warehouse, tmp_path, run, fetched):
    landing_dir = fetched("daily")
    assert run("validate", "--responses", landing_dir) == 0
    for _ in range(2):
        assert run("append", "--responses", landing_dir, "--load-name", "monday") == 0
        assert run("stream", "responses", "--landing", landing_dir) == 0
    assert run("stream", "order-matches", "--landing", landing_dir) == 1
    assert run("compact", "sales") == 0
    assert rows_of(
        warehouse.history_table(SALES, tagged=True)
        .read()
        .selectExpr("count(*)", "count(date_from)")
    ) == [(62, 31)]
    assert run("upsert", "orders", "--responses", landing_dir) == 0
    assert warehouse.table("current_orders").read().count() == 31
    assert (
        run("backup", "--backup", tmp_path / "backup")
        == run("restore", "--backup", tmp_path / "backup")
        == 0
    )
    (tmp_path / "labels.json").write_text('{"odid": "Строка заказа"}', encoding="utf-8")
    assert run("relabel", "--labels", tmp_path / "labels.json") == 0
    assert "Строка заказа" in warehouse.table("labelled_sale_history").read().columns
