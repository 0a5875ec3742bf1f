from datetime import date, timedelta
from pathlib import Path

import pytest

from shelfcast.feeds import SALES
from shelfcast.functions.order_search import Stepwise
from shelfcast.plans.refresh import full_refresh
from shelfcast.runtime import JobsFailedError
from shelfcast.sources.stored import MissingTableError
from tests.support.compare import assert_tables_equal, rows_of
from tests.support.faults import InjectedFailureError, stopping_at
from tests.support.tables import body, responses

RUN_DATE = date(2021, 2, 1)


@pytest.fixture
def refresh(spark, warehouse):
    def run(days=31, **options):
        product = {"supplierarticle": "A", "techsize": "0", "subject": "cups"}
        sales = [
            {**product, "date": f"2021-01-{n:02}T10:00:00", "quantity": 1 + n * n % 5}
            for n in range(1, days + 1)
        ]
        responses_df = responses(spark, ("sales", "backfill", body(SALES, *sales)))
        run_date = date(2021, 1, days) + timedelta(days=1)
        return full_refresh(
            warehouse, responses_df, run_date, search=Stepwise(max_order=1), **options
        )

    return run


def test_refresh_resumes_after_failure_at_each_stage_without_reprocessing(
    warehouse, refresh
):
    expected = refresh(store=False).toArrow()
    assert rows_of(expected, "subject", "n_days", "status", "forecast_days") == [
        ("cups", 31, "ok", 30)
    ]
    assert not Path(warehouse.root).exists()

    for table in (SALES.table, "daily_mart", "training_series", "models", "forecasts"):
        with stopping_at(table), pytest.raises((InjectedFailureError, JobsFailedError)):
            refresh()
    assert_tables_equal(refresh(), expected)
    versioned_tables = [
        warehouse.history_table(SALES),
        warehouse.mart,
        warehouse.forecasts,
    ]
    assert [table.version().number for table in versioned_tables] == [1] * 3
    assert not list(Path(warehouse.root).rglob("_superseded"))


def test_refresh_without_training_uses_latest_saved_models(warehouse, refresh):
    with pytest.raises(MissingTableError, match="train one first"):
        refresh(train=False)
    refresh()
    assert rows_of(refresh(train=False, horizon=3), "forecast_days") == [(3,)]
    assert not warehouse.models.table(RUN_DATE).unused_folders()
    assert rows_of(refresh(), "forecast_days") == [(30,)]


def test_incremental_refresh_patches_mart_and_matches_full_rebuild(warehouse, refresh):
    expected = refresh(store=False).toArrow()
    refresh(days=30)
    assert_tables_equal(refresh(), expected)
    assert warehouse.mart.version().origin == len(warehouse.mart.version().patches) == 1
