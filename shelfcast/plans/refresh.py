"""End-to-end pipeline from landed responses to stored forecasts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfcast.functions.columns import aliased_columns
from shelfcast.functions.frames import union_all
from shelfcast.functions.order_search import Search, Stepwise
from shelfcast.operators.forecasts import HORIZON_DAYS
from shelfcast.operators.mart import CLASSIC_RULES, MartRules, aggregate_by_subject_day
from shelfcast.period import HISTORY_START, Period
from shelfcast.plans import forecasting
from shelfcast.plans.ingest import backfill
from shelfcast.plans.mart import refresh_mart
from shelfcast.sources.stored import LoadId
from shelfcast.sources.warehouse import Warehouse


def full_refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    run_date: date,
    *,
    first_day: date = HISTORY_START,
    rules: MartRules = CLASSIC_RULES,
    search: Search = Stepwise(),
    horizon: int = HORIZON_DAYS,
    store: bool = True,
    train: bool = True,
    run_name: str | None = None,
) -> DataFrame:
    """Backfill, then refresh the mart, series, models and forecasts with data through the day before ``run_date``.

    Each stage commits the run name with its output, so an interrupted run resumes after its last committed
    stage. ``run_name`` defaults to the run date and settings; pass a different one to reprocess a completed day.
    If ``train`` is false, the latest saved models are used. If ``store`` is false, ``warehouse`` is not modified.
    Returns one summary row per subject.
    """
    load = LoadId(
        "full refresh",
        run_name
        or f"{run_date} from {first_day}, {rules}, {search}, {horizon=}, {train=}",
    )
    target = warehouse if store else Warehouse.temporary(warehouse)
    if not target.mart.holds(load):
        backfill(target, responses, load).raise_failures()
        refresh_mart(
            target, Period(first_day, run_date - timedelta(days=1)), rules, load=load
        )
    if not target.series.holds(load):
        forecasting.save_training_series(
            aggregate_by_subject_day(target.mart.read()), target.series, load=load
        )
    if train and not target.models.table(run_date).holds(load):
        forecasting.train(
            target, target.series.read(), run_date, search=search, load=load
        )
    models = target.models.load(run_date) if train else warehouse.models.load()
    if not target.forecasts.holds(load):
        forecasting.make_forecasts(target, models, horizon, load=load)
    return _build_refresh_summary(target, models)


def _build_refresh_summary(warehouse: Warehouse, models: DataFrame) -> DataFrame:
    stage_outputs = [
        warehouse.mart.read().select("subject", lit(True).alias("in_mart")),
        warehouse.series.read(),
        warehouse.forecasts.read().select("subject", "forecast"),
    ]
    aggregations = aliased_columns(
        mart_rows="count(in_mart)",
        n_days="count(day)",
        last_day="max(day)",
        units="sum(sum_sales)",
        forecast_days="count(forecast)",
        forecast_units="sum(forecast)",
    )
    totals = (
        union_all(stage_outputs)
        .groupBy("subject")
        .agg(*aggregations)
        .filter("n_days > 0")
    )
    return totals.join(models.select("subject", "status"), "subject", "left").select(
        "subject",
        "mart_rows",
        "n_days",
        "last_day",
        "units",
        "status",
        "forecast_days",
        "forecast_units",
    )
