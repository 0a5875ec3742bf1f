"""Build and store training series, models and forecasts from the mart."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfcast.feeds import SALES
from shelfcast.functions.columns import aliased_columns
from shelfcast.functions.order_search import Search, Stepwise
from shelfcast.operators import daily, series
from shelfcast.operators.dashboards import wide_forecasts
from shelfcast.operators.forecasts import (
    HORIZON_DAYS,
    forecast_days,
    compute_forecast_paths,
)
from shelfcast.operators.models import fit_models
from shelfcast.period import Period, day_literal
from shelfcast.runtime import checkpoint
from shelfcast.sources.csv_table import CsvTable
from shelfcast.sources.stored import LoadId, VersionedTable
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ARTICLE = "supplierarticle"
# There are many articles, and their sales are too low to benefit from higher model orders or the exact likelihood.
ARTICLE_SEARCH = Stepwise(max_order=1, exact=False)

# Maximum number of examples to log alongside the totals. The results contain the full lists.
_EXAMPLES_IN_LOG = 5


class Forecasts(NamedTuple):
    """Daily forecasts in ``days``, and each series that could not be forecast, with its ``error``, in ``failures``."""

    days: DataFrame
    failures: DataFrame


def save_training_series(
    daily_totals: DataFrame,
    table: CsvTable,
    subjects: Sequence[str] | None = None,
    load: LoadId | None = None,
) -> DataFrame:
    """Write the gap-filled daily series for ``subjects`` (all by default), and return the stored table."""
    table.replace(
        series.unpack(series.pack(series.filter_by_subjects(daily_totals, subjects))),
        load,
    )
    return table.read()


def train(
    warehouse: Warehouse,
    daily_series: DataFrame,
    run_date: date,
    *,
    subjects: Sequence[str] | None = None,
    search: Search = Stepwise(),
    save: bool = True,
    load: LoadId | None = None,
) -> DataFrame:
    """Fit one model per subject and, if ``save`` is set, store the models under ``run_date``.

    ``daily_series`` has ``subject``, ``day`` and ``sum_sales`` and need not be sorted. The full input determines the
    training date range, even when ``subjects`` selects a subset. Every subject gets a row with its status and fit time.
    """
    packed = series.pack(
        daily_series.groupBy("subject", "day").agg(
            F.sum("sum_sales").alias("sum_sales")
        )
    )
    models = fit_models(
        packed if subjects is None else series.reindex_by_subjects(packed, subjects),
        search=search,
    )
    if save:
        warehouse.models.save(models, run_date, load)
        models = warehouse.models.load(run_date)
    else:
        models = checkpoint(models.withColumn("calc_date", expr(day_literal(run_date))))
    _log_fit_summary(models)
    return models


def make_forecasts(
    warehouse: Warehouse,
    models: DataFrame | None = None,
    horizon: int = HORIZON_DAYS,
    *,
    store: bool = True,
    load: LoadId | None = None,
) -> Forecasts:
    """Generate forecasts from ``models`` (the latest saved set by default). A failed subject does not block the others.

    If ``store`` is set, the results overwrite the ``forecasts`` and ``forecast_failures`` tables.
    """
    forecast_paths = checkpoint(
        compute_forecast_paths(
            warehouse.models.load() if models is None else models, horizon
        )
    )
    failures = _quarantine_failures(
        forecast_paths,
        "subject",
        warehouse.table("forecast_failures") if store else None,
    )
    daily_forecasts = forecast_days(forecast_paths, "subject")
    if store:
        warehouse.forecasts.replace(daily_forecasts, load)
        daily_forecasts = warehouse.forecasts.read()
    return Forecasts(daily_forecasts, failures)


def store_wide_forecasts(
    warehouse: Warehouse, forecasts: DataFrame, subjects: Sequence[str]
) -> DataFrame:
    """Overwrite the wide-format forecast table used by dashboards, and return it."""
    warehouse.wide_forecasts.replace(wide_forecasts(forecasts, subjects))
    return warehouse.wide_forecasts.read()


def train_article_models(
    sales: DataFrame, period: Period, search: Search = ARTICLE_SEARCH
) -> DataFrame:
    """Fit one model per article with sales in ``period``, using its sales lines rather than the mart."""
    return fit_models(
        series.pack(daily.aggregate_daily_units(sales, ARTICLE), ARTICLE, period),
        ARTICLE,
        search,
    )


def forecast_articles(
    warehouse: Warehouse,
    period: Period,
    horizon: int = HORIZON_DAYS,
    search: Search = ARTICLE_SEARCH,
) -> DataFrame:
    """Train and forecast per article, overwrite ``article_forecasts``, and quarantine any failures."""
    models = train_article_models(warehouse.history(SALES), period, search)
    forecast_paths = checkpoint(compute_forecast_paths(models, horizon))
    _quarantine_failures(
        forecast_paths, ARTICLE, warehouse.table("article_forecast_failures")
    )
    table = warehouse.table("article_forecasts")
    table.replace(forecast_days(forecast_paths, ARTICLE, "baseline_mse", "sigma2"))
    return table.read()


def _log_fit_summary(models: DataFrame) -> None:
    """Log subject counts by status and the total time for successful fits. Per-subject details are in ``models``."""
    metrics = aliased_columns(
        subjects="count(*)",
        seconds="sum(fit_seconds)",
        example="min(struct(subject, error))",
    )
    for status, n_subjects, fit_seconds, example in sorted(
        models.groupBy("status").agg(*metrics).collect()
    ):
        if status == "ok":
            log.info("Fitted %d subjects in %.2f s", n_subjects, fit_seconds)
        else:
            log.warning(
                "No model for %d subjects, such as %r: %s",
                n_subjects,
                example.subject,
                example.error or status,
            )


def _quarantine_failures(
    forecast_paths: DataFrame, key: str, table: VersionedTable | None
) -> DataFrame:
    """Return the series that could not be forecast, log a summary, and overwrite ``table`` with them if it is given."""
    failures = forecast_paths.filter("error IS NOT NULL").select(key, "error")
    if n_failures := failures.count():
        log.warning("%d series have no forecast; the first of them follow", n_failures)
        for name, error in failures.orderBy(key).take(_EXAMPLES_IN_LOG):
            log.warning("No forecast for %r: %s", name, error)
    if table and (n_failures or table.exists()):
        table.replace(failures)
    return failures
