"""Queries that train, save and inspect models and generate forecasts from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.feeds import SALES
from shelfcast.functions.arrays import array_sum
from shelfcast.functions.columns import aliased_columns
from shelfcast.functions.order_search import Airline
from shelfcast.operators import dashboards, forecasts, models, series
from shelfcast.operators.forecasts import FORECAST_VALUES
from shelfcast.period import Period
from shelfcast.plans import forecasting, refresh
from shelfcast.queries.defaults import (
    DASHBOARD_SUBJECTS,
    FEATURED_SUBJECT,
    FETCH_DATE,
    PERIOD,
    TRAINING_DATE,
)
from shelfcast.queries.mart import subject_history, training_series
from shelfcast.runtime import stage
from shelfcast.sources.inputs import InputTables
from shelfcast.sources.warehouse import Warehouse

_TRAINING_SPAN = ["min_train_date", "max_train_date"]
_ORDERS = ["p", "q", "sp", "sq"]


class TrainingRun(NamedTuple):
    """A run that trains models on data through ``cutoff`` and saves them under ``calc_date``."""

    calc_date: date
    cutoff: date
    subjects: Sequence[str] | None = None


# Three monthly runs (one backfilled out of order), plus a rerun of one month for two subjects.
MONTHLY_RUNS = (
    TrainingRun(date(2022, 1, 1), date(2021, 12, 30)),
    TrainingRun(date(2022, 2, 1), date(2022, 1, 31)),
    TrainingRun(date(2021, 12, 1), date(2021, 11, 30)),
    TrainingRun(date(2022, 1, 1), date(2021, 12, 31), ("kettles", "aprons")),
)


def full_refresh(
    spark: SparkSession, data_dir: str, run_date: date = FETCH_DATE
) -> DataFrame:
    """Run the full pipeline from landed responses to stored forecasts and return a summary per subject."""
    inputs = InputTables(spark, data_dir)
    return refresh.full_refresh(
        Warehouse.temporary(inputs), inputs.responses(), run_date
    )


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal ARIMA model per subject by stepwise search, save the model set, and return its summary."""
    saved_models = _build_trained_warehouse(spark, data_dir).models.load()
    return saved_models.select(
        "subject",
        "calc_date",
        *_TRAINING_SPAN,
        "n_days",
        "baseline_mse",
        "status",
        *_ORDERS,
        "aic",
        "sigma2",
    )


def train_from_csv(
    spark: SparkSession,
    data_dir: str,
    subjects: Sequence[str] = ("kettles", "aprons", "lanterns", "sundials"),
) -> DataFrame:
    """Save the series as CSV and train models for the given subjects using only those files."""
    warehouse = Warehouse.temporary(InputTables(spark, data_dir))
    saved_models = forecasting.train(
        warehouse, training_series(spark, data_dir), TRAINING_DATE, subjects=subjects
    )
    return models.summarize_models(saved_models).select(
        "subject",
        "status",
        *_TRAINING_SPAN,
        "n_days",
        "units",
        "baseline_mse",
        *_ORDERS,
        "sigma2",
    )


def model_search_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ARIMA order evaluated for each subject, with its AIC and whether it was selected."""
    return models.explode_search_trials(
        _build_trained_warehouse(spark, data_dir).models.load()
    )


def model_versions(
    spark: SparkSession, data_dir: str, runs: Sequence[TrainingRun] = MONTHLY_RUNS
) -> DataFrame:
    """Save a baseline model set for each run in order, then summarize the retained sets using only the model store."""
    model_store = Warehouse.temporary(InputTables(spark, data_dir)).models
    packed_series = _load_packed_series(spark, data_dir)
    for run in runs:
        training_data = series.truncate_after(
            series.filter_by_subjects(packed_series, run.subjects), run.cutoff
        )
        model_store.save(models.build_baseline_models(training_data), run.calc_date)
    summary_columns = ["calc_date", "subject", *_TRAINING_SPAN, "sigma2"]
    next_day_forecasts = forecasts.forecast_days(
        forecasts.compute_forecast_paths(model_store.load_all(), 1),
        *summary_columns,
        "is_latest",
    )
    return next_day_forecasts.selectExpr(
        *summary_columns, "forecast AS next_day_forecast", "is_latest"
    )


def forecast_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models, then load the latest set and store 30-day forecasts with 95% prediction intervals."""
    return forecasting.make_forecasts(_build_trained_warehouse(spark, data_dir)).days


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's actual units, fitted values and unclipped forecast on one timeline."""
    return forecasts.build_forecast_timeline(
        _build_trained_warehouse(spark, data_dir).models.load()
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 30 days and compare actuals with forecasts from the selected models and the baseline."""
    return forecasts.backtest(_load_packed_series(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's holdout error, improvement over the baseline and prediction interval coverage."""
    return forecasts.compute_accuracy_metrics(forecast_backtest(spark, data_dir))


def season_comparison(
    spark: SparkSession, data_dir: str, seasonal_periods: Sequence[int] = (7, 12)
) -> DataFrame:
    """Compare each subject's holdout error by seasonal period (7 and 12 days by default) to choose one for training."""
    return forecasts.compare_seasonal_periods(
        _load_packed_series(spark, data_dir), seasonal_periods
    )


def forecast_fixed_order(
    spark: SparkSession, data_dir: str, cutoff: date = PERIOD.last
) -> DataFrame:
    """Compute a fast 30-day forecast per subject using the seasonal baseline, which has no coefficients to fit."""
    return forecasts.forecast(
        models.build_baseline_models(
            series.truncate_after(_load_packed_series(spark, data_dir), cutoff)
        )
    )


def forecast_wide_table(
    spark: SparkSession, data_dir: str, subjects: Sequence[str] = DASHBOARD_SUBJECTS
) -> DataFrame:
    """Store the baseline forecasts in wide format for dashboards: one row per day and three columns per subject."""
    warehouse = Warehouse.temporary(InputTables(spark, data_dir))
    return forecasting.store_wide_forecasts(
        warehouse, forecast_fixed_order(spark, data_dir), subjects
    )


def subject_forecast(
    spark: SparkSession, data_dir: str, subject: str = FEATURED_SUBJECT
) -> DataFrame:
    """Read one subject's baseline forecast and prediction interval by column name from the stored wide table."""
    return dashboards.extract_subject_forecast(
        forecast_wide_table(spark, data_dir, [subject]), subject
    )


def dashboard_history_forecast(
    spark: SparkSession,
    data_dir: str,
    subject: str = FEATURED_SUBJECT,
    cutoff: date = date(2022, 1, 21),
) -> DataFrame:
    """Join one subject's daily units and mean payout with a stored forecast that is older than the mart."""
    warehouse = Warehouse.temporary(InputTables(spark, data_dir))
    history = stage(subject_history(spark, data_dir))
    subject_series = series.pack(
        series.filter_by_subjects(history, [subject]),
        period=series.get_shared_span(history),
    )
    stored_forecasts = forecasting.make_forecasts(
        warehouse, models.fit_models(series.truncate_after(subject_series, cutoff))
    ).days
    return dashboards.join_history_with_forecast(history, stored_forecasts, subject)


def fit_article_models(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return the two best-fit moving-average coefficients for each article's daily units, or null if the fit failed."""
    search = Airline()
    fitted_models = forecasting.train_article_models(
        InputTables(spark, data_dir).history(SALES), period, search
    )
    return fitted_models.filter("status IN ('ok', 'failed')").select(
        forecasting.ARTICLE,
        *aliased_columns(
            units=array_sum("units", zero="0L"),
            baseline_mse="baseline_mse",
            theta=models.error_weight_sql(1),
            seasonal_theta=models.error_weight_sql(search.period),
            mse="sigma2",
        ),
    )


def forecast_by_article(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Train models and store 30-day forecasts per article instead of per subject."""
    stored_forecasts = forecasting.forecast_articles(
        Warehouse.temporary(InputTables(spark, data_dir)), period
    )
    return stored_forecasts.select(
        forecasting.ARTICLE, "day", "baseline_mse", "sigma2", *FORECAST_VALUES
    )


def _load_packed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.pack(subject_history(spark, data_dir))


def _build_trained_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(InputTables(spark, data_dir))
    forecasting.train(warehouse, subject_history(spark, data_dir), TRAINING_DATE)
    return warehouse
