"""Tests for the model-fitting queries, using exact SQL references where possible and brute force or holdouts otherwise."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from shelfcast.queries import forecasting
from shelfcast.queries.forecasting_sql import (
    ARTICLE_SERIES_STATS,
    REFRESHED_SERIES_STATS,
    SUBJECT_SERIES_STATS,
    baseline_forecast_sql,
)
from shelfcast.queries.mart_sql import SUBJECT_DAYS, TRAINING_SERIES
from tests.support.compare import assert_tables_equal

ARIMA_ORDER_COLUMNS = ["p", "q", "sp", "sq"]
# Below this many units in 30 days, sales are too noisy to validate a forecast against.
MIN_RECENT_UNITS = 500


def parametrize_query(query):
    return pytest.mark.parametrize("query", [query])


def assert_columns_match(actual, expected, *columns):
    assert_tables_equal(actual.select(columns), expected.select(columns))


def get_modelled_series(tables, stats_sql=SUBJECT_SERIES_STATS) -> pd.DataFrame:
    return tables.sql(f"FROM ({stats_sql}) WHERE status = 'ok'").to_pandas()


def assert_valid_forecasts(
    forecasts: pd.DataFrame, key: str, train_end_dates: dict, *, clipped: bool = True
):
    """Assert that each series has a forecast for the next 30 days, centred in a confidence interval that never narrows."""
    assert set(forecasts[key]) == set(train_end_dates)
    for name, series in forecasts.sort_values("day").groupby(key):
        assert list(series.day) == [
            train_end_dates[name] + timedelta(days=step) for step in range(1, 31)
        ]
        midpoint = (series.confint_lower + series.confint_upper) / 2
        width = series.confint_upper - series.confint_lower
        assert np.allclose(
            series.forecast, midpoint.clip(lower=0) if clipped else midpoint
        )
        assert (
            np.isfinite(width).all()
            and width.iloc[0] > 0
            and (np.diff(width) >= -1e-9).all()
        )


def assert_plausible_total(forecast_units: float, stats: pd.DataFrame):
    recent_units = sum(int(sum(sold[-30:])) for sold in stats.sold)
    assert (
        recent_units < MIN_RECENT_UNITS
        or recent_units / 2 <= forecast_units <= recent_units * 2
    )


def assert_valid_fits(models: pd.DataFrame, median_share: float):
    fitted = models[models.status == "ok"]
    assert (
        models.drop(fitted.index)[[*ARIMA_ORDER_COLUMNS, "sigma2"]]
        .isna()
        .all(axis=None)
    )
    assert fitted[ARIMA_ORDER_COLUMNS].isin(range(6)).all(axis=None)
    mse_ratio = fitted.sigma2 / fitted.baseline_mse
    assert mse_ratio.between(0, 1 + 1e-9, inclusive="right").all()
    assert mse_ratio.empty or mse_ratio.median() <= median_share


@parametrize_query(forecasting.train_models)
def test_models_match_series_stats_and_beat_baseline(tables, query):
    models = tables.result(query)
    stat_columns = [
        "subject",
        "min_train_date",
        "max_train_date",
        "n_days",
        "baseline_mse",
        "status",
    ]
    assert_columns_match(models, tables.sql(SUBJECT_SERIES_STATS), *stat_columns)
    assert set(models["calc_date"].to_pylist()) <= {date(2022, 2, 1)}
    assert_valid_fits(models.to_pandas(), median_share=0.6)


@parametrize_query(forecasting.train_from_csv)
def test_training_from_csv_matches_direct_training(tables, query):
    csv_models = tables.result(query).to_pandas()
    direct_models = tables.result(forecasting.train_models).to_pandas()
    assert sorted(csv_models.subject) == ["aprons", "kettles", "lanterns", "sundials"]
    unmatched = csv_models[~csv_models.subject.isin(direct_models.subject)]
    assert (unmatched.status == "no_data").all() and (
        unmatched[["n_days", "units"]] == 0
    ).all(axis=None)
    assert set(csv_models.max_train_date.dropna()) == set(direct_models.max_train_date)
    joined = csv_models.merge(direct_models, on="subject", suffixes=("", "_direct"))
    assert np.allclose(joined.sigma2, joined.sigma2_direct, equal_nan=True)
    assert_valid_fits(csv_models, median_share=0.7)


@parametrize_query(forecasting.model_search_trace)
def test_search_starts_at_zero_order_and_stops_at_local_optimum(tables, query):
    trace = tables.result(query).to_pandas().sort_values("trial")
    assert set(trace.subject) == set(get_modelled_series(tables).subject)
    for _, trials in trace.groupby("subject"):
        tried_orders = list(
            trials[ARIMA_ORDER_COLUMNS].itertuples(index=False, name=None)
        )
        assert list(trials.trial) == list(range(1, len(set(tried_orders)) + 1))
        assert tried_orders[0] == (0, 0, 0, 0) and np.isfinite(trials.aic.iloc[0])
        assert list(trials.index[trials.chosen]) == [trials.aic.idxmin()]
        best_order = trials[trials.chosen][ARIMA_ORDER_COLUMNS].to_numpy()[0]
        neighbours = [
            best_order + step * direction
            for step in np.eye(4, dtype=int)
            for direction in (1, -1)
        ]
        assert {
            tuple(order)
            for order in neighbours
            if order.min() >= 0 and order.max() <= 5
        } <= set(tried_orders)


@parametrize_query(forecasting.forecast_sales)
def test_forecasts_extend_each_modelled_series(tables, query):
    forecasts = tables.result(query).to_pandas()
    stats = get_modelled_series(tables)
    assert_valid_forecasts(
        forecasts, "subject", dict(zip(stats.subject, stats.max_train_date))
    )
    assert_plausible_total(forecasts.forecast.sum(), stats)
    first_step = forecasts[forecasts.step == 1].merge(stats, on="subject")
    assert (
        first_step.confint_upper - first_step.confint_lower
        <= 3.92 * np.sqrt(first_step.baseline_mse)
    ).all()


@parametrize_query(forecasting.forecast_timeline)
def test_timeline_contains_actuals_fitted_values_and_unclipped_forecast(tables, query):
    timeline = tables.result(query).to_pandas().sort_values("day")
    stats = get_modelled_series(tables)
    history = timeline[timeline.phase == "history"]
    forecasts = timeline[timeline.phase == "forecast"]
    assert_valid_forecasts(
        forecasts,
        "subject",
        dict(zip(stats.subject, stats.max_train_date)),
        clipped=False,
    )
    assert history.forecast.isna().all() and forecasts[["actual", "fitted"]].isna().all(
        axis=None
    )
    variances = (
        tables.result(forecasting.train_models).to_pandas().set_index("subject").sigma2
    )
    mse_ratios = []
    for series in stats.itertuples():
        subject_history = history[history.subject == series.subject]
        assert list(subject_history.actual) == list(series.sold)
        assert list(subject_history.fitted.isna()) == [
            position < 13 for position in range(series.n_days)
        ]
        # Early predictions are based on few observations, so their squared error exceeds the model's variance.
        mse = ((subject_history.actual - subject_history.fitted) ** 2).mean()
        assert mse >= variances[series.subject] * (1 - 1e-9)
        mse_ratios.append(mse / series.baseline_mse)
    assert not mse_ratios or 0.1 <= np.median(mse_ratios) <= 0.7


@parametrize_query(forecasting.forecast_backtest)
def test_selected_models_beat_baseline_on_holdout(tables, query):
    backtest = tables.result(query).to_pandas()
    cutoff = max(
        tables.sql(TRAINING_SERIES)["day"].to_pylist(), default=date.today()
    ) - timedelta(days=30)
    expected = tables.sql(f"""
        SELECT subject, day, sum_sales AS actual, forecast AS baseline
        FROM ({baseline_forecast_sql(str(cutoff))}) JOIN ({TRAINING_SERIES}) USING (subject, day)
        WHERE confint_lower < confint_upper
    """)
    assert_columns_match(tables.result(query), expected, *expected.column_names)
    assert_valid_forecasts(backtest, "subject", dict.fromkeys(backtest.subject, cutoff))
    if backtest.actual.sum() >= MIN_RECENT_UNITS:
        assert (backtest.forecast - backtest.actual).abs().sum() <= (
            backtest.baseline - backtest.actual
        ).abs().sum()
        assert (
            backtest.actual.between(
                backtest.confint_lower, backtest.confint_upper
            ).mean()
            >= 0.75
        )


@parametrize_query(forecasting.forecast_accuracy)
def test_accuracy_metrics_match_backtest(tables, query):
    scores = tables.result(query).to_pandas().set_index("subject")
    backtest = tables.result(forecasting.forecast_backtest).to_pandas()
    assert set(scores.index) == set(backtest.subject)
    for subject, group in backtest.groupby("subject"):
        covered = group.actual.between(group.confint_lower, group.confint_upper)
        assert scores.mean_absolute_error[subject] == pytest.approx(
            (group.forecast - group.actual).abs().mean()
        )
        assert scores.coverage[subject] == pytest.approx(covered.mean())


@parametrize_query(forecasting.season_comparison)
def test_seasonal_period_with_lowest_mae_is_flagged_best(tables, query):
    seasons = tables.result(query).to_pandas()
    default_mae = (
        tables.result(forecasting.forecast_accuracy)
        .to_pandas()
        .set_index("subject")
        .mean_absolute_error
    )
    assert dict(
        seasons[seasons.season_days == 12].set_index("subject").mean_absolute_error
    ) == pytest.approx(dict(default_mae))
    for _, scores in seasons.groupby("subject"):
        assert list(scores[scores.is_best].mean_absolute_error) == [
            scores.mean_absolute_error.min()
        ]


@parametrize_query(forecasting.dashboard_history_forecast)
def test_dashboard_joins_history_with_earlier_forecast(tables, query):
    dashboard = tables.result(query)
    history = tables.sql(
        f"SELECT * EXCLUDE (subject) FROM ({SUBJECT_DAYS}) WHERE subject = 'kettles'"
    )
    assert_columns_match(
        dashboard.filter(dashboard["sum_sales"].is_valid()),
        history,
        *history.column_names,
    )
    dashboard_df = dashboard.to_pandas().assign(subject="kettles")
    assert dashboard_df.day.is_unique
    train_end_dates = {"kettles": date(2022, 1, 21)} if history.num_rows else {}
    assert_valid_forecasts(
        dashboard_df.dropna(subset="forecast"), "subject", train_end_dates
    )


@parametrize_query(forecasting.fit_article_models)
def test_article_coefficients_are_no_worse_than_grid_search(tables, query):
    stats = tables.sql(f"FROM ({ARTICLE_SERIES_STATS}) WHERE status = 'ok'")
    assert_columns_match(
        tables.result(query), stats, "supplierarticle", "units", "baseline_mse"
    )
    sales_by_article = dict(
        zip(stats["supplierarticle"].to_pylist(), stats["sold"].to_pylist())
    )
    grid = np.array(list(product(0.99 * np.cos(np.linspace(0, np.pi, 45)), repeat=2)))
    for fit in tables.result(query).to_pandas().itertuples():
        theta, seasonal = np.vstack([(fit.theta, fit.seasonal_theta), grid]).T
        daily_diffs = np.diff(
            np.array(sales_by_article[fit.supplierarticle], dtype=float)
        )
        errors = [np.zeros_like(theta)] * 13
        for seasonal_diff in daily_diffs[12:] - daily_diffs[:-12]:
            errors.append(
                seasonal_diff
                - theta * errors[-1]
                - seasonal * errors[-12]
                - theta * seasonal * errors[-13]
            )
        mse_values = np.mean(np.square(errors[13:]), axis=0)
        assert max(abs(fit.theta), abs(fit.seasonal_theta)) <= 0.99
        assert fit.mse == pytest.approx(mse_values[0])
        assert fit.mse <= min(mse_values.min() * 1.001, fit.baseline_mse)


@parametrize_query(forecasting.forecast_by_article)
def test_every_article_with_sales_is_forecast(tables, query):
    forecasts = tables.result(query).to_pandas()
    stats = get_modelled_series(tables, ARTICLE_SERIES_STATS)
    assert_valid_forecasts(
        forecasts,
        "supplierarticle",
        dict.fromkeys(stats.supplierarticle, date(2022, 1, 31)),
    )
    assert_plausible_total(forecasts.forecast.sum(), stats)
    assert (
        forecasts.empty or (forecasts.sigma2 / forecasts.baseline_mse).median() <= 0.7
    )


@parametrize_query(forecasting.full_refresh)
def test_full_refresh_propagates_backfill_to_forecasts(tables, query):
    summary = tables.result(query)
    stats = tables.sql(REFRESHED_SERIES_STATS)
    assert_tables_equal(
        summary.drop_columns("forecast_units"), stats.drop_columns("sold")
    )
    summary_df = summary.to_pandas()
    assert ((summary_df.forecast_units >= 0) == (summary_df.status == "ok")).all()
    assert_plausible_total(summary_df.forecast_units.sum(), stats.to_pandas())
