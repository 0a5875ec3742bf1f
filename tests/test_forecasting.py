from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, rand

from shelfcast.functions.order_search import Airline, Stepwise
from shelfcast.operators import dashboards, series
from shelfcast.operators.forecasts import FORECAST_VALUES, backtest, forecast
from shelfcast.operators.models import (
    build_baseline_models,
    error_weight_sql,
    fit_models,
)
from shelfcast.plans import forecasting
from shelfcast.queries.forecasting import fit_article_models
from shelfcast.sources.stored import MissingTableError
from tests.support.compare import assert_tables_equal, rows_of
from tests.support.faults import InjectedFailureError, stopping_at
from tests.support.tables import create_df

FIRST_DAY = date(2021, 1, 1)
RUN_DATE = date(2022, 2, 1)
Z_95 = 1.959963984540054


def create_series_df(spark, units_by_subject):
    rows = [
        {
            "subject": name,
            "first_day": FIRST_DAY,
            "last_day": FIRST_DAY + timedelta(len(units) - 1),
            "units": units,
        }
        for name, units in units_by_subject.items()
    ]
    return create_df(
        spark,
        "subject string, first_day date, last_day date, units array<bigint>",
        rows,
    )


def simulate_sarima(seed, num_days, ar=0.0, theta=-0.6, seasonal_theta=-0.5):
    """Simulate daily units from a known seasonal ARIMA process with an error standard deviation of 100."""
    errors = np.random.default_rng(seed).normal(0, 100, num_days)
    errors[:13] = 0
    differenced = np.zeros(num_days)
    units = np.zeros(num_days)
    for t in range(13, num_days):
        ma_term = (
            errors[t]
            + theta * errors[t - 1]
            + seasonal_theta * (errors[t - 12] + theta * errors[t - 13])
        )
        differenced[t] = ar * differenced[t - 1] + ma_term
        units[t] = units[t - 1] + units[t - 12] - units[t - 13] + differenced[t]
    return units.astype(int).tolist()


def test_baseline_forecast_matches_hand_computed_values(spark):
    models_df = build_baseline_models(
        create_series_df(spark, {"cups": [1, 3, 2, 5, 4, 8], "short": [1, 2, 3]}),
        period=2,
    )
    forecast_df = forecast(models_df, horizon=4).selectExpr(
        "day", "forecast", f"pow((confint_upper - forecast) / {Z_95}, 2)"
    )
    assert rows_of(forecast_df) == [
        (date(2021, 1, day), point_forecast, pytest.approx(2 / 3 * variance_factor))
        for day, point_forecast, variance_factor in [
            (7, 7, 1),
            (8, 11, 2),
            (9, 10, 6),
            (10, 14, 10),
        ]
    ]


def test_only_point_forecast_is_clipped_at_zero(spark):
    models_df = build_baseline_models(
        create_series_df(spark, {"cups": [6, 4, 2, 0]}), period=2
    )
    assert rows_of(forecast(models_df, horizon=1), *FORECAST_VALUES) == [(0, -2, -2)]
    assert rows_of(forecast(models_df, horizon=1, clip=False), "forecast") == [(-2,)]


def test_search_with_max_order_zero_matches_baseline(spark):
    series_df = create_series_df(spark, {"cups": simulate_sarima(0, 100)})
    assert_tables_equal(
        forecast(fit_models(series_df, search=Stepwise(max_order=0))),
        forecast(build_baseline_models(series_df)),
    )


def test_fit_recovers_known_coefficients_and_forecast_matches_reference_recursion(
    spark,
):
    units = simulate_sarima(1, 3000)
    models_df = fit_models(create_series_df(spark, {"cups": units}), search=Airline())
    ((theta, seasonal_theta, sigma2, errors),) = rows_of(
        models_df.selectExpr(
            error_weight_sql(1), error_weight_sql(12), "sigma2", "prediction_errors"
        ).toDF(*"abcd")
    )
    assert (theta, seasonal_theta, sigma2) == pytest.approx(
        (-0.6, -0.5, 100**2), rel=0.08
    )

    def extend_series(y, e):
        for _ in range(30):
            y.append(
                y[-1]
                + y[-12]
                - y[-13]
                + theta * e[-1]
                + seasonal_theta * e[-12]
                + theta * seasonal_theta * e[-13]
            )
            e.append(0)
        return np.array(y[-30:])

    psi_weights = [1, *extend_series([0] * 12 + [1], [0] * 12 + [1])[:29]]
    pdf = forecast(models_df, clip=False).orderBy("step").toPandas()
    assert np.allclose(pdf.forecast, extend_series(units, errors))
    assert np.allclose(
        pdf.confint_upper - pdf.forecast,
        Z_95 * np.sqrt(sigma2 * np.cumsum(np.square(psi_weights))),
    )


def test_steady_sales_forecast_is_robust_to_one_low_sales_week(spark):
    rng = np.random.default_rng(8)
    units = {
        f"subject {i}": rng.poisson([10] * 400 + [3] * 7).tolist() for i in range(8)
    }
    ((mean,),) = rows_of(
        forecast(fit_models(create_series_df(spark, units))).selectExpr("avg(forecast)")
    )
    assert 7 < mean < 10


def test_search_selects_autoregressive_term(spark):
    (model,) = fit_models(
        create_series_df(spark, {"cups": simulate_sarima(2, 2000, ar=0.7, theta=0)})
    ).collect()
    assert model.p >= 1 and model.sq >= 1
    assert model.sigma2 == pytest.approx(100**2, rel=0.08)


def test_backtest_intervals_cover_about_95_percent_without_holdout_leakage(spark):
    units = {f"subject {seed}": simulate_sarima(seed, 430) for seed in range(40)}
    result = backtest(
        create_series_df(spark, units), search=Stepwise(max_order=1)
    ).toArrow()
    covered = [
        low <= actual <= high
        for actual, low, high in rows_of(
            result, "actual", "confint_lower", "confint_upper"
        )
    ]
    assert 0.9 <= np.mean(covered) <= 0.99

    zeroed_df = create_series_df(
        spark, {name: values[:-30] + [0] * 30 for name, values in units.items()}
    )
    assert_tables_equal(
        backtest(zeroed_df, search=Stepwise(max_order=1)).drop("actual"),
        result.drop_columns("actual"),
    )


def test_model_is_independent_of_other_series_in_batch(spark):
    units = {
        f"subject {seed}": simulate_sarima(seed, 200, ar=0.3) for seed in range(24)
    }
    single_fit_df = fit_models(
        create_series_df(spark, {"subject 5": units["subject 5"]})
    )
    batch_fit_df = fit_models(create_series_df(spark, units)).where(
        "subject = 'subject 5'"
    )
    assert_tables_equal(forecast(batch_fit_df), forecast(single_fit_df))


def test_every_series_gets_a_status_and_failures_are_isolated(spark):
    @dataclass(frozen=True)
    class FailingSearch(Stepwise):
        def trials(self, differenced):
            if (differenced == 666).any():
                raise ArithmeticError("made to fail")
            return Stepwise.trials(self, differenced)

    units = {
        "short": [1] * 13,
        "flat": list(range(40)),
        "shortest": [0] * 13 + [2],
        "cursed": [0] * 13 + [666],
    }
    units |= {f"fine {i}": [0] * 13 + [1] for i in range(20)}
    models_df = fit_models(create_series_df(spark, units), search=FailingSearch())
    assert rows_of(models_df.groupBy("status", "error").count()) == [
        ("constant", None, 1),
        ("failed", "ArithmeticError: made to fail", 1),
        ("ok", None, 21),
        ("too_short", None, 1),
    ]
    assert rows_of(
        models_df.where("subject = 'shortest'").selectExpr("sigma2", "fit_seconds > 0")
    ) == [(4, True)]


def test_gaps_are_zero_filled_over_shared_date_range(spark):
    sales = [
        ("late", "2021-01-04", 5),
        ("early", "2021-01-03", 1),
        ("early", "2021-01-01", 2),
        (None, "2021-01-09", 7),
    ]
    rows = [dict(zip(["subject", "day", "sum_sales"], row)) for row in sales]
    daily_df = create_df(spark, "subject string, day date, sum_sales bigint", rows)
    assert rows_of(series.pack(daily_df), "subject", "units") == [
        ("early", [2, 0, 1, 0]),
        ("late", [0, 0, 0, 5]),
    ]


def test_saved_and_in_memory_models_forecast_identically_regardless_of_row_order(
    spark, warehouse
):
    daily_df = series.unpack(
        create_series_df(
            spark, {"cups": simulate_sarima(3, 120), "bags": simulate_sarima(4, 120)}
        )
    )
    unsaved_models_df = forecasting.train(warehouse, daily_df, RUN_DATE, save=False)
    expected_df = forecasting.make_forecasts(
        warehouse, unsaved_models_df, horizon=5, store=False
    ).days
    with pytest.raises(MissingTableError, match="train one first"):
        forecasting.make_forecasts(warehouse)
    assert not warehouse.forecasts.exists()

    forecasting.train(warehouse, daily_df.orderBy(rand(1)), RUN_DATE)
    assert_tables_equal(
        forecasting.make_forecasts(warehouse, horizon=5).days, expected_df
    )


def test_latest_model_set_has_max_run_date_and_rerun_overwrites_only_its_date(
    spark, warehouse
):
    def save_models(day, subject):
        warehouse.models.save(
            build_baseline_models(create_series_df(spark, {subject: [1] * 20})),
            date(2022, 1, day),
        )

    for day, subject in [(1, "first"), (3, "second"), (2, "third"), (1, "rerun")]:
        save_models(day, subject)
    with stopping_at("models"), pytest.raises(InjectedFailureError):
        save_models(9, "stopped")
    assert rows_of(warehouse.models.load(), "subject") == [("second",)]
    assert rows_of(warehouse.models.load(date(2022, 1, 1)), "subject") == [("rerun",)]
    assert rows_of(warehouse.models.load_all(), "subject", "is_latest") == [
        ("rerun", False),
        ("second", True),
        ("third", False),
    ]
    for reader in (spark.read, spark.read.option("recursiveFileLookup", True)):
        assert rows_of(reader.parquet(warehouse.models.path), "subject") == [
            ("rerun",),
            ("second",),
            ("third",),
        ]


def test_subject_with_invalid_model_is_reported_and_skipped(spark, warehouse, caplog):
    models_df = build_baseline_models(
        create_series_df(
            spark, {"cups": simulate_sarima(5, 30), "spoilt": simulate_sarima(6, 30)}
        )
    )
    corrupted_df = models_df.withColumn(
        "sigma2", expr("if(subject = 'spoilt', double('NaN'), sigma2)")
    )
    assert rows_of(
        forecasting.make_forecasts(warehouse, corrupted_df, horizon=1).days, "subject"
    ) == [("cups",)]
    assert rows_of(warehouse.table("forecast_failures").read(), "subject") == [
        ("spoilt",)
    ]
    assert "No forecast for 'spoilt'" in caplog.text
    forecasting.make_forecasts(warehouse, models_df, horizon=1)
    assert warehouse.table("forecast_failures").read().isEmpty()


def test_all_failures_are_returned_when_store_is_disabled(spark, warehouse, caplog):
    models_df = build_baseline_models(
        create_series_df(spark, {f"subject {i}": [1] * 20 for i in range(50)})
    )
    forecast_df, failures_df = forecasting.make_forecasts(
        warehouse, models_df.withColumn("sigma2", lit(-1.0)), store=False
    )
    assert (forecast_df.count(), failures_df.count()) == (
        0,
        50,
    ) and "50 series have no forecast" in caplog.text


def test_high_volume_forecast_after_low_sales_week_stays_between_weekly_and_monthly_levels(
    spark,
):
    rng = np.random.default_rng(2)
    units = {
        str(level): rng.poisson([level] * 403 + [level / 3] * 7).tolist()
        for level in (50, 500, 50_000)
    }
    totals_df = (
        forecast(fit_models(create_series_df(spark, units)))
        .groupBy("subject")
        .agg(F.sum("forecast"))
    )
    for subject, total in rows_of(totals_df):
        last_month_total = sum(units[subject][-30:])
        last_week_total = sum(units[subject][-7:])
        assert (
            min(last_month_total / 2, 2 * last_week_total)
            <= total
            <= 2 * last_month_total
        )


def test_subject_names_with_special_characters_round_trip_through_wide_table(
    spark, warehouse
):
    names = ["acc. for `home`", "Чашки, 2 шт.", "${a}"]
    forecast_df = forecast(
        build_baseline_models(
            create_series_df(spark, {name: simulate_sarima(7, 30) for name in names})
        )
    )
    wide_df = forecasting.store_wide_forecasts(
        warehouse, forecast_df, [*names, "absent"]
    )
    assert wide_df.columns[1:3] == [
        "acc. for `home`_forecast",
        "acc. for `home`_forecast_confint_lower",
    ]
    for name in [*names, "absent"]:
        expected_df = series.filter_by_subjects(forecast_df, [name]).select(
            "day", *FORECAST_VALUES
        )
        assert_tables_equal(
            dashboards.extract_subject_forecast(wide_df, name), expected_df
        )
