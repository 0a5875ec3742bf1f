"""Generate forecasts from model rows. The recursions run as native Spark expressions, without Python UDFs."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit, row_number

from shelfcast.functions.arrays import sum_of_squares
from shelfcast.functions.columns import compute_once, aliased_columns
from shelfcast.functions.frames import union_all
from shelfcast.functions.order_search import Search, Stepwise
from shelfcast.operators.models import build_baseline_models, fit_models
from shelfcast.operators.series import unpack, drop_last_days

HORIZON_DAYS = 30
FORECAST_VALUES = ["forecast", "confint_lower", "confint_upper"]


def forecast(
    models: DataFrame,
    key: str = "subject",
    horizon: int = HORIZON_DAYS,
    *,
    level: float = 0.95,
    clip: bool = True,
) -> DataFrame:
    """Forecast the ``horizon`` days after the training period, returning one row per valid model and day.

    The bounds form a central prediction interval with coverage ``level``. ``clip`` floors point forecasts at 0
    and does not affect the bounds.
    """
    return forecast_days(
        compute_forecast_paths(models, horizon), key, level=level, clip=clip
    )


def compute_forecast_paths(models: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Add ``points`` and ``variances`` arrays to model rows, setting ``error`` where there is no valid forecast."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least 1 day, not {horizon}")
    point_forecasts = compute_once(
        models.filter("status IN ('ok', 'failed')"),
        points=_forecast_recursion_sql(
            "reverse(cast(units AS array<double>))", "latest_errors", horizon
        ),
        # Impulse response to a unit shock (psi weights). The variance is sigma2 times their cumulative sum of squares.
        echoes=f"array_prepend({_forecast_recursion_sql('array(1D)', 'array(1D)', horizon)}, 1D)",
    )
    variance = f"sigma2 * {sum_of_squares('slice(echoes, 1, step)')}"
    paths = compute_once(
        point_forecasts,
        variances=f"transform(sequence(1, {horizon}), step -> {variance})",
    )
    is_valid = """
        max_train_date IS NOT NULL AND sigma2 >= 0 AND latest_errors IS NOT NULL
        AND forall(concat(points, variances), value -> abs(value) < double('Infinity'))
    """
    error = (
        f"coalesce(error, if({is_valid}, NULL, 'the model gives no finite forecast'))"
    )
    validated = paths.withColumn("error", expr(error))
    return validated.drop(
        "units", "prediction_errors", "latest_errors", "trials", "echoes"
    )


def forecast_days(
    paths: DataFrame, *kept: str, level: float = 0.95, clip: bool = True
) -> DataFrame:
    """Explode error-free ``compute_forecast_paths`` rows into one row per day, with the ``kept`` columns first."""
    margin = f"{NormalDist().inv_cdf((1 + level) / 2)!r}D * sqrt(variances[position])"
    steps = paths.filter("error IS NULL").selectExpr(
        "*", "posexplode(points) AS (position, point)"
    )
    return steps.select(
        *kept,
        *aliased_columns(
            day="max_train_date + position + 1",
            step="position + 1",
            forecast="greatest(point, 0)" if clip else "point",
            confint_lower=f"point - {margin}",
            confint_upper=f"point + {margin}",
        ),
    )


def compute_fitted_values(models: DataFrame, key: str = "subject") -> DataFrame:
    """Return actual units and one-step-ahead predictions per training day. The initial days have no prediction."""
    daily = models.filter("status = 'ok'").selectExpr(
        "*", "posexplode(units) AS (position, actual)"
    )
    residual = (
        "get(prediction_errors, position - (size(units) - size(prediction_errors)))"
    )
    return daily.selectExpr(
        key,
        "min_train_date + position AS day",
        "actual",
        f"actual - {residual} AS fitted",
    )


def build_forecast_timeline(
    models: DataFrame, key: str = "subject", horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Union actual and fitted units (phase 'history') with the unclipped forecast (phase 'forecast')."""
    history = compute_fitted_values(models, key).selectExpr(
        key, "day", "'history' AS phase", "actual", "fitted"
    )
    forecasts = forecast(models, key, horizon, clip=False)
    return union_all(
        [
            history,
            forecasts.selectExpr(key, "day", "'forecast' AS phase", *FORECAST_VALUES),
        ]
    )


def backtest(
    series: DataFrame,
    key: str = "subject",
    search: Search = Stepwise(),
    holdout_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Hold out the last days of each packed series and join their actuals to baseline and selected-model forecasts."""
    train = drop_last_days(series, holdout_days)
    model_forecasts = forecast(fit_models(train, key, search), key, holdout_days)
    baseline_forecasts = forecast(
        build_baseline_models(train, key, search.period), key, holdout_days
    )
    holdout = series.filter(f"size(units) > {holdout_days}").selectExpr(
        key,
        f"last_day - {holdout_days - 1} AS first_day",
        f"slice(units, -{holdout_days}, {holdout_days}) AS units",
    )
    return (
        model_forecasts.join(
            baseline_forecasts.selectExpr(key, "day", "forecast AS baseline"),
            [key, "day"],
        )
        .join(unpack(holdout, key), [key, "day"])
        .selectExpr(key, "day", "sum_sales AS actual", "baseline", *FORECAST_VALUES)
    )


def compute_accuracy_metrics(
    backtest_results: DataFrame, key: str = "subject"
) -> DataFrame:
    """Compute ``backtest`` metrics per series. ``skill`` is the relative reduction in error versus the baseline."""
    return backtest_results.groupBy(key).agg(
        *aliased_columns(
            actual_units="sum(actual)",
            forecast_units="sum(forecast)",
            mean_absolute_error="avg(abs(forecast - actual))",
            baseline_error="avg(abs(baseline - actual))",
            skill="1 - try_divide(sum(abs(forecast - actual)), sum(abs(baseline - actual)))",
            coverage="avg(int(actual BETWEEN confint_lower AND confint_upper))",
        )
    )


def compare_seasonal_periods(
    series: DataFrame, periods: Sequence[int], key: str = "subject"
) -> DataFrame:
    """Backtest each packed series with each seasonal period. ``is_best`` flags the lowest mean absolute error."""
    scores = union_all(
        compute_accuracy_metrics(
            backtest(series, key, Stepwise(period=period)), key
        ).withColumn("season_days", lit(period))
        for period in periods
    )
    rank_window = Window.partitionBy(key).orderBy("mean_absolute_error", "season_days")
    return scores.select(
        key,
        "season_days",
        "mean_absolute_error",
        "coverage",
        (row_number().over(rank_window) == 1).alias("is_best"),
    )


def _forecast_recursion_sql(values: str, errors: str, horizon: int) -> str:
    """Build SQL for a model's next ``horizon`` values from its past values and errors, both ordered newest first.

    Each value is a weighted sum of past values (AR term) plus a weighted sum of past errors (MA term). Future errors
    have an expected value of 0, so all MA terms can be computed up front; only the AR term is recursive.
    """

    def weighted_sum_sql(weights: str, history: str, offset: str) -> str:
        term = f"term.weight * coalesce(get({history}, term.lag - {offset}), 0)"
        return f"aggregate({weights}, 0D, (so_far, term) -> so_far + {term})"

    ma_terms = f"transform(sequence(1, {horizon}), step -> {weighted_sum_sql('error_weights', errors, 'step')})"
    return f"""
        aggregate({ma_terms}, slice({values}, 1, array_max(value_weights.lag)),
            (past, push) -> concat(array(push + {weighted_sum_sql("value_weights", "past", "1")}), past),
            past -> reverse(slice(past, 1, {horizon})))
    """
