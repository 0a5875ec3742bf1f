"""Seasonal ARIMA (p,1,q)(sp,1,sq) models of packed series, stored as one row per series.

A model row is plain data and contains everything needed to forecast:

- ``min_train_date``, ``max_train_date``, ``n_days`` and ``units``: the training series;
- ``status``: 'ok', 'no_data', 'too_short', 'constant' or 'failed' (with details in ``error``);
- ``baseline_mse``: the mean square of the differenced series, i.e. the MSE of a model with no coefficients;
- ``p``, ``q``, ``sp``, ``sq``, ``aic`` and ``sigma2``: the model order, AIC and fitted variance of the daily error;
- ``prediction_errors``: the one-step-ahead prediction errors on the differenced series;
- ``value_weights`` and ``error_weights``: the coefficients of the lagged values and lagged errors;
- ``latest_errors``: the most recent errors, newest first, which affect the first forecast steps;
- ``trials`` and ``fit_seconds``: the candidate orders evaluated and the fit duration.

Spark partitions, differences and validates the series; tasks then fit them in batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from shelfcast.functions import arma, batch_fit, order_search
from shelfcast.functions.arrays import differences, sum_of_squares, array_sum
from shelfcast.functions.columns import compute_once, aliased_columns
from shelfcast.functions.order_search import Search, Stepwise
from shelfcast.runtime import repartition_for_parallelism, ship_modules_with_tasks

_FIT_SCHEMA = """
    error string, p int, q int, sp int, sq int, aic double, sigma2 double,
    prediction_errors array<double>, latest_errors array<double>,
    value_weights array<struct<lag: int, weight: double>>,
    error_weights array<struct<lag: int, weight: double>>,
    trials array<struct<p: int, q: int, sp: int, sq: int, aic: double>>, fit_seconds double
"""


def fit_models(
    series: DataFrame, key: str = "subject", search: Search = Stepwise()
) -> DataFrame:
    """Fit a model to each packed series. A failed fit gets the status 'failed' and does not abort the others."""
    ship_modules_with_tasks(arma.__name__, order_search.__name__, batch_fit.__name__)
    screened = _screen_series(repartition_for_parallelism(series), key, search.period)
    fit_type = StructType.fromDDL(_FIT_SCHEMA)
    fitted = screened.mapInArrow(
        partial(batch_fit.fit_batches, search=search, fit_type=to_arrow_type(fit_type)),
        StructType([*screened.schema, StructField("fit", fit_type)]),
    )
    models = fitted.select("*", "fit.*").drop("fit", "changes")
    return models.withColumn("status", expr("if(error IS NULL, status, 'failed')"))


def build_baseline_models(
    series: DataFrame, key: str = "subject", period: int = Stepwise.period
) -> DataFrame:
    """Build a (0,1,0)(0,1,0) model for each series that is long enough. Needs no fitting, so no Python workers."""
    weights_sql = ", ".join(
        f"struct({lag} AS lag, {weight}D AS weight)"
        for lag, weight in [(1, 1), (period, 1), (period + 1, -1)]
    )
    baseline_exprs = {
        **dict.fromkeys(["p", "q", "sp", "sq", "fit_seconds"], "0"),
        **dict.fromkeys(["latest_errors", "error_weights", "trials"], "array()"),
        "sigma2": "baseline_mse",
        "prediction_errors": "changes",
        "value_weights": f"array({weights_sql})",
    }
    fit_exprs = {
        field.name: f"cast({baseline_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
        for field in StructType.fromDDL(_FIT_SCHEMA)
    }
    valid_series = _screen_series(series, key, period).where(
        "status IN ('ok', 'constant')"
    )
    return (
        valid_series.withColumn("status", lit("ok"))
        .select("*", *aliased_columns(fit_exprs))
        .drop("changes")
    )


def summarize_models(models: DataFrame) -> DataFrame:
    """Return model rows without array columns, reducing ``units`` to its sum and ``trials`` to a count."""
    summary_columns = {
        "units": expr(array_sum("units", zero="0L")),
        "trials": expr("coalesce(array_size(trials), 0)"),
    }
    return models.withColumns(summary_columns).drop(
        "prediction_errors", "latest_errors", "value_weights", "error_weights"
    )


def explode_search_trials(models: DataFrame, key: str = "subject") -> DataFrame:
    """Return one row per candidate order of each 'ok' model, with its 1-based trial number, AIC and ``chosen`` flag."""
    trials = models.where("status = 'ok'").selectExpr(
        "*", "posexplode(trials) AS (position, tried)"
    )
    is_chosen = " AND ".join(
        f"tried.{order} = {order}" for order in ("p", "q", "sp", "sq")
    )
    return trials.selectExpr(
        key, "position + 1 AS trial", "tried.*", f"{is_chosen} AS chosen"
    )


def error_weight_sql(lag: int) -> str:
    """Return SQL for a model's error (MA) coefficient at ``lag`` days; it evaluates to null if there is no model."""
    return array_sum(f"filter(error_weights, term -> term.lag = {lag}).weight")


def _screen_series(series: DataFrame, key: str, period: int) -> DataFrame:
    if period < 2:
        raise ValueError(f"A season must last at least 2 days, not {period}")
    with_first_diff = compute_once(series, daily=differences("units", 1))
    with_seasonal_diff = compute_once(
        with_first_diff, changes=differences("daily", period)
    )
    status_sql = """
        CASE WHEN size(units) = 0 THEN 'no_data' WHEN size(changes) = 0 THEN 'too_short'
             WHEN forall(changes, change -> change = 0) THEN 'constant' ELSE 'ok' END
    """
    return with_seasonal_diff.select(
        key,
        *aliased_columns(
            min_train_date="first_day",
            max_train_date="last_day",
            n_days="bigint(size(units))",
            baseline_mse=f"try_divide({sum_of_squares('changes')}, size(changes))",
            status=status_sql,
        ),
        "units",
        "changes",
    )
