"""Executor-side model fitting: appends fit results to Arrow batches of differenced series."""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfcast.functions.order_search import Search, Trial, best_trial

# Limit on the total days across series fitted together. Bounds task memory regardless of the number of series.
DAYS_PER_BATCH = 40_000


def fit_batches(
    batches: Iterator[pa.RecordBatch], search: Search, fit_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    """Append a ``fit`` column, fitted on ``changes`` for rows whose ``status`` is 'ok' and null otherwise."""
    for batch in batches:
        max_length = batch["changes"].value_lengths().to_numpy().max(initial=1)
        chunk_size = max(1, DAYS_PER_BATCH // int(max_length))
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk.append_column(
                "fit", pa.array(_fit_rows(chunk, search), fit_type)
            )


def _fit_rows(batch: pa.RecordBatch, search: Search) -> list[dict | None]:
    lengths = batch["changes"].value_lengths().to_numpy()
    ok_mask = batch["status"].to_numpy(zero_copy_only=False) == "ok"
    fits = {}
    for length in np.unique(lengths[ok_mask]):
        row_indices = np.flatnonzero(ok_mask & (lengths == length))
        values = (
            batch["changes"].take(row_indices).flatten().to_numpy(zero_copy_only=False)
        )
        fits.update(
            zip(
                row_indices,
                _fit_with_fallback(values.astype(float).reshape(-1, length), search),
            )
        )
    return [fits.get(row_index) for row_index in range(batch.num_rows)]


def _fit_with_fallback(differenced: np.ndarray, search: Search) -> list[dict]:
    """Fit the series as a batch. On error, retry each one individually to isolate the failure."""
    try:
        return _fit_series_batch(differenced, search)
    except Exception as error:
        if len(differenced) == 1:
            return [{"error": f"{type(error).__name__}: {error}"}]
        return [
            fit
            for series in differenced
            for fit in _fit_with_fallback(series[None], search)
        ]


def _fit_series_batch(differenced: np.ndarray, search: Search) -> list[dict]:
    if not np.isfinite(differenced).all():
        raise ValueError("the series has missing values")
    start_time = time.perf_counter()
    with np.errstate(all="ignore"):
        all_trials = search.trials(differenced)
    # Series are fitted together, so apportion the elapsed time by the number of model orders tried for each.
    seconds_per_trial = (time.perf_counter() - start_time) / sum(map(len, all_trials))
    return [
        {
            **_summarize_fit(best_trial(trials), series, search.exact),
            "trials": [(*trial.model.order, trial.aic) for trial in trials],
            "fit_seconds": seconds_per_trial * len(trials),
        }
        for series, trials in zip(differenced, all_trials)
    ]


def _summarize_fit(trial: Trial, series: np.ndarray, exact: bool) -> dict:
    model = trial.model
    differenced = series[None]
    params = trial.params[None]
    residuals = model.errors(differenced, params, exact)
    prediction_errors = (
        model.prediction_errors(differenced, params) if exact else residuals
    )
    (ar_weights,), (ma_weights,) = model.lag_weights(params)
    return {
        **dict(zip(("p", "q", "sp", "sq"), model.order)),
        "aic": trial.aic,
        "sigma2": np.square(residuals).sum() / len(series),
        "prediction_errors": prediction_errors[0],
        "latest_errors": residuals[0, ::-1][: len(ma_weights)],
        "value_weights": _non_zero_lags(ar_weights),
        "error_weights": _non_zero_lags(ma_weights),
    }


def _non_zero_lags(weights: np.ndarray) -> list[tuple[int, float]]:
    return [(index + 1, weights[index]) for index in np.flatnonzero(weights)]
