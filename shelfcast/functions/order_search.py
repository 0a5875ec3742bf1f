"""Two ARMA order selection strategies for the series in a task's batch."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import ClassVar, NamedTuple

import numpy as np

from shelfcast.functions.arma import Arma, Fits, Order, least_squares

# A difference is a shock (outlier) if its magnitude exceeds this multiple of this quantile of the series' absolute
# differences.
_SHOCK_FACTOR, _SHOCK_QUANTILE = 3, 0.98


class Trial(NamedTuple):
    """The result of fitting one order to one series. ``aic`` is None for rejected fits, e.g. on non-convergence."""

    model: Arma
    params: np.ndarray
    aic: float | None


@dataclass(frozen=True)
class Stepwise:
    """Greedy order search that starts with all orders at 0 and changes one order by 1 while the AIC improves.

    ``exact`` fits by maximum likelihood, which estimates the pre-sample errors. Otherwise they are assumed to be 0,
    which is faster but makes a model of stable sales overreact to the most recent days.

    A single shock, such as the start of a partially loaded week, can dominate the fit of a dense series, and the model
    would then repeat it every season. Shocks are therefore clipped during fitting and scoring, and a model that
    performs worse than the zero-order baseline on the unclipped series is rejected.
    """

    max_order: int = 5
    period: int = 12
    exact: bool = True

    def trials(self, diffs: np.ndarray) -> list[list[Trial]]:
        """Return each series' trials in search order. Series with the same candidate order are fitted as a batch."""
        trials = [
            [trial]
            for trial in self._fit((0, 0, 0, 0), diffs, np.zeros((len(diffs), 0)))
        ]
        while candidates := self._next_orders(trials):
            for order, params_by_row in sorted(candidates.items()):
                fitted = self._fit(
                    order,
                    diffs[list(params_by_row)],
                    np.array(list(params_by_row.values())),
                )
                for row, trial in zip(params_by_row, fitted):
                    trials[row].append(trial)
        return trials

    def _fit(
        self, order: Order, diffs: np.ndarray, initial_params: np.ndarray
    ) -> list[Trial]:
        model = Arma(order, self.period)
        residual_fn = (
            model.likelihood_residuals if self.exact else model.conditional_errors
        )
        quantile = np.quantile(
            np.abs(diffs), _SHOCK_QUANTILE, axis=1, keepdims=True, method="higher"
        )
        limit = np.where(quantile > 0, _SHOCK_FACTOR * quantile, np.inf)
        fits = least_squares(residual_fn, diffs.clip(-limit, limit), initial_params)
        if any(order):
            errors = model.errors(diffs, fits.params, self.exact)
            fits.loss[np.square(errors).sum(axis=1) > np.square(diffs).sum(axis=1)] = (
                np.inf
            )
        return _score_fits(model, fits, days=diffs.shape[1])

    def _next_orders(
        self, trials: list[list[Trial]]
    ) -> dict[Order, dict[int, np.ndarray]]:
        """Return the untried neighbouring orders of each series' best model, with warm-start parameters."""
        candidates = defaultdict(dict)
        for row, series_trials in enumerate(trials):
            best = best_trial(series_trials)
            tried = {trial.model.order for trial in series_trials}
            for order in set(self._neighbours(best.model.order)) - tried:
                param_groups = zip(best.model.split(best.params), order)
                candidates[order][row] = np.concatenate(
                    [[*coeffs, 0.0][:size] for coeffs, size in param_groups]
                )
        return candidates

    def _neighbours(self, order: Order) -> Iterator[Order]:
        for index, step in product(range(4), (1, -1)):
            if 0 <= order[index] + step <= self.max_order:
                yield (*order[:index], order[index] + step, *order[index + 1 :])


@dataclass(frozen=True)
class Airline:
    """The airline model (one non-seasonal and one seasonal MA coefficient), fitted by conditional least squares.

    Sparse series can have several local minima, so the fit is run from each of the best few grid points.
    """

    period: int = 12
    grid: tuple[float, ...] = (-0.99, -0.9, -0.7, -0.4, 0.0, 0.4, 0.7, 0.9, 0.99)
    starts: int = 3
    exact: ClassVar[bool] = False

    def trials(self, diffs: np.ndarray) -> list[list[Trial]]:
        model, (n_series, days) = Arma((0, 1, 0, 1), self.period), diffs.shape
        grid_points = np.array(list(product(self.grid, repeat=2)))
        grid_sse = [
            np.square(model.conditional_errors(diffs, point[None])).sum(axis=1)
            for point in grid_points
        ]
        start_indices = np.argsort(grid_sse, axis=0, kind="stable")[
            : self.starts
        ].ravel()
        fits = least_squares(
            model.conditional_errors,
            np.tile(diffs, (self.starts, 1)),
            grid_points[start_indices],
        )
        best = fits.loss.reshape(self.starts, n_series).argmin(
            axis=0
        ) * n_series + np.arange(n_series)
        if not fits.converged[best].all():
            raise ArithmeticError("the fit did not converge")
        return [
            [trial]
            for trial in _score_fits(
                model, Fits(*(values[best] for values in fits)), days
            )
        ]


Search = Stepwise | Airline


def best_trial(trials: list[Trial]) -> Trial:
    """Return the trial with the lowest AIC, breaking ties by earliest position."""
    return min(trials, key=lambda trial: np.inf if trial.aic is None else trial.aic)


def _score_fits(model: Arma, fits: Fits, days: int) -> list[Trial]:
    def compute_aic(sse: float) -> float | None:
        if sum(model.order) >= days or not 0 < sse < np.inf:
            return None
        return float(
            days * (np.log(2 * np.pi * sse / days) + 1) + 2 * (sum(model.order) + 1)
        )

    return [
        Trial(model, params, compute_aic(sse) if converged else None)
        for params, sse, converged in zip(*fits)
    ]
