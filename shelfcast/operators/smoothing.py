"""Exponential smoothing with automatic model selection (Hyndman et al., 2008), as a column function over series.

Spark distributes the series across tasks. Within a task, each daily update is vectorized with NumPy over a chunk of
series and all candidate models.
"""

from __future__ import annotations

import sys
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A series' values and their lags, in days before the last observation.
_Series = tuple[np.ndarray, np.ndarray]

_ALPHAS = np.array([0.0001, 0.02, 0.05, 0.12, 0.3, 0.7])
_DAMPINGS = np.array([0.0, 1.0, 0.9, 0.98])

# Each entry is (index into _DAMPINGS, ratio of beta to alpha, trend name, parameter count).
_TRENDS = (
    (0, 0.0, "N", 0),
    (1, 0.001, "A", 2),
    (1, 0.05, "A", 2),
    (2, 0.001, "Ad", 3),
    (2, 0.05, "Ad", 3),
    (3, 0.001, "Ad", 3),
    (3, 0.05, "Ad", 3),
)

# A gamma of 0 means no seasonality.
_GAMMAS = (0.0, 0.0001, 0.1)


def _build_candidates() -> np.ndarray:
    """Build the grid of model forms and smoothing parameters. Parameter counts include level, alpha and variance."""
    records = []
    for gamma, (damping_idx, ratio, trend, n_params), (alpha_idx, alpha) in product(
        _GAMMAS, _TRENDS, enumerate(_ALPHAS)
    ):
        name = f"ETS(A,{trend},{'A' if gamma else 'N'})"
        records.append(
            (
                alpha_idx,
                damping_idx,
                alpha,
                alpha * ratio,
                gamma,
                _DAMPINGS[damping_idx],
                3 + n_params,
                name,
            )
        )
    return np.rec.fromrecords(
        records,
        names="alpha_at, damping_at, alpha, beta, gamma, damping, parameters, model",
    )


_CANDIDATES = _build_candidates()
_SERIES_PER_CHUNK = 64


def _days_before_end(days: np.ndarray) -> np.ndarray:
    return days[-1] - days.astype(np.int64)


def _damped_trend_sum(damping: np.ndarray, days: np.ndarray | int) -> np.ndarray:
    """Return the cumulative effect of a unit trend on the level over ``days``, as a closed-form geometric sum."""
    return np.where(damping == 1, days, damping * (1 - damping**days) / (1 - damping))


def _initial_state(
    values: np.ndarray, lags: np.ndarray, period: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate each candidate's level, trend and seasonal effects just before the first observation.

    Trend and seasonality are fitted by least squares. The level is an exponentially weighted backcast using the
    candidate's alpha.
    """
    trend_basis = _damped_trend_sum(_DAMPINGS[:, None], lags[0] - lags + 1)
    weights = (1 - _ALPHAS[:, None]) ** np.arange(len(values))
    weights /= weights.sum(axis=1, keepdims=True)

    def fit_components(phases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        phase_mask = phases[:, None] == np.arange(period)
        phase_weights = phase_mask / np.maximum(phase_mask.sum(axis=0), 1)
        centred = trend_basis - (trend_basis @ phase_weights)[:, phases]
        slopes = (
            centred
            @ (values - (values @ phase_weights)[phases])
            / np.maximum((centred**2).sum(axis=1), 1e-9)
        )
        detrended = values - slopes[:, None] * trend_basis
        effects = (detrended - detrended.mean(axis=1, keepdims=True)) @ phase_weights
        return (detrended - effects[:, phases]) @ weights.T, slopes, effects

    nonseasonal_fit = fit_components(np.zeros_like(lags))
    seasonal_fit = fit_components(-lags % period)
    levels, slopes, effects = map(np.array, zip(nonseasonal_fit, seasonal_fit))
    form_idx = (_CANDIDATES["gamma"] > 0).astype(int), _CANDIDATES["damping_at"]
    return (
        levels[(*form_idx, _CANDIDATES["alpha_at"])],
        slopes[form_idx],
        effects[form_idx],
    )


def _fit_chunk(
    series: list[_Series], period: int, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best model's name and forecasts for each series. Forecasts are NaN if the fit fails."""
    alpha, beta, gamma, damping = (
        _CANDIDATES[name].copy() for name in ("alpha", "beta", "gamma", "damping")
    )
    offsets = np.array([values[0] for values, _ in series])
    start_lags = np.array([lags[0] for _, lags in series])
    n_obs = np.array([[len(values)] for values, _ in series])

    # Right-align the series, with one row per day on which any of them was observed. Missing days have weight 0, so
    # the state is propagated across gaps of any length without an error correction.
    unique_lags = np.unique(np.concatenate([lags for _, lags in series]))
    observed, mask = np.zeros((2, len(unique_lags), len(series), 1))
    states = []
    for series_idx, (values, lag) in enumerate(series):
        positions = np.searchsorted(unique_lags, lag)
        observed[positions, series_idx, 0], mask[positions, series_idx, 0] = (
            values - values[0],
            1.0,
        )
        states.append(_initial_state(values - values[0], lag, period))
    initial_level, initial_trend, effects = map(np.array, zip(*states))

    level, trend, sse = np.zeros((3, len(series), len(_CANDIDATES)))
    seasonal = np.moveaxis(effects, 2, 0).copy()
    gap_days = np.diff(unique_lags, append=unique_lags[-1] + 1) - 1
    for row, lag in reversed(list(enumerate(unique_lags))):
        if gap_days[row]:
            level += trend * _damped_trend_sum(damping, gap_days[row])
            trend *= damping ** gap_days[row]
        if (is_start := start_lags == lag).any():
            level[is_start], trend[is_start] = (
                initial_level[is_start],
                initial_trend[is_start],
            )
        trend *= damping
        level += trend
        error = (observed[row] - level - seasonal[-lag % period]) * mask[row]
        level += alpha * error
        trend += beta * error
        seasonal[-lag % period] += gamma * error
        sse += error * error

    # Floor the SSE so that fits that are exact up to floating-point error tie, and AICc selects the simplest.
    sse_floor = 1e-20 * (1 + (observed**2).sum(axis=0))
    n_params = _CANDIDATES.parameters + period * (gamma > 0)
    dof = n_obs - n_params - 1
    aicc = (
        n_obs * np.log(np.maximum(sse, sse_floor) / n_obs) + 2 * n_params * n_obs / dof
    )
    aicc[(dof <= 0) | np.isnan(aicc)] = np.inf

    rows = np.arange(len(series))
    best = aicc.argmin(axis=1)
    steps = np.arange(1, horizon + 1)
    growth = trend[rows, best, None] * _damped_trend_sum(damping[best, None], steps)
    paths = (
        (offsets + level[rows, best])[:, None]
        + growth
        + seasonal[:, rows, best][steps % period].T
    )
    paths[np.isinf(aicc[rows, best])] = np.nan
    return _CANDIDATES.model[best], paths


def auto_ets(history: Column, dates: Column, period: int, horizon: int) -> Column:
    """Return the ``model`` with the lowest AICc for a series and its forecast ``path`` for the next ``horizon`` days.

    Searches models with no trend, an additive trend or a damped trend, each with and without additive seasonality,
    over a grid of smoothing parameters. Returns null if the history is null or no model can be fitted.
    """

    def fit(histories: pa.Array, days: pa.Array) -> pa.Array:
        series = {
            row: (
                values.values.to_numpy(),
                _days_before_end(days[row].values.cast(pa.int32()).to_numpy()),
            )
            for row, values in enumerate(histories)
            if values.is_valid and len(values)
        }
        results = [None] * len(histories)
        rows_by_span = sorted(series, key=lambda row: series[row][1][0])
        for start in range(0, len(rows_by_span), _SERIES_PER_CHUNK):
            chunk = rows_by_span[start : start + _SERIES_PER_CHUNK]
            with np.errstate(all="ignore"):
                models, paths = _fit_chunk(
                    [series[row] for row in chunk], period, horizon
                )
            for row, model, path in zip(chunk, models, paths):
                results[row] = (str(model), path) if np.isfinite(path).all() else None
        return pa.array(
            results,
            pa.struct([("model", pa.string()), ("path", pa.list_(pa.float64()))]),
        )

    # The UDF is deterministic. It is marked otherwise only to stop Spark re-evaluating it for a filter on its result.
    return F.arrow_udf(fit, "model string, path array<double>").asNondeterministic()(
        history, dates
    )
