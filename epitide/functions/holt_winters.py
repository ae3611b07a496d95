"""Additive Holt-Winters smoothing (Winters 1960) with weekly seasonality for a batch of series.

The recursion is sequential in time, so it is vectorized across series and candidate weights.
A state is an array whose first axis holds the level, the trend and the seven seasonal terms;
weights are rows of smoothing parameters (alpha, beta, gamma).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, product

import numpy as np

SEASONAL_PERIOD = 7

# Level and seasonality are only identifiable up to a constant, so the initial level is not fitted.
_NUM_STATE_PARAMS = 1 + SEASONAL_PERIOD
_DAYS_PER_CHUNK = 32
_REFINEMENT_STEPS = 8
_PARAM_GRID = (
    np.array([w for w in product(range(11), repeat=3) if w[1] <= w[0] <= 10 - w[2]])
    / 10
)
_SEARCH_DIRECTIONS = np.vstack([np.eye(3), -np.eye(3)])


def forecast(
    series: Sequence[np.ndarray], horizon: int, weights: Sequence[float] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the forecast, smoothing weights and one-step-ahead RMSE for each series.

    If ``weights`` is None, the weights and initial states are fitted by least squares. Otherwise,
    the state is initialized from the first two weeks. Series need at least two weeks of values.
    """
    lengths = np.array([len(history) for history in series])
    values = np.zeros((lengths.max(), len(series)))
    for series_idx, history in enumerate(series):
        values[: len(history), series_idx] = history

    state = _estimate_initial_state(values)
    if weights is None:
        with np.errstate(over="ignore", invalid="ignore"):
            weights, state = _fit_smoothing_params(values, lengths, state)
    else:
        weights = np.tile(np.asarray(weights, dtype=float), (len(series), 1))

    gains = _compute_smoothing_gains(weights)
    steps_ahead = np.arange(horizon)
    forecasts = np.empty((len(series), horizon))
    sse = np.zeros(len(series))
    for start, stop in _iter_day_chunks(lengths):
        errors = _update_state(state, gains, values[start:stop].copy(), start)
        sse += np.where(lengths >= stop, np.square(errors).sum(axis=0), 0)
        final_state = state[:, lengths == stop]
        seasonal = final_state[2 + (stop + steps_ahead) % SEASONAL_PERIOD]
        forecasts[lengths == stop] = (
            final_state[0] + np.outer(steps_ahead + 1, final_state[1]) + seasonal
        ).T
    return forecasts, weights, np.sqrt(sse / lengths)


def _estimate_initial_state(values: np.ndarray) -> np.ndarray:
    first_week = values[:SEASONAL_PERIOD]
    second_week = values[SEASONAL_PERIOD : 2 * SEASONAL_PERIOD]
    level = first_week.mean(axis=0)
    return np.vstack(
        [
            level,
            (second_week.mean(axis=0) - level) / SEASONAL_PERIOD,
            first_week - level,
        ]
    )


def _compute_smoothing_gains(weights: np.ndarray) -> np.ndarray:
    """Return the error-correction gains for the level, trend and seasonal components."""
    alpha, beta, gamma = weights.T
    return np.stack([alpha, alpha * beta, gamma])


def _iter_day_chunks(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split the days into (start, stop) chunks so that every series ends on a chunk boundary."""
    return pairwise(np.union1d(np.arange(0, lengths.max(), _DAYS_PER_CHUNK), lengths))


def _update_state(
    state: np.ndarray, gains: np.ndarray, values: np.ndarray, start_day: int
) -> np.ndarray:
    """Update ``state`` in place for each day, overwriting ``values`` with the one-step errors."""
    level, trend, *seasonal_terms = state
    level_gain, trend_gain, seasonal_gain = gains
    for day, error in enumerate(values, start=start_day):
        seasonal = seasonal_terms[day % SEASONAL_PERIOD]
        level += trend
        error -= level
        error -= seasonal
        level += level_gain * error
        trend += trend_gain * error
        seasonal += seasonal_gain * error
    return values


def _fit_smoothing_params(
    values: np.ndarray, lengths: np.ndarray, initial_state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Grid search the weights in steps of 0.1, then refine each series' best by compass search."""
    series_idx = np.arange(len(lengths))
    grid = _clip_smoothing_params(_PARAM_GRID)
    losses, states = _solve_initial_states(
        values[:, None], lengths[None], initial_state[:, None], grid
    )
    best_idx = _stable_argmin(losses)
    weights = grid[best_idx]
    loss = losses[best_idx, series_idx]
    state = states[:, best_idx, series_idx]

    step_size = np.full(len(lengths), 0.05)
    tiled_idx = np.tile(series_idx, len(_SEARCH_DIRECTIONS))
    tiled_inputs = (
        values[:, tiled_idx, None],
        lengths[tiled_idx, None],
        initial_state[:, tiled_idx, None],
    )
    for _ in range(_REFINEMENT_STEPS):
        candidates = _clip_smoothing_params(
            (weights + _SEARCH_DIRECTIONS[:, None] * step_size[:, None]).reshape(-1, 3)
        )
        losses, states = _solve_initial_states(*tiled_inputs, candidates)
        best_move = _stable_argmin(
            np.vstack([loss, losses.reshape(len(_SEARCH_DIRECTIONS), -1)])
        )
        improved = best_move > 0
        accepted_idx = ((best_move - 1) * len(lengths) + series_idx)[improved]
        weights[improved], loss[improved] = (
            candidates[accepted_idx],
            losses[accepted_idx, 0],
        )
        state[:, improved] = states[:, accepted_idx, 0]
        step_size[~improved] /= 2
    return weights, state


def _clip_smoothing_params(weights: np.ndarray) -> np.ndarray:
    alpha = weights[:, 0].round(6).clip(0, 1)
    upper_bounds = np.column_stack([alpha, alpha, 1 - alpha])
    return weights.round(6).clip(0, upper_bounds)


def _stable_argmin(losses: np.ndarray) -> np.ndarray:
    """Return the first index within tolerance of each column's minimum, for reproducibility."""
    return (losses <= losses.min(axis=0) * (1 + 1e-9) + 1e-6).argmax(axis=0)


def _solve_initial_states(
    values: np.ndarray,
    lengths: np.ndarray,
    initial_state: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum squared error and optimal initial state per (weights, series) pair.

    Errors are linear in the initial state. The least-squares design matrix is built by smoothing
    one extra all-zero series per unknown, initialized with the unit vector for that unknown.
    """
    loss_shape = (len(weights), values.shape[2])
    augmented_shape = (loss_shape[0], _NUM_STATE_PARAMS + loss_shape[1])
    state = np.zeros((2 + SEASONAL_PERIOD, *augmented_shape))
    state[1:, :, :_NUM_STATE_PARAMS] = np.eye(_NUM_STATE_PARAMS)[:, None]
    state[:, :, _NUM_STATE_PARAMS:] = initial_state
    fitted_states = state[:, :, _NUM_STATE_PARAMS:].copy()
    gains = np.repeat(
        _compute_smoothing_gains(weights)[:, :, None], augmented_shape[1], axis=2
    )

    dot_products = np.zeros((*augmented_shape, _NUM_STATE_PARAMS))
    sse = np.zeros(augmented_shape)
    losses = np.empty(loss_shape)
    for start, stop in _iter_day_chunks(lengths):
        inputs = np.zeros((stop - start, *augmented_shape))
        inputs[:, :, _NUM_STATE_PARAMS:] = values[start:stop]
        errors = _update_state(state, gains, inputs, start)
        dot_products += errors.transpose(1, 2, 0) @ errors[
            :, :, :_NUM_STATE_PARAMS
        ].transpose(1, 0, 2)
        sse += np.einsum("twl,twl->wl", errors, errors)

        row, column = np.nonzero(np.broadcast_to(lengths == stop, loss_shape))
        # Some weights make the errors diverge. Ridge regularization keeps their equations solvable,
        # and the margin on the loss prevents catastrophic cancellation from mimicking a good fit.
        gram = dot_products[row, :_NUM_STATE_PARAMS] * (
            1 + 1e-12 * np.eye(_NUM_STATE_PARAMS)
        )
        rhs = dot_products[row, _NUM_STATE_PARAMS + column]
        baseline_sse = sse[row, _NUM_STATE_PARAMS + column]
        correction = np.linalg.solve(gram, rhs[:, :, None])[:, :, 0]
        losses[row, column] = (
            np.abs(baseline_sse - (rhs * correction).sum(axis=1)) + 1e-12 * baseline_sse
        )
        fitted_states[1:, row, column] -= correction.T
    return np.where(np.isnan(losses), np.inf, losses), fitted_states
