"""Peak detection and Gaussian wave decomposition for epidemic curves."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, date_add, least, lit

from tallyframe.days import monday_of
from tallyframe.operators.batches import to_struct_lists, fit_series
from tallyframe.operators.panel import Panel
from tallyframe.parallel import spread
from tallyframe.schemas import DOUBLE, schema

_WAVE_SCHEMA = schema(height=DOUBLE, centre=DOUBLE, spread=DOUBLE, explained=DOUBLE)

# A spike with a standard deviation under a week is a reporting backlog, not a wave.
_MIN_SPREAD_DAYS = 7.0
_INITIAL_SPREAD_DAYS = 21.0
_WAVE_PARAMETERS = 3
# Overlapping waves may have no distinct peak. Stop searching after this many extra waves fail to improve the score.
_MAX_WAVES_WITHOUT_IMPROVEMENT = 2

# A fit has converged when the relative error reduction is below the tolerance, or a step fails at maximum damping.
_TOLERANCE = 1e-7
_MAX_DAMPING = 1e8


def find_peak_days(
    smoothed: Panel, value_col: str, at_least: int, reach_days: int
) -> DataFrame:
    """Return days where `value_col` is >= `at_least` and the maximum within `reach_days`. Ties keep the earliest."""
    index, height = col("index"), col(value_col)
    days_before = least(index, lit(reach_days))
    max_before = array_max(F.slice("series", index - days_before + 1, days_before))
    max_after = array_max(F.slice("series", index + 2, reach_days))
    is_local_max = coalesce(height > max_before, lit(True)) & coalesce(
        height >= max_after, lit(True)
    )
    return (
        smoothed.on_calendar()
        .rows(value_col)
        .where((height >= at_least) & is_local_max)
    )


def gaussian_waves(increments: Panel) -> DataFrame:
    """Fit each series of daily increments as a sum of Gaussian waves. Series with no cases produce no rows.

    Adds `wave` (1-based, in date order), `peak_date`, `peak_height` (per day), `width_days` (full width at half
    maximum), `size` (area under the wave) and `explained` (fraction of weekly variance explained by the whole fit).
    Fitting weekly means removes day-of-week seasonality and transfers a seventh of the data to Python.
    """
    first_day = increments.days[0]
    offsets_by_week = defaultdict(list)
    for day in increments.days:
        offsets_by_week[monday_of(day)].append((day - first_day).days)
    times = np.array([np.mean(offsets) for offsets in offsets_by_week.values()])
    days_per_week = np.array([len(offsets) for offsets in offsets_by_week.values()])

    def fit_batch(weekly_sums: np.ndarray) -> pa.ListArray:
        waves, explained = fit_waves(times, np.maximum(weekly_sums / days_per_week, 0))
        is_used = waves[:, :, 0] > 0
        height, centre, sigma = waves[is_used].T
        counts = is_used.sum(axis=1)
        return to_struct_lists(
            counts,
            height=height,
            centre=centre,
            spread=sigma,
            explained=explained.repeat(counts),
        )

    weekly = increments.per_period(monday_of).transform(spread)
    return fit_series(weekly, fit_batch, _WAVE_SCHEMA, "wave").select(
        *weekly.keys,
        "wave",
        date_add(lit(first_day), F.round("centre").cast("int")).alias("peak_date"),
        col("height").alias("peak_height"),
        (col("spread") * math.sqrt(8 * math.log(2))).alias("width_days"),
        (col("height") * col("spread") * math.sqrt(math.tau)).alias("size"),
        "explained",
    )


def fit_waves(times: np.ndarray, rates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's waves as (height, centre, sigma) in time order, and the fraction of variance explained.

    Tries every wave count up to the number of detected peaks, then continues until the score stops improving. Each
    count is initialised both from the highest peaks and from the previous fit plus a wave at the largest smoothed
    residual. The Bayesian information criterion selects the best model. Unused waves have height 0.
    """
    n_series, n_times = rates.shape
    # Any more waves would give at least as many parameters as observations.
    max_waves = max(1, (n_times - 1) // _WAVE_PARAMETERS)
    waves = np.tile([0.0, np.inf, 1.0], (n_series, max_waves, 1))
    kernel = _gaussian_kernel(times, 2 * _MIN_SPREAD_DAYS)
    # Higher counts have higher variance, so downweight their residuals.
    weights = 1 / np.sqrt(
        rates @ kernel + 0.1 * rates.mean(axis=1, keepdims=True) + 1e-9
    )
    error_floor = 1e-3 * ((weights * rates) ** 2).sum(axis=1)
    peak_guesses, n_peaks = _initial_waves(times, rates)
    best_score = np.full(n_series, np.inf)
    best_count = np.zeros(n_series, int)
    active = np.flatnonzero(error_floor > 0)
    trial = waves[active, :0]

    def fit_rows(
        rows: np.ndarray, initial_waves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _least_squares(
            times, rates[rows], weights[rows], initial_waves, error_floor[rows]
        )

    for count in range(1, max_waves + 1):
        residuals = (rates[active] - _evaluate_waves(times, trial)) @ kernel
        guess = [
            residuals.max(axis=1),
            times[residuals.argmax(axis=1)],
            np.full(len(active), _INITIAL_SPREAD_DAYS),
        ]
        trial, errors = fit_rows(
            active, np.concatenate([trial, np.stack(guess, axis=1)[:, None]], axis=1)
        )
        peak_idx = np.flatnonzero(n_peaks[active] >= count)
        peak_fit, peak_errors = fit_rows(
            active[peak_idx], peak_guesses[active[peak_idx], :count]
        )
        use_peaks = peak_errors < errors[peak_idx]
        trial[peak_idx[use_peaks]], errors[peak_idx[use_peaks]] = (
            peak_fit[use_peaks],
            peak_errors[use_peaks],
        )

        score = errors * n_times ** (_WAVE_PARAMETERS * count / n_times)
        is_better = score < best_score[active]
        improved = active[is_better]
        waves[improved, :count], best_score[improved], best_count[improved] = (
            trial[is_better],
            score[is_better],
            count,
        )
        still_active = count < np.maximum(
            n_peaks[active], best_count[active] + _MAX_WAVES_WITHOUT_IMPROVEMENT
        )
        active = active[still_active]
        trial = trial[still_active]

    fitted = _evaluate_waves(times, waves)
    total_ss = ((rates - rates.mean(axis=1, keepdims=True)) ** 2).sum(axis=1)
    explained = np.maximum(
        1 - ((rates - fitted) ** 2).sum(axis=1) / np.maximum(total_ss, 1e-12), 0
    )
    return (
        np.take_along_axis(waves, waves[:, :, 1:2].argsort(axis=1), axis=1),
        explained,
    )


def _gaussian_kernel(times: np.ndarray, sigma_days: float) -> np.ndarray:
    kernel = np.exp(-0.5 * ((times[:, None] - times) / sigma_days) ** 2)
    return kernel / kernel.sum(axis=0)


def _initial_waves(
    times: np.ndarray, rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a narrow initial wave at each peak of every smoothed row, highest first, and the peak counts."""
    smoothed = rates @ _gaussian_kernel(times, _MIN_SPREAD_DAYS)
    is_rising = np.diff(smoothed, prepend=0, append=0) > 0
    is_peak = is_rising[:, :-1] & ~is_rising[:, 1:]
    peak_order = np.argsort(-smoothed * is_peak, axis=1, kind="stable")
    params = (
        np.take_along_axis(smoothed, peak_order, axis=1),
        times[peak_order],
        np.full(rates.shape, _MIN_SPREAD_DAYS),
    )
    return np.stack(params, axis=2), is_peak.sum(axis=1)


def _evaluate_waves(times: np.ndarray, waves: np.ndarray) -> np.ndarray:
    height, centre, sigma = np.split(waves, 3, axis=2)
    return (height * _gaussian((times - centre) / sigma)).sum(axis=1)


def _gaussian(z: np.ndarray) -> np.ndarray:
    # Clamp the tails to avoid subnormal floats, which are very slow to process.
    return np.exp(-0.5 * np.minimum(z**2, 200))


def _least_squares(
    times: np.ndarray,
    rates: np.ndarray,
    weights: np.ndarray,
    initial_waves: np.ndarray,
    error_floor: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised Levenberg-Marquardt iterations until every row has converged.

    Returns the waves and their weighted squared errors, which include `error_floor` to avoid fitting negligible error.
    """
    n_series, n_waves, _ = initial_waves.shape
    lower = [1e-9, times[0], _MIN_SPREAD_DAYS]
    upper = [np.inf, times[-1] + _INITIAL_SPREAD_DAYS, times[-1] + _INITIAL_SPREAD_DAYS]
    waves = np.clip(initial_waves, lower, upper)
    residuals = weights * (rates - _evaluate_waves(times, waves))
    errors = (residuals**2).sum(axis=1) + error_floor
    rows = np.arange(n_series)
    damping = np.full(n_series, 0.1)
    while len(rows):
        height, centre, sigma = np.split(current := waves[rows], 3, axis=2)
        z = (times - centre) / sigma
        d_height = weights[rows, None] * _gaussian(z)
        d_centre = d_height * height * z / sigma
        jacobian = np.stack([d_height, d_centre, d_centre * z], axis=2).reshape(
            len(rows), -1, len(times)
        )
        neg_gradient = (jacobian @ residuals[rows, :, None]).reshape(current.shape)
        # Freeze parameters at an active bound so that the others can take a full step.
        jacobian *= np.where(
            neg_gradient < 0, current > lower, current < upper
        ).reshape(len(rows), -1, 1)
        normal_matrix = jacobian @ jacobian.transpose(0, 2, 1)
        normal_matrix += np.eye(_WAVE_PARAMETERS * n_waves) * (
            damping[:, None, None] * normal_matrix + 1e-12
        )
        step = np.linalg.solve(
            normal_matrix, jacobian @ residuals[rows, :, None]
        ).reshape(current.shape)
        trial = np.clip(current + step, lower, upper)
        trial_residuals = weights[rows] * (rates[rows] - _evaluate_waves(times, trial))
        error_reduction = (
            errors[rows] - (trial_residuals**2).sum(axis=1) - error_floor[rows]
        )
        accepted = error_reduction > 0
        waves[rows[accepted]], residuals[rows[accepted]] = (
            trial[accepted],
            trial_residuals[accepted],
        )
        errors[rows[accepted]] -= error_reduction[accepted]
        still_active = np.where(
            accepted,
            error_reduction > _TOLERANCE * errors[rows],
            damping < _MAX_DAMPING,
        )
        rows = rows[still_active]
        damping = np.maximum(damping * np.where(accepted, 0.3, 5.0), _TOLERANCE)[
            still_active
        ]
    return waves, errors
