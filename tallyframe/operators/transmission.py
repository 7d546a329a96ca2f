"""Estimation of the reproduction number, the average number of secondary cases per case.

The method follows Cori et al., A New Framework and Software to Estimate Time-Varying Reproduction Numbers During
Epidemics (2013), using a one-week sliding window.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, greatest, lit, nullif, sqrt

from tallyframe.operators.panel import Panel

_WINDOW_DAYS = 7

# The method's standard weakly informative gamma prior, with a mean and a standard deviation of 5.
_PRIOR_SHAPE = 1.0
_PRIOR_RATE = 0.2


def serial_interval(mean: float, sd: float, coverage: float) -> dict[int, float]:
    """Return gamma serial interval probabilities by lag in days, truncated at `coverage` and renormalised."""
    shape, scale = (mean / sd) ** 2, sd**2 / mean
    # Beyond this range, the gamma distribution's tail mass is below floating-point precision.
    lags = np.arange(1, math.ceil(mean + 40 * max(sd, scale)) + 1)
    log_density = (shape - 1) * np.log(lags) - lags / scale
    density = np.exp(log_density - log_density.max())
    truncated = density[
        : np.searchsorted(density.cumsum(), coverage * density.sum()) + 1
    ]
    return dict(enumerate((truncated / truncated.sum()).tolist(), 1))


def reproduction_numbers(
    increments: Panel,
    interval_mean: float,
    interval_sd: float,
    coverage: float = 0.9999,
) -> DataFrame:
    """Return `week_cases`, the estimate `r` and its standard deviation `r_sd` for each `date` with enough history.

    The serial interval follows a gamma distribution with the given mean and standard deviation. The lookback is
    long enough to include `coverage` of its probability mass.
    Negative corrections and missing day columns count as zero cases. Without earlier cases, both estimates are null.
    """
    interval_pmf = serial_interval(interval_mean, interval_sd, coverage)
    lookback = range(1, _WINDOW_DAYS + len(interval_pmf))

    def get_lagged_cases(lag: int) -> Column:
        return get("series", col("index") - lag)

    def get_lag_weight(lag: int) -> float:
        """Return the fraction of a day's secondary cases expected to fall within the window."""
        return sum(interval_pmf.get(lag - day, 0) for day in range(_WINDOW_DAYS))

    daily_cases = (
        increments.on_calendar()
        .map(lambda count: greatest(count, lit(0)))
        .rows("daily_new")
    )
    window_totals = daily_cases.where(col("index") >= lookback[-1]).select(
        *increments.keys,
        "date",
        sum(map(get_lagged_cases, range(_WINDOW_DAYS))).alias("week_cases"),
        _pairwise_sum(
            [get_lag_weight(lag) * get_lagged_cases(lag) for lag in lookback]
        ).alias("sources"),
    )
    posterior_shape = _PRIOR_SHAPE + col("week_cases")
    posterior_rate = _PRIOR_RATE + nullif("sources", lit(0.0))
    estimates = {
        "r": posterior_shape / posterior_rate,
        "r_sd": sqrt(posterior_shape) / posterior_rate,
    }
    return window_totals.withColumns(estimates).drop("sources")


def _pairwise_sum(terms: list[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _pairwise_sum(terms[:mid]) + _pairwise_sum(terms[mid:]) if mid else terms[0]
