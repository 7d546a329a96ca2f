"""Penalised cubic regression splines, with each series' smoothing parameter selected by REML.

The method follows Wood, Generalized Additive Models (2017). All series in a panel have the same dates, so they share
one basis. In the Demmler-Reinsch form of that basis, the penalty shrinks each coefficient independently, so a task
can fit its whole batch of series, for every candidate smoothing parameter, in a few matrix products.
"""

from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyframe.operators.batches import to_struct_lists, fit_series
from tallyframe.operators.panel import Panel
from tallyframe.schemas import DOUBLE, schema

_EPOCH = date(1970, 1, 1)
_CURVE_SCHEMA = schema(x=DOUBLE, fit=DOUBLE, se=DOUBLE)
_SMOOTHNESS_STEPS = 500


def spline_trend(
    panel: Panel, knots: int = 10, points: int = 80, confidence: float = 0.95
) -> DataFrame:
    """Fit a spline to each series and evaluate it at `points` evenly spaced positions.

    Adds `point` (1-based), `x` (days since 1970-01-01), `fit`, its standard error `se`, and the confidence bounds
    `lower` and `upper`. Series must not contain nulls. Series with fewer days than `knots` produce no rows.
    """
    days = np.array([(day - _EPOCH).days for day in panel.days], float)

    def fit_curves(series: np.ndarray) -> pa.ListArray:
        basis = SplineBasis.build(days, knots, points)
        fit, se = basis.fit(series)
        return to_struct_lists(
            np.full(len(series), points),
            x=np.tile(basis.grid, len(series)),
            fit=fit,
            se=se,
        )

    curves = fit_series(
        panel.where(lit(len(days) >= knots)), fit_curves, _CURVE_SCHEMA, "point"
    )
    margin = NormalDist().inv_cdf(0.5 + confidence / 2) * col("se")
    return curves.withColumns(
        {"lower": col("fit") - margin, "upper": col("fit") + margin}
    )


@dataclass(frozen=True)
class SplineBasis:
    """A natural cubic spline basis that is orthonormal over the observed days.

    `roughness` holds each basis function's penalty eigenvalue. The first two are linear and unpenalised.
    """

    grid: np.ndarray
    at_days: np.ndarray
    at_grid: np.ndarray
    roughness: np.ndarray

    @classmethod
    def build(cls, days: np.ndarray, knots: int, points: int) -> "SplineBasis":
        """Build the basis with knots at evenly spaced quantiles of `days`."""
        positions = np.quantile(days, np.linspace(0, 1, knots))
        widths = np.diff(positions)
        second_diffs = np.diff(np.diff(np.eye(knots), axis=0) / widths[:, None], axis=0)
        off_diag = np.diag(widths[1:-1] / 6, 1)
        interior_curv = np.linalg.solve(
            np.diag((widths[:-1] + widths[1:]) / 3) + off_diag + off_diag.T,
            second_diffs,
        )
        curvatures = np.pad(interior_curv, ((1, 1), (0, 0)))

        design = _cardinal_splines(days, positions, curvatures)
        whitening = np.linalg.inv(np.linalg.qr(design, mode="r"))
        roughness, eigenvectors = np.linalg.eigh(
            whitening.T @ second_diffs.T @ interior_curv @ whitening
        )
        roughness[:2] = 0
        grid = np.linspace(days[0], days[-1], points)
        transform = whitening @ eigenvectors
        return cls(
            grid,
            design @ transform,
            _cardinal_splines(grid, positions, curvatures) @ transform,
            roughness,
        )

    def fit(self, series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fitted values and standard errors on the grid for each row of `series`."""
        n_days = len(self.at_days)
        coefficients = series @ self.at_days
        unpenalised_rss = ((series - coefficients @ self.at_days.T) ** 2).sum(axis=1)

        # Candidate smoothing parameters range from an effectively unpenalised fit to a linear fit.
        lambdas = np.geomspace(
            1e-6 / self.roughness[-1], 1e6 / self.roughness[2], _SMOOTHNESS_STEPS
        )
        penalties = np.outer(lambdas, self.roughness)
        shrinkage = penalties / (1 + penalties)
        deviance = np.maximum(
            unpenalised_rss[:, None] + coefficients**2 @ shrinkage.T,
            np.finfo(float).tiny,
        )
        reml_score = (n_days - 2) * np.log(deviance) - np.log(shrinkage[:, 2:]).sum(
            axis=1
        )

        edf = 1 - shrinkage[reml_score.argmin(axis=1)]
        rss = unpenalised_rss + ((coefficients * (1 - edf)) ** 2).sum(axis=1)
        variance = rss / (n_days - edf.sum(axis=1))
        return (coefficients * edf) @ self.at_grid.T, np.sqrt(
            variance[:, None] * (edf @ self.at_grid.T**2)
        )


def _cardinal_splines(
    x: np.ndarray, knots: np.ndarray, curvatures: np.ndarray
) -> np.ndarray:
    """Evaluate the cardinal natural cubic splines (1 at one knot, 0 at the others) at each `x`."""
    left = np.clip(np.searchsorted(knots, x, side="right") - 1, 0, len(knots) - 2)
    width = np.diff(knots)[left, None]
    w_right = (x - knots[left])[:, None] / width
    w_left = 1 - w_right
    knot_values = np.eye(len(knots))
    cubic_term = (w_left**3 - w_left) * curvatures[left] + (
        w_right**3 - w_right
    ) * curvatures[left + 1]
    return (
        w_left * knot_values[left]
        + w_right * knot_values[left + 1]
        + cubic_term * width**2 / 6
    )
