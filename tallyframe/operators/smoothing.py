"""Savitzky-Golay smoothing as a weighted sum that stays inside generated code."""

import math
from fractions import Fraction
from functools import cache, reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, greatest, least, lit, size

from tallyframe.functions.arrays import double_array
from tallyframe.operators.panel import unpack

# The trend line of the daily charts is a quadratic fitted to 21 points.
TREND_WINDOW = 21
TREND_DEGREE = 2


def smooth(
    rows: DataFrame, window: int = TREND_WINDOW, degree: int = TREND_DEGREE
) -> DataFrame:
    """Add `trend` to unpacked rows: the value at `index` of the polynomial fitted to `series` around it.

    The fit is by least squares over the `window` elements centred there, or the first or last `window` near either
    end. A shorter series has no trend.
    """
    weights, divisor = fit_weights(window, degree)
    index = col("index")
    start = col("window_start")
    centred = greatest(index - window // 2, lit(0))
    placed = rows.withColumn("window_start", least(centred, size("series") - window))
    weighted = placed.withColumn(
        "weights", get(array(*map(double_array, weights)), index - start)
    )
    # Plain lookups without a branch keep the generated method small enough for the JVM to compile. In a short series
    # the window starts before the first element, where the lookup gives null.
    terms = (
        get("weights", offset) * get("series", start + offset)
        for offset in range(window)
    )
    return weighted.withColumn("trend", reduce(add, terms) / float(divisor)).drop(
        "window_start", "weights"
    )


def trend_rows(packed: DataFrame, value: str) -> DataFrame:
    """Packed series as one row per day: their other columns, then `date`, `value` and its `trend`."""
    keys = packed.drop("dates", "series").columns
    return smooth(unpack(packed, value)).select(*keys, "date", value, "trend")


@cache
def fit_weights(window: int, degree: int) -> tuple[list[list[int]], int]:
    """The symmetric matrix that turns `window` equally spaced values into their fitted values.

    It is returned as whole numbers and their divisor, so that a weighted sum of counts is rounded only once.
    """
    if window % 2 == 0 or not 0 <= degree < window:
        raise ValueError(
            f"The window must be odd and larger than the degree, not {window} and {degree}."
        )
    points = range(window)
    matrix = [[Fraction(0)] * window for _ in points]
    for power in range(degree + 1):
        # The part of this power that the lower ones leave unexplained is the next orthogonal polynomial.
        rest = [i**power - sum(matrix[i][j] * j**power for j in points) for i in points]
        norm = sum(value * value for value in rest)
        matrix = [
            [matrix[i][j] + rest[i] * rest[j] / norm for j in points] for i in points
        ]
    divisor = math.lcm(*(weight.denominator for row in matrix for weight in row))
    return [[int(weight * divisor) for weight in row] for row in matrix], divisor
