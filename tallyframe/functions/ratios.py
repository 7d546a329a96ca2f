"""Ratio expressions that safely handle small or zero counts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def rate(numerator: str, scale: int, denominator: str) -> Column:
    """Compute `scale * numerator / denominator`; null unless the denominator is positive."""
    return when(col(denominator) > 0, float(scale) * col(numerator) / col(denominator))


def smoothed_ratio(
    numerator: Column, denominator: Column, prior: Column, prior_weight: Column | float
) -> Column:
    """Smooth `numerator / denominator` towards `prior`, using `prior_weight` as a pseudocount."""
    return (numerator + prior_weight * prior) / (denominator + prior_weight)
