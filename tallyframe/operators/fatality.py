"""Predict deaths from lagged cases and case fatality ratios."""

from datetime import date
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tallyframe.functions.ratios import smoothed_ratio
from tallyframe.operators.panel import Panel
from tallyframe.operators.relational import scalar_aggregate
from tallyframe.workspace import materialize

_DEATH_LAG_WEEKS = (1, 2, 3, 4)

# Prior strength: the case count at which a state's own fatality ratio has the same weight as the pooled ratio.
_FATALITY_PRIOR_CASES = 500


def predict_weekly_deaths(cases: Panel, deaths: Panel, first_week: date) -> DataFrame:
    """Return `actual` and `predicted` deaths per `state` and `week_start` from `first_week` on, given weekly series.

    The prediction is a weighted mean of the previous weeks' cases times the state's fatality ratio. The lag weights
    are fitted across all states. Only weeks before `first_week` are used for training.
    """
    weekly_df = (
        deaths.join(cases.on(deaths.days).as_column("cases"), ["state"])
        .transform(materialize)
        .rows("actual")
    )
    lagged_cases = [
        greatest(get("cases", col("index") - lag), lit(0)).cast("double")
        for lag in _DEATH_LAG_WEEKS
    ]
    weekly_df = weekly_df.select(
        "state",
        col("date").alias("week_start"),
        "actual",
        array(*lagged_cases).alias("lags"),
    )
    is_training = col("week_start") < lit(first_week)

    def with_fatality_ratio(weights: np.ndarray) -> DataFrame:
        exposure = reduce(
            add,
            (col("lags")[lag] * float(weight) for lag, weight in enumerate(weights)),
        )
        exposure_df = weekly_df.withColumn("exposure", exposure.cast("decimal(28,6)"))
        training_deaths, training_cases = (
            F.sum(when(is_training, col(name))) for name in ("actual", "exposure")
        )
        pooled_ratio = zeroifnull(
            scalar_aggregate(
                exposure_df, try_divide(training_deaths, training_cases.cast("double"))
            )
        )
        state_window = Window.partitionBy("state")
        state_totals = [
            zeroifnull(total.over(state_window)).cast("double")
            for total in (training_deaths, training_cases)
        ]
        return exposure_df.withColumn(
            "ratio",
            greatest(
                smoothed_ratio(*state_totals, pooled_ratio, _FATALITY_PRIOR_CASES),
                lit(0.0),
            ),
        )

    uniform_weights = np.full(len(_DEATH_LAG_WEEKS), 1 / len(_DEATH_LAG_WEEKS))
    fitted_weights = _fit_lag_weights(
        with_fatality_ratio(uniform_weights).where(is_training)
    )
    prediction_df = with_fatality_ratio(
        fitted_weights / fitted_weights.sum()
        if fitted_weights.any()
        else uniform_weights
    ).where(~is_training)
    return prediction_df.select(
        "state",
        "week_start",
        "actual",
        (col("ratio") * col("exposure")).alias("predicted"),
    )


def _fit_lag_weights(training_df: DataFrame) -> np.ndarray:
    """Fit lag weights by weighted least squares, summing the normal equations in Spark and solving on the driver."""
    features = [col("lags")[lag] * col("ratio") for lag in range(len(_DEATH_LAG_WEEKS))]
    precision = 1 / (1 + col("ratio") * col("exposure"))
    products = [
        F.sum(precision * row * column)
        for row in features
        for column in [*features, col("actual")]
    ]
    augmented_matrix = np.nan_to_num(
        np.array(training_df.agg(*products).first(), float)
    ).reshape(len(features), -1)
    return np.maximum(
        np.linalg.lstsq(augmented_matrix[:, :-1], augmented_matrix[:, -1])[0], 0
    ).round(4)
