"""Short-term county forecasts with hierarchical shrinkage towards state and national estimates.

Hyperparameters are tuned by backtesting the model from the end of every earlier fortnight.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    date_add,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from tallyframe.days import date_range
from tallyframe.functions.arrays import array_sum, int_array, let
from tallyframe.functions.ratios import smoothed_ratio
from tallyframe.operators.panel import Panel
from tallyframe.parallel import spread
from tallyframe.workspace import materialize, stored

logger = logging.getLogger(__name__)

Hyperparameters = Mapping[str, float]

# Hyperparameter search space. The search starts from the middle value of each.
_CHOICES = {
    # The damping factor and the cap applied to recent weekly growth.
    "damping": (0, 0.25, 0.5, 0.75, 1),
    "greatest_growth": (1.25, 2, 4),
    # The weight of the last week, versus the week before, in a county's level.
    "last_week_weight": (0.5, 0.75, 1),
    # The fortnightly case count beyond which a county's growth estimate stops improving, as daily counts are bursty.
    "saturation": (100, 1_000, 10_000),
    # Prior strengths: the case count at which a place's own data has the same weight as the parent level's estimate.
    "growth_prior": (10, 100, 1_000),
    "weekday_prior": (10, 100, 1_000),
    # The squared distance from the national weekday shares at which a county's own shares get half the weight.
    "marked_rhythm": (0.001, 0.01, 0.1),
    # The offset subtracted from the mean count to approximate the median, which minimises absolute error.
    "median_shift": (0, 0.25, 0.5),
}
_FORTNIGHT = 14
_WEEKS = ("last_week", "week_before")
_WEEKDAYS = tuple(f"weekday_{day}" for day in range(7))


@stored
def forecast_increments(counties: Panel, last_day: date, horizon: int) -> DataFrame:
    """Return a `forecast` per `state`, `county` and `date` for the `horizon` days after `last_day`.

    Each forecast extrapolates the county's recent level at a damped weekly growth rate and applies its day-of-week
    seasonality. Training uses all days up to and including `last_day`, and no later data.
    """
    features = materialize(_build_features(counties, last_day, horizon))
    # Saturation is the only hyperparameter that affects the state and national sums. Precompute them for each of its
    # values to avoid shuffling the counties on every search iteration.
    national_totals = materialize(
        features.groupBy("fortnight").agg(
            _sum_scaled_counts(_WEEKS + _WEEKDAYS).alias("in_nation")
        )
    )
    state_totals = features.groupBy("fortnight", "state").agg(
        _sum_scaled_counts(_WEEKS).alias("in_state")
    )
    features = materialize(
        spread(features, "fortnight", "state").join(
            state_totals, ["fortnight", "state"]
        )
    )
    best_params = _tune_hyperparameters(
        features.where(size("outcome") == horizon), national_totals, horizon
    )
    logger.info("Forecasting with %s", best_params)
    forecasts = _forecasts(
        features.where(size("outcome") == 0), national_totals, [best_params], horizon
    )
    return forecasts.select(
        "state", "county", date_add(lit(last_day), "ahead").alias("date"), "forecast"
    )


def _tune_hyperparameters(
    backtest_df: DataFrame, nation: DataFrame, horizon: int
) -> Hyperparameters:
    """Run a local search for the hyperparameters with the lowest absolute backtest error.

    Each iteration evaluates every single-parameter change to the baseline. The next baseline combines all changes that
    reduced the error, and the search stops when an iteration finds no improvement.
    """
    errors: dict[tuple[float, ...], int] = {}

    def get_error(params: Hyperparameters) -> int:
        return errors[tuple(params.values())]

    baseline = {name: choices[len(choices) // 2] for name, choices in _CHOICES.items()}
    while True:
        variants_by_param = {
            name: [baseline | {name: value} for value in choices]
            for name, choices in _CHOICES.items()
        }
        candidates = dict.fromkeys(
            tuple(variant.values())
            for variants in variants_by_param.values()
            for variant in variants
        )
        unevaluated = [values for values in candidates if values not in errors]
        if not unevaluated:
            return min(
                [baseline, *(dict(zip(_CHOICES, values)) for values in errors)],
                key=get_error,
            )
        previous_best = min(errors.values(), default=None)
        trials = [dict(zip(_CHOICES, values)) for values in unevaluated]
        errors |= zip(
            unevaluated, _backtest_errors(backtest_df, nation, trials, horizon)
        )
        if previous_best is None or min(errors.values()) < previous_best:
            baseline = {
                name: min([baseline, *variants], key=get_error)[name]
                for name, variants in variants_by_param.items()
            }


def _backtest_errors(
    backtest_df: DataFrame,
    nation: DataFrame,
    trials: Sequence[Hyperparameters],
    horizon: int,
) -> list[int]:
    # Sum integer thousandths so that the total does not depend on row order.
    abs_error = (1000 * F.abs(col("forecast") - get("outcome", col("ahead") - 1))).cast(
        "bigint"
    )
    errors = dict(
        _forecasts(backtest_df, nation, trials, horizon)
        .groupBy("trial")
        .agg(F.sum(abs_error))
        .collect()
    )
    return [errors.get(trial, 0) for trial in range(len(trials))]


def _forecasts(
    evidence: DataFrame,
    nation: DataFrame,
    trials: Sequence[Hyperparameters],
    horizon: int,
) -> DataFrame:
    """Compute a `forecast` for each feature row in `evidence`, each `trial` index and each day `ahead`."""
    struct_args = (
        ", ".join(f"'{name}', {float(value)}D" for name, value in trial.items())
        for trial in trials
    )
    trial_params = expr(
        f"array({', '.join(f'named_struct({args})' for args in struct_args)})"
    )
    # Safe to broadcast: `nation` has one row per fortnight regardless of the number of counties.
    with_nation = evidence.join(broadcast(nation), "fortnight")
    with_params = with_nation.select(
        "*", posexplode(trial_params).alias("trial", "constants")
    ).select("*", "constants.*")
    saturation_index = get(
        int_array(
            _CHOICES["saturation"].index(trial["saturation"]) for trial in trials
        ),
        "trial",
    )
    scope_totals = {
        scope: get(scope, saturation_index) for scope in ("in_state", "in_nation")
    }
    with_totals = with_params.withColumns(
        {**scope_totals, "in_county": _scaled_counts(_WEEKS, col("saturation"))}
    )
    fitted = _with_weekday_shares(with_totals).withColumn("growth", _weekly_growth())
    daily_df = fitted.withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
    weight, growth, days_ahead = map(col, ("last_week_weight", "growth", "ahead"))
    level = weight * col("last_week") + (1 - weight) * col("week_before") * growth
    # The level is centred on the middle of the last week, three days before its end.
    expected = (
        level
        * F.pow(growth, col("damping") * (days_ahead + 3) / 7)
        * get("shares", (days_ahead - 1) % 7)
    )
    return daily_df.withColumn(
        "forecast", greatest(expected - col("median_shift"), lit(0.0))
    )


def _scaled_counts(columns: Sequence[str], saturation: Column) -> Column:
    """Return a struct of a county's effective counts, scaled down so that large counties do not dominate."""

    def scale_count(name: str) -> Column:
        total_cases = sum(map(col, _WEEKS if name in _WEEKS else _WEEKDAYS))
        return (col(name) / (1 + total_cases / saturation)).alias(name)

    return struct(*map(scale_count, columns))


def _sum_scaled_counts(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that sums the scaled county counts, with one element per saturation value."""

    def sum_for_saturation(saturation: float) -> Column:
        thousandths = {
            name: (1000 * _scaled_counts([name], lit(float(saturation)))[name]).cast(
                "bigint"
            )
            for name in columns
        }
        return struct(
            *((F.sum(count) / 1000).alias(name) for name, count in thousandths.items())
        )

    return array(*map(sum_for_saturation, _CHOICES["saturation"]))


def _weekly_growth() -> Column:
    """Estimate weekly growth, shrinking county towards state, state towards nation and nation towards no growth."""
    growth = lit(1.0)
    for scope in map(col, ("in_nation", "in_state", "in_county")):
        growth = smoothed_ratio(
            scope["last_week"], scope["week_before"], growth, col("growth_prior")
        )
    return greatest(least(growth, "greatest_growth"), 1 / col("greatest_growth"))


def _with_weekday_shares(df: DataFrame) -> DataFrame:
    """Add weekday `shares` that blend the national and county patterns, favouring the county's the more they differ."""

    def smooth_shares(counts: Sequence[Column], priors: Column) -> Column:
        prior_weight = col("weekday_prior")
        return array(
            *(
                smoothed_ratio(count, sum(counts), priors[day], prior_weight)
                for day, count in enumerate(counts)
            )
        )

    smoothed_national = smooth_shares(
        [col("in_nation")[name] for name in _WEEKDAYS], array_repeat(lit(1 / 7), 7)
    )
    national_shares = col("usual_shares")
    county_shares = col("own_shares")
    df = df.withColumn("usual_shares", smoothed_national).withColumn(
        "own_shares", smooth_shares([*map(col, _WEEKDAYS)], national_shares)
    )
    diffs = [county_shares[day] - national_shares[day] for day in range(7)]
    squared_distance = sum(diff * diff for diff in diffs)
    with_weight = df.withColumn(
        "trust", squared_distance / (squared_distance + col("marked_rhythm"))
    )
    return with_weight.withColumn(
        "shares",
        array(
            *(
                national_shares[day] + col("trust") * diff
                for day, diff in enumerate(diffs)
            )
        ),
    )


def _build_features(counties: Panel, last_day: date, horizon: int) -> DataFrame:
    """Build each county's features as of the end of each `fortnight`, with the actual `outcome` up to `last_day`.

    The features are the case totals of both weeks and the cumulative cases per weekday. Negative corrections are
    clipped to 0 and isolated backlog spikes are capped.
    """
    n_fortnights = (last_day - min([last_day, *counties.days])).days // _FORTNIGHT + 1
    history = counties.on(
        date_range(last_day - timedelta(days=n_fortnights * _FORTNIGHT - 1), last_day)
    ).frame
    fortnights = history.withColumn(
        "fortnight", explode(sequence(lit(1), lit(n_fortnights)))
    )
    end_index = col("fortnight") * _FORTNIGHT

    def cap_outliers(daily_counts: Column) -> Column:
        # Cap each day at three Poisson standard deviations above the second-highest count in its fortnight.
        upper_bound = let(
            sort_array(daily_counts, asc=False)[1],
            lambda second_highest: second_highest
            + (3 * sqrt(second_highest + 1)).cast("bigint"),
        )
        return let(
            upper_bound,
            lambda limit: transform(daily_counts, lambda count: least(count, limit)),
        )

    non_negative = transform(
        F.slice("series", end_index - _FORTNIGHT + 1, _FORTNIGHT),
        lambda n: greatest(n, lit(0)),
    )
    cleaned = fortnights.withColumns(
        {
            "days": let(non_negative, cap_outliers),
            "outcome": F.slice("series", end_index + 1, horizon),
        }
    )
    daily_counts = col("days")
    cumulative_window = Window.partitionBy("state", "county").orderBy("fortnight")
    # Weight each weekday towards the middle of its fortnight so that trend is not mistaken for weekly seasonality.
    centred_counts = [
        ((2 * day + 1) * daily_counts[day] + (13 - 2 * day) * daily_counts[day + 7]) / 7
        for day in range(7)
    ]
    return cleaned.select(
        "state",
        "county",
        "fortnight",
        "outcome",
        array_sum(F.slice(daily_counts, 8, 7)).alias("last_week"),
        array_sum(F.slice(daily_counts, 1, 7)).alias("week_before"),
        *(
            F.sum(cases).over(cumulative_window).alias(name)
            for cases, name in zip(centred_counts, _WEEKDAYS)
        ),
    )
