"""Indicators derived from the wide tables: moving averages, growth, peaks, rates and lags."""

import math
from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    covar_pop,
    datediff,
    desc,
    explode,
    get,
    lit,
    log,
    nullif,
    row_number,
    sequence,
    size,
    stddev_pop,
    transform,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tallyframe.days import date_range, monday_of
from tallyframe.functions.arrays import array_sum, int_array
from tallyframe.functions.ratios import rate
from tallyframe.operators.hierarchy import (
    JURISDICTION,
    daily_series,
    has_county,
    place_increments,
    roll_up,
    roll_up_series,
    state_increments,
)
from tallyframe.operators.panel import Panel, day_columns
from tallyframe.operators.relational import join_null_safe, stack, sum_or_zero
from tallyframe.operators.transmission import reproduction_numbers
from tallyframe.operators.waves import find_peak_days
from tallyframe.plans.defaults import CHART_CUTOFF
from tallyframe.sources.tables import (
    METRICS,
    read_panel,
    read_panels,
    read_places,
    read_wide,
)

# Incidence is given per this many people, and mortality per this many cases.
INCIDENCE_BASE = 100_000
MORTALITY_BASE = 100


def seven_day_average(
    spark: SparkSession, tables: str, cutoff: date = CHART_CUTOFF
) -> DataFrame:
    """Return daily new cases and deaths per jurisdiction, with their trailing seven-day average."""
    week_total = sum(
        zeroifnull(get("series", col("index") - offset)) for offset in range(7)
    )

    def compute_average(series: Panel) -> DataFrame:
        rows = series.on_calendar().rows("daily_new")
        filtered = rows.where(
            col("daily_new").isNotNull() & (col("date") > lit(cutoff))
        )
        return filtered.select(
            *JURISDICTION, "date", "daily_new", (week_total / 7).alias("average")
        )

    return stack(
        "metric",
        {
            metric: compute_average(s)
            for metric, s in daily_series(read_panels(spark, tables)).items()
        },
    )


def weekly_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Return weekly new cases per jurisdiction, with growth and doubling time between consecutive complete weeks."""
    increments = place_increments(read_panel(spark, tables, "cases"))
    weekly = roll_up_series(increments.per_period(monday_of))
    days_per_week = Counter(monday_of(day) for day in increments.days)
    index = col("index")
    weeks = weekly.rows("new_cases").withColumns(
        {
            "n_days": int_array(days_per_week[week] for week in weekly.days)[index],
            "days_before": int_array(
                days_per_week[week - timedelta(weeks=1)] for week in weekly.days
            )[index],
            "cases_before": get("series", index - 1),
        }
    )
    growth = when(
        (col("n_days") == 7) & (col("days_before") == 7),
        rate("new_cases", 1, "cases_before"),
    )
    return weeks.select(
        *JURISDICTION,
        col("date").alias("week_start"),
        "n_days",
        "new_cases",
        growth.alias("growth"),
        when(growth > 1, 7 * math.log(2) / log(growth)).alias("doubling_days"),
    )


def reproduction_number(
    spark: SparkSession,
    tables: str,
    interval_mean: float = 4.7,
    interval_sd: float = 2.9,
) -> DataFrame:
    """Estimate each jurisdiction's daily reproduction number and its uncertainty; values above 1 indicate growth.

    The default serial interval, in days, is from Nishiura et al. (2020).
    """
    increments = roll_up_series(place_increments(read_panel(spark, tables, "cases")))
    return reproduction_numbers(increments, interval_mean, interval_sd)


def wave_peaks(
    spark: SparkSession, tables: str, at_least: int = 20, reach_days: int = 42
) -> DataFrame:
    """Find each jurisdiction's wave peaks: maxima of the centred seven-day case sum within +/- `reach_days`."""
    week_sums = roll_up_series(
        place_increments(read_panel(spark, tables, "cases"))
    ).moving_sum(3, 3)
    wave = (
        row_number()
        .over(Window.partitionBy(*JURISDICTION).orderBy("date"))
        .alias("wave")
    )
    return find_peak_days(week_sums, "week_cases", at_least, reach_days).select(
        *JURISDICTION, wave, "date", "week_cases"
    )


def weekday_reporting_pattern(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ratio (`factor`) of each state's mean increment per weekday to its overall daily mean."""

    def compute_factors(places: Panel) -> DataFrame:
        days = state_increments(places).rows("daily_new").where(col("index") > 0)
        weekdays = days.groupBy("state", (weekday("date") + 1).alias("weekday")).agg(
            count("*").cast("int").alias("n_days"), F.sum("daily_new").alias("total")
        )
        state_window = Window.partitionBy("state")
        mean = F.sum("total").over(state_window) / F.sum("n_days").over(state_window)
        return weekdays.withColumn(
            "factor", when(mean > 0, col("total") / col("n_days") / mean)
        )

    return stack(
        "metric",
        {
            metric: compute_factors(panel)
            for metric, panel in read_panels(spark, tables).items()
        },
    )


def days_since_hundredth_case(
    spark: SparkSession, tables: str, threshold: int = 100
) -> DataFrame:
    """Return cumulative cases per jurisdiction, aligned to start on the day they first reached `threshold`."""
    threshold_position = array_position(
        transform("series", lambda total: total >= threshold), True
    )
    start_index = coalesce(nullif(threshold_position, lit(0)) - 1, size("series")).cast(
        "int"
    )
    totals = roll_up_series(read_panel(spark, tables, "cases")).with_column(
        "start", start_index
    )
    return (
        totals.rows("cumulative")
        .where(col("index") >= col("start"))
        .select(
            *JURISDICTION,
            datediff("date", get("dates", "start")).alias("day_number"),
            "date",
            "cumulative",
            try_divide("cumulative", get("series", "start")).alias("multiple"),
        )
    )


def jurisdiction_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Cases per 100,000 people and deaths per 100 cases of every jurisdiction, on the last day of both tables."""
    wide_tables = [read_wide(spark, tables, metric) for metric in METRICS]
    last_day = max(
        set.intersection(*(set(day_columns(table.columns)) for table in wide_tables))
    )
    cases, deaths = (Panel.from_wide(table, [last_day]).frame for table in wide_tables)
    case_totals = roll_up(
        cases.withColumn("confirmed", col("series")[0]), sum_or_zero("confirmed")
    )
    death_totals = roll_up(
        deaths.withColumn("deaths", col("series")[0]),
        sum_or_zero("deaths"),
        sum_or_zero("population"),
    )
    return join_null_safe(case_totals, death_totals, JURISDICTION, "left").withColumns(
        {
            "incident_rate": rate("confirmed", INCIDENCE_BASE, "population"),
            "mortality_rate": rate("deaths", MORTALITY_BASE, "confirmed"),
        }
    )


def top_counties_by_incidence(
    spark: SparkSession, tables: str, top: int = 10, n_days: int = 14
) -> DataFrame:
    """Return each state's `top` counties by new cases per 100,000 people over the last `n_days` date columns."""
    cases = read_wide(spark, tables, "cases")
    recent = Panel.from_wide(
        cases, list(day_columns(cases.columns))[-n_days - 1 :]
    ).where(has_county())
    places = place_increments(recent).frame.withColumn(
        "new_cases", array_sum(col("series"))
    )
    new_cases = places.groupBy("state", "county").agg(sum_or_zero("new_cases"))
    populations = (
        read_places(spark, tables, "deaths")
        .groupBy("state", "county")
        .agg(sum_or_zero("population"))
    )
    county_rates = new_cases.join(
        populations.where(col("population") > 0), ["state", "county"]
    ).withColumn("rate", rate("new_cases", INCIDENCE_BASE, "population"))
    # Spark applies the window group limit in each task before the shuffle, so even a large state shuffles few rows.
    position = row_number().over(
        Window.partitionBy("state").orderBy(desc("rate"), "county")
    )
    ranked = county_rates.select(
        "state", position.alias("position"), "county", "new_cases", "population", "rate"
    )
    return ranked.where(col("position") <= top)


def case_death_lag(
    spark: SparkSession, tables: str, longest_lag: int = 28, cutoff: date = CHART_CUTOFF
) -> DataFrame:
    """Compute the correlation between each state's daily cases and its daily deaths `lag_days` later."""
    panels = read_panels(spark, tables)
    cases = state_increments(panels["cases"]).after(cutoff).on_calendar()
    death_dates = (
        date_range(cases.days[0], cases.days[-1] + timedelta(days=longest_lag))
        if cases.days
        else []
    )
    deaths = state_increments(panels["deaths"]).on(death_dates).as_column("deaths")
    lags = explode(sequence(lit(0), lit(longest_lag)))
    days = cases.join(deaths, ["state"]).with_column("lag_days", lags).rows("cases")
    deaths_at_lag = get("deaths", col("index") + col("lag_days"))
    is_paired = col("cases").isNotNull() & deaths_at_lag.isNotNull()
    pairs = days.withColumns(
        {"x": when(is_paired, col("cases")), "y": when(is_paired, deaths_at_lag)}
    )
    # `F.corr` would raise an error on a constant series.
    return pairs.groupBy("state", "lag_days").agg(
        count("x").cast("int").alias("n_pairs"),
        try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y")).alias(
            "correlation"
        ),
    )


def approx_increment_quantiles(
    spark: SparkSession, tables: str, cutoff: date = CHART_CUTOFF
) -> DataFrame:
    """Compute the daily median, 90th and 99th percentiles of place increments using the nearest-rank method.

    A histogram serves as the quantile sketch. Increments are integers, so the number of distinct values per day is
    at most about twice the square root of the sum of their absolute values, regardless of the number of places.
    """
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    histograms = {
        metric: panel.changes()
        .after(cutoff)
        .rows("increment")
        .dropna(subset="increment")
        .groupBy("date", "increment")
        for metric, panel in read_panels(spark, tables).items()
    }
    day_window = Window.partitionBy("metric", "date")
    ranked = stack(
        "metric", {metric: bins.count() for metric, bins in histograms.items()}
    ).withColumns(
        {
            "rank": F.sum("count").over(day_window.orderBy("increment")),
            "n_places": F.sum("count").over(day_window),
        }
    )
    percentile_aggs = [
        F.min(
            when(100 * col("rank") >= percent * col("n_places"), col("increment"))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return ranked.groupBy("metric", "date", "n_places").agg(*percentile_aggs)
