"""Roll up place-level data to the nation, state and county levels."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from tallyframe.functions.arrays import array_sum, date_array
from tallyframe.operators.panel import DayBlocks, Panel
from tallyframe.operators.relational import join_null_safe, stack
from tallyframe.parallel import spread

LEVELS = ("state", "county")
JURISDICTION = ("level", *LEVELS)

# Repartitions so that each jurisdiction's rows share a partition. May add columns derived only from the jurisdiction.
CombineFn = Callable[[DataFrame], DataFrame]


def has_county() -> Column:
    """Return a predicate for places with both a state and a county name, which excludes territories and ships."""
    return col("state").isNotNull() & col("county").isNotNull()


def place_increments(places: Panel, include_unnamed: bool = False) -> Panel:
    """Compute each place's daily new cases or deaths from its cumulative totals.

    The increment is 0 on the first day. Unless `include_unnamed` is set, it is also 0 on every day for a place with
    no state or county name. It is null if either day's total is missing, and negative after a downward correction.
    """
    zeros = array_repeat(lit(0).cast("bigint"), len(places.days))
    from_second_day = F.slice("series", 2, len(places.days))
    increments = concat(F.slice(zeros, 1, 1), from_second_day)
    return places.changes().with_series(
        when(has_county() | include_unnamed, increments).otherwise(zeros)
    )


def to_long_panel(places: Panel) -> DataFrame:
    """Return one row per place and day, with the running total as `cumulative` and the increment as `daily_new`."""
    with_totals = places.with_column("totals", col("series"))
    cumulative = col("totals")[col("index")].alias("cumulative")
    long_df = place_increments(with_totals).rows("daily_new")
    return long_df.select(
        "uid", "fips", "state", "county", "date", cumulative, "daily_new"
    )


def roll_up(
    places: DataFrame,
    *aggregates: Column,
    by: Sequence[str] = (),
    levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Compute `aggregates` for the nation and every named jurisdiction in `levels` in a single aggregation.

    A place with a null name gets no row at that level, but still contributes to the levels above it.
    """
    sets = [[*by, *levels[:depth]] for depth in range(len(levels) + 1)]
    level = coalesce(
        *(when(grouping(name) == 0, name) for name in reversed(levels)), lit("nation")
    )
    is_named = reduce(
        and_, ((grouping(name) == 1) | col(name).isNotNull() for name in levels)
    )
    agg_df = places.groupingSets(sets, *by, *levels).agg(
        level.alias("level"), is_named.alias("is_named"), *aggregates
    )
    other_cols = agg_df.drop("level", "is_named", *levels).columns
    return agg_df.where("is_named").select("level", *levels, *other_cols)


def roll_up_series(places: Panel, levels: Sequence[str] = LEVELS) -> Panel:
    """Sum the place series element-wise for the nation and every jurisdiction in `levels`, treating nulls as 0."""
    return places.sum_groups(
        ("level", *levels),
        lambda df, sums: roll_up(df, sums, by=["block"], levels=levels),
    )


def roll_up_combined(
    panels: Mapping[str, Panel], gather: CombineFn | None = None
) -> DataFrame:
    """Return one row per reported jurisdiction, with a summed series column per metric (null if it has no places).

    All metrics share the same two shuffles and need no join. `gather` performs the second shuffle, so callers can
    control the output partitioning without adding a third.
    """
    places = stack(
        "metric",
        {
            metric: panel.frame.select(*LEVELS, "series")
            for metric, panel in panels.items()
        },
    )
    blocks = DayBlocks(max(len(panel.days) for panel in panels.values()))
    block_sums = roll_up(blocks.cut(places), blocks.sums(), by=["metric", "block"])
    shuffled = gather(block_sums) if gather else spread(block_sums, *JURISDICTION)
    series = [
        blocks.joined(len(panel.days), col("metric") == name).alias(name)
        for name, panel in panels.items()
    ]
    return _filter_reported(
        shuffled.groupBy(shuffled.drop("metric", "block", "counts").columns).agg(
            _has_cases(), *series
        )
    )


def _has_cases() -> Column:
    return bool_or(col("metric") == "cases").alias("has_cases")


def _filter_reported(jurisdictions: DataFrame) -> DataFrame:
    """Keep the nation, plus the states and counties present in the case table."""
    return jurisdictions.where(col("has_cases") | (col("level") == "nation")).drop(
        "has_cases"
    )


def filter_to_places(jurisdictions: DataFrame, places: DataFrame) -> DataFrame:
    """Keep the nation, plus the states and counties present in `places`."""
    nation = places.sparkSession.range(1).select(lit("nation").alias("level"))
    valid_keys = roll_up(places).unionByName(nation, allowMissingColumns=True)
    return join_null_safe(jurisdictions, valid_keys, JURISDICTION, "left_semi")


def roll_up_metrics(cases: Panel, deaths: Panel) -> dict[str, Panel]:
    """Roll up cases and deaths by jurisdiction. States and counties missing from the case table are dropped."""
    return {
        "cases": roll_up_series(cases),
        "deaths": roll_up_series(deaths).transform(
            lambda df: filter_to_places(df, cases.frame)
        ),
    }


def state_increments(places: Panel) -> Panel:
    """Sum daily increments by state, excluding places with a null state."""
    return place_increments(places.where(col("state").isNotNull())).sum_by("state")


def county_increments(places: Panel) -> Panel:
    """Sum daily increments by county, excluding places with a null state or county."""
    return place_increments(places.where(has_county())).sum_by("state", "county")


def daily_series(totals: Mapping[str, Panel]) -> dict[str, Panel]:
    """Compute each metric's daily increments per jurisdiction from place-level cumulative totals."""
    return roll_up_metrics(
        place_increments(totals["cases"]), place_increments(totals["deaths"])
    )


def charted_series(
    totals: Mapping[str, Panel], cutoff: date, gather: CombineFn | None = None
) -> DataFrame:
    """Return the daily increments after `cutoff` as one packed row per jurisdiction and `metric`."""
    increments = {
        metric: place_increments(panel).after(cutoff)
        for metric, panel in totals.items()
    }
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col(metric).alias("series"),
            date_array(panel.days).alias("dates"),
        )
        for metric, panel in increments.items()
    ]
    rollup_df = roll_up_combined(increments, gather)
    keys = rollup_df.drop(*totals).columns
    return rollup_df.select(*keys, inline(array(*metric_structs))).select(
        "metric", *keys, "series", "dates"
    )


def increment_totals(totals: Mapping[str, Panel]) -> DataFrame:
    """Sum all increments into a `total` per metric and jurisdiction."""
    total = array_sum(col("series")).alias("total")
    places = {
        metric: place_increments(panel).frame.select(*LEVELS, total)
        for metric, panel in totals.items()
    }
    sums = [
        F.sum(when(col("metric") == metric, col("total"))).alias(metric)
        for metric in totals
    ]
    rollup_df = _filter_reported(roll_up(stack("metric", places), _has_cases(), *sums))
    by_metric = explode(
        create_map(*(arg for metric in totals for arg in (lit(metric), metric)))
    )
    long_df = rollup_df.select(
        *JURISDICTION, by_metric.alias("metric", "total")
    ).dropna(subset="total")
    return long_df.select("metric", *JURISDICTION, "total")


def cumulative_series(
    cases: Panel, deaths: Panel, gather: CombineFn | None = None
) -> Panel:
    """Return cumulative cases per jurisdiction, with cumulative deaths for the same days in the `deaths` array.

    Deaths are null for any jurisdiction or day missing from the death table.
    """
    return align_to_case_days(
        roll_up_combined({"cases": cases, "deaths": deaths}, gather),
        cases.days,
        deaths.days,
    )


def align_to_case_days(
    rollup_df: DataFrame, case_days: tuple[date, ...], death_days: tuple[date, ...]
) -> Panel:
    """Convert `roll_up_combined` output to the `cumulative_series` format, aligning deaths to `case_days`."""
    aligned = (
        Panel(rollup_df.withColumnRenamed("deaths", "series"), death_days)
        .on(case_days)
        .frame
    )
    return Panel(
        aligned.withColumnRenamed("series", "deaths").withColumnRenamed(
            "cases", "series"
        ),
        case_days,
    )
