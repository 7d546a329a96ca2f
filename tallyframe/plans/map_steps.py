"""Intermediate steps of the rate maps, exposed as standalone jobs to debug the colour assigned to a state."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.rates import (
    RATE_COLUMNS,
    with_scale_position,
    max_rates,
    latest_snapshot,
    latest_rates_by_region,
    project,
    region_rates,
    with_region,
    with_state_names,
)
from tallyframe.sources.tables import read_table


def outline_points(spark: SparkSession, tables: str) -> DataFrame:
    """Read the outline vertices with their declared schema."""
    return read_table(spark, tables, "outline_vertices")


def projected_points(spark: SparkSession, tables: str) -> DataFrame:
    """Project the outline vertices to map coordinates."""
    return project(outline_points(spark, tables)).drop("lon", "lat")


def state_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the state dimension with `region`, the join key to the outlines."""
    return with_region(read_table(spark, tables, "state_dim"))


def latest_state_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest daily snapshot of the state history."""
    return latest_snapshot(read_table(spark, tables, "state_history"))


def named_state_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Join the maximum stored rates per FIPS code and day to the state dimension, dropping unmatched codes."""
    daily_rates = max_rates(
        read_table(spark, tables, "state_history"), "fips", "add_date"
    )
    enriched = with_state_names(daily_rates, read_table(spark, tables, "state_dim"))
    return enriched.select("abbr", "name", "fips", "add_date", *RATE_COLUMNS.values())


def states_by_rate(
    spark: SparkSession, tables: str, metric: str = "incidence"
) -> DataFrame:
    """Join the latest snapshot to the state dimension and sort by the `metric` rate in ascending order."""
    enriched = with_state_names(
        latest_state_rows(spark, tables), read_table(spark, tables, "state_dim")
    )
    return enriched.select("abbr", "name", "fips", RATE_COLUMNS[metric]).orderBy(
        RATE_COLUMNS[metric], "fips"
    )


def rated_points(spark: SparkSession, tables: str) -> DataFrame:
    """Left join the outline vertices to their region's latest rates; unmatched regions get null rates."""
    rates = region_rates(
        latest_state_rows(spark, tables), read_table(spark, tables, "state_dim")
    )
    return outline_points(spark, tables).join(rates, "region", "left")


def region_colours(
    spark: SparkSession, tables: str, midpoint: float = 0.0
) -> DataFrame:
    """Return each outlined region's latest rate per metric and its position on a colour scale centred on `midpoint`."""
    inputs = (
        read_table(spark, tables, name)
        for name in ("state_history", "state_dim", "outline_vertices")
    )
    rates = latest_rates_by_region(*inputs)
    return with_scale_position(rates, shown=rates, midpoint=midpoint)
