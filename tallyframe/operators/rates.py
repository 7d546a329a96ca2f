"""Prepare state rates from the history table for map rendering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tallyframe.functions.geo import project_albers, region_key, scale_position
from tallyframe.operators.relational import scalar_aggregate

# The source column in the history table for each map metric.
RATE_COLUMNS = {"incidence": "incident_rate", "mortality": "mortality_rate"}


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Return the rows with the latest `add_date`. States with no row on that date are excluded."""
    return history.where(
        col("add_date") == scalar_aggregate(history, F.max("add_date"))
    )


def with_region(states: DataFrame) -> DataFrame:
    """Add `region`, the join key between the state list and the outlines."""
    return states.withColumn("region", region_key(col("name")))


def with_state_names(snapshots: DataFrame, states: DataFrame) -> DataFrame:
    """Join history rows to the state list on `fips`, adding `abbr`, `name` and the outline join key `region`."""
    return snapshots.join(with_region(states), "fips")


def state_names(states: DataFrame) -> DataFrame:
    """Deduplicate the state list to one row per non-null `fips`, keeping the minimum `name`."""
    return (
        states.where(col("fips").isNotNull())
        .groupBy("fips")
        .agg(F.min("name").alias("name"))
    )


def max_rates(df: DataFrame, *keys: str) -> DataFrame:
    """Return the maximum of each rate column, grouped by `keys`."""
    return df.groupBy(*keys).agg(
        *(F.max(column).alias(column) for column in RATE_COLUMNS.values())
    )


def region_rates(snapshots: DataFrame, states: DataFrame, *by: str) -> DataFrame:
    """Return the maximum of each rate column, grouped by `region` and the `by` columns.

    Both sides are deduplicated before the join to prevent fan-out.
    """
    joined = with_state_names(
        max_rates(snapshots, "fips", *by), states.select("fips", "name").distinct()
    )
    return max_rates(joined, "region", *by)


def latest_rates_by_region(
    history: DataFrame, states: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Return one row per region in `vertices` with its rates from the latest snapshot, or nulls if it has none."""
    return (
        vertices.select("region")
        .distinct()
        .join(region_rates(latest_snapshot(history), states), "region", "left")
    )


def project(vertices: DataFrame, central_lon: float | None = None) -> DataFrame:
    """Add the Albers-projected coordinates `x` and `y`. `central_lon` defaults to the longitude range's midpoint."""
    centre = (
        scalar_aggregate(vertices, (F.min("lon") + F.max("lon")) / 2)
        if central_lon is None
        else lit(central_lon)
    )
    centred = vertices.withColumn("central_lon", centre)
    return centred.withColumns(
        project_albers(col("lon"), col("lat"), col("central_lon"))
    ).drop("central_lon")


def with_scale_position(
    df: DataFrame, shown: DataFrame, midpoint: float = 0.0
) -> DataFrame:
    """Unpivot the two rate columns into one row per `metric`, with its `rate` and `scale_position`.

    Each metric's colour scale extends to the maximum absolute deviation from `midpoint` among the rates in `shown`.
    """
    max_deviations = [
        F.max(F.abs(col(column) - midpoint)).alias(metric)
        for metric, column in RATE_COLUMNS.items()
    ]
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col(column).alias("rate"),
            scale_position(col(column), col("reach")[metric], midpoint).alias(
                "scale_position"
            ),
        )
        for metric, column in RATE_COLUMNS.items()
    ]
    with_extent = df.withColumn(
        "reach", scalar_aggregate(shown, struct(*max_deviations))
    )
    return with_extent.select("*", inline(array(*metric_structs))).drop(
        "reach", *RATE_COLUMNS.values()
    )
