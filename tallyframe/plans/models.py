"""Models fitted to the case and death time series: forecasting, clustering and wave decomposition."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, transform

from tallyframe.days import ONE_DAY, date_range, monday_of, month_of
from tallyframe.functions.arrays import array_sum
from tallyframe.operators.clustering import cluster_shapes
from tallyframe.operators.fatality import predict_weekly_deaths
from tallyframe.operators.forecasting import forecast_increments
from tallyframe.operators.hierarchy import (
    county_increments,
    has_county,
    place_increments,
    roll_up_series,
)
from tallyframe.operators.waves import gaussian_waves
from tallyframe.sources.tables import read_panel, read_panels


def forecast_new_cases(
    spark: SparkSession,
    tables: str,
    train_end: date = date(2021, 1, 17),
    horizon: int = 14,
) -> DataFrame:
    """Forecast new cases per county for the `horizon` days after `train_end`.

    `actual` holds the reported count for evaluating the forecast; it is null for dates past the end of the table.
    """
    counties = county_increments(read_panel(spark, tables, "cases"))
    holdout = counties.on(
        date_range(train_end + ONE_DAY, train_end + timedelta(days=horizon))
    )
    actuals = holdout.rows("actual").select("state", "county", "date", "actual")
    return actuals.join(
        forecast_increments(counties, train_end, horizon).hint("merge"),
        ["state", "county", "date"],
    )


def predict_deaths_from_cases(
    spark: SparkSession, tables: str, first_week: date = date(2020, 11, 30)
) -> DataFrame:
    """Predict weekly deaths per state from lagged cases, starting at `first_week`, and include the actual counts."""
    weekly = {
        metric: place_increments(panel.where(col("state").isNotNull()))
        .per_period(monday_of)
        .sum_by("state")
        for metric, panel in read_panels(spark, tables).items()
    }
    return predict_weekly_deaths(weekly["cases"], weekly["deaths"], first_week)


def cluster_county_curves(
    spark: SparkSession, tables: str, clusters: int = 4, min_total: int = 100
) -> DataFrame:
    """Cluster counties with at least `min_total` cases by their normalized monthly case distribution."""
    increments = read_panel(spark, tables, "cases").where(has_county()).changes()
    monthly = (
        increments.map(lambda change: greatest(change, lit(0)))
        .per_period(month_of)
        .sum_by("state", "county")
    )
    counties = monthly.frame.withColumn("total", array_sum(col("series"))).where(
        col("total") >= max(min_total, 1)
    )
    shapes = counties.withColumn(
        "shape", transform("series", lambda cases: cases / col("total"))
    ).drop("series")
    return cluster_shapes(shapes, ["state", "county"], clusters).drop("shape")


def decompose_waves(spark: SparkSession, tables: str) -> DataFrame:
    """Decompose each jurisdiction's daily cases into Gaussian waves and return each wave's timing, width and size."""
    return gaussian_waves(
        roll_up_series(place_increments(read_panel(spark, tables, "cases")))
    )
