"""Intermediate steps of the trend reports as standalone jobs, for tracing a chart value back to its source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get

from tallyframe.functions.labels import format_total
from tallyframe.operators.hierarchy import (
    JURISDICTION,
    cumulative_series,
    daily_series,
    has_county,
    increment_totals,
    place_increments,
    filter_to_places,
    roll_up,
    roll_up_metrics,
)
from tallyframe.operators.panel import Panel
from tallyframe.operators.relational import stack
from tallyframe.plans.defaults import CHART_CUTOFF
from tallyframe.schemas import WIDE_PLACE
from tallyframe.sources.csv_lines import RawCsv
from tallyframe.sources.report_tree import publish_tree
from tallyframe.sources.tables import (
    METRICS,
    read_panel,
    read_panels,
    read_places,
    read_wide,
)
from tallyframe.workspace import new_temp_path

_PLACE_KEYS = ("uid", "state", "county")


def slim_wide_table(
    spark: SparkSession, tables: str, metric: str = "deaths"
) -> DataFrame:
    """Return a wide table with only the FIPS code, county and state names, and day columns."""
    unused_cols = [
        name
        for name in WIDE_PLACE.names
        if name not in ("fips", "admin2", "province_state")
    ]
    return read_wide(spark, tables, metric).drop(*unused_cols)


def raw_day_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Return the date of each day column in the raw files, with the number of data lines in its file."""
    raw_csv = RawCsv.from_tables(spark, tables)
    return raw_csv.day_columns().join(
        raw_csv.lines.groupBy("file_id").agg(count("*").alias("n_lines")), "file_id"
    )


def place_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot both wide tables to one row per metric, place and day, keeping null totals."""
    return _union_by_metric(read_panels(spark, tables), _PLACE_KEYS, "cumulative")


def named_places(spark: SparkSession, tables: str) -> DataFrame:
    """Return the places included in the daily report: those with both a state and a county name."""
    places_by_metric = {
        metric: read_places(spark, tables, metric).select(*_PLACE_KEYS)
        for metric in METRICS
    }
    return stack("metric", places_by_metric).where(has_county())


def case_increments(
    spark: SparkSession, tables: str, count_unnamed: bool = False
) -> DataFrame:
    """Return daily new cases per place. Places with a missing name get zeros unless `count_unnamed` is set."""
    increments = place_increments(read_panel(spark, tables, "cases"), count_unnamed)
    return increments.rows("daily_new").select(*_PLACE_KEYS, "date", "daily_new")


def charted_death_increments(
    spark: SparkSession, tables: str, cutoff: date = CHART_CUTOFF
) -> DataFrame:
    """Return daily new deaths per place after `cutoff`. The first value is still relative to the previous day."""
    increments = place_increments(read_panel(spark, tables, "deaths")).after(cutoff)
    return increments.rows("daily_new").select(*_PLACE_KEYS, "date", "daily_new")


def national_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the cumulative totals of all places per metric and day."""
    totals = {
        metric: panel.sum_by() for metric, panel in read_panels(spark, tables).items()
    }
    return _union_by_metric(totals, (), "cumulative")


def case_jurisdictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return all charted jurisdictions: the nation and the distinct states and counties in the case table."""
    return roll_up(read_places(spark, tables, "cases"))


def death_jurisdictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the charted jurisdictions in the death table, with the number of places in each."""
    cases_df, deaths_df = (read_places(spark, tables, metric) for metric in METRICS)
    return filter_to_places(roll_up(deaths_df, count("*").alias("n_places")), cases_df)


def jurisdiction_increments(spark: SparkSession, tables: str) -> DataFrame:
    """Sum place-level increments per metric, jurisdiction and day, without applying a cutoff."""
    return _union_by_metric(
        daily_series(read_panels(spark, tables)), JURISDICTION, "daily_new"
    )


def jurisdiction_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum all increments per metric and jurisdiction."""
    return increment_totals(read_panels(spark, tables))


def formatted_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return each jurisdiction's totals with the formatted text used in captions."""
    return jurisdiction_totals(spark, tables).withColumn(
        "total_text", format_total(col("total"))
    )


def totals_tree(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each jurisdiction's totals to the partitioned dataset `totals` in `output`."""
    return publish_tree(
        jurisdiction_totals(spark, tables),
        output or new_temp_path(spark, "report"),
        "totals",
    )


def joined_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Join each jurisdiction's cumulative cases to its cumulative deaths, where available."""
    totals_df = cumulative_series(**read_panels(spark, tables)).rows("cum_confirmed")
    return totals_df.select(
        *JURISDICTION,
        "date",
        "cum_confirmed",
        get("deaths", "index").alias("cum_deaths")
    )


def changes_of_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return day-over-day changes in each jurisdiction's summed totals, differencing the first day against zero."""
    totals = roll_up_metrics(**read_panels(spark, tables))
    return _union_by_metric(
        {metric: panel.changes_from_zero() for metric, panel in totals.items()},
        JURISDICTION,
        "daily_new",
    )


def _union_by_metric(
    panels: dict[str, Panel], keys: tuple[str, ...], value_col: str
) -> DataFrame:
    return stack(
        "metric",
        {
            metric: panel.rows(value_col).select(*keys, "date", value_col)
            for metric, panel in panels.items()
        },
    )
