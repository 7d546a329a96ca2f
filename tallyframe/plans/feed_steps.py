"""Intermediate steps of the history loads, exposed as standalone jobs to preview a load without writing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_format

from tallyframe.functions.dates import (
    day_file_name,
    parse_time,
    report_date,
    parse_update_time,
)
from tallyframe.operators.feeds import (
    FEEDS,
    STATE_RENAMES,
    WORLD_PLACE_KEYS,
    country_totals,
    with_report_date,
    filter_domestic,
    filter_after_watermark,
    state_snapshots,
    select_world_places,
)
from tallyframe.operators.relational import (
    conform_to_schema,
    fill_zero,
    profile_columns,
    stack,
)
from tallyframe.schemas import STATE_HISTORY
from tallyframe.sources.tables import read_table


def feed_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row count, data type and non-null count of every column in both feeds."""
    return stack(
        "feed",
        {
            f.name: profile_columns(read_table(spark, tables, f.reports_table))
            for f in FEEDS
        },
    )


def dated_world_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Return the daily world reports with the report date added."""
    return with_report_date(read_table(spark, tables, "world_reports"))


def world_place_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Select place, date and counts from the world feed, using the output column names."""
    places = select_world_places(read_table(spark, tables, "world_reports"))
    return places.select(*WORLD_PLACE_KEYS, "date", "confirmed", "deaths", "recovered")


def world_update_times(spark: SparkSession, tables: str) -> DataFrame:
    """Count world feed rows by file name and raw update time, and add the date and timestamp parsed from them."""
    grouped = read_table(spark, tables, "world_reports").groupBy(
        "file_name", "last_update"
    )
    parsed_cols = {
        "report_date": report_date(col("file_name")),
        "updated_at": parse_time(col("last_update")),
    }
    return grouped.agg(count("*").alias("n_rows")).withColumns(parsed_cols)


def all_country_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return country totals for every day in the world feed, including days not yet loaded."""
    return country_totals(read_table(spark, tables, "world_reports"))


def domestic_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw state report rows that pass the load's domestic filter."""
    return filter_domestic(read_table(spark, tables, "state_reports"))


def zero_filled_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Return the domestic state reports with numeric nulls filled with 0."""
    return fill_zero(domestic_reports(spark, tables))


def timed_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Return the domestic state reports with `last_update` parsed, falling back to the report date when null."""
    reports = domestic_reports(spark, tables)
    return reports.withColumn(
        "last_update", parse_update_time(col("last_update"), col("add_date"))
    )


def conformed_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Conform the domestic state reports to the state history schema, preserving numeric nulls."""
    return conform_to_schema(timed_reports(spark, tables), STATE_HISTORY, STATE_RENAMES)


def state_history_with_pending(spark: SparkSession, tables: str) -> DataFrame:
    """Union the state history with all daily snapshots after its watermark."""
    history = read_table(spark, tables, "state_history")
    return history.unionByName(
        filter_after_watermark(
            state_snapshots(read_table(spark, tables, "state_reports")), history
        )
    )


def history_date_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return each state history row's source file name, ISO date and display-formatted update time."""
    return read_table(spark, tables, "state_history").select(
        "province_state",
        day_file_name(col("add_date")).alias("file_name"),
        date_format("add_date", "yyyy-MM-dd").alias("iso_date"),
        date_format("last_update", "MMMM dd, yyyy hh:mma").alias("updated"),
    )
