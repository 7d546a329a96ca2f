"""Incremental loads of daily files into the state and country history tables.

Input tables are never modified. Each load writes to the history table of the same name in `output`, which is seeded
from the input table. Rerunning with the same `output` resumes where the previous run stopped.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, when

from tallyframe.functions.dates import day_file_name, days_after
from tallyframe.operators.feeds import (
    FEEDS,
    STATE_FEED,
    WORLD_FEED,
    Feed,
    filter_by_date_range,
    country_totals,
    filter_domestic,
    filter_by_days,
    list_report_dates,
)
from tallyframe.operators.relational import stack, sum_or_zero
from tallyframe.plans.defaults import FIRST_REPORT_DAY, LOAD_AS_OF, RUN_TIME
from tallyframe.schemas import TABLES
from tallyframe.sources.history import FileHistory
from tallyframe.sources.tables import read_table
from tallyframe.workspace import new_temp_path


def open_history(
    spark: SparkSession, output: str | None, feed: Feed, name: str | None = None
) -> FileHistory:
    """Open and recover a feed's history in `output` or a new temp directory. `name` overrides the table name."""
    base_dir = output or new_temp_path(spark, "histories")
    history = FileHistory(
        spark, f"{base_dir}/{name or feed.history_table}", TABLES[feed.history_table]
    )
    history.recover()
    return history


def get_or_copy_history(
    spark: SparkSession,
    tables: str,
    output: str | None,
    feed: Feed,
    name: str | None = None,
) -> FileHistory:
    """Open a feed's history in `output`, seeding it from the input table if it does not exist."""
    history = open_history(spark, output, feed, name)
    history.seed(lambda: read_table(spark, tables, feed.history_table))
    return history


def store_state_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store the state history in `output`, partitioned by day, and read it back without loading new reports."""
    return get_or_copy_history(spark, tables, output, STATE_FEED).read()


def load_state_daily(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    as_of: date = LOAD_AS_OF,
) -> DataFrame:
    """Load the daily state files after the watermark, up to `as_of`, and return the full history."""
    history = get_or_copy_history(spark, tables, output, STATE_FEED)
    history.catch_up(
        read_table(spark, tables, "state_reports"), STATE_FEED.to_history, as_of
    )
    return history.read()


def load_world_daily(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    as_of: date = LOAD_AS_OF,
    missing_as_zero: bool = False,
) -> DataFrame:
    """Load country totals from the daily world files after the watermark, and return the full history.

    A single null count makes its country's total null, unless `missing_as_zero` is set.
    """
    history = get_or_copy_history(spark, tables, output, WORLD_FEED)
    reports = read_table(spark, tables, "world_reports")
    history.catch_up(
        reports, lambda pending: country_totals(pending, missing_as_zero), as_of
    )
    return history.read()


def backfill_country_history(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    start: date = FIRST_REPORT_DAY,
    as_of: date = RUN_TIME.date(),
) -> DataFrame:
    """Backfill the country history from scratch, treating nulls as 0 so they do not propagate to country totals."""
    history = open_history(spark, output, WORLD_FEED)
    reports = read_table(spark, tables, "world_reports")
    history.catch_up(
        reports,
        lambda pending: country_totals(pending, missing_as_zero=True),
        as_of,
        start,
    )
    return history.read()


def resume_interrupted_load(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    as_of: date = LOAD_AS_OF,
) -> DataFrame:
    """Reload the last day of a partially written state history, then load the pending days.

    Returns control totals for each stored day, and whether it was `replaced`, `added` or `kept`.
    """
    history = get_or_copy_history(spark, tables, output, STATE_FEED)
    stored_days = history.days()
    start_day = history.next_day()
    # Restart from the last stored day, or earlier if an interrupted load run by this library started before it.
    if start_day and stored_days:
        start_day = min(start_day, stored_days[-1])
    reports = read_table(spark, tables, "state_reports")
    reloaded_days = list_report_dates(
        filter_domestic(filter_by_date_range(reports, start_day, as_of))
    )
    history.load(reports, STATE_FEED.to_history, start_day, as_of)

    day = col("add_date")
    outcome = (
        when(~day.isin(reloaded_days), "kept")
        .when(day.isin(stored_days), "replaced")
        .otherwise("added")
    )
    totals = (
        history.read()
        .groupBy(day)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("province_state").alias("n_states"),
            sum_or_zero("confirmed"),
            sum_or_zero("deaths"),
        )
    )
    return totals.select(
        day, outcome.alias("outcome"), "n_rows", "n_states", "confirmed", "deaths"
    )


def load_skipped_days(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load late-arriving daily world files dated before the watermark, and return the new rows."""
    history = get_or_copy_history(spark, tables, output, WORLD_FEED)
    reports = read_table(spark, tables, "world_reports")
    stored_days = set(history.days())
    watermark = max(stored_days, default=date.min)
    skipped_days = [
        day
        for day in list_report_dates(reports)
        if day < watermark and day not in stored_days
    ]
    history.replace(country_totals(filter_by_days(reports, skipped_days)))
    return history.read().where(col("add_date").isin(skipped_days))


def high_water_marks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each feed's watermark, the latest date in its history, as `mark`."""
    watermark = F.max("add_date").alias("mark")
    return stack(
        "feed",
        {
            feed.name: read_table(spark, tables, feed.history_table).agg(watermark)
            for feed in FEEDS
        },
    )


def pending_dates(
    spark: SparkSession, tables: str, as_of: date = LOAD_AS_OF
) -> DataFrame:
    """Return the dates each feed's next load will request."""
    pending = explode(days_after(col("mark"), lit(as_of))).alias("date")
    return high_water_marks(spark, tables).select("feed", pending, "mark")


def pending_report_dates(
    spark: SparkSession, tables: str, as_of: date = LOAD_AS_OF
) -> DataFrame:
    """Return the daily files the next loads will request, and whether each was published by the end of `as_of`."""
    files = read_table(spark, tables, "report_files").where(
        col("published_at").cast("date") <= lit(as_of)
    )
    published = files.select(
        "feed", "file_name", lit(True).alias("available")
    ).distinct()
    expected = pending_dates(spark, tables, as_of).withColumn(
        "file_name", day_file_name(col("date"))
    )
    availability = expected.join(published, ["feed", "file_name"], "left").fillna(
        {"available": False}
    )
    return availability.select("feed", "date", "mark", "file_name", "available")
