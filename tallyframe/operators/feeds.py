"""From the rows of day files to the rows of the state and country histories.

Batch loads and streams share these operators.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull
from pyspark.sql.types import StructType

from tallyframe.days import day_file, date_range
from tallyframe.functions.dates import report_date, parse_update_time
from tallyframe.functions.labels import NATION
from tallyframe.operators.rates import RATE_COLUMNS
from tallyframe.operators.relational import (
    conform_to_schema,
    fill_zero,
    scalar_aggregate,
    sum_or_zero,
)
from tallyframe.schemas import COUNTRY_HISTORY, STATE_FILE, STATE_HISTORY, WORLD_FILE

# The columns that together name a place in the world feed, and what the results call them.
WORLD_PLACE_NAMES = {
    "country_region": "country",
    "province_state": "province",
    "admin2": "district",
}
WORLD_PLACE_KEYS = tuple(WORLD_PLACE_NAMES.values())

# Among several rows for one state and day, the greatest by these columns is the current one.
CURRENT_ROW_ORDER = ("last_update", "confirmed", "deaths")

# The one column of the state feed that the history stores under another name.
STATE_RENAMES = {"case_fatality_ratio": "mortality_rate"}


def with_report_date(reports: DataFrame) -> DataFrame:
    """The rows of day files, with their report date as `add_date`. Rows of other files are left out."""
    return reports.withColumn("add_date", report_date(col("file_name"))).where(
        col("add_date").isNotNull()
    )


def filter_by_days(reports: DataFrame, days: Iterable[date]) -> DataFrame:
    """The rows of the given days' files. The filter is on the file name, so it reaches the scan."""
    return reports.where(col("file_name").isin([day_file(day) for day in days]))


def filter_by_date_range(
    reports: DataFrame, first: date | None, last: date
) -> DataFrame:
    """The rows of the day files from `first`, or from the very beginning, to `last`."""
    if first is None:
        return reports.where(report_date(col("file_name")) <= lit(last))
    return filter_by_days(reports, date_range(first, last))


def filter_after_watermark(rows: DataFrame, history: DataFrame) -> DataFrame:
    """The rows whose `add_date` is later than every one in `history`."""
    mark = scalar_aggregate(history, F.max("add_date"))
    return rows.where(mark.isNull() | (col("add_date") > mark))


def list_report_dates(reports: DataFrame) -> list[date]:
    """The dates of the day files among `reports`, in order. The list is no longer than the calendar."""
    days = with_report_date(reports.select("file_name").distinct())
    return sorted(row.add_date for row in days.select("add_date").collect())


def filter_domestic(state_reports: DataFrame) -> DataFrame:
    """The dated rows of the state feed that belong to the nation."""
    return with_report_date(state_reports.where(col("country_region") == NATION))


def state_snapshots(state_reports: DataFrame) -> DataFrame:
    """State history rows: the domestic reports, with a parsed update time and 0 for every missing number."""
    timed = filter_domestic(state_reports).withColumn(
        "last_update", parse_update_time(col("last_update"), col("add_date"))
    )
    return fill_zero(conform_to_schema(timed, STATE_HISTORY, STATE_RENAMES))


def select_reported_rates(state_reports: DataFrame) -> DataFrame:
    """`fips`, `add_date` and both map rates of the domestic reports, with 0 for a missing rate as in the history."""
    rates = filter_domestic(state_reports).withColumnsRenamed(STATE_RENAMES)
    return rates.select(
        "fips",
        "add_date",
        *(zeroifnull(name).alias(name) for name in RATE_COLUMNS.values())
    )


def country_totals(
    world_reports: DataFrame, missing_as_zero: bool = False
) -> DataFrame:
    """Country history rows: the world feed summed per country and report date.

    One missing count makes its country's total unknown, unless `missing_as_zero`. An unknown total is null, except
    that unknown recoveries are stored as 0.
    """
    total = sum_or_zero if missing_as_zero else _sum_if_complete
    named = with_report_date(world_reports).where(col("country_region").isNotNull())
    totals = named.groupBy("country_region", "add_date").agg(
        total("confirmed"), total("deaths"), total("recovered")
    )
    stamped = totals.withColumns(
        {"last_update": col("add_date"), "recovered": zeroifnull("recovered")}
    )
    return conform_to_schema(stamped, COUNTRY_HISTORY, {"country_region": "country"})


def _sum_if_complete(column: str) -> Column:
    return when(count(column) == count("*"), F.sum(column)).alias(column)


def select_world_places(world_reports: DataFrame) -> DataFrame:
    """The world feed's dated rows that name a country, keyed by `WORLD_PLACE` and `date`."""
    named = with_report_date(world_reports).where(col("country_region").isNotNull())
    return named.withColumnsRenamed({**WORLD_PLACE_NAMES, "add_date": "date"})


def place_counts(world_reports: DataFrame) -> DataFrame:
    """The greatest `confirmed` reported for each world place and date."""
    counted = select_world_places(world_reports).where(col("confirmed").isNotNull())
    return counted.groupBy(*WORLD_PLACE_KEYS, "date").agg(
        F.max("confirmed").alias("confirmed")
    )


def aggregate_state_counts(state_reports: DataFrame) -> DataFrame:
    """The greatest `confirmed` reported for each named state and date."""
    rows = filter_domestic(state_reports).withColumnsRenamed(
        {"province_state": "state", "add_date": "date"}
    )
    counted = rows.where(col("state").isNotNull() & col("confirmed").isNotNull())
    return counted.groupBy("state", "date").agg(F.max("confirmed").alias("confirmed"))


@dataclass(frozen=True)
class Feed:
    """One of the publisher's series of day files: what is read from a file, and how it reaches which history."""

    name: str
    file_columns: StructType
    reports_table: str
    history_table: str
    to_history: Callable[[DataFrame], DataFrame]


STATE_FEED = Feed(
    "state", STATE_FILE, "state_reports", "state_history", state_snapshots
)
WORLD_FEED = Feed(
    "world", WORLD_FILE, "world_reports", "country_history", country_totals
)
FEEDS = (STATE_FEED, WORLD_FEED)
FEED_NAMES = [feed.name for feed in FEEDS]
