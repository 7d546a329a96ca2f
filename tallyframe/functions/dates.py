"""Column expressions for the feeds' date and timestamp formats. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    lit,
    regexp_replace,
    sequence,
    substring,
    trunc,
    when,
)

_DAY_FILE_PATTERN = r"\A(\d\d)-(\d\d)-((?!0000)\d{4})\.csv\z"
_DAY_HEADER_PATTERN = r"\A(\d\d?)/(\d\d?)/(\d\d)\z"
_UPDATE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"


def report_date(file_name: Column) -> Column:
    """Parse the report date from an `MM-dd-yyyy.csv` file name; null for any other name."""
    iso_text = concat(substring(file_name, 7, 4), lit("-"), substring(file_name, 1, 5))
    return when(file_name.rlike(_DAY_FILE_PATTERN), iso_text.try_cast("date"))


def day_file_name(day: Column) -> Column:
    """Format a date as a daily report file name."""
    return date_format(day, "MM-dd-yyyy'.csv'")


def header_date(header: Column) -> Column:
    """Parse an `M/d/yy` column header as a date, reading the year as 20yy; null for any other header."""
    return when(
        header.rlike(_DAY_HEADER_PATTERN),
        regexp_replace(header, _DAY_HEADER_PATTERN, "20$3-$1-$2"),
    ).try_cast("date")


def parse_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` or `yyyy-MM-dd` as a timestamp without time zone."""
    return when(text.rlike(_UPDATE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_update_time(text: Column, day: Column) -> Column:
    """Parse a row's last-updated timestamp, defaulting to midnight on the report date if `text` is null."""
    return when(text.isNull(), day.cast("timestamp_ntz")).otherwise(parse_time(text))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def days_after(watermark: Column, end: Column) -> Column:
    """Return an array of dates from `watermark` (exclusive) to `end` (inclusive); null if the range is empty."""
    return when(watermark < end, sequence(date_add(watermark, 1), end))
