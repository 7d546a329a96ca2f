"""Date utilities for date column names, daily file names and load ranges."""

import re
from datetime import date, timedelta

# Date columns are named `M/d/yy` in CSV files and `d_M_d_yy` in Parquet tables.
_DAY_COLUMN_PATTERN = re.compile(r"(?:d_)?(\d{1,2})[/_](\d{1,2})[/_](\d{2})", re.ASCII)

ONE_DAY = timedelta(days=1)


def parse_column_date(name: str) -> date | None:
    """Parse a column name as a date, reading the year as 20yy. Return None if it is not a valid date."""
    match = _DAY_COLUMN_PATTERN.fullmatch(name)
    if not match:
        return None
    month, day, year = map(int, match.groups())
    try:
        return date(2000 + year, month, day)
    except ValueError:
        return None


def day_header(day: date) -> str:
    """Format a date as a CSV column header, such as `1/22/20`."""
    return f"{day.month}/{day.day}/{day:%y}"


def day_file(day: date) -> str:
    """Return the daily report file name for a date, such as `01-22-2020.csv`."""
    return f"{day.month:02}-{day.day:02}-{day.year:04}.csv"


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def monday_of(day: date) -> date:
    """Return the Monday of the week containing `day`."""
    return day - timedelta(days=day.weekday())


def month_of(day: date) -> date:
    """Return the first day of the month containing `day`."""
    return day.replace(day=1)
