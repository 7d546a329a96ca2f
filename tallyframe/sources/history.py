"""History tables of daily snapshots, backed by files or a database, with support for incremental loads."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyframe.days import ONE_DAY
from tallyframe.operators.feeds import filter_by_date_range
from tallyframe.sources.database import Database
from tallyframe.sources.partitioned_table import PartitionedTable

RowTransform = Callable[[DataFrame], DataFrame]


class History(ABC):
    """Daily snapshots keyed by `add_date`. Date ranges are inclusive, and a bound of None is open-ended."""

    @abstractmethod
    def last_day(self) -> date | None:
        """Return the latest stored report date, or None if the history is empty."""

    @abstractmethod
    def read_days(self, start: date | None, end: date | None) -> DataFrame:
        """Read the rows from `start` to `end`."""

    @abstractmethod
    def store_days(self, df: DataFrame, start: date | None, end: date) -> None:
        """Write all rows for the dates from `start` to `end`. Each date is written atomically."""

    def next_day(self) -> date | None:
        """Return the start date of the next load: the day after the latest stored date."""
        latest_date = self.last_day()
        return latest_date + ONE_DAY if latest_date else None

    def load(
        self, reports: DataFrame, transform: RowTransform, start: date | None, end: date
    ) -> None:
        """Transform and write the daily reports from `start` to `end` in a single job, skipping missing dates."""
        if start is None or start <= end:
            self.store_days(
                transform(filter_by_date_range(reports, start, end)), start, end
            )

    def catch_up(
        self,
        reports: DataFrame,
        transform: RowTransform,
        as_of: date,
        start: date | None = None,
    ) -> date | None:
        """Load from `next_day` (or `start` if the history is empty) to `as_of`, and return the start date used."""
        load_start = self.next_day() or start
        self.load(reports, transform, load_start, as_of)
        return load_start


class FileHistory(PartitionedTable, History):
    """A history table stored as Parquet and partitioned by date."""

    def days(self) -> list[date]:
        """Return the stored report dates in ascending order."""
        return [date.fromisoformat(value) for value in self.partitions()]

    def last_day(self) -> date | None:
        return max(self.days(), default=None)

    def next_day(self) -> date | None:
        """Return the next load's start date, restarting any interrupted load since it may have left gaps."""
        start_dates = [
            _parse_load_range(load_range)[0]
            for load_range in self.journal("loads").interrupted().values()
        ]
        if not start_dates:
            return super().next_day()
        return None if date.min in start_dates else min(start_dates)

    def read_days(self, start: date | None, end: date | None) -> DataFrame:
        df, date_col = self.read(), col(self.partition)
        if start:
            df = df.where(date_col >= lit(start))
        return df.where(date_col <= lit(end)) if end else df

    def store_days(self, df: DataFrame, start: date | None, end: date) -> None:
        lower_bound = start or date.min
        journal = self.journal("loads")
        with journal.recording(f"{lower_bound}_{end}"):
            self.replace(df)
        for entry, load_range in journal.interrupted().items():
            entry_start, entry_end = _parse_load_range(load_range)
            if lower_bound <= entry_start and entry_end <= end:
                journal.close(entry)


@dataclass(frozen=True)
class DatabaseHistory(History):
    """A history backed by an existing table in a SQL database."""

    database: Database
    table: str
    schema: StructType

    def last_day(self) -> date | None:
        return self.database.last_day(self.table, self.schema)

    def read_days(self, start: date | None, end: date | None) -> DataFrame:
        return self.database.read(self.table, self.schema, "confirmed", start, end)

    def store_days(self, df: DataFrame, start: date | None, end: date) -> None:
        self.database.append_days(self.table, df)


def _parse_load_range(load_range: str) -> tuple[date, date]:
    start, end = load_range.split("_")
    return date.fromisoformat(start), date.fromisoformat(end)
