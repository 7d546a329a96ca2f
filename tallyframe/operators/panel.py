"""Daily time series packed into an array column, one series per row.

Data volume grows with the number of places, while series length is bounded by the date range. Storing each series
as an array lets differencing, windowing and smoothing run without a shuffle or sort. When a shuffle is needed, it
moves a place's keys once instead of once per day. Series are exploded to one row per day only for output.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tallyframe.days import parse_column_date, date_range
from tallyframe.functions.arrays import (
    array_sum,
    date_array,
    array_diff,
    elements,
    int_array,
    let,
)
from tallyframe.parallel import spread
from tallyframe.schemas import WIDE_PLACE

PLACE_NAMES = {"province_state": "state", "admin2": "county"}

# Days summed per block. Keeps the number of aggregates small enough for whole-stage code generation.
_BLOCK_DAYS = 32


@dataclass(frozen=True)
class WideLayout:
    """The descriptive columns of a wide table, matched case-insensitively. All other columns must be dates.

    `levels` lists the state column, optionally followed by the county column.
    """

    descriptive: Sequence[str] = tuple(WIDE_PLACE.names)
    levels: Sequence[str] = tuple(PLACE_NAMES)

    def __post_init__(self) -> None:
        if not 1 <= len(self.levels) <= len(PLACE_NAMES):
            raise ValueError(
                f"Name a state column and at most one county column, not {list(self.levels)}."
            )

    @property
    def names(self) -> dict[str, str]:
        """The mapping from each lowercased level column to its output name."""
        return dict(zip(map(str.lower, self.levels), PLACE_NAMES.values()))

    def describes(self, column: str) -> bool:
        """Return whether `column` is a descriptive or level column."""
        return column.lower() in map(str.lower, [*self.descriptive, *self.levels])


@dataclass(frozen=True)
class DayBlocks:
    """Block-wise aggregation of series of up to `length` days, using rows with a `block` index and its `counts`."""

    length: int

    @property
    def width(self) -> int:
        """The number of days per block."""
        return max(1, min(self.length, _BLOCK_DAYS))

    def cut(self, packed_df: DataFrame) -> DataFrame:
        """Explode each `series` into one row per block."""
        starts = range(0, max(self.length, 1), self.width)
        slices = ", ".join(
            f"slice(series, {start + 1}, {self.width})" for start in starts
        )
        return packed_df.selectExpr(
            "*", f"posexplode_outer(array({slices})) AS (block, counts)"
        )

    def sums(self, keep_nulls: bool = False) -> Column:
        """Build an aggregate that sums blocks element-wise. An all-null sum is 0 unless `keep_nulls` is set."""
        template = (
            "sum(get(counts, {}))"
            if keep_nulls
            else "coalesce(sum(get(counts, {})), 0L)"
        )
        return F.expr(
            f"array({', '.join(template.format(offset) for offset in range(self.width))})"
        ).alias("counts")

    @staticmethod
    def joined(length: int, condition: Column | None = None) -> Column:
        """Build an aggregate that concatenates blocks matching `condition` into `length` days; null if none match."""
        block = struct("block", "counts")
        blocks = collect_list(block if condition is None else when(condition, block))
        series = F.slice(flatten(sort_array(blocks)["counts"]), 1, length)
        return series if condition is None else when(size(blocks) > 0, series)


def day_columns(
    columns: Sequence[str], layout: WideLayout = WideLayout()
) -> dict[date, str]:
    """Map each date in a wide table to its column name, in chronological order.

    Raises ValueError for a duplicate date or a column that is neither descriptive nor a date.
    """
    columns_by_date: dict[date, str] = {}
    for name in columns:
        if layout.describes(name):
            continue
        day = parse_column_date(name)
        if day is None:
            raise ValueError(f"Column {name!r} is neither descriptive nor a date.")
        if day in columns_by_date:
            raise ValueError(
                f"Columns {columns_by_date[day]!r} and {name!r} name the same date."
            )
        columns_by_date[day] = name
    return dict(sorted(columns_by_date.items()))


def descriptive_columns(
    df: DataFrame, layout: WideLayout = WideLayout()
) -> list[Column]:
    """Return the descriptive columns of a wide table, with the level columns aliased to `state` and `county`."""
    descriptive_cols = [name.lower() for name in df.columns if layout.describes(name)]
    exprs = {name: f"`{name}`" for name in descriptive_cols if name not in layout.names}
    exprs |= dict.fromkeys(PLACE_NAMES.values(), "string(NULL)")
    exprs |= {level: f"`{name}`" for name, level in layout.names.items()}
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def _hint_shuffle_join(packed_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark estimates each array as one element, so it could broadcast a very large panel."""
    return packed_df.hint("merge")


def unpack(packed_df: DataFrame, value_col: str) -> DataFrame:
    """Explode the parallel `dates` and `series` arrays into rows with `index`, `date` and `value_col`.

    The arrays remain available to expressions that reference other days, and are pruned unless selected.
    """
    # posexplode_outer stops Spark from inferring a filter that would evaluate the whole series a second time.
    exploded = packed_df.select(
        "*", posexplode_outer("series").alias("index", value_col)
    )
    return exploded.where(col("index").isNotNull()).withColumn(
        "date", col("dates")[col("index")]
    )


@dataclass(frozen=True)
class Panel:
    """A DataFrame whose `series` array holds one nullable count for each date in `days`."""

    frame: DataFrame
    days: tuple[date, ...]

    @classmethod
    def from_wide(
        cls,
        df: DataFrame,
        days: Sequence[date] | None = None,
        layout: WideLayout = WideLayout(),
    ) -> Panel:
        """Build a panel from a table with one column per day. If `days` is given, only those days are read."""
        columns = day_columns(df.columns, layout)
        selected_days = tuple(columns if days is None else days)
        columns_sql = ", ".join(f"`{columns[day]}`" for day in selected_days)
        series = F.expr(f"CAST(array({columns_sql}) AS array<bigint>)").alias("series")
        return cls(df.select(*descriptive_columns(df, layout), series), selected_days)

    @classmethod
    def from_long(
        cls, df: DataFrame, keys: Sequence[str], value_col: str, days: Sequence[date]
    ) -> Panel:
        """Build a panel from rows that are unique by `keys` and `date`. Missing days are null."""
        calendar = map_from_arrays(date_array(days), int_array(range(len(days))))
        values_by_date = map_from_entries(collect_list(struct("date", value_col)))
        grouped = df.groupBy(*keys).agg(values_by_date.alias("reported"))
        # Merging the maps takes one pass and preserves calendar order; a per-day lookup would rescan the map.
        merged = map_values(
            map_zip_with(calendar, "reported", lambda day, index, count: count)
        )
        return cls(
            grouped.select(*keys, F.slice(merged, 1, len(days)).alias("series")),
            tuple(days),
        )

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a series: every column except `series`."""
        return [name for name in self.frame.columns if name != "series"]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Panel:
        """Apply a DataFrame transformation that leaves `days` unchanged."""
        return Panel(func(self.frame), self.days)

    def where(self, condition: Column) -> Panel:
        """Filter rows by `condition`."""
        return Panel(self.frame.where(condition), self.days)

    def with_column(self, name: str, value: Column) -> Panel:
        """Add a column to the underlying DataFrame."""
        return Panel(self.frame.withColumn(name, value), self.days)

    def join(self, other: DataFrame, keys: Sequence[str]) -> Panel:
        """Inner-join the panel with `other` on `keys`."""
        return Panel(_hint_shuffle_join(self.frame).join(other, list(keys)), self.days)

    def as_column(self, name: str) -> DataFrame:
        """Return the DataFrame with `series` renamed to `name`, ready to be joined to another panel."""
        return _hint_shuffle_join(self.frame.withColumnRenamed("series", name))

    def with_series(self, series: Column, days: Sequence[date] | None = None) -> Panel:
        """Replace the `series` column and, if given, `days`."""
        return Panel(
            self.frame.withColumn("series", series),
            self.days if days is None else tuple(days),
        )

    def map(self, func: Callable[[Column], Column]) -> Panel:
        """Apply `func` to every element of each series."""
        return self.with_series(F.transform("series", func))

    def after(self, cutoff: date) -> Panel:
        """Keep only the days strictly after `cutoff`."""
        offset = bisect_right(self.days, cutoff)
        return self.with_series(
            F.slice("series", offset + 1, len(self.days) - offset), self.days[offset:]
        )

    def series_on(self, days: Sequence[date]) -> Column:
        """Return the `series` column reindexed to `days`, with nulls for days missing from this panel."""
        index_by_day = {day: index for index, day in enumerate(self.days)}
        indices = int_array(index_by_day.get(day, -1) for day in days)
        return let(
            col("series"),
            lambda series: F.transform(indices, lambda index: get(series, index)),
        )

    def on(self, days: Sequence[date]) -> Panel:
        """Reindex the panel to `days`."""
        return (
            self
            if tuple(days) == self.days
            else self.with_series(self.series_on(days), days)
        )

    def on_calendar(self) -> Panel:
        """Reindex the panel to a contiguous date range, filling missing dates with null."""
        return self.on(date_range(self.days[0], self.days[-1])) if self.days else self

    def changes(self) -> Panel:
        """Compute differences between consecutive counts; null on the first day or if either count is null."""
        return self.with_series(array_diff(col("series")))

    def changes_from_zero(self) -> Panel:
        """Compute `changes` with the first day differenced against 0, so the differences sum to the last count."""
        return self.with_series(array_diff(col("series"), before_first=lit(0)))

    def moving_sum(self, before: int, after: int = 0) -> Panel:
        """Compute a rolling sum over a window of calendar days. Days missing from the panel are ignored."""
        starts = [
            bisect_left(self.days, day - timedelta(days=before)) for day in self.days
        ]
        stops = [
            bisect_right(self.days, day + timedelta(days=after)) for day in self.days
        ]
        return self.with_series(_range_sums(starts, stops))

    def per_period(self, period_start: Callable[[date], date]) -> Panel:
        """Resample to one sum per period, such as a week. The result's `days` are the period start dates."""
        periods = [period_start(day) for day in self.days]
        unique_periods = sorted(set(periods))
        starts = [bisect_left(periods, period) for period in unique_periods]
        stops = [bisect_right(periods, period) for period in unique_periods]
        return self.with_series(_range_sums(starts, stops), unique_periods)

    def sum_by(self, *keys: str, keep_nulls: bool = False) -> Panel:
        """Group by `keys` and sum the series element-wise. An all-null sum is 0 unless `keep_nulls` is set."""
        return self.sum_groups(
            keys,
            lambda blocks, sums: blocks.groupBy("block", *keys).agg(sums),
            keep_nulls,
        )

    def sum_groups(
        self,
        keys: Sequence[str],
        agg_func: Callable[[DataFrame, Column], DataFrame],
        keep_nulls: bool = False,
    ) -> Panel:
        """Sum the series element-wise using a custom grouping.

        `agg_func(blocks, sums)` must evaluate the aggregate `sums` grouped by `block` and `keys`. Partial aggregation
        runs before the shuffle, so each group shuffles one row per task and block regardless of its size.
        """
        blocks = DayBlocks(len(self.days))
        agg_df = agg_func(blocks.cut(self.frame), blocks.sums(keep_nulls))
        if blocks.length <= blocks.width:
            return Panel(
                agg_df.select(
                    *keys, F.slice("counts", 1, blocks.length).alias("series")
                ),
                self.days,
            )
        return Panel(
            spread(agg_df, *keys)
            .groupBy(*keys)
            .agg(blocks.joined(blocks.length).alias("series")),
            self.days,
        )

    def packed(self) -> DataFrame:
        """Return the DataFrame with `days` as a `dates` array, so that panels with different days can be unioned."""
        return self.frame.withColumn("dates", date_array(self.days))

    def rows(self, value_col: str) -> DataFrame:
        """Explode the panel to one row per series and day; see `unpack`."""
        return unpack(self.packed(), value_col)


def _range_sums(starts: Sequence[int], stops: Sequence[int]) -> Column:
    def sum_slices(series: Column) -> Column:
        return zip_with(
            int_array(starts),
            int_array(stops),
            lambda start, stop: array_sum(elements(series, start, stop)),
        )

    return let(col("series"), sum_slices)
