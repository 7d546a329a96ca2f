"""Operators on long-format time series with at most one row per key and `date`.

This constraint bounds every window and packed series by the date range, however skewed the raw feed is.
Deduplicate the input to one row per key and day first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from tallyframe.operators.smoothing import TREND_DEGREE, TREND_WINDOW, smooth


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by `date`."""
    return Window.partitionBy(*keys).orderBy("date")


def with_increments(
    totals: DataFrame, keys: Sequence[str], output_cols: Mapping[str, str]
) -> DataFrame:
    """Add each cumulative column's difference from the previous row, or 0 for the first row of a series.

    `output_cols` maps each cumulative column to the name of its increment column.
    """
    window = series_window(keys)
    is_first = row_number().over(window) == 1
    return totals.withColumns(
        {
            dst: when(is_first, 0).otherwise(col(src) - lag(src).over(window))
            for src, dst in output_cols.items()
        }
    )


def with_trend(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    window: int = TREND_WINDOW,
    degree: int = TREND_DEGREE,
) -> DataFrame:
    """Add the smoothed `trend` of `value_col`, treating the rows of each series as equally spaced."""
    other_cols = [name for name in df.columns if name not in (*keys, "date")]
    packed_df = df.groupBy(*keys).agg(
        sort_array(collect_list(struct("date", *other_cols))).alias("points")
    )
    points = packed_df.withColumn("series", col("points")[value_col]).select(
        *keys, "series", posexplode_outer("points").alias("index", "point")
    )
    return smooth(points, window, degree).select(*keys, "point.*", "trend")


def forward_fill(df: DataFrame, keys: Sequence[str], last_day: Column) -> DataFrame:
    """Forward-fill missing days through `last_day`, adding `days_stale` as the days since the source row."""
    spans = df.withColumn(
        "spare_days", datediff(_day_before_next(keys, last_day), "date")
    )
    filled = spans.withColumn("days_stale", explode(sequence(lit(0), "spare_days")))
    return filled.withColumn("date", date_add("date", "days_stale")).drop("spare_days")


def gaps(df: DataFrame, keys: Sequence[str], last_day: Column) -> DataFrame:
    """Find the missing date ranges (`gap_start` to `gap_end`) between the start of each series and `last_day`."""
    spans = df.select(
        *keys,
        date_add("date", 1).alias("gap_start"),
        _day_before_next(keys, last_day).alias("gap_end")
    )
    return spans.where(col("gap_start") <= col("gap_end"))


def _day_before_next(keys: Sequence[str], last_day: Column) -> Column:
    return coalesce(date_sub(lead("date").over(series_window(keys)), 1), last_day)
