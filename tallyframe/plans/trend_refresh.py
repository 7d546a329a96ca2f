"""Incremental refresh of stored trends as new day columns are added to the wide table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyframe.functions.dates import week_start
from tallyframe.operators.hierarchy import county_increments
from tallyframe.operators.panel import Panel, day_columns
from tallyframe.operators.smoothing import TREND_WINDOW, trend_rows
from tallyframe.plans.defaults import CHART_CUTOFF
from tallyframe.schemas import DATE, DOUBLE, STRING, LONG, schema
from tallyframe.sources.partitioned_table import PartitionedTable
from tallyframe.sources.tables import read_wide
from tallyframe.workspace import materialize, new_temp_path

COUNTY_TRENDS = schema(
    state=STRING, county=STRING, date=DATE, daily_new=LONG, trend=DOUBLE, week=DATE
)


def incremental_trend_refresh(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    stored_until: date = date(2021, 1, 24),
) -> DataFrame:
    """Incrementally update stored county case trends with the day columns after `stored_until`.

    If `county_trends` does not exist in `output`, it is seeded as of that date. New days affect only the last
    half window of a trend, so only the last window of existing columns is read and only the latest weekly
    partitions are rewritten. Returns the upserted rows with their `action` and previous value, `old_trend`.
    """
    wide_df = read_wide(spark, tables, "cases")
    days = list(day_columns(wide_df.columns))
    stored_days = [day for day in days if day <= stored_until]
    table = PartitionedTable(
        spark,
        f"{output or new_temp_path(spark, 'report')}/county_trends",
        COUNTY_TRENDS,
        "week",
    )
    table.seed(lambda: _county_trends(wide_df, stored_days))
    table.recover()

    chart_days = [day for day in stored_days if day > CHART_CUTOFF]
    finalized_until = (
        chart_days[-1 - TREND_WINDOW // 2]
        if len(chart_days) >= TREND_WINDOW
        else CHART_CUTOFF
    )
    needs_refresh = (col("date") > lit(finalized_until)) & (
        col("week") >= week_start(lit(finalized_until))
    )
    recomputed_df = _county_trends(
        wide_df, days[max(len(stored_days) - TREND_WINDOW - 1, 0) :]
    ).where(needs_refresh)
    merge_keys = ["state", "county", "date"]
    stored_df = (
        table.read()
        .where(needs_refresh)
        .select(*merge_keys, col("trend").alias("old_trend"))
    )
    joined_df = recomputed_df.join(
        stored_df.withColumn("action", lit("update")), merge_keys, "left"
    )
    changes_df = materialize(joined_df.fillna({"action": "insert"}))
    table.merge(changes_df, merge_keys)
    return changes_df.select(*merge_keys, "action", "daily_new", "trend", "old_trend")


def _county_trends(wide_df: DataFrame, days: Sequence[date]) -> DataFrame:
    increments = county_increments(Panel.from_wide(wide_df, days)).after(CHART_CUTOFF)
    return trend_rows(increments.packed(), "daily_new").withColumn(
        "week", week_start(col("date"))
    )
