"""Tables updated incrementally from the stream of daily world report files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, date_format, lit

from tallyframe.functions.dates import report_date
from tallyframe.operators.feeds import WORLD_PLACE_KEYS, country_totals, place_counts
from tallyframe.operators.relational import sum_or_zero
from tallyframe.operators.series import with_increments
from tallyframe.schemas import COUNTRY_HISTORY, DATE, STRING, LONG, schema
from tallyframe.sources.partitioned_table import PartitionedTable
from tallyframe.streaming.runner import (
    for_each_batch,
    merge_batch,
    stream_table,
    upsert_into,
)
from tallyframe.streaming.series_table import SeriesTable
from tallyframe.workspace import new_temp_path

PLACE_INCREMENTS_SCHEMA = schema(
    country=STRING,
    province=STRING,
    district=STRING,
    date=DATE,
    confirmed=LONG,
    daily_new=LONG,
)


def stream_country_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert daily country totals into `country_totals` under `output`, including arbitrarily late data."""
    table = PartitionedTable(
        spark,
        f"{output or new_temp_path(spark, 'stream')}/country_totals",
        COUNTRY_HISTORY,
    )
    upsert_into(
        country_totals(stream_table(spark, tables, "world_reports")),
        table,
        ["country", "add_date"],
    )
    return table.read()


def stream_distinct_reports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated world reports to `distinct_reports` under `output` and return the totals per file.

    A duplicate can arrive at any time, but always has the same file name as the original. Each batch is therefore
    merged only into the day partitions it touches, which avoids unbounded streaming state.
    """
    reports = stream_table(spark, tables, "world_reports")
    day = coalesce(
        date_format(report_date(col("file_name")), "yyyy-MM-dd"), lit("undated")
    )
    target_path = f"{output or new_temp_path(spark, 'stream')}/distinct_reports"
    table = PartitionedTable(
        spark, target_path, reports.withColumn("day", day).schema, "day"
    )

    def merge_distinct_rows(batch: DataFrame) -> None:
        merge_batch(table, batch.distinct().withColumn("day", day), reports.columns)

    for_each_batch(reports, "append", target_path, merge_distinct_rows)
    by_file = table.read().groupBy("file_name")
    return by_file.agg(
        count("*").alias("n_rows"), sum_or_zero("confirmed"), sum_or_zero("deaths")
    )


def stream_place_increments(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain daily new cases for each place in the world feed in `place_increments` under `output`.

    A late-arriving file or a correction also recomputes the following increment.
    """
    target_path = f"{output or new_temp_path(spark, 'stream')}/place_increments"
    table = PartitionedTable(spark, target_path, PLACE_INCREMENTS_SCHEMA, "date")

    def with_daily_new(counts: DataFrame) -> DataFrame:
        return with_increments(counts, WORLD_PLACE_KEYS, {"confirmed": "daily_new"})

    series_table = SeriesTable(table, WORLD_PLACE_KEYS, with_daily_new, reach=1)
    reports = stream_table(spark, tables, "world_reports")
    for_each_batch(
        reports,
        "append",
        target_path,
        lambda batch: series_table.take_in(place_counts(batch)),
    )
    return table.read()
