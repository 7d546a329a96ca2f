"""The daily report: data and labels for each jurisdiction's case and death charts.

Each place's series is differenced before aggregation, so a place that misses a day or starts reporting late does not
cause a spike in its state's series.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyframe.functions.labels import DAILY_LABELS, build_chart_labels
from tallyframe.operators.hierarchy import (
    JURISDICTION,
    charted_series,
    increment_totals,
)
from tallyframe.operators.panel import Panel, WideLayout
from tallyframe.operators.relational import join_null_safe
from tallyframe.operators.smoothing import trend_rows
from tallyframe.plans.defaults import CHART_CUTOFF, RUN_TIME
from tallyframe.plans.raw_files import read_wide_files
from tallyframe.sources.data_sets import publish
from tallyframe.sources.report_tree import (
    make_folder_partitioner,
    in_folder_order,
    publish_tree,
    file_partition_path,
    jurisdiction_partition_path,
)
from tallyframe.sources.tables import read_panels
from tallyframe.workspace import new_temp_path


def daily_trend_report(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: date = CHART_CUTOFF,
    file_format: str = "parquet",
) -> DataFrame:
    """Compute daily new cases and deaths with a smoothed trend at the national, state and county levels.

    The series are written to the partitioned dataset `daily_trends` in `output`, as `parquet` or `csv` files.
    """
    trends_df = _trends_with_folders(read_panels(spark, tables), cutoff)
    return publish_tree(
        trends_df, output or new_temp_path(spark, "report"), "daily_trends", file_format
    )


def run_trend_job(
    spark: SparkSession,
    cases_csv: str,
    deaths_csv: str,
    output: str,
    run_time: datetime = RUN_TIME,
    cutoff: date = CHART_CUTOFF,
    layout: WideLayout = WideLayout(),
) -> DataFrame:
    """Build the full daily report from the two wide CSV files (paths or URLs) and return the written series.

    Under `output`, writes the series to `daily_trends`, chart labels to `index`, and malformed lines to `quarantine`.
    """
    totals = read_wide_files(
        spark, {"cases": cases_csv, "deaths": deaths_csv}, layout, output
    )
    _publish_index(_daily_chart_index(totals, run_time), output)
    return publish_tree(_trends_with_folders(totals, cutoff), output, "daily_trends")


def chart_data_index(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    cutoff: date = CHART_CUTOFF,
) -> DataFrame:
    """Write the daily report and its `index`, and check that each chart's `location` points to its series.

    A location is a partition directory in `daily_trends`. `n_points`, `total` and `peak` are the count, sum and
    maximum of the chart's rows as read back from that directory.
    """
    output = output or new_temp_path(spark, "report")
    totals = read_panels(spark, tables)
    trends_df = publish_tree(
        _trends_with_folders(totals, cutoff), output, "daily_trends"
    )
    index_df = _publish_index(_daily_chart_index(totals, run_time), output)
    chart_keys = ["metric", *JURISDICTION]
    # Pre-aggregate so that the path is parsed once per chart and file instead of once per row.
    file_stats_df = trends_df.groupBy(
        *chart_keys, col("_metadata.file_path").alias("file_path")
    ).agg(
        count("*").alias("n_points"),
        F.sum("daily_new").alias("total"),
        F.max("daily_new").alias("peak"),
    )
    chart_stats_df = file_stats_df.groupBy(
        *chart_keys, file_partition_path("file_path").alias("location")
    ).agg(
        F.sum("n_points").alias("n_points"),
        F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
    )
    joined_df = join_null_safe(
        index_df.select(*chart_keys, "output_name", "location"),
        chart_stats_df,
        [*chart_keys, "location"],
        "left",
    )
    return joined_df.fillna({"n_points": 0})


def daily_trends(
    spark: SparkSession, tables: str, cutoff: date = CHART_CUTOFF
) -> DataFrame:
    """Return the daily report rows without writing them."""
    return trend_rows(charted_series(read_panels(spark, tables), cutoff), "daily_new")


def jurisdiction_summary(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    source: str | None = None,
) -> DataFrame:
    """Write each daily chart's total, title, caption and file name to `index` in `output`.

    The total sums all daily increments, including those before the chart cutoff. Captions credit `source`.
    The written index also includes `location`, the partition path of each chart's series.
    """
    index_df = daily_chart_labels(spark, tables, run_time, source)
    return _publish_index(index_df, output or new_temp_path(spark, "report")).drop(
        "location"
    )


def daily_chart_labels(
    spark: SparkSession,
    tables: str,
    run_time: datetime = RUN_TIME,
    source: str | None = None,
) -> DataFrame:
    """Return the totals and labels for the daily charts without writing them."""
    return _daily_chart_index(read_panels(spark, tables), run_time, source)


def _daily_chart_index(
    totals: Mapping[str, Panel], run_time: datetime, source: str | None = None
) -> DataFrame:
    return increment_totals(totals).withColumns(
        build_chart_labels(DAILY_LABELS, run_time, source)
    )


def _publish_index(index_df: DataFrame, output: str) -> DataFrame:
    return publish(
        index_df.withColumn("location", jurisdiction_partition_path()), output, "index"
    )


def _trends_with_folders(totals: Mapping[str, Panel], cutoff: date) -> DataFrame:
    trends_df = trend_rows(
        in_folder_order(
            charted_series(
                totals, cutoff, make_folder_partitioner(totals["cases"].frame)
            )
        ),
        "daily_new",
    )
    return trends_df.select(
        "metric", *JURISDICTION, "date", "daily_new", "trend", "folder"
    )
