"""The cumulative report: running totals, daily changes and a spline trend for every jurisdiction.

Unlike the daily report, it aggregates places before differencing. It therefore includes first-day totals and places
without a county, and its new cases always sum to the latest total.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, when

from tallyframe.functions.labels import (
    CUMULATIVE_LABELS,
    CUMULATIVE_SUBTITLE,
    build_chart_labels,
)
from tallyframe.operators.hierarchy import (
    JURISDICTION,
    cumulative_series,
    align_to_case_days,
    roll_up_metrics,
    roll_up_combined,
)
from tallyframe.operators.panel import Panel, WideLayout, day_columns
from tallyframe.operators.relational import stack
from tallyframe.operators.splines import spline_trend
from tallyframe.plans.defaults import RUN_TIME
from tallyframe.plans.raw_files import read_wide_files
from tallyframe.sources.data_sets import write_data_set
from tallyframe.sources.report_tree import (
    make_folder_partitioner,
    in_folder_order,
    publish_tree,
    jurisdiction_partition_path,
)
from tallyframe.sources.tables import METRICS, read_panels, read_wide
from tallyframe.workspace import new_temp_path, temporary_copy


def cumulative_trend_report(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Compute cumulative and new cases and deaths for each jurisdiction and each day in the cases table.

    Writes the partitioned dataset `cumulative_trends` under `output`, in `parquet` or `csv` format.
    """
    totals = read_panels(spark, tables)
    report = _totals_and_changes(
        cumulative_series(
            **totals, gather=make_folder_partitioner(totals["cases"].frame)
        )
    )
    return publish_tree(
        report,
        output or new_temp_path(spark, "report"),
        "cumulative_trends",
        file_format,
    )


def run_cumulative_job(
    spark: SparkSession,
    cases_csv: str,
    deaths_csv: str,
    output: str,
    run_time: datetime = RUN_TIME,
    layout: WideLayout = WideLayout(),
) -> DataFrame:
    """Build the full cumulative report from two wide CSV files (paths or URLs) and return the written series.

    Writes the partitioned datasets `cumulative_trends` and `spline_trends` under `output`, each chart's labels and
    partition path to `cumulative_index`, and malformed lines to `quarantine`. A rerun overwrites all of them.
    """
    totals = read_wide_files(
        spark, {"cases": cases_csv, "deaths": deaths_csv}, layout, output
    )
    labels = build_chart_labels(CUMULATIVE_LABELS, run_time) | {
        "subtitle": lit(CUMULATIVE_SUBTITLE)
    }
    with temporary_copy(spark, roll_up_combined(totals)) as sums:
        series = align_to_case_days(sums, totals["cases"].days, totals["deaths"].days)
        chart_index = (
            _final_totals(series)
            .withColumns(labels)
            .withColumn("location", jurisdiction_partition_path())
        )
        write_data_set(chart_index, output, "cumulative_index")
        panels_by_metric = {
            metric: Panel(
                sums.dropna(subset=metric).select(
                    *JURISDICTION, F.col(metric).alias("series")
                ),
                panel.days,
            )
            for metric, panel in totals.items()
        }
        publish_tree(_fit_splines(panels_by_metric), output, "spline_trends")
        partitioned = series.transform(make_folder_partitioner(totals["cases"].frame))
        return publish_tree(
            _totals_and_changes(partitioned), output, "cumulative_trends"
        )


def cumulative_summary(
    spark: SparkSession,
    tables: str,
    run_time: datetime = RUN_TIME,
    source: str | None = None,
) -> DataFrame:
    """Return the final total, title, caption and file name for each chart in the cumulative report."""
    return last_cumulative(spark, tables).withColumns(
        build_chart_labels(CUMULATIVE_LABELS, run_time, source)
    )


def last_cumulative(spark: SparkSession, tables: str) -> DataFrame:
    """Return each jurisdiction's case and death `total` on the last day of the cases table, reading only that day."""
    cases, deaths = (read_wide(spark, tables, metric) for metric in METRICS)
    last_day = list(day_columns(cases.columns))[-1:]
    death_days = [day for day in last_day if day in day_columns(deaths.columns)]
    return _final_totals(
        cumulative_series(
            Panel.from_wide(cases, last_day), Panel.from_wide(deaths, death_days)
        )
    )


def spline_trend_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each jurisdiction's trends and confidence bands to the partitioned dataset `spline_trends` in `output`."""
    return publish_tree(
        spline_trends(spark, tables),
        output or new_temp_path(spark, "report"),
        "spline_trends",
    )


def spline_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Fit penalised splines with 95% confidence bands to the cumulative report's new cases and new deaths."""
    return _fit_splines(roll_up_metrics(**read_panels(spark, tables)))


def _totals_and_changes(partitioned: Panel) -> DataFrame:
    daily_totals = partitioned.transform(in_folder_order).rows("cum_confirmed")
    index = F.col("index")
    new_cases, new_deaths = (
        get(col, index) - when(index == 0, 0).otherwise(get(col, index - 1))
        for col in ("series", "deaths")
    )
    return daily_totals.select(
        *JURISDICTION,
        "date",
        "cum_confirmed",
        new_cases.alias("new_cases"),
        get("deaths", index).alias("cum_deaths"),
        new_deaths.alias("new_deaths"),
        "folder",
    )


def _final_totals(series: Panel) -> DataFrame:
    """Return each jurisdiction's `total` per metric on the last day of its cumulative series."""
    sums = series.frame.where(F.col("series").isNotNull())
    last = len(series.days) - 1
    latest = sums.select(
        *JURISDICTION,
        get("series", last).alias("cases"),
        get("deaths", last).alias("deaths"),
    )
    per_metric = latest.unpivot(list(JURISDICTION), list(METRICS), "metric", "total")
    return per_metric.select("metric", *JURISDICTION, "total")


def _fit_splines(panels_by_metric: Mapping[str, Panel]) -> DataFrame:
    days = panels_by_metric["cases"].days

    def fit_trend(panel: Panel) -> DataFrame:
        available_days = set(panel.days)
        valid_days = [
            day
            for day, previous in zip(days, days[:1] + days)
            if {day, previous} <= available_days
        ]
        return spline_trend(panel.on(days).changes_from_zero().on(valid_days))

    return stack(
        "metric",
        {metric: fit_trend(panel) for metric, panel in panels_by_metric.items()},
    )
