"""Time series built from the daily feeds, where places can have late start dates, missing days and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    datediff,
    lag,
    lit,
    struct,
    zeroifnull,
)

from tallyframe.days import day_header, date_range
from tallyframe.functions.dates import week_start
from tallyframe.functions.ratios import rate
from tallyframe.operators.feeds import (
    WORLD_PLACE_KEYS,
    filter_domestic,
    filter_after_watermark,
    place_counts,
    list_report_dates,
    select_world_places,
)
from tallyframe.operators.panel import Panel
from tallyframe.operators.relational import scalar_aggregate
from tallyframe.operators.series import (
    series_window,
    forward_fill,
    with_increments,
    with_trend,
)
from tallyframe.sources.tables import read_table
from tallyframe.sources.wide_csv import read_wide_csv, write_wide_csv
from tallyframe.workspace import new_temp_path


def country_daily_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily new cases and a smoothed trend per country, differencing each place before aggregating."""
    counts = place_counts(read_table(spark, tables, "world_reports"))
    increments = with_increments(counts, WORLD_PLACE_KEYS, {"confirmed": "daily_new"})
    countries = increments.groupBy("country", "date").agg(
        F.sum("daily_new").alias("daily_new")
    )
    return with_trend(countries, ["country"], "daily_new")


def state_report_increments(spark: SparkSession, tables: str) -> DataFrame:
    """Compute new cases and deaths per state from the history table and the daily files not yet loaded.

    Missing counts were stored as 0, so rows without a positive case total are filtered out.
    """
    history = read_table(spark, tables, "state_history")
    pending = filter_after_watermark(
        filter_domestic(read_table(spark, tables, "state_reports")), history
    )
    columns = [
        col("province_state").alias("state"),
        col("add_date").alias("date"),
        "confirmed",
        "deaths",
    ]
    totals = (
        history.select(columns)
        .unionByName(pending.select(columns))
        .where(col("state").isNotNull() & (col("confirmed") > 0))
        .groupBy("state", "date")
        .agg(
            F.max("confirmed").alias("confirmed"),
            F.max(zeroifnull("deaths")).alias("deaths"),
        )
    )
    increments = with_increments(
        totals, ["state"], {"confirmed": "new_cases", "deaths": "new_deaths"}
    )
    return increments.withColumn(
        "gap_days", datediff("date", lag("date").over(series_window(["state"])))
    )


def gap_filled_place_series(spark: SparkSession, tables: str) -> DataFrame:
    """Build a continuous daily series for each place in the world feed, forward-filling counts over missing days."""
    reports = read_table(spark, tables, "world_reports")
    last_day = scalar_aggregate(
        select_world_places(reports).where(col("confirmed").isNotNull()), F.max("date")
    )
    return forward_fill(place_counts(reports), WORLD_PLACE_KEYS, last_day)


def weekly_test_positivity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute new cases per 100 new tests by state and week, using the last reports of consecutive weeks."""
    reports = filter_domestic(
        read_table(spark, tables, "state_reports")
    ).withColumnRenamed("province_state", "state")
    week_latest = (
        reports.dropna(subset=["state", "confirmed", "total_test_results"])
        .groupBy("state", week_start(col("add_date")).alias("date"))
        .agg(
            F.max(struct("add_date", "total_test_results", "confirmed")).alias(
                "closing"
            )
        )
        .select("state", "date", "closing.confirmed", "closing.total_test_results")
    )
    increments = with_increments(
        week_latest,
        ["state"],
        {"confirmed": "new_cases", "total_test_results": "new_tests"},
    )
    with_gaps = increments.withColumn(
        "gap_days", datediff("date", lag("date").over(series_window(["state"])))
    )
    positivity = rate("new_cases", 100, "new_tests").alias("positivity")
    consecutive = with_gaps.where(col("gap_days") == 7)
    return consecutive.select(
        "state", col("date").alias("week_start"), "new_cases", "new_tests", positivity
    )


def publish_country_wide_table(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write case totals by country to the CSV table `country_cases` under `output`, with one column per day.

    Reads the table back and returns the day headers and each country's values as comma-separated strings.
    """
    places = select_world_places(read_table(spark, tables, "world_reports"))
    report_dates = list_report_dates(places)
    days = date_range(report_dates[0], report_dates[-1]) if report_dates else []
    totals = places.groupBy("country", "date").agg(
        F.sum("confirmed").alias("confirmed")
    )
    countries = Panel.from_long(totals, ["country"], "confirmed", days)
    path = write_wide_csv(
        countries, output or new_temp_path(spark, "export"), "country_cases"
    )
    cells = array_join(col("series").cast("array<string>"), ",", null_replacement="")
    headers = lit(",".join(map(day_header, days)))
    written = read_wide_csv(spark, path, ["country"], days).frame
    return written.select("country", headers.alias("day_headers"), cells.alias("cells"))
