"""Jobs that unpivot the wide tables to long format, and preview and profile the data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, row_number, when

from tallyframe.operators.hierarchy import to_long_panel, roll_up
from tallyframe.operators.ordering import with_rows_before
from tallyframe.operators.panel import Panel
from tallyframe.operators.relational import join_null_safe, profile_columns, stack
from tallyframe.parallel import spread
from tallyframe.plans.defaults import CHART_CUTOFF
from tallyframe.sources.data_sets import publish
from tallyframe.sources.tables import METRICS, read_panel, read_panels, read_places
from tallyframe.workspace import new_temp_path


def place_daily_increments(spark: SparkSession, tables: str) -> DataFrame:
    """Return cumulative and daily new cases and deaths for each place, in long format."""
    return stack(
        "metric",
        {
            metric: to_long_panel(panel)
            for metric, panel in read_panels(spark, tables).items()
        },
    )


def state_increments_with_territories(
    spark: SparkSession, tables: str, cutoff: date = CHART_CUTOFF
) -> DataFrame:
    """Sum new cases by state and date, including the territories and ships that the daily report shows as 0.

    `without_county` is the portion of `daily_new` from places with a null county.
    """
    places = read_panel(spark, tables, "cases").where(col("state").isNotNull())
    flagged = places.with_column("no_county", col("county").isNull())
    subtotals = (
        flagged.changes().after(cutoff).sum_by("state", "no_county").rows("part")
    )
    return subtotals.groupBy("state", "date").agg(
        F.sum("part").alias("daily_new"),
        F.sum(when(col("no_county"), col("part")).otherwise(0)).alias("without_county"),
    )


def sorted_panel_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write `sorted_panel` to `sorted_cases` in `output`. Reading its files in name order preserves the sort order."""
    return publish(
        sorted_panel(spark, tables),
        output or new_temp_path(spark, "export"),
        "sorted_cases",
    )


def sorted_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Return the long-format case panel, sorted and numbered by state, county, date and uid, with nulls last.

    Only the places are ranked. Places with the same state and county interleave by date, so each row number is
    derived from the group's offset and size, the date index, and the place's rank within the group.
    """
    panel = read_panel(spark, tables, "cases")
    keys = ["state", "county"]
    ranked = with_rows_before(
        panel.frame.select(*keys, "uid"),
        [asc_nulls_last(key) for key in [*keys, "uid"]],
    )
    groups = ranked.groupBy(*keys).agg(
        F.min("rows_before").alias("group_start"), count("*").alias("namesakes")
    )
    first_position = col("group_start") * (len(panel.days) - 1) + col("rows_before") + 1
    offsets = join_null_safe(ranked, groups, keys, "inner").select(
        "uid", first_position.alias("start"), "namesakes"
    )
    long_df = (
        panel.transform(lambda places: spread(places, "uid"))
        .join(offsets, ["uid"])
        .rows("cumulative")
    )
    position = (col("start") + col("index") * col("namesakes")).alias("position")
    return long_df.select(position, *keys, "date", "uid", "cumulative").orderBy(
        "position"
    )


def panel_preview(spark: SparkSession, tables: str, size: int = 1000) -> DataFrame:
    """Return the first `size` rows of the long-format case panel, ordered by date and uid."""
    return _first_rows(read_panel(spark, tables, "cases"), "confirmed", size)


def death_panel_preview(
    spark: SparkSession, tables: str, size: int = 1000
) -> DataFrame:
    """Return the first `size` rows of the long-format death panel, ordered by date and uid."""
    return _first_rows(read_panel(spark, tables, "deaths"), "deaths", size)


def _first_rows(panel: Panel, value_col: str, size: int) -> DataFrame:
    # Every place has a row for every date, so only the first `size` places need to be unpivoted.
    first_places = panel.transform(lambda places: places.orderBy("uid").limit(size))
    long_df = first_places.rows(value_col).select(
        "uid", "fips", "county", "state", "date", value_col
    )
    position = row_number().over(Window.orderBy("date", "uid")).alias("position")
    return long_df.orderBy("date", "uid").limit(size).select(position, "*")


def profile_panel_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row count, data type and non-null count of each column in the long-format case and death panels."""
    panels = read_panels(spark, tables)
    return stack(
        "metric",
        {
            metric: profile_columns(to_long_panel(panel).drop("uid"))
            for metric, panel in panels.items()
        },
    )


def jurisdiction_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """List every state and county in either wide table, with row counts and flags for the available reports."""
    places = {
        metric: read_places(spark, tables, metric).select("state", "county")
        for metric in METRICS
    }
    row_counts = roll_up(
        stack("metric", places),
        count_if(col("metric") == "cases").alias("case_rows"),
        count_if(col("metric") == "deaths").alias("death_rows"),
    )
    has_cases = col("case_rows") > 0
    report_flags = {
        "case_report": has_cases,
        "death_report": has_cases & (col("death_rows") > 0),
    }
    return row_counts.where(col("level") != "nation").withColumns(report_flags)
