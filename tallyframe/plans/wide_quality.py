"""Data quality checks on the wide tables: anomalies that distort trend charts and mismatches with other sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    date_add,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    when,
)

from tallyframe.functions.arrays import count_where, array_diff
from tallyframe.operators.anomalies import (
    find_decreases,
    find_flat_runs,
    fit_isotonic,
    find_spikes,
)
from tallyframe.operators.apportion import share_out
from tallyframe.operators.feeds import (
    filter_domestic,
    filter_by_days,
    list_report_dates,
)
from tallyframe.operators.hierarchy import (
    JURISDICTION,
    county_increments,
    has_county,
    place_increments,
    roll_up_series,
)
from tallyframe.operators.panel import Panel, day_columns
from tallyframe.operators.relational import stack
from tallyframe.schemas import WIDE_NAMES
from tallyframe.sources.csv_lines import RawCsv
from tallyframe.sources.tables import (
    read_panel,
    read_panels,
    read_places,
    read_table,
    read_wide,
)

_PLACE = ("uid", "state", "county")


def validate_wide_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per place and violated `rule`: null, duplicate or unmatched names; null or decreasing totals."""
    panels = read_panels(spark, tables)
    places_df = stack(
        "metric",
        {
            metric: panel.frame.select(*_PLACE, "series")
            for metric, panel in panels.items()
        },
    )
    is_case = col("metric") == "cases"
    name_counts_df = (
        places_df.where(has_county())
        .groupBy("state", "county")
        .agg(
            count_if(is_case).alias("case_rows"), count_if(~is_case).alias("death_rows")
        )
    )
    series_stats_df = places_df.select(
        "metric",
        *_PLACE,
        count_where(col("series"), lambda total: total.isNull()).alias("null_cells"),
        count_where(array_diff(col("series")), lambda change: change < 0).alias(
            "falling_cells"
        ),
    )
    same_table_count = when(is_case, col("case_rows")).otherwise(col("death_rows"))
    checks = {
        "no_state": col("state").isNull(),
        "no_county": col("county").isNull(),
        "repeated_name": when(same_table_count > 1, same_table_count),
        "unmatched": least("case_rows", "death_rows") == 0,
        "null_cells": col("null_cells"),
        "falling_cells": col("falling_cells"),
    }
    invalid_names_df = name_counts_df.where(
        (col("case_rows") != 1) | (col("death_rows") != 1)
    )
    results_df = series_stats_df.join(
        invalid_names_df, ["state", "county"], "left"
    ).select(
        "metric",
        "uid",
        *(check.cast("bigint").alias(rule) for rule, check in checks.items()),
    )
    return results_df.unpivot(["metric", "uid"], list(checks), "rule", "n_found").where(
        col("n_found") > 0
    )


def downward_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Find each decrease in a place's cumulative total (a negative bar on its chart) and the date it recovered."""
    columns = [*_PLACE, "date", "previous", "cumulative", "fall", "recovered_on"]
    return stack(
        "metric",
        {
            m: find_decreases(panel).select(columns)
            for m, panel in read_panels(spark, tables).items()
        },
    )


def monotone_cumulative_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Return each place's cumulative cases with their isotonic fit, the closest non-decreasing series."""
    return fit_isotonic(read_panel(spark, tables, "cases")).select(
        "uid", "date", "cumulative", "fitted"
    )


def stalled_reporting_spells(
    spark: SparkSession, tables: str, min_days: int = 7, min_total: int = 100
) -> DataFrame:
    """Find runs of `min_days` or more in which a place's case total was unchanged and at least `min_total`."""
    flat_runs_df = find_flat_runs(read_panel(spark, tables, "cases"))
    stalled_df = flat_runs_df.where(
        (col("n_days") >= min_days) & (col("cumulative") >= min_total)
    )
    return stalled_df.select(
        *_PLACE, "start_date", "end_date", "n_days", "cumulative", "jump_after"
    )


def spread_backlogs(
    spark: SparkSession, tables: str, min_days: int = 7, min_total: int = 100
) -> DataFrame:
    """Distribute the backlog that ends a reporting stall evenly across its days to avoid a false spike on the chart.

    `reported_new` is the original daily value and `spread_new` the redistributed one. Both sum to the same integer.
    """
    stalled_df = stalled_reporting_spells(spark, tables, min_days, min_total).where(
        col("jump_after") > 0
    )
    daily_df = stalled_df.withColumn("step", explode(sequence(lit(1), "n_days")))
    return daily_df.select(
        *_PLACE,
        date_add("start_date", "step").alias("date"),
        when(col("step") == col("n_days"), col("jump_after"))
        .otherwise(0)
        .alias("reported_new"),
        expr("jump_after * step DIV n_days - jump_after * (step - 1) DIV n_days").alias(
            "spread_new"
        ),
    )


def allocate_unassigned_cases(
    spark: SparkSession, tables: str, pool_name: str = "Unassigned"
) -> DataFrame:
    """Allocate the new cases each state reports under `pool_name` to its counties, returning `adjusted` counts.

    Allocations are integers weighted by the populations in the death table, and preserve each state's daily total.
    """
    places_df = read_places(spark, tables, "deaths").where(col("population") > 0)
    weights_df = places_df.groupBy("state", "county").agg(
        F.sum("population").alias("weight")
    )
    increments = county_increments(read_panel(spark, tables, "cases"))
    allocated_df = share_out(
        increments.transform(
            lambda df: df.join(weights_df, ["state", "county"], "left")
        ),
        pool_name,
    )
    return allocated_df.withColumn("adjusted", col("reported") + col("allocated"))


def backlog_spikes(
    spark: SparkSession,
    tables: str,
    at_least: int = 20,
    factor: float = 5.0,
    baseline_days: int = 14,
) -> DataFrame:
    """Find days on which a place's new cases spiked above `factor` times its trailing median."""
    spikes_df = find_spikes(
        read_panel(spark, tables, "cases"), at_least, factor, baseline_days
    )
    return spikes_df.select(*_PLACE, "date", "daily_new", "baseline")


def increment_method_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Find days on which new cases differ between the daily (`by_place`) and cumulative (`by_total`) reports."""
    totals = read_panel(spark, tables, "cases")
    days, n_days = totals.days, len(totals.days)
    # Concatenate increments and totals into one series so that a single rollup aggregates both.
    increments = place_increments(totals.with_column("totals", col("series")))
    rolled_up = roll_up_series(
        increments.with_series(concat("series", "totals"), days + days)
    )
    by_total = array_diff(F.slice("series", n_days + 1, n_days), before_first=lit(0))
    comparison_df = (
        rolled_up.with_column("by_total", by_total)
        .with_series(F.slice("series", 1, n_days), days)
        .rows("by_place")
        .select(
            *JURISDICTION,
            "date",
            "by_place",
            get("by_total", "index").alias("by_total"),
        )
    )
    return comparison_df.withColumn("gap", col("by_total") - col("by_place")).where(
        col("gap") != 0
    )


def reconcile_counties_with_states(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each state's summed county cases with its daily report total, for dates present in both sources."""
    reports_df = filter_domestic(read_table(spark, tables, "state_reports"))
    wide_df = read_wide(spark, tables, "cases")
    common_days = sorted(
        day_columns(wide_df.columns).keys() & list_report_dates(reports_df)
    )
    has_state = col("state").isNotNull()
    county_sums_df = (
        Panel.from_wide(wide_df, common_days)
        .where(has_state)
        .sum_by("state")
        .rows("county_total")
    )
    state_totals_df = (
        filter_by_days(reports_df, common_days)
        .withColumnsRenamed({"province_state": "state", "add_date": "date"})
        .where(has_state)
        .groupBy("state", "date")
        .agg(F.max("confirmed").alias("reported"))
    )
    gap = col("reported") - col("county_total")
    status = (
        when(col("county_total").isNull(), "no_counties")
        .when(col("reported").isNull(), "no_report")
        .when(gap == 0, "equal")
        .otherwise("different")
    )
    comparison_df = county_sums_df.select("state", "date", "county_total").join(
        state_totals_df, ["state", "date"], "full"
    )
    return comparison_df.withColumns({"gap": gap, "status": status})


def wide_edition_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Return county case totals that differ between the earlier snapshot in the raw lines and the current table."""
    old_snapshot, _ = (
        RawCsv.from_tables(spark, tables).of_feed("cases").parse_wide(WIDE_NAMES)
    )
    wide_df = read_wide(spark, tables, "cases")
    common_days = sorted(day_columns(wide_df.columns).keys() & old_snapshot.days)
    old_totals, new_totals = (
        snapshot.where(has_county()).sum_by("state", "county", keep_nulls=True)
        for snapshot in (
            old_snapshot.on(common_days),
            Panel.from_wide(wide_df, common_days),
        )
    )
    joined_df = old_totals.join(
        new_totals.as_column("current"), ["state", "county"]
    ).rows("old_value")
    comparison_df = joined_df.select(
        "state",
        "county",
        "date",
        "old_value",
        get("current", "index").alias("new_value"),
    )
    revised_df = comparison_df.where(~col("old_value").eqNullSafe(col("new_value")))
    return revised_df.withColumn("revision", col("new_value") - col("old_value"))
