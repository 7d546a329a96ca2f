"""Data quality checks for the daily feeds and history tables: invalid rows, date gaps, late files and coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    datediff,
    desc,
    inline,
    least,
    lit,
    lower,
    size,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tallyframe.functions.dates import parse_time, week_start
from tallyframe.operators.feeds import (
    FEED_NAMES,
    FEEDS,
    STATE_FEED,
    WORLD_FEED,
    WORLD_PLACE_KEYS,
    WORLD_PLACE_NAMES,
    Feed,
    with_report_date,
    select_world_places,
)
from tallyframe.operators.relational import join_null_safe, scalar_aggregate, stack
from tallyframe.operators.series import gaps
from tallyframe.sources.data_sets import publish
from tallyframe.sources.tables import read_table
from tallyframe.workspace import new_temp_path

# A sketch keeps the 2**14 smallest hashes: it is exact up to that many places, with a mean error under 1% above that.
_SKETCH_BITS = 14


def validate_world_reports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate each world report row against six rules and count failures per file and rule.

    Valid rows are written to `world_rows/verdict=passed`, invalid rows to `verdict=quarantine` with `broken_rules`.
    """
    reports = read_table(spark, tables, "world_reports")
    key_cols = ["file_name", *WORLD_PLACE_NAMES]
    duplicates = (
        reports.groupBy(*key_cols)
        .agg(count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    rules = {
        "no_country": col("country_region").isNull(),
        "missing_count": col("confirmed").isNull() | col("deaths").isNull(),
        "negative_count": least("confirmed", "deaths", "recovered") < 0,
        "deaths_over_confirmed": col("deaths") > col("confirmed"),
        "bad_time": col("last_update").isNotNull()
        & parse_time(col("last_update")).isNull(),
        "repeated_place": col("copies").isNotNull(),
    }
    violations = array_compact(
        array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    checked = (
        join_null_safe(reports, duplicates, key_cols, "left")
        .withColumn("broken_rules", violations)
        .drop("copies")
    )
    status = when(size("broken_rules") == 0, "passed").otherwise("quarantine")
    output = output or new_temp_path(spark, "checked")
    written = publish(
        checked.withColumn("verdict", status), output, "world_rows", "verdict"
    )
    failure_counts = [
        count_if(array_contains("broken_rules", rule)).alias(rule) for rule in rules
    ]
    file_stats = written.groupBy("file_name").agg(
        count("*").alias("n_rows"), *failure_counts
    )
    per_rule = file_stats.unpivot(
        ["file_name", "n_rows"], list(rules), "rule", "n_failed"
    )
    return per_rule.select("file_name", "rule", "n_rows", "n_failed")


def history_gap_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find the date ranges missing from each state's or country's history after its first appearance."""

    def audit_feed(feed: Feed, name_col: str) -> DataFrame:
        history = read_table(spark, tables, feed.history_table)
        last_day = scalar_aggregate(history, F.max("add_date"))
        observed = (
            history.select(col(name_col).alias("name"), col("add_date").alias("date"))
            .dropna()
            .distinct()
        )
        return gaps(observed, ["name"], last_day).withColumns(
            {
                "n_days": datediff("gap_end", "gap_start") + 1,
                "still_open": col("gap_end") == last_day,
            }
        )

    return stack(
        "feed",
        {
            STATE_FEED.name: audit_feed(STATE_FEED, "province_state"),
            WORLD_FEED.name: audit_feed(WORLD_FEED, "country"),
        },
    )


def late_file_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Return row counts for files published after a later day's file, which an incremental load may have skipped."""
    manifest = read_table(spark, tables, "report_files").where(
        col("feed").isin(FEED_NAMES)
    )
    files = with_report_date(manifest).withColumnRenamed("add_date", "date")
    publish_times = files.groupBy("feed", "date").agg(
        F.min("published_at").alias("published_at")
    )
    later_days = (
        Window.partitionBy("feed")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoffs = publish_times.select(
        "feed", "date", F.min("published_at").over(later_days).alias("overtaken_at")
    )
    late_files = files.join(cutoffs, ["feed", "date"]).where(
        col("overtaken_at") < col("published_at")
    )

    reports = {
        feed.name: read_table(spark, tables, feed.reports_table).select("file_name")
        for feed in FEEDS
    }
    typed_counts = (
        stack("feed", reports)
        .groupBy("feed", "file_name")
        .agg(count("*").alias("typed_rows"))
    )
    raw_counts = (
        read_table(spark, tables, "report_lines")
        .groupBy("file_id")
        .agg(count("*").alias("raw_lines"))
    )
    with_counts = late_files.join(typed_counts, ["feed", "file_name"], "left").join(
        raw_counts, "file_id", "left"
    )
    n_rows = zeroifnull("typed_rows") + zeroifnull("raw_lines")
    return with_counts.select(
        "feed", "date", "published_at", "overtaken_at", n_rows.alias("n_rows")
    )


def country_renames(spark: SparkSession, tables: str) -> DataFrame:
    """Detect country renames in the world feed, which split a country's history into two series.

    A rename is detected when a location's first and last reports use different country names. Names are lowercased
    and trimmed for comparison and output. The old name's last report must precede the new name's first report.
    """
    reports = select_world_places(
        read_table(spark, tables, "world_reports")
    ).withColumn("name", lower(trim("country")))
    dated_name = struct("date", "name")
    candidates = (
        reports.dropna(subset=["lat", "long_"])
        .groupBy("lat", "long_", "province", "district")
        .agg(
            F.min(dated_name)["name"].alias("old_name"),
            F.max(dated_name)["name"].alias("new_name"),
        )
        .where(col("old_name") != col("new_name"))
        .groupBy("old_name", "new_name")
        .agg(count("*").alias("n_places"))
    )
    date_ranges = reports.groupBy("name").agg(
        F.min("date").alias("new_from"), F.max("date").alias("old_until")
    )
    return (
        candidates.join(
            date_ranges.select(col("name").alias("old_name"), "old_until"), "old_name"
        )
        .join(date_ranges.select(col("name").alias("new_name"), "new_from"), "new_name")
        .where(col("old_until") < col("new_from"))
        .select("old_name", "new_name", "old_until", "new_from", "n_places")
    )


def approx_reporting_places(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct places in the world feed per `day`, per `week` and overall (`all`).

    Builds daily theta sketches in a single pass and merges them for longer periods. The estimate depends only on
    the set of places, not on row order, duplicates or partitioning.
    """
    # xxhash64 skips nulls, so include null flags to distinguish which key columns are missing.
    place_hash = xxhash64(
        *WORLD_PLACE_KEYS, *(col(name).isNull() for name in WORLD_PLACE_KEYS)
    )
    daily_sketches = (
        select_world_places(read_table(spark, tables, "world_reports"))
        .groupBy("date")
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg(place_hash, _SKETCH_BITS).alias("places"),
        )
    )
    starts = {
        "day": col("date"),
        "week": week_start(col("date")),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(name).alias("period"), start.alias("period_start"))
        for name, start in starts.items()
    ]
    n_places = theta_sketch_estimate(theta_union_agg("places", _SKETCH_BITS))
    return (
        daily_sketches.select(inline(array(*periods)), "n_rows", "places")
        .groupBy("period", "period_start")
        .agg(F.sum("n_rows").alias("n_rows"), n_places.alias("n_places"))
    )
