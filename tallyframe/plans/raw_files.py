"""Jobs that validate and load the publisher's raw CSV files and detect schema drift in their headers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    col,
    min_by,
    split,
    struct,
    when,
    zeroifnull,
)

from tallyframe.functions.csv_text import strip_bom
from tallyframe.operators.feeds import (
    FEED_NAMES,
    STATE_FEED,
    WORLD_FEED,
    Feed,
    with_report_date,
    list_report_dates,
)
from tallyframe.operators.panel import PLACE_NAMES, Panel, WideLayout
from tallyframe.operators.relational import stack
from tallyframe.parallel import run_concurrently, spread_small_scan
from tallyframe.plans.loads import open_history
from tallyframe.schemas import STRING, LONG, schema
from tallyframe.sources.csv_lines import RawCsv
from tallyframe.sources.data_sets import publish, write_data_set
from tallyframe.sources.partitioned_table import PartitionedTable
from tallyframe.sources.tables import METRICS
from tallyframe.workspace import new_temp_path, scratch_steps


def parse_day_files(raw: RawCsv, feed: Feed, output: str) -> DataFrame:
    """Parse a feed's daily files into typed rows, writing rejected lines to `quarantine/<feed>` partitioned by date."""
    accepted, rejected = raw.of_feed(feed.name).day_files().parse(feed.file_columns)
    dated_rejects = with_report_date(rejected)
    quarantine = PartitionedTable(
        rejected.sparkSession, f"{output}/quarantine/{feed.name}", dated_rejects.schema
    )
    quarantine.replace_exactly(dated_rejects, _list_file_dates(raw, feed))
    return accepted.select("file_name", *feed.file_columns.names)


def load_day_files(raw: RawCsv, feed: Feed, output: str | None = None) -> DataFrame:
    """Load a feed's raw daily files into its history table in `output` and return the table.

    Each file overwrites its date partition. If a file no longer has any valid lines, that date is left empty.
    """
    spark = raw.lines.sparkSession
    output = output or new_temp_path(spark, "histories")
    history = open_history(spark, output, feed)
    history.replace_exactly(
        feed.to_history(parse_day_files(raw, feed, output)), _list_file_dates(raw, feed)
    )
    return history.read()


def _list_file_dates(raw: RawCsv, feed: Feed) -> list[str]:
    return [
        str(day)
        for day in list_report_dates(
            raw.of_feed(feed.name).files.dropna(subset="header_line")
        )
    ]


def load_state_from_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the raw daily state files into a state history table, handling schema drift between files."""
    return load_day_files(RawCsv.from_tables(spark, tables), STATE_FEED, output)


def load_world_from_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the raw daily world files into a history table of country totals, handling schema drift between files."""
    return load_day_files(RawCsv.from_tables(spark, tables), WORLD_FEED, output)


def read_wide_files(
    spark: SparkSession, sources: Mapping[str, str], layout: WideLayout, output: str
) -> dict[str, Panel]:
    """Read a panel per metric from its wide CSV path or URL, writing rejected lines to `<output>/quarantine`."""

    def parse_metric(metric: str) -> Panel:
        panel, rejected = RawCsv.from_sources(
            spark, [sources[metric]], metric
        ).parse_places(layout)
        write_data_set(rejected, output, f"quarantine/{metric}")
        return panel.transform(spread_small_scan)

    return dict(zip(sources, run_concurrently(spark, parse_metric, list(sources))))


def load_confirmed_cases(
    spark: SparkSession, cases_csv: str, world_csvs: Sequence[str], output: str
) -> DataFrame:
    """Load a wide cases file and any daily world files, given as paths or URLs, into one long-format table.

    The table has one row per daily file record, and one per record and date of the wide file. Duplicates and nulls are
    retained, and names are preserved verbatim, including line breaks. Writes `confirmed_cases` in `output` and returns
    the written table; malformed records are written to `quarantine_confirmed`.
    """
    name_fields = dict.fromkeys(
        ("country_region", *PLACE_NAMES, "combined_key"), STRING
    )

    def parse_wide_file() -> tuple[DataFrame, DataFrame]:
        panel, rejected = RawCsv.from_sources(spark, [cases_csv], "cases").parse_wide(
            schema(**name_fields)
        )
        return panel.transform(spread_small_scan).rows("confirmed"), rejected

    def parse_world_files() -> tuple[DataFrame, DataFrame]:
        raw = RawCsv.from_sources(spark, world_csvs, WORLD_FEED.name).day_files()
        accepted, rejected = raw.parse(schema(**name_fields, confirmed=LONG))
        return (
            with_report_date(accepted).withColumnsRenamed(
                {**PLACE_NAMES, "add_date": "date"}
            ),
            rejected,
        )

    columns = [
        "feed",
        "date",
        col("country_region").alias("country"),
        "state",
        "county",
        "combined_key",
        "confirmed",
    ]
    with scratch_steps():
        (cases_df, cases_rejects), (world_df, world_rejects) = (
            parse_wide_file(),
            parse_world_files(),
        )
        write_data_set(
            cases_rejects.union(world_rejects), output, "quarantine_confirmed"
        )
        return publish(
            cases_df.select(columns).union(world_df.select(columns)),
            output,
            "confirmed_cases",
            "feed",
        )


def scan_wide_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse the wide CSVs into a typed long-format panel, writing rejected lines to `<output>/quarantine/<metric>`."""
    output = output or new_temp_path(spark, "scan")

    def scan_metric(metric: str) -> DataFrame:
        raw = RawCsv.from_tables(spark, tables).of_feed(metric)
        panel, rejected = raw.parse_wide(
            schema(uid=LONG, fips=LONG, province_state=STRING, admin2=STRING)
        )
        write_data_set(rejected, output, f"quarantine/{metric}")
        # The panel spans the dates of all the feed's files, so filter each line to the dates in its source file.
        long_df = panel.rows("cumulative").join(
            raw.day_columns(), ["file_id", "date"], "left_semi"
        )
        return long_df.select(
            "line_id", "uid", "fips", "state", "county", "date", "cumulative"
        )

    return stack(
        "metric", dict(zip(METRICS, run_concurrently(spark, scan_metric, METRICS)))
    )


def quarantine_bad_lines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sort all raw lines into `lines/verdict=quarantine` and `lines/verdict=accepted`; returns the bad ones."""
    count_schema = schema(confirmed=LONG, deaths=LONG, recovered=LONG)
    status = when(col("reason").isNull(), "accepted").otherwise("quarantine")
    validated = (
        RawCsv.from_tables(spark, tables)
        .check(count_schema, day_cells=True)
        .withColumn("verdict", status)
    )
    written = publish(
        validated, output or new_temp_path(spark, "checked"), "lines", "verdict"
    )
    return written.where(col("verdict") == "quarantine").drop("verdict")


def header_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report daily files whose columns differ from their feed's earliest file, along with their line counts."""
    raw = RawCsv.from_tables(spark, tables)
    headers = with_report_date(raw.files).where(
        col("feed").isin(FEED_NAMES) & col("header_line").isNotNull()
    )
    files = headers.withColumn("columns", split(strip_bom(col("header_line")), ","))
    baselines = files.groupBy("feed").agg(
        min_by("columns", struct("add_date", "file_id")).alias("baseline")
    )
    drifted = files.join(baselines, "feed").where(col("columns") != col("baseline"))

    def format_column_diff(left_col: str, right_col: str) -> Column:
        return array_join(
            F.filter(left_col, lambda name: ~array_contains(right_col, name)), ","
        )

    return drifted.join(raw.lines.groupBy("file_id").count(), "file_id", "left").select(
        "feed",
        "file_name",
        format_column_diff("baseline", "columns").alias("missing"),
        format_column_diff("columns", "baseline").alias("extra"),
        (
            array_intersect("columns", "baseline")
            != array_intersect("baseline", "columns")
        ).alias("reordered"),
        zeroifnull("count").alias("n_lines"),
    )
