"""Jobs that download, parse and incrementally load the publisher's daily files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tallyframe.days import day_file, date_range
from tallyframe.functions.arrays import date_array
from tallyframe.functions.dates import day_file_name
from tallyframe.operators.feeds import FEEDS, Feed, with_report_date
from tallyframe.plans.defaults import FIRST_REPORT_DAY
from tallyframe.plans.loads import open_history
from tallyframe.plans.raw_files import parse_day_files
from tallyframe.sources.csv_lines import RawCsv
from tallyframe.sources.filesystem import list_names
from tallyframe.sources.remote import fetch_files


def fetch_reports(
    spark: SparkSession,
    url_pattern: str,
    landing_dir: str,
    start: date,
    end: date,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Download the daily files from `start` through `end` into `<landing_dir>/<feed>`, skipping unpublished dates.

    `url_pattern` contains the placeholders `{feed}` and `{file_name}`. Returns one row per feed and date.
    """
    dates = spark.range(1).select(
        explode(date_array(date_range(start, end))).alias("date")
    )
    feed_names = explode(lit([feed.name for feed in feeds]))
    requests = dates.select(
        feed_names.alias("feed"), day_file_name(col("date")).alias("file_name")
    )
    fetched = with_report_date(fetch_files(requests, url_pattern, landing_dir))
    return fetched.select(
        "feed",
        col("add_date").alias("date"),
        "file_name",
        "found",
        "n_lines",
        "n_bytes",
    )


def read_day_files(
    spark: SparkSession, input_dir: str, feed: Feed, start: date, end: date, output: str
) -> DataFrame:
    """Parse the daily files in `input_dir` from `start` through `end` into typed rows, using each file's own header.

    Missing files are skipped. Rejected lines are written to the feed's quarantine table in `output`.
    """
    existing_files = set(list_names(spark, input_dir))
    paths = [
        f"{input_dir}/{name}"
        for name in map(day_file, date_range(start, end))
        if name in existing_files
    ]
    return parse_day_files(RawCsv.from_paths(spark, paths, feed.name), feed, output)


def scan_published(
    spark: SparkSession,
    url_pattern: str,
    feed: Feed,
    start: date,
    end: date,
    output: str,
) -> DataFrame:
    """Parse daily files like `read_day_files`, but directly from the publisher's URLs.

    The source files are not saved, and large files are read in byte ranges.
    """
    urls = [
        url_pattern.format(feed=feed.name, file_name=day_file(day))
        for day in date_range(start, end)
    ]
    return parse_day_files(
        RawCsv.from_urls(spark, urls, feed.name, skip_absent=True), feed, output
    )


def read_published(
    spark: SparkSession,
    url_pattern: str,
    feed: Feed,
    start: date,
    end: date,
    output: str,
) -> DataFrame:
    """Download a feed's daily files to `<output>/landing` and return their typed rows."""
    fetch_reports(spark, url_pattern, f"{output}/landing", start, end, [feed])
    return read_day_files(
        spark, f"{output}/landing/{feed.name}", feed, start, end, output
    )


def catch_up_from_publisher(
    spark: SparkSession,
    url_pattern: str,
    feed: Feed,
    output: str,
    as_of: date,
    start: date = FIRST_REPORT_DAY,
) -> DataFrame:
    """Incrementally load a feed's history table in `output` from the publisher and return the added rows.

    The load resumes after the latest loaded date, or begins at `start` if the table is empty.
    """
    history = open_history(spark, output, feed)
    next_date = history.next_day() or start
    history.load(
        read_published(spark, url_pattern, feed, next_date, as_of, output),
        feed.to_history,
        next_date,
        as_of,
    )
    return history.read_days(next_date, as_of)
