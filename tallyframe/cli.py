"""Command-line interface. Scheduled commands default to the current date."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, _SubParsersAction
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyframe.catalog import discover_table_jobs
from tallyframe.operators.feeds import FEEDS
from tallyframe.operators.panel import WideLayout
from tallyframe.operators.relational import stack
from tallyframe.plans.cumulative import run_cumulative_job
from tallyframe.plans.defaults import FIRST_REPORT_DAY
from tallyframe.plans.nightly import NightlyConfig, run_nightly
from tallyframe.plans.outlines import import_outlines
from tallyframe.plans.publisher import catch_up_from_publisher
from tallyframe.plans.raw_files import load_confirmed_cases
from tallyframe.plans.trends import run_trend_job
from tallyframe.session import build_session
from tallyframe.streaming.day_files import stream_histories

# argparse settings for a job parameter, keyed by the type of its default value.
_OPTION_STYLES = {
    type(None): {},
    str: {},
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and either show the first rows of its result or save it all as Parquet."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyframe").setLevel(logging.INFO)
    result = options.command(build_session(), options)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyframe",
        description="Reports on running totals that are published daily.",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for name, command in {"trends": _run_trends, "cumulative": _run_cumulative}.items():
        report = _add_command(subparsers, name, command)
        report.add_argument(
            "--cases", required=True, help="the wide CSV file of cases: a path or a URL"
        )
        report.add_argument(
            "--deaths",
            required=True,
            help="the wide CSV file of deaths: a path or a URL",
        )
        report.add_argument("--output", required=True)
        report.add_argument(
            "--descriptive",
            nargs="*",
            default=WideLayout.descriptive,
            help="columns that are no days",
        )
        report.add_argument(
            "--levels",
            nargs="+",
            default=WideLayout.levels,
            help="the state and the county column",
        )

    backfill = _add_command(subparsers, "catch-up", _run_backfill)
    backfill.add_argument(
        "--url-pattern", help="a day file's URL, with {feed} and {file_name}"
    )
    for feed in FEEDS:
        backfill.add_argument(
            f"--{feed.name}-url", help=f"a pattern of its own for the {feed.name} feed"
        )
    backfill.add_argument("--output", required=True)
    backfill.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    backfill.add_argument(
        "--start",
        type=date.fromisoformat,
        default=FIRST_REPORT_DAY,
        help="for an empty history",
    )

    stream = _add_command(subparsers, "stream", _run_stream)
    stream.add_argument(
        "--landing", required=True, help="a folder with the subfolders state and world"
    )
    stream.add_argument("--output", required=True)

    confirmed = _add_command(subparsers, "confirmed", _run_confirmed)
    confirmed.add_argument(
        "--cases", required=True, help="the wide CSV file of cases: a path or a URL"
    )
    confirmed.add_argument(
        "--world",
        nargs="+",
        required=True,
        help="the world feed's day files: paths or URLs",
    )
    confirmed.add_argument("--output", required=True)

    outlines = _add_command(subparsers, "outlines", _run_outline_import)
    outlines.add_argument(
        "--geojson", required=True, help="a file, a folder or a pattern"
    )
    outlines.add_argument(
        "--property", default="name", help="the property that names a feature's state"
    )
    outlines.add_argument(
        "--by-line", action="store_true", help="every line of a file is one feature"
    )
    outlines.add_argument(
        "--no-holes",
        dest="holes",
        action="store_false",
        help="keep only the outer rings",
    )
    outlines.add_argument(
        "--output", required=True, help="usually the folder of the input tables"
    )

    nightly = _add_command(subparsers, "nightly", _run_nightly)
    nightly.add_argument(
        "--config", required=True, help="a TOML file with the keys of NightlyConfig"
    )

    run_parser = subparsers.add_parser(
        "run", help="Run any job on a folder of input tables."
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_table_jobs().items():
        _add_job_command(job_subparsers, name, job)
    return parser


def _add_command(
    subparsers: _SubParsersAction, name: str, command: Callable[..., DataFrame]
) -> ArgumentParser:
    description = inspect.getdoc(command)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.set_defaults(command=command)
    return parser


def _add_job_command(
    subparsers: _SubParsersAction, name: str, job: Callable[..., DataFrame]
) -> None:
    parser = _add_command(subparsers, name, job)
    parser.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    parameters = list(inspect.signature(job).parameters.values())[2:]
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag, default=parameter.default, **_OPTION_STYLES[type(parameter.default)]
        )

    def run_job(spark: SparkSession, options: Namespace) -> DataFrame:
        return job(
            spark,
            options.tables,
            *(getattr(options, parameter.name) for parameter in parameters),
        )

    parser.set_defaults(command=run_job)


def _run_trends(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the daily trend report from the two wide CSV files."""
    layout = WideLayout(options.descriptive, options.levels)
    return run_trend_job(
        spark,
        options.cases,
        options.deaths,
        options.output,
        datetime.now(),
        layout=layout,
    )


def _run_cumulative(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the cumulative report with its spline trends from the two wide CSV files."""
    layout = WideLayout(options.descriptive, options.levels)
    return run_cumulative_job(
        spark, options.cases, options.deaths, options.output, datetime.now(), layout
    )


def _run_backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill both history tables by fetching and loading the missing daily files."""
    patterns = [
        getattr(options, f"{feed.name}_url") or options.url_pattern for feed in FEEDS
    ]
    if not all(patterns):
        raise SystemExit("Give --url-pattern, or a URL pattern for each feed.")
    new_rows_by_feed = {
        feed.name: catch_up_from_publisher(
            spark, pattern, feed, options.output, options.as_of, options.start
        )
        for feed, pattern in zip(FEEDS, patterns)
    }
    return _count_rows_per_day(
        stack(
            "feed",
            {feed: df.select("add_date") for feed, df in new_rows_by_feed.items()},
        )
    )


def _run_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally load daily CSV files from the landing directory, including late-arriving files."""
    return _count_rows_per_day(stream_histories(spark, options.landing, options.output))


def _run_confirmed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a wide CSV file and the world feed's daily files into one long-format table of confirmed cases."""
    return load_confirmed_cases(spark, options.cases, options.world, options.output)


def _run_outline_import(spark: SparkSession, options: Namespace) -> DataFrame:
    """Import state outlines from GeoJSON into the vertex table used by the maps."""
    return import_outlines(
        spark,
        options.geojson,
        options.property,
        options.output,
        options.by_line,
        options.holes,
    )


def _run_nightly(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill both history tables and rebuild both maps."""
    return run_nightly(spark, NightlyConfig.from_file(options.config, date.today()))


def _count_rows_per_day(history_df: DataFrame) -> DataFrame:
    return (
        history_df.groupBy("feed", "add_date")
        .count()
        .orderBy("add_date", "feed", ascending=False)
    )
