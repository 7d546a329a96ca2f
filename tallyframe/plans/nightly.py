"""Nightly pipeline: incrementally load both history tables, rebuild both maps, and write the run log."""

from __future__ import annotations

import logging
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from tallyframe.operators.feeds import FEED_NAMES, FEEDS, STATE_FEED, Feed
from tallyframe.operators.rates import RATE_COLUMNS
from tallyframe.operators.relational import stack, sum_or_zero
from tallyframe.parallel import run_concurrently
from tallyframe.plans.database import history_table
from tallyframe.plans.defaults import DISEASE, FIRST_REPORT_DAY, LOAD_AS_OF
from tallyframe.plans.loads import get_or_copy_history
from tallyframe.plans.maps import publish_maps
from tallyframe.plans.publisher import read_published
from tallyframe.schemas import DOUBLE, TABLES, STRING, schema
from tallyframe.sources.data_sets import read_data_set
from tallyframe.sources.database import Database
from tallyframe.sources.filesystem import list_names
from tallyframe.sources.history import History
from tallyframe.sources.tables import read_table, table_path
from tallyframe.workspace import materialize, new_temp_path

logger = logging.getLogger(__name__)

_RUN_PREFIX = "run_number="
_STEP_COLUMNS = pa.schema(
    {
        "step": pa.string(),
        "status": pa.string(),
        "rows_added": pa.int64(),
        "mark_before": pa.date32(),
        "mark_after": pa.date32(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class FeedConfig:
    """Source and target overrides for one feed.

    Attributes:
        url_pattern: URL template for the daily files, with a `{file_name}` placeholder.
        reports: Parquet table containing the daily file rows, used if no URL is set.
        history: Name of the history table in the database, or of its output directory if there is no database.
        columns: Column mapping for that table, needed if its columns match neither by name nor by position.
    """

    url_pattern: str | None = None
    reports: str | None = None
    history: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class NightlyConfig:
    """Input and output settings for the nightly pipeline.

    Attributes:
        tables: Directory containing the input tables.
        output: Directory for the history tables, maps and run log.
        as_of: Last date to load, inclusive.
        url_pattern: If set, daily files are downloaded from this URL instead of read from the input tables.
        database_url: If set, the history tables are stored in this JDBC database instead of in `output`.
        database_options: Additional JDBC options, such as `user` and `password`.
        feeds: Per-feed overrides, keyed by `state` or `world`.
        disease: Disease name used in map titles.
    """

    tables: str
    output: str
    as_of: date
    url_pattern: str | None = None
    database_url: str | None = field(default=None, repr=False)
    database_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    feeds: Mapping[str, FeedConfig] = field(default_factory=dict)
    disease: str = DISEASE

    def __post_init__(self) -> None:
        if unknown := set(self.feeds).difference(FEED_NAMES):
            raise ValueError(f"The feeds are {FEED_NAMES}, not {sorted(unknown)}.")

    @classmethod
    def from_file(cls, path: str, today: date) -> NightlyConfig:
        """Load the config from a TOML file whose keys match the field names. `as_of` defaults to `today`."""
        settings = {
            "as_of": today,
            **tomllib.loads(Path(path).read_text(encoding="utf-8")),
        }
        feeds = {
            name: FeedConfig(**overrides)
            for name, overrides in settings.pop("feeds", {}).items()
        }
        return cls(**settings, feeds=feeds)

    def of(self, feed: Feed) -> FeedConfig:
        """Return the overrides for `feed`, or a default config if it has none."""
        return self.feeds.get(feed.name, FeedConfig())


@dataclass
class _Step:
    """A run log entry. As a context manager, it records the status and stores and suppresses any `Exception`."""

    step: str
    status: str = "skipped"
    rows_added: int | None = None
    mark_before: date | None = None
    mark_after: date | None = None
    error: str | None = None
    failure: Exception | None = None

    def __enter__(self) -> _Step:
        return self

    def __exit__(
        self, kind: type | None, exc: BaseException | None, traceback: object
    ) -> bool:
        self.status = "failed" if kind else "ok"
        logger.log(
            logging.ERROR if kind else logging.INFO, "%s: %s", self.step, self.status
        )
        if isinstance(exc, Exception):
            self.failure, self.error = exc, f"{kind.__name__}: {exc}"
        return self.failure is not None


def nightly_load_and_map(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    as_of: date = LOAD_AS_OF,
) -> DataFrame:
    """Incrementally load both history tables from the input tables and rebuild both maps; see `run_nightly`."""
    return run_nightly(
        spark, NightlyConfig(tables, output or new_temp_path(spark, "nightly"), as_of)
    )


def run_nightly(spark: SparkSession, config: NightlyConfig) -> DataFrame:
    """Run both loads, rebuild the maps, and return one summary row per `product`.

    `n_rows` counts the rows added to a history table, or the map vertices with a non-null rate. If one load fails, the
    other continues but the maps are skipped. Failures are raised only after the run is logged (see `read_run_log`).
    All steps are idempotent, so a failed or interrupted run can be completed by rerunning it.
    """
    load_steps = run_concurrently(
        spark, lambda feed: _run_incremental_load(spark, config, feed), FEEDS
    )
    steps, map_summaries = [*load_steps, map_step := _Step("maps")], {}
    if not any(step.failure for step in load_steps):
        with map_step:
            map_summaries = _rebuild_maps(spark, config)
    _write_run_log(spark, config, steps)
    for step in steps:
        if step.failure:
            raise step.failure
    load_summaries = {
        feed.history_table: _load_summary(spark, step)
        for feed, step in zip(FEEDS, load_steps)
    }
    return materialize(stack("product", load_summaries | map_summaries))


def read_run_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the run log in `output`, with one row per `run_number` (starting at 1) and `step`.

    `status` is `ok`, `failed` or `skipped`. Load steps include `rows_added` and the high-water mark (latest loaded
    date) before and after the load. Failed steps include the `error`.
    """
    log = spark.read.parquet(f"{output}/run_log")
    return log.select(
        col("run_number").cast("int"), *_STEP_COLUMNS.names, "as_of", "finished_at"
    )


def control_totals(spark: SparkSession, config: NightlyConfig) -> DataFrame:
    """Compute control totals per `product` for reconciling the output with the publisher's figures.

    History tables report `n_rows` and total `confirmed` per `add_date`; maps report `rate` per `region`.
    """
    histories = {
        feed.history_table: _open_feed_history(spark, config, feed) for feed in FEEDS
    }
    aggs = count("*").alias("n_rows"), sum_or_zero("confirmed")
    totals = {
        name: history.read_days(None, None).groupBy("add_date").agg(*aggs)
        for name, history in histories.items()
    }
    map_vertices = read_data_set(
        spark,
        f"{config.output}/maps",
        schema(metric=STRING, region=STRING, rate=DOUBLE),
    )
    rates = map_vertices.groupBy(col("metric").alias("product"), "region").agg(
        F.max("rate").alias("rate")
    )
    dated_rates = rates.withColumn(
        "add_date", lit(histories[STATE_FEED.history_table].last_day()).cast("date")
    )
    combined = stack("product", totals).unionByName(
        dated_rates, allowMissingColumns=True
    )
    return combined.select(
        "product", "add_date", "region", "n_rows", "confirmed", "rate"
    )


def _write_run_log(
    spark: SparkSession, config: NightlyConfig, steps: list[_Step]
) -> None:
    log_dir = f"{config.output}/run_log"
    run_numbers = [
        int(name[len(_RUN_PREFIX) :])
        for name in list_names(spark, log_dir)
        if name.startswith(_RUN_PREFIX)
    ]
    steps_df = spark.createDataFrame(
        pa.Table.from_pylist([vars(step) for step in steps], _STEP_COLUMNS)
    )
    log_df = steps_df.withColumns(
        {"as_of": lit(config.as_of), "finished_at": current_timestamp()}
    )
    log_df.coalesce(1).write.parquet(
        f"{log_dir}/{_RUN_PREFIX}{max(run_numbers, default=0) + 1}"
    )


def _open_feed_history(
    spark: SparkSession, config: NightlyConfig, feed: Feed
) -> History:
    name = config.of(feed).history
    if config.database_url:
        renames = {name or feed.history_table: config.of(feed).columns}
        return history_table(
            Database(
                spark, config.database_url, config.database_options, renames=renames
            ),
            feed,
            name,
        )
    return get_or_copy_history(spark, config.tables, config.output, feed, name)


def _reports(
    spark: SparkSession, config: NightlyConfig, feed: Feed, start: date | None
) -> DataFrame:
    if url_pattern := config.of(feed).url_pattern or config.url_pattern:
        return read_published(
            spark,
            url_pattern,
            feed,
            start or FIRST_REPORT_DAY,
            config.as_of,
            config.output,
        )
    path = config.of(feed).reports or table_path(config.tables, feed.reports_table)
    return spark.read.schema(TABLES[feed.reports_table]).parquet(path)


def _run_incremental_load(
    spark: SparkSession, config: NightlyConfig, feed: Feed
) -> _Step:
    with _Step(f"{feed.name}_load", rows_added=0) as step:
        history = _open_feed_history(spark, config, feed)
        step.mark_before = step.mark_after = history.last_day()
        start = history.next_day()
        try:
            history.load(
                _reports(spark, config, feed, start),
                feed.to_history,
                start,
                config.as_of,
            )
        finally:
            # A failed load may already have written some dates.
            step.mark_after, step.rows_added = (
                history.last_day(),
                history.read_days(start, config.as_of).count(),
            )
    return step


def _load_summary(spark: SparkSession, step: _Step) -> DataFrame:
    return _summarize(spark.range(0), step.mark_after, lit(step.rows_added), lit(None))


def _rebuild_maps(spark: SparkSession, config: NightlyConfig) -> dict[str, DataFrame]:
    history = _open_feed_history(spark, config, STATE_FEED)
    day = history.last_day()
    states, vertices = (
        read_table(spark, config.tables, name)
        for name in ("state_dim", "outline_vertices")
    )
    map_vertices = publish_maps(
        history.read_days(day, day), states, vertices, config.output, config.disease
    ).vertices
    return {
        f"{metric}_map": _summarize(
            map_vertices.where(col("metric") == metric),
            day,
            count("rate"),
            F.max("rate"),
        )
        for metric in RATE_COLUMNS
    }


def _summarize(
    df: DataFrame, latest_date: date | None, n_rows: Column, top_rate: Column
) -> DataFrame:
    return df.agg(
        lit(latest_date).cast("date").alias("latest_date"),
        n_rows.cast("bigint").alias("n_rows"),
        top_rate.cast("double").alias("top_rate"),
    )
