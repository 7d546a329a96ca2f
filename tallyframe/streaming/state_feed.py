"""Streaming jobs that maintain tables from the daily state report files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tallyframe.operators.feeds import (
    CURRENT_ROW_ORDER,
    select_reported_rates,
    aggregate_state_counts,
    state_snapshots,
)
from tallyframe.operators.rates import (
    RATE_COLUMNS,
    latest_snapshot,
    state_names,
    with_state_names,
)
from tallyframe.operators.series import with_increments, with_trend
from tallyframe.operators.smoothing import TREND_WINDOW
from tallyframe.schemas import DATE, DOUBLE, STRING, LONG, schema
from tallyframe.sources.data_sets import read_data_set, write_data_set
from tallyframe.sources.partitioned_table import PartitionedTable
from tallyframe.sources.tables import read_table
from tallyframe.streaming.runner import (
    append_to_files,
    for_each_batch,
    stream_table,
    upsert_into,
)
from tallyframe.streaming.series_table import SeriesTable
from tallyframe.workspace import new_temp_path, temporary_copy

STATE_TRENDS_SCHEMA = schema(
    state=STRING, date=DATE, confirmed=LONG, daily_new=LONG, trend=DOUBLE
)
LATEST_RATES_SCHEMA = schema(
    fips=LONG,
    name=STRING,
    region=STRING,
    add_date=DATE,
    incident_rate=DOUBLE,
    mortality_rate=DOUBLE,
)

# Part of the storage layout of `current_states`: a state must map to the same bucket for the lifetime of the table.
_STATE_BUCKETS = 16


def stream_state_reports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Append all incoming state reports, including late ones, to the `streamed_states` history table in `output`."""
    target_path = f"{output or new_temp_path(spark, 'stream')}/streamed_states"
    return append_to_files(
        state_snapshots(stream_table(spark, tables, "state_reports")),
        target_path,
        "add_date",
    )


def stream_current_state_table(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert each state's latest report into `current_states` in `output`. Late files never overwrite newer data."""
    reports_df = state_snapshots(
        stream_table(spark, tables, "state_reports")
    ).withColumnRenamed("province_state", "state")
    latest_df = (
        reports_df.where(col("state").isNotNull())
        .groupBy("state")
        .agg(F.max(struct("add_date", *CURRENT_ROW_ORDER)).alias("newest"))
        .select(
            "state",
            "newest.*",
            pmod(xxhash64("state"), lit(_STATE_BUCKETS)).alias("bucket"),
        )
    )
    table = PartitionedTable(
        spark,
        f"{output or new_temp_path(spark, 'stream')}/current_states",
        latest_df.schema,
        "bucket",
    )
    upsert_into(latest_df, table, ["state"])
    return table.read().drop("bucket")


def stream_state_trends(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each state's daily new cases and smoothed trend in `state_trends` in `output`."""
    table = PartitionedTable(
        spark,
        f"{output or new_temp_path(spark, 'stream')}/state_trends",
        STATE_TRENDS_SCHEMA,
        "date",
    )

    def with_trends(counts_df: DataFrame) -> DataFrame:
        return with_trend(
            with_increments(counts_df, ["state"], {"confirmed": "daily_new"}),
            ["state"],
            "daily_new",
        )

    series_table = SeriesTable(
        table, ["state"], with_trends, reach=TREND_WINDOW // 2 + 1
    )
    reports_df = stream_table(spark, tables, "state_reports")
    for_each_batch(
        reports_df,
        "append",
        table.path,
        lambda batch_df: series_table.take_in(aggregate_state_counts(batch_df)),
    )
    return table.read().drop("confirmed")


def stream_latest_rates(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Refresh `latest_rates` in `output` for the maps, with the latest report date's rates for `state_dim` states."""
    output = output or new_temp_path(spark, "stream")
    states_df = state_names(read_table(spark, tables, "state_dim"))
    latest_rate_exprs = [
        F.max(struct("add_date", name))[name].alias(name)
        for name in RATE_COLUMNS.values()
    ]
    reported_rates_df = select_reported_rates(
        stream_table(spark, tables, "state_reports")
    )
    latest_per_state_df = reported_rates_df.groupBy("fips").agg(
        F.max("add_date").alias("add_date"), *latest_rate_exprs
    )

    def write_latest_rates(batch_df: DataFrame) -> None:
        with temporary_copy(spark, batch_df) as staged_df:
            latest_df = with_state_names(latest_snapshot(staged_df), states_df)
            write_data_set(
                latest_df.select(*LATEST_RATES_SCHEMA.names), output, "latest_rates"
            )

    # A new report date updates or removes every row, so each batch rewrites the whole table from the streaming state.
    for_each_batch(
        latest_per_state_df, "complete", f"{output}/latest_rates", write_latest_rates
    )
    return read_data_set(spark, f"{output}/latest_rates", LATEST_RATES_SCHEMA)
