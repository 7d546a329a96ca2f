"""Stream raw daily CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.feeds import FEED_NAMES, FEEDS, Feed
from tallyframe.operators.relational import stack
from tallyframe.parallel import run_concurrently
from tallyframe.plans.loads import open_history
from tallyframe.plans.raw_files import load_day_files
from tallyframe.sources.csv_lines import RawCsv
from tallyframe.streaming.runner import for_each_batch, stream_paths
from tallyframe.workspace import scratch_steps


def stream_histories(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Update both history tables in `output_dir` from `state/` and `world/` under `landing_dir`, then stop.

    Late-arriving files and previously unseen headers are supported. Returns the counts from both tables, labeled by
    `feed`, with each row's state or country as `name`.
    """

    def load_feed_counts(feed: Feed) -> DataFrame:
        history_df = stream_day_files(
            spark, f"{landing_dir}/{feed.name}", feed, output_dir
        )
        renamed_df = history_df.withColumnsRenamed(
            {"province_state": "name", "country": "name"}
        )
        return renamed_df.select("add_date", "name", "confirmed", "deaths", "recovered")

    return stack(
        "feed", dict(zip(FEED_NAMES, run_concurrently(spark, load_feed_counts, FEEDS)))
    )


def stream_day_files(
    spark: SparkSession, input_dir: str, feed: Feed, output_dir: str
) -> DataFrame:
    """Load all unprocessed daily CSV files in `input_dir` into the feed's history table in `output_dir`.

    Only file paths are streamed, so that each file can be parsed with its own header. Each file holds a full day and
    overwrites that day's partition, which makes replays idempotent.
    """
    history_table = open_history(spark, output_dir, feed)

    def load_batch(paths_df: DataFrame) -> None:
        with scratch_steps():
            load_day_files(
                RawCsv.from_paths(
                    spark, [row.path for row in paths_df.collect()], feed.name
                ),
                feed,
                output_dir,
            )

    for_each_batch(
        stream_paths(spark, f"{input_dir}/*.csv"),
        "append",
        history_table.path,
        load_batch,
    )
    return history_table.read()
