"""Start file streams and write their micro-batches idempotently."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallyframe.schemas import TABLES
from tallyframe.session import preferring
from tallyframe.sources.data_sets import read_data_set
from tallyframe.sources.partitioned_table import PartitionedTable
from tallyframe.workspace import temporary_copy

# State that never expires would outgrow the executors' heap, so it is kept in RocksDB.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# A backlog is processed in micro-batches of about this size, so only one batch is replayed after a failure.
_MAX_BYTES_PER_BATCH = 64 << 30
_MAX_PATHS_PER_BATCH = 1000


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = (
        _file_stream(spark)
        .option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)
        .schema(TABLES[name])
    )
    # Using a glob pattern lets the path be either a directory or a single file.
    return reader.parquet(f"{tables_dir}/{{{name}}}.parquet")


def stream_paths(spark: SparkSession, pattern: str) -> DataFrame:
    """Stream the `path` of each new file that matches `pattern`, without opening the files."""
    reader = _file_stream(spark).option("maxFilesPerTrigger", _MAX_PATHS_PER_BATCH)
    binary_file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return (
        reader.format("binaryFile")
        .schema(binary_file_schema)
        .load(pattern)
        .select("path")
    )


def _file_stream(spark: SparkSession) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the latest file.
    return spark.readStream.option("maxFileAge", "36500d")


def append_to_files(
    stream_df: DataFrame, target_path: str, *partition_by: str
) -> DataFrame:
    """Append all available rows to Parquet files exactly once, and return the full dataset at `target_path`."""
    spark = stream_df.sparkSession
    # Rebalance so small partitions get one file per batch regardless of input splits, and large ones span many tasks.
    output_df = (
        stream_df.hint("rebalance", *partition_by) if partition_by else stream_df
    )
    _run_query(
        spark,
        output_df.writeStream.format("parquet")
        .option("path", target_path)
        .partitionBy(*partition_by),
        target_path,
    )
    return read_data_set(spark, target_path, stream_df.schema)


def for_each_batch(
    stream_df: DataFrame,
    output_mode: str,
    target_path: str,
    write_batch: Callable[[DataFrame], None],
) -> None:
    """Pass all available micro-batches to `write_batch`, which may receive the same batch again after a failure."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df)
    )
    _run_query(stream_df.sparkSession, writer, target_path)


def upsert_into(
    aggregates_df: DataFrame, table: PartitionedTable, keys: Sequence[str]
) -> None:
    """Upsert a streaming aggregation into `table`, rewriting only the partitions with updated results."""
    for_each_batch(
        aggregates_df,
        "update",
        table.path,
        lambda updates_df: merge_batch(table, updates_df, keys),
    )


def merge_batch(
    table: PartitionedTable, batch_df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert rows derived from a micro-batch.

    A temporary copy evaluates the rows only once and moves them out of the streaming session, where adaptive query
    execution may be disabled.
    """
    with temporary_copy(table.spark, batch_df) as staged_df:
        table.merge(staged_df, keys)


def _run_query(spark: SparkSession, writer: DataStreamWriter, target_path: str) -> None:
    with preferring(spark, _ROCKSDB_STATE_CONFIG):
        query = (
            writer.option("checkpointLocation", f"{target_path}_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
