"""Write reports as partitioned directory trees, with counties grouped by state.

`state` and `county` remain data columns with their original values. The partition layout is:

    level=nation/folder=US/
    level=state/folder=US/
    level=county/folder=<state>/
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    create_map,
    desc,
    explode,
    format_string,
    lit,
    pmod,
    regexp_extract,
    when,
    xxhash64,
    zeroifnull,
)

from tallyframe.functions.labels import NATION, folder_name
from tallyframe.operators.hierarchy import CombineFn
from tallyframe.parallel import shuffle_partitions
from tallyframe.session import preferring
from tallyframe.sources import filesystem
from tallyframe.sources.data_sets import (
    claim_output_path,
    read_data_set,
    write_data_set,
)
from tallyframe.sources.small_folders import write_folders

SERIES_PER_FILE = 2_000

_TREE_PARTITION_COLUMNS = ("level", "folder")
# Only the largest folders are split, which limits the broadcast to a few megabytes.
_MAX_SPLIT_FOLDERS = 50_000
# Folder sizes are heavily skewed. Running several tasks per core balances the load.
_TASKS_PER_PARTITION = 3
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def jurisdiction_partition_path() -> Column:
    """Return the relative path of the partition that holds a jurisdiction's rows."""
    return format_string("level=%s/folder=%s", "level", _folder_column())


def file_partition_path(path_column: str) -> Column:
    """Extract the relative partition path from the report file path in `path_column`."""
    return regexp_extract(path_column, r"(level=[^/]+/folder=[^/]+)/[^/]+$", 1)


def make_folder_partitioner(
    places_df: DataFrame, series_per_file: int = SERIES_PER_FILE
) -> CombineFn:
    """Return a function that adds each jurisdiction's `folder` and repartitions by it, salting large ones with `part`.

    Folder sizes come from `places_df`. Apply it while series are still packed, which shuffles far fewer bytes.
    """
    state_counts_df = places_df.where(col("state").isNotNull()).groupBy("state").count()
    counts_by_folder = create_map(
        folder_name(col("state")), col("count"), lit(NATION), lit(1)
    )
    folder_sizes_df = (
        state_counts_df.select(explode(counts_by_folder).alias("folder", "n"))
        .groupBy("folder")
        .agg(F.sum("n").alias("n"))
    )
    large_folders_df = (
        folder_sizes_df.where(col("n") > series_per_file)
        .orderBy(desc("n"), "folder")
        .limit(_MAX_SPLIT_FOLDERS)
    )
    salt = zeroifnull(
        pmod(xxhash64("state", "county"), ceil(col("n") / series_per_file))
    )

    def repartition_by_folder(jurisdictions_df: DataFrame) -> DataFrame:
        joined_df = jurisdictions_df.withColumn("folder", _folder_column()).join(
            broadcast(large_folders_df), "folder", "left"
        )
        n_tasks = _TASKS_PER_PARTITION * shuffle_partitions(places_df.sparkSession)
        return (
            joined_df.withColumn("part", salt)
            .drop("n")
            .repartition(n_tasks, *_TREE_PARTITION_COLUMNS, "part")
        )

    return repartition_by_folder


def in_folder_order(filed: DataFrame) -> DataFrame:
    """Sort each Spark partition by output folder. Like the shuffle, this is best done while series are packed."""
    return filed.sortWithinPartitions(*_TREE_PARTITION_COLUMNS)


def publish_tree(
    df: DataFrame, output_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write `df`, which must have `level` and `state`, as a partitioned directory tree and read it back.

    Input repartitioned with `make_folder_partitioner` must also be sorted with `in_folder_order`, and is not shuffled
    again.
    """
    spark = df.sparkSession
    if "folder" not in df.columns:
        df = in_folder_order(
            df.withColumn("folder", _folder_column()).hint(
                "rebalance", *_TREE_PARTITION_COLUMNS
            )
        )
    output_df = df.drop("part")
    if file_format == "parquet" and filesystem.mounted_path(spark, output_dir):
        _write_mounted_tree(output_df, output_dir, name)
    else:
        write_data_set(
            output_df,
            output_dir,
            name,
            *_TREE_PARTITION_COLUMNS,
            file_format=file_format,
        )
    return read_data_set(
        spark, f"{output_dir}/{name}", output_df.schema, file_format
    ).drop("folder")


def _write_mounted_tree(filed: DataFrame, output_dir: str, name: str) -> None:
    """Stage the tree next to the target, overwrite the target with the nation level, then move the other levels in."""
    spark = filed.sparkSession
    path = claim_output_path(spark, output_dir, name)
    staging_dir = filesystem.ManagedFolder(spark, output_dir, "_draft-")
    try:
        write_folders(
            filed,
            filesystem.mounted_path(spark, staging_dir.path),
            _TREE_PARTITION_COLUMNS,
        )
        nation_df = read_data_set(
            spark, f"{staging_dir.path}/level=nation", filed.drop("level").schema
        )
        with preferring(spark, _NO_SUCCESS_MARKER_OPTIONS):
            write_data_set(
                nation_df.withColumn("level", lit("nation")),
                output_dir,
                name,
                *_TREE_PARTITION_COLUMNS,
            )
        for level in filesystem.list_names(spark, staging_dir.path):
            if level != "level=nation":
                filesystem.move(spark, f"{staging_dir.path}/{level}", f"{path}/{level}")
        filesystem.touch(spark, f"{path}/_SUCCESS")
    finally:
        staging_dir.remove()


def _folder_column() -> Column:
    return when(col("level") == "county", folder_name(col("state"))).otherwise(NATION)
