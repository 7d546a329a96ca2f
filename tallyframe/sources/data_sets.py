"""Read and write output datasets in Parquet or CSV format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyframe.session import preferring
from tallyframe.sources import filesystem

# Standard CSV: quotes are escaped by doubling, and whitespace and line breaks within fields are preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# CSV datasets encode null as \N to distinguish it from an empty string.
_FORMAT_OPTIONS = {"parquet": {}, "csv": {**CSV_OPTIONS, "nullValue": r"\N"}}

# Each partition directory has a fixed overhead, so a small write to many partitions should still use every core.
PARTITIONED_WRITE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}


def write_data_set(
    df: DataFrame,
    output_dir: str,
    name: str,
    *partition_by: str,
    file_format: str = "parquet",
) -> None:
    """Write `df` as the `parquet` or `csv` dataset `name` in `output_dir`, overwriting any previous version."""
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"The file format must be one of {list(_FORMAT_OPTIONS)}, not {file_format!r}."
        )
    _overwrite(
        df,
        claim_output_path(df.sparkSession, output_dir, name),
        "static",
        partition_by,
        file_format,
    )


def claim_output_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the path of dataset `name` in `output_dir`, creating an ownership marker so later runs can overwrite it.

    Raises FileExistsError if the path already exists and was not written by this library.
    """
    path = f"{output_dir}/{name}"
    marker = f"{output_dir}/_data_sets/{name}"
    if filesystem.exists(spark, path) and not filesystem.exists(spark, marker):
        raise FileExistsError(
            f"{path} is not an earlier edition of this output and will not be replaced."
        )
    filesystem.touch(spark, marker)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions of a Parquet dataset that are present in `df`."""
    # Rebalancing writes a small partition as one file and splits a large one across multiple tasks.
    _overwrite(
        df.hint("rebalance", partition_col), path, "dynamic", [partition_col], "parquet"
    )


def _overwrite(
    df: DataFrame,
    path: str,
    overwrite_mode: str,
    partition_by: Sequence[str],
    file_format: str,
) -> None:
    writer = df.write.format(file_format).options(
        partitionOverwriteMode=overwrite_mode, **_FORMAT_OPTIONS[file_format]
    )
    with preferring(df.sparkSession, PARTITIONED_WRITE_CONF if partition_by else {}):
        writer.mode("overwrite").partitionBy(*partition_by).save(path)


def read_data_set(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a dataset with its columns in `schema` order. Return an empty DataFrame if it does not exist."""
    if not filesystem.exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = (
        spark.read.format(file_format)
        .options(**_FORMAT_OPTIONS[file_format])
        .schema(schema)
    )
    # By default, Spark launches one task per directory during partition discovery.
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with preferring(spark, conf):
        return reader.load(path).select(*schema.names)


def publish(
    df: DataFrame,
    output_dir: str,
    name: str,
    *partition_by: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Write a dataset and read it back as a DataFrame."""
    write_data_set(df, output_dir, name, *partition_by, file_format=file_format)
    return read_data_set(
        df.sparkSession, f"{output_dir}/{name}", df.schema, file_format
    )
