"""Read the input tables, each stored as a Parquet file or directory named `<table>.parquet` under a common root."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.panel import Panel, descriptive_columns
from tallyframe.parallel import spread_small_scan
from tallyframe.schemas import TABLES

METRICS = ("cases", "deaths")


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a table under `tables_dir`."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_wide(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    """Read the wide table for `cases` or `deaths`, inferring the schema because its date columns vary."""
    return spark.read.parquet(table_path(tables_dir, f"{metric}_wide"))


def read_places(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    """Read only the descriptive columns of a wide table."""
    wide_df = read_wide(spark, tables_dir, metric)
    return wide_df.select(descriptive_columns(wide_df))


def read_panel(spark: SparkSession, tables_dir: str, metric: str) -> Panel:
    """Read a wide table as a panel with one cumulative series per place."""
    return Panel.from_wide(read_wide(spark, tables_dir, metric)).transform(
        spread_small_scan
    )


def read_panels(spark: SparkSession, tables_dir: str) -> dict[str, Panel]:
    """Read both wide tables as panels, keyed by metric."""
    return {metric: read_panel(spark, tables_dir, metric) for metric in METRICS}
