"""Read and write the project's wide CSV format: non-null string key columns followed by one column per day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tallyframe.days import day_header
from tallyframe.operators.panel import Panel
from tallyframe.schemas import STRING, LONG, schema
from tallyframe.sources.data_sets import CSV_OPTIONS, claim_output_path


def write_wide_csv(panel: Panel, output_dir: str, name: str) -> str:
    """Write a panel as the CSV dataset `name`, with a header in each file, and return its path."""
    path = claim_output_path(panel.frame.sparkSession, output_dir, name)
    day_exprs = [
        f"get(series, {index}) AS `{day_header(day)}`"
        for index, day in enumerate(panel.days)
    ]
    panel.frame.selectExpr(*panel.keys, *day_exprs).write.mode("overwrite").options(
        **CSV_OPTIONS
    ).csv(path)
    return path


def read_wide_csv(
    spark: SparkSession, path: str, keys: Sequence[str], days: Sequence[date]
) -> Panel:
    """Read a panel written by `write_wide_csv`, failing on mismatched headers or malformed lines."""
    headers = [day_header(day) for day in days]
    csv_schema = schema(**dict.fromkeys(keys, STRING), **dict.fromkeys(headers, LONG))
    wide_df = spark.read.csv(
        path, csv_schema, enforceSchema=False, mode="FAILFAST", **CSV_OPTIONS
    )
    day_columns_sql = ", ".join(f"`{header}`" for header in headers)
    # The CSV reader parses empty strings as null.
    filled_df = wide_df.fillna("", list(keys))
    return Panel(
        filled_df.selectExpr(
            *keys, f"CAST(array({day_columns_sql}) AS array<bigint>) AS series"
        ),
        tuple(days),
    )
