"""Helpers for building small input tables and collecting results as plain Python values."""

from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyframe.operators.panel import Panel
from tallyframe.schemas import OUTLINE_VERTICES, TABLES, WIDE_PLACE

FIRST_DAY = date(2021, 1, 4)


def date_range(start: date, count: int) -> list[date]:
    """Return `count` consecutive dates beginning at `start`."""
    return [start + timedelta(days=offset) for offset in range(count)]


def day_column(day: date) -> str:
    """Return the column name for `day` in a wide Parquet table."""
    return f"d_{day.month}_{day.day}_{day:%y}"


def add_table_file(tables: Path, name: str, rows: pa.Table | Sequence[dict]) -> str:
    """Add a Parquet file to a table's folder and return the root folder `tables`. Omitted columns are null."""
    table = (
        rows
        if isinstance(rows, pa.Table)
        else pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))
    )
    folder = tables / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{uuid4().hex}.parquet")
    return str(tables)


def add_wide_table(
    tables: Path,
    metric: str,
    days: Sequence[date],
    places: Sequence[tuple],
    **extra_columns: Sequence,
) -> str:
    """Write a wide table from (state, county, totals) tuples and any extra columns, with uids starting at 1."""
    day_columns = [day_column(day) for day in days]
    schema = pa.schema(
        [
            *to_arrow_schema(WIDE_PLACE),
            *(pa.field(name, pa.int64()) for name in day_columns),
        ]
    )
    rows = [
        {
            "uid": uid,
            "province_state": state,
            "admin2": county,
            **dict(zip(day_columns, totals, strict=True)),
        }
        | {name: column[uid - 1] for name, column in extra_columns.items()}
        for uid, (state, county, totals) in enumerate(places, 1)
    ]
    return add_table_file(tables, f"{metric}_wide", pa.Table.from_pylist(rows, schema))


def make_panel(
    spark: SparkSession,
    *series: Sequence[int | None],
    days: Sequence[date] | None = None,
) -> Panel:
    """Build a panel from the given series, with `uid` starting at 0."""
    df = spark.createDataFrame(
        list(enumerate(map(list, series))), "uid bigint, series array<bigint>"
    )
    return Panel(df, tuple(days or date_range(FIRST_DAY, len(series[0]))))


def state_report(day: int, state: str | None = "Alpha", **fields) -> dict:
    """Build a US state report row for the given day in January 2021."""
    return {
        "file_name": f"01-{day:02}-2021.csv",
        "province_state": state,
        "country_region": "US",
        **fields,
    }


def world_report(
    day: int, country: str | None, confirmed=1, deaths=0, recovered=0, **fields
) -> dict:
    """Build a world report row for the given day in January 2021."""
    counts = {"confirmed": confirmed, "deaths": deaths, "recovered": recovered}
    return {
        "file_name": f"01-{day:02}-2021.csv",
        "country_region": country,
        **counts,
        **fields,
    }


def january(day: int) -> date:
    """Return the date of the given day in January 2021."""
    return date(2021, 1, day)


def ring_rows(
    rings: Sequence[tuple[str, Sequence[tuple[float, float]]]], first_order: int = 0
) -> list[dict]:
    """Build outline vertex rows from (region, points) pairs, leaving gaps in the vertex order."""
    vertices = [
        (region, ring_id, point)
        for ring_id, (region, outline) in enumerate(rings)
        for point in outline
    ]
    return [
        dict(
            zip(
                OUTLINE_VERTICES.names,
                (first_order + 2 * index, region, ring_id, float(lon), float(lat)),
            )
        )
        for index, (region, ring_id, (lon, lat)) in enumerate(vertices)
    ]


def square(west: float, south: float, side: float = 1) -> list[tuple[float, float]]:
    """Return the vertices of a square in counterclockwise order."""
    return [
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` as sorted tuples, or as scalars for a single column. Nulls sort first."""
    selected = df.select(*columns or df.columns)
    rows = sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(selected.columns) == 1 else rows


def list_data_files(folder: Path) -> set[Path]:
    """Return the Parquet files under `folder`. Spark never reuses a file name, so equal sets mean unchanged data."""
    return set(folder.rglob("part-*.parquet"))
