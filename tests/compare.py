"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.session import preferring


def run_sql(tables: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with every table in the `tables` folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                1e-8,
                1e-9,
                False,
                field.name,
            )
        elif not actual_col.equals(expected_col):
            row = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if not pair[0].equals(pair[1])
            )
            raise AssertionError(
                f"{actual.slice(row, 1).to_pylist()} should be {expected.slice(row, 1).to_pylist()}"
            )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as untruncated text."""
    no_truncation_conf = {
        "spark.sql.maxMetadataStringLength": "100000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with preferring(df.sparkSession, no_truncation_conf), redirect_stdout(
        StringIO()
    ) as buffer:
        df.explain()
    return buffer.getvalue()
