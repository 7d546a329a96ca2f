"""Conversions between Arrow list arrays and NumPy for vectorized processing of record batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyframe.operators.panel import Panel

# Limit memory use: a fit needs many times the memory of its input, and Spark's default Arrow batch has 10,000 rows.
SERIES_PER_FIT = 500


def fit_series(
    panel: Panel,
    fit_fn: Callable[[np.ndarray], pa.ListArray],
    result_schema: StructType,
    index_col: str,
) -> DataFrame:
    """Fit each series and return zero or more `result_schema` rows for it, numbered from 1 in `index_col`.

    `fit_fn` receives up to `SERIES_PER_FIT` series as the rows of a matrix and returns one list of structs per series.
    The series must not contain nulls.
    """
    key_schema = panel.frame.drop("series").schema
    n_days = len(panel.days)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), SERIES_PER_FIT):
                chunk = batch.slice(offset, SERIES_PER_FIT)
                matrix = (
                    chunk["series"]
                    .flatten()
                    .to_numpy()
                    .astype(float)
                    .reshape(len(chunk), n_days)
                )
                yield chunk.drop_columns("series").append_column(
                    "results", fit_fn(matrix)
                )

    fitted = panel.frame.mapInArrow(
        fit_batches,
        StructType([*key_schema, StructField("results", ArrayType(result_schema))]),
    )
    exploded = fitted.select(
        *key_schema.names, posexplode("results").alias("index", "result")
    )
    return exploded.select(
        *key_schema.names, (col("index") + 1).alias(index_col), "result.*"
    )


def to_struct_lists(lengths: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build lists of structs with the given `lengths`, filled in order from the equally sized `fields` arrays."""
    structs = pa.StructArray.from_arrays(
        [values.ravel() for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.cumulative_sum(lengths, include_initial=True, dtype=np.int32), structs
    )
