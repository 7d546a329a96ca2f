"""Relational helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct
from pyspark.sql.types import NumericType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def stack(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of `df` as a scalar subquery that any other DataFrame can use."""
    return df.agg(aggregate).scalar()


def sum_or_zero(column: str) -> Column:
    """Sum `column`, treating nulls as 0, and alias the result to the same name."""
    return coalesce(F.sum(column), lit(0)).alias(column)


def fill_zero(df: DataFrame) -> DataFrame:
    """Replace nulls with 0 in all numeric columns."""
    numeric_fields = [
        field for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.withColumns(
        {f.name: coalesce(f.name, lit(0).cast(f.dataType)) for f in numeric_fields}
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast the `schema` columns by case-insensitive name. Extras are dropped; missing columns are null."""
    df = df.withColumnsRenamed(dict(renames or {}))
    input_cols = {name.lower() for name in df.columns}
    return df.select(
        *(
            (col(f.name) if f.name in input_cols else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's `column_name`, `column_type`, `n_rows` and non-null count `n_filled` in a single pass."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("column_type"),
            count("*").alias("n_rows"),
            count(df[f"`{name}`"]).alias("n_filled"),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
