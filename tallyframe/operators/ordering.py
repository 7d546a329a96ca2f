"""Global ordering and ranking without the single-task bottleneck of an unpartitioned window."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, avg, col, lit, spark_partition_id

from tallyframe.functions.arrays import long_array
from tallyframe.operators.relational import join_null_safe, scalar_aggregate
from tallyframe.workspace import materialize


def with_rows_before(
    df: DataFrame, order_by: Sequence[Column], weight: Column | None = None
) -> DataFrame:
    """Add `rows_before`, the count of preceding rows or the sum of their `weight`. `order_by` must have no ties.

    Rows are range-partitioned and counted per partition. Only one total per partition is collected to the driver.
    """
    weighted = df.withColumn(
        "weight", (lit(1) if weight is None else weight).cast("bigint")
    )
    # Range boundaries are sampled, so materialize the partition IDs before anything depends on them.
    partitioned = materialize(
        weighted.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    totals = dict(partitioned.groupBy("range").sum("weight").collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    partition_offset = long_array(offsets)[col("range")]
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows_before = partition_offset + F.sum("weight").over(window) - col("weight")
    return partitioned.withColumn("rows_before", rows_before).drop("range", "weight")


def with_ranks(df: DataFrame, rank_cols: Mapping[str, str]) -> DataFrame:
    """Add global ranks, defined as 1 plus the number of rows with a lower value. Nulls sort first; ties share a rank.

    `rank_cols` maps each input column to the name of its rank column.
    """
    ranked = df
    for value_col, rank_col in rank_cols.items():
        ranks = _value_positions(df, value_col).select(
            value_col, (col("rows_before") + 1).alias(rank_col)
        )
        ranked = join_null_safe(ranked, ranks, [value_col], "inner")
    return ranked


def exact_median(df: DataFrame, value_col: str) -> Column:
    """Return the median of the non-null values as a scalar subquery, averaging the middle two for an even count."""
    positions = _value_positions(df.where(col(value_col).isNotNull()), value_col)
    with_midpoint = positions.withColumn(
        "half", scalar_aggregate(positions, F.sum("count") / 2)
    )
    contains_midpoint = col("half").between(
        col("rows_before"), col("rows_before") + col("count")
    )
    return scalar_aggregate(with_midpoint.where(contains_midpoint), avg(value_col))


def _value_positions(df: DataFrame, value_col: str) -> DataFrame:
    # Pre-aggregate by value so that a very frequent value cannot skew a range partition.
    return with_rows_before(
        df.groupBy(value_col).count(), [asc_nulls_first(value_col)], col("count")
    )
