"""A skew-aware join that keeps partitions balanced by broadcasting and salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, struct, when, xxhash64

# Only the largest groups are broadcast. Any key outside the top 1,000 holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_MIN_HOT_ROWS = 100


def skew_aware_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    scatter_by: Sequence[Column] = (),
) -> DataFrame:
    """Left-join a narrow, deduplicated `df` to the materialized table `groups`, which has one row per join key.

    `size` names the column of `groups` with each key's row count. Hot keys are resolved by a broadcast join. Their
    rows are then salted in the join for the remaining keys, using a hash of `scatter_by` (all columns by default).
    """
    values = struct(*(name for name in groups.columns if name not in keys))
    hot_groups = (
        groups.where(col(size) >= _MIN_HOT_ROWS)
        .orderBy(desc(size), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    hot_joined = df.join(
        broadcast(hot_groups.select(*keys, values.alias("hot"))), list(keys), "left"
    )
    salt = when(col("hot").isNull(), xxhash64(*keys)).otherwise(
        xxhash64(*scatter_by or df.columns)
    )
    salted_groups = groups.select(
        *keys, xxhash64(*keys).alias("salt"), values.alias("cold")
    )
    joined = hot_joined.withColumn("salt", salt).join(
        salted_groups, [*keys, "salt"], "left"
    )
    return joined.withColumn("found", coalesce("hot", "cold")).select(
        *df.columns, "found.*"
    )
