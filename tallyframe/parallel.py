"""Repartitioning and concurrency helpers for cases where Spark's defaults underutilise the cluster."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the configured number of shuffle partitions, by `keys` if given.

    Spark coalesces partitions by size in bytes, which limits parallelism when rows are small but expensive to process.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def spread_small_scan(rows: DataFrame, splits_per_core: float = 0.5) -> DataFrame:
    """Repartition a scan evenly across all cores if it has fewer than `splits_per_core` partitions per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if rows.select().rdd.getNumPartitions() < cores * splits_per_core
        else rows
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply `func` to each item in its own thread. Intended for a small number of independent Spark jobs."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
