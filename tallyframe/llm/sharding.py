"""Sharding by consistent hashing with bounded loads, based on Mirrokni, Thorup and Zadimoghaddam (2018)."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    sequence,
    xxhash64,
)

from tallyframe.llm.joins import deduplicate_by_id
from tallyframe.operators.ordering import with_rows_before
from tallyframe.sources.data_sets import publish

VIRTUAL_NODES = 512


def assign_shards(
    df: DataFrame,
    n_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    key: str = "doc_id",
) -> DataFrame:
    """Add a `shard` column and a `slot` column with the 0-based row number within the shard.

    Ids are hashed onto a ring with `virtual_nodes` nodes per shard. In ring order, each id is assigned to the first
    node clockwise whose shard has capacity. Capacity is `1 + slack` times the mean shard size, rounded up; with no slack,
    shard sizes differ by at most one. Adding a shard or a few rows reassigns only a small fraction of the ids.

    Assignment depends only on ids, so duplicate, null and very long texts are distributed like any others. Rows are
    deduplicated by id, and rows with a null id are dropped.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be at least one shard and one virtual node, and slack must not be negative."
        )
    df = deduplicate_by_id(df, key)
    ids = df.select(col(key).alias("id"), xxhash64(key).alias("position"))
    points = ids.unionByName(
        ring(df.sparkSession, n_shards, virtual_nodes), allowMissingColumns=True
    )
    is_id = col("owner").isNull()
    # Sort virtual nodes together with the ids to count the ids preceding each node.
    ranked = with_rows_before(
        points, [col("position"), col("owner"), col("id")], is_id.cast("int")
    )
    nodes = sorted(
        ranked.where(~is_id).select("position", "owner", "rows_before").collect()
    )
    n_ids = ids.count()
    rank_ranges = list(
        _iter_rank_ranges(
            [node[1:] for node in nodes],
            n_ids,
            _compute_shard_capacities(n_ids, n_shards, slack),
        )
    )
    assignments = _join_rank_ranges(
        ranked.where(is_id), rank_ranges, stretch=1 + n_ids // len(nodes)
    )
    return df.drop("shard", "slot").join(assignments.withColumnRenamed("id", key), key)


def write_shards(sharded: DataFrame, output: str, name: str = "shards") -> DataFrame:
    """Write the result of `assign_shards` with one directory per shard and files in slot order."""
    return publish(sharded.orderBy("shard", "slot"), output, name, "shard")


def ring(spark: SparkSession, n_shards: int, virtual_nodes: int) -> DataFrame:
    """Return the `position` and `owner` of every virtual node. A shard's positions are independent of the shard count."""
    owner = _integer_divide(col("id"), virtual_nodes)
    position = xxhash64(lit("virtual node"), owner, col("id") % virtual_nodes)
    return spark.range(n_shards * virtual_nodes).select(
        position.alias("position"), owner.cast("int").alias("owner")
    )


def _compute_shard_capacities(n_ids: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_ids / n_shards)] * n_shards
    return [n_ids // n_shards + (shard < n_ids % n_shards) for shard in range(n_shards)]


def _iter_rank_ranges(
    nodes: Sequence[tuple[int, int]], n_ids: int, capacities: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Yield (start rank, exclusive end rank, shard, first slot) for each rank range assigned to a shard.

    `nodes` holds each virtual node's shard and preceding id count. Each node and each shard adds at most one range.
    """
    loads, rank = [0] * len(capacities), 0
    # Ids after the last node wrap around to the first.
    for node_index, arc_end in enumerate(
        [*(n_preceding for _, n_preceding in nodes), n_ids]
    ):
        while rank < arc_end:
            shard = nodes[node_index % len(nodes)][0]
            if n_assigned := min(arc_end - rank, capacities[shard] - loads[shard]):
                yield rank, rank + n_assigned, shard, loads[shard]
            rank, loads[shard], node_index = (
                rank + n_assigned,
                loads[shard] + n_assigned,
                node_index + 1,
            )


def _join_rank_ranges(
    ranked: DataFrame, rank_ranges: Sequence[tuple[int, ...]], stretch: int
) -> DataFrame:
    """Look up each id's shard and slot with a binned range join, using bins of `stretch` ranks."""
    ranges_df = ranked.sparkSession.createDataFrame(
        rank_ranges, "begin bigint, end bigint, shard int, first_slot bigint"
    )
    overlapping_bins = sequence(
        _integer_divide(col("begin"), stretch), _integer_divide(col("end") - 1, stretch)
    )
    rank = col("rows_before")
    join_condition = (
        (_integer_divide(rank, stretch) == col("stretch"))
        & (col("begin") <= rank)
        & (rank < col("end"))
    )
    joined = ranked.join(
        broadcast(ranges_df.withColumn("stretch", explode(overlapping_bins))),
        join_condition,
    )
    return joined.select(
        "id", "shard", (col("first_slot") + rank - col("begin")).alias("slot")
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
