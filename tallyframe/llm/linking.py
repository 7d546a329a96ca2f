"""Link similar members within groups, without enumerating all pairs or sending a large group to a single task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyframe.llm.tasks import map_groups
from tallyframe.operators.skew import skew_aware_join
from tallyframe.workspace import materialize

# Takes a row index and an array of candidate indices, and returns a mask of the candidates similar to that row.
Comparator = Callable[[int, np.ndarray], np.ndarray]
ComparatorFactory = Callable[[pa.Table], Comparator]

_NUM_ANCHORS = 8


class LinkResult(NamedTuple):
    """`links` holds (`id`, `root`) pairs. `crowded` holds the `id` and `tile` of members of unresolved groups, if any."""

    links: DataFrame
    crowded: DataFrame | None = None


def link_small_groups(
    members: DataFrame, payloads: DataFrame, make_comparator: ComparatorFactory
) -> DataFrame:
    """Return (`id`, `root`) links with the same connected components as all similar pairs within the groups.

    `members` has `group` and `id`, and every group must fit in a single task. `payloads` has one row per id, with the
    columns that `make_comparator` needs to build a comparator for a batch of members.
    """
    joined_df = members.select("group", "id", lit(False).alias("is_anchor")).join(
        payloads, "id"
    )
    return _resolve_tiles(joined_df, ["group"], make_comparator).select("id", "root")


def find_spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    make_comparator: ComparatorFactory,
    tile_weight: int,
    linear_only: bool = False,
) -> LinkResult:
    """Like `link_small_groups`, for groups of any size. `members` must be materialized and also have `weight` and `rank`.

    Each group is hash-partitioned into tiles of about `tile_weight`. A few low-rank anchors are replicated to every
    tile, which connects a large cluster of similar members in one pass. Only members outside that cluster (`is_loose`)
    are then compared against every other tile. If they fill several tiles themselves, this takes quadratic time, and
    with `linear_only` the group is left unresolved and returned in `crowded` instead.
    """
    n_tiles = ceil(F.sum("weight") / tile_weight).alias("tiles")
    group_sizes = materialize(
        members.groupBy("group").agg(count("*").alias("size"), n_tiles)
    )
    sized_members = materialize(
        skew_aware_join(members, group_sizes, ["group"], "size").where(col("size") > 1)
    )
    tiled_members = sized_members.select(
        "group",
        "id",
        "tiles",
        _assign_tile("tiles").alias("tile"),
        lit(False).alias("is_anchor"),
    )
    is_split = col("tiles") > 1
    if sized_members.where(is_split).isEmpty():
        return LinkResult(link_small_groups(sized_members, payloads, make_comparator))

    anchor_buckets = sized_members.where(is_split).groupBy(
        "group", "tiles", pmod(F.hash("id"), _NUM_ANCHORS)
    )
    anchors = anchor_buckets.agg(F.min(struct("rank", "id"))["id"].alias("id"))
    anchors = anchors.select("group", "id", "tiles", lit(True).alias("is_anchor")).join(
        payloads, "id"
    )
    tiles_with_anchors = tiled_members.join(payloads, "id").unionByName(
        anchors.withColumn("tile", _explode_tiles("tiles"))
    )
    tile_results = _resolve_tiles(
        tiles_with_anchors, ["group", "tile"], make_comparator
    )
    links = tile_results.select("id", "root")
    unanchored_df = tile_results.where("is_loose").select("group", "id", "is_loose")
    if unanchored_df.isEmpty():
        return LinkResult(links)

    flagged_df = tiled_members.where(is_split).join(
        unanchored_df, ["group", "id"], "left"
    )
    n_unanchored_tiles = ceil(F.max("tiles") * count("is_loose") / count("*")).alias(
        "loose_tiles"
    )
    group_counts = materialize(
        flagged_df.groupBy("group").agg(count("*").alias("size"), n_unanchored_tiles)
    )
    unresolved_df = materialize(
        skew_aware_join(flagged_df, group_counts, ["group"], "size").where(
            col("loose_tiles") > 0
        )
    )
    should_skip = (col("loose_tiles") > 1) & linear_only
    if not unresolved_df.where(~should_skip).isEmpty():
        links = links.union(
            _link_across_tiles(
                unresolved_df.where(~should_skip).join(payloads, "id"), make_comparator
            )
        )
    skipped_df = unresolved_df.where(should_skip).select(
        "id", xxhash64("group", "tile").alias("tile")
    )
    return LinkResult(links, None if skipped_df.isEmpty() else skipped_df)


def _link_across_tiles(
    members: DataFrame, make_comparator: ComparatorFactory
) -> DataFrame:
    replicated_df = members.withColumn("loose_tile", _explode_tiles("loose_tiles"))
    unanchored_df = members.where("is_loose").withColumn(
        "loose_tile", _assign_tile("loose_tiles")
    )
    tile_pairs = replicated_df.unionByName(
        unanchored_df.withColumn("tile", _explode_tiles("tiles"))
    )
    return _resolve_tiles(
        tile_pairs, ["group", "tile", "loose_tile"], make_comparator
    ).select("id", "root")


def _resolve_tiles(
    df: DataFrame, keys: Sequence[str], make_comparator: ComparatorFactory
) -> DataFrame:
    id_type = df.schema["id"].dataType.simpleString()
    schema = f"group bigint, id {id_type}, root {id_type}, is_loose boolean"
    return materialize(
        map_groups(df, keys, lambda tile: _resolve_tile(tile, make_comparator), schema)
    )


def _assign_tile(tile_count_col: str) -> Column:
    return pmod(xxhash64("id"), col(tile_count_col))


def _explode_tiles(tile_count_col: str) -> Column:
    return explode(sequence(lit(0), col(tile_count_col) - 1))


def _resolve_tile(tile: pa.Table, make_comparator: ComparatorFactory) -> pa.Table:
    """Return the rows that link to an earlier row or are not connected to the largest anchor component."""
    tile = tile.sort_by([("is_anchor", "descending"), ("id", "ascending")])
    compare = make_comparator(tile)
    row_indices = np.arange(len(tile))
    roots = _flood_fill_components(len(tile), compare)
    is_unanchored = np.zeros(len(tile), bool)
    if n_anchors := tile["is_anchor"].to_numpy().sum():
        # Choose the main component from the anchors alone, so that all tiles agree on it.
        main_anchor = np.bincount(_flood_fill_components(n_anchors, compare)).argmax()
        is_unanchored = (roots != roots[main_anchor]) & (row_indices >= n_anchors)
    result = {
        "group": tile["group"],
        "id": tile["id"],
        "root": tile["id"].take(roots),
        "is_loose": is_unanchored,
    }
    return pa.table(result).filter(is_unanchored | (roots != row_indices))


def _flood_fill_components(n_rows: int, compare: Comparator) -> np.ndarray:
    """Return the lowest row index in each row's connected component. Visited rows are dropped from the candidates."""
    roots = np.arange(n_rows)
    unvisited = np.arange(n_rows)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_similar = compare(frontier.pop(), unvisited)
            roots[unvisited[is_similar]] = root
            frontier.extend(unvisited[is_similar])
            unvisited = unvisited[~is_similar]
    return roots
