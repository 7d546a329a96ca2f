"""Spatial partitioning for range joins: recursively bisect oversized cells and tile those too dense to split."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    ceil,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from tallyframe.llm.tasks import map_groups
from tallyframe.operators.relational import union_all
from tallyframe.operators.skew import skew_aware_join
from tallyframe.workspace import materialize, stored

# If the standard deviation is under a quarter of the search radius on every axis, a split prunes very few pairs.
_MIN_VARIANCE = 1 / 16


@stored
def split_into_cells(points: DataFrame, n_axes: int, cell_weight: int) -> DataFrame:
    """Partition points into cells, returning one row per point and `cell`. Adds `is_home`; drops `point` and `budget`.

    `points` has an `id`, a `weight`, an initial `cell`, a `point` of up to `n_axes` integer coordinates and a squared
    search radius `budget`. Each point has one home cell and is replicated to every later cell within its radius. For
    any two points within range of each other, exactly one cell contains both and is the home cell of at least one.

    The number of cells is unbounded: splits are stored in a DataFrame, and each pass bisects the cells still oversized.
    """
    entries = points.withColumns(
        {"nearest": col("point"), "distance": lit(0).cast("bigint")}
    )
    columns, leaf_dfs = entries.columns, []
    while not (
        splits := materialize(_find_cell_splits(entries, n_axes, cell_weight))
    ).isEmpty():
        with_splits = skew_aware_join(entries, splits, ["cell"], "size")
        leaf_dfs.append(with_splits.where(col("cut").isNull()).select(columns))
        entries = materialize(
            _bisect_cells(with_splits.where(col("cut").isNotNull())).select(columns)
        )
    assignments = union_all([*leaf_dfs, entries]).withColumn(
        "is_home", col("distance") == 0
    )
    return assignments.drop("point", "budget", "nearest", "distance")


def map_cells(
    entries: DataFrame,
    payloads: DataFrame,
    tile_weight: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Join the materialized `entries` with `payloads` on `id` and apply `func` to each cell.

    Cells whose total weight exceeds `tile_weight` are hash-partitioned into tiles. `func` is called once per tile pair
    (`low`, `high`), including self-pairs. The `tile` column identifies each row's tile.
    """
    oversized_cells = (
        entries.groupBy("cell")
        .agg(F.sum("weight").alias("size"))
        .where(col("size") > tile_weight)
    )
    n_tiles = ceil(nvl("size", lit(1)) / tile_weight)
    with_payloads = skew_aware_join(
        entries, materialize(oversized_cells), ["cell"], "size"
    ).join(payloads, "id")
    tiled = with_payloads.withColumn("tile", pmod(xxhash64("id"), n_tiles))
    replicated = tiled.withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
    tile_pairs = replicated.withColumns(
        {"low": least("tile", "other"), "high": greatest("tile", "other")}
    )
    return map_groups(
        tile_pairs.drop("size", "other"), ["cell", "low", "high"], func, schema
    )


def _find_cell_splits(entries: DataFrame, n_axes: int, cell_weight: int) -> DataFrame:
    """Return the highest-variance `axis` and its floored mean, `cut`, for each oversized cell worth splitting."""

    def build_axis_stats(axis: int) -> Column:
        values = get("point", axis)
        split_value = floor(avg(values)).cast("int")
        return struct(
            var_pop(values).alias("variance"),
            lit(axis).alias("axis"),
            split_value.alias("cut"),
        )

    best_split = array_max(array(*map(build_axis_stats, range(n_axes)))).alias("widest")
    cells = (
        entries.where(col("distance") == 0)
        .groupBy("cell", "budget")
        .agg(F.sum("weight").alias("size"), best_split)
    )
    can_split = col("widest.variance") > col("budget") * _MIN_VARIANCE
    return cells.where((col("size") > cell_weight) & can_split).select(
        "cell", "size", "widest.axis", "widest.cut"
    )


def _bisect_cells(entries: DataFrame) -> DataFrame:
    """Assign entries to child cells, updating each one's `nearest` point in the cell and squared `distance` to it."""
    coord = col("point")[col("axis")]
    old_nearest = col("nearest")[col("axis")]
    split_value = col("cut")
    is_upper = col("is_upper")
    new_nearest = when(is_upper, greatest(old_nearest, split_value + 1)).otherwise(
        least(old_nearest, split_value)
    )
    distance = (
        col("distance")
        - (coord - old_nearest) * (coord - old_nearest)
        + (coord - new_nearest) * (coord - new_nearest)
    )
    precedes_home_cell = (col("distance") == 0) & (coord > split_value) & ~is_upper
    candidates = entries.withColumn("is_upper", explode(lit([False, True])))
    return candidates.where(
        (distance <= col("budget")) & ~precedes_home_cell
    ).withColumns(
        {
            "cell": xxhash64("cell", is_upper),
            "nearest": transform(
                "nearest",
                lambda x, axis: when(axis == col("axis"), new_nearest).otherwise(x),
            ),
            "distance": distance,
        }
    )
