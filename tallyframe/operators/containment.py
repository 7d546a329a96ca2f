"""Point-in-polygon tests against boundary rings, implemented as equi-joins on grid cells.

A point is inside a ring if a path from it to the outside crosses the ring an odd number of times. Each ring is indexed
on a grid whose cell size is a few times its mean edge length. The path runs east to the boundary of the point's cell
and then north along that grid line. A point is therefore tested only against the edges in its own cell, and the
crossings further north are counted once per cell, regardless of the ring's length or complexity.

A point is tested only against rings that intersect or cover its tile, so overlapping bounding boxes add no cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    greatest,
    hypot,
    lead,
    least,
    lit,
    log2,
    sequence,
    when,
)

from tallyframe.operators.relational import scalar_aggregate
from tallyframe.operators.rings import RING, ring_edges
from tallyframe.parallel import spread
from tallyframe.workspace import materialize, stored

_CELL = [*RING, "column", "row"]
_TILE = ["grid", "column", "row"]
_EDGES_PER_CELL = 4
_TILES_PER_POINT = 4
_MOST_CELLS_ACROSS = 1 << 16
_FINEST_BOX_GRID = -20


@stored
def containing_rings(points: DataFrame, vertices: DataFrame) -> DataFrame:
    """Match each distinct (`lon`, `lat`) in `points` to every ring that contains it under the even-odd rule.

    If `points` has a `region` column, each point is tested only against the rings of its region.
    """
    edges = materialize(
        ring_edges(vertices.withColumnsRenamed({"lon": "x", "lat": "y"}))
    )
    bboxes = materialize(_ring_bounding_boxes(edges))
    if "region" in points.columns:
        point_ring_pairs = (
            points.select("lon", "lat", "region").distinct().join(bboxes, "region")
        )
    else:
        point_ring_pairs = _find_candidate_rings(
            materialize(points.select("lon", "lat").distinct()), edges, bboxes
        ).join(bboxes, list(RING))
    within_bbox = point_ring_pairs.where(
        "lon BETWEEN west AND east AND lat BETWEEN south AND north"
    )
    with_cell = within_bbox.withColumns(
        {"column": _grid_column(col("lon")), "row": _grid_row(col("lat"))}
    )
    candidates = materialize(with_cell.select("lon", "lat", *_CELL))
    segments = materialize(
        _split_edges_by_cell(
            edges.join(bboxes.join(candidates, list(RING), "left_semi"), list(RING))
        )
    )

    crossings = _crossings_in_cell(candidates, segments).unionByName(
        _crossings_further_north(candidates, segments)
    )
    crossing_totals = crossings.groupBy("lon", "lat", *RING).agg(
        F.sum("crossings").alias("crossings")
    )
    return crossing_totals.where(col("crossings").bitwiseAND(1) == 1).drop("crossings")


def _ring_bounding_boxes(edges: DataFrame) -> DataFrame:
    """Return each ring's bounding box, the box's longer side (`extent`) and the `cell_size` of the ring's grid."""
    extent = greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    mean_edge_length = avg(hypot(col("next_x") - col("x"), col("next_y") - col("y")))
    bboxes = edges.groupBy(*RING).agg(
        F.min("x").alias("west"),
        F.max("x").alias("east"),
        F.min("y").alias("south"),
        F.max("y").alias("north"),
        extent.alias("extent"),
        greatest(_EDGES_PER_CELL * mean_edge_length, extent / _MOST_CELLS_ACROSS).alias(
            "cell_size"
        ),
    )
    return bboxes.where(col("extent") > 0)


def _grid_column(x: Column) -> Column:
    return floor((x - col("west")) / col("cell_size"))


def _grid_row(y: Column) -> Column:
    return floor((y - col("south")) / col("cell_size"))


def _find_candidate_rings(
    points: DataFrame, edges: DataFrame, bboxes: DataFrame
) -> DataFrame:
    """Pair points with the rings that intersect or cover their tile.

    Each ring is rasterized on a power-of-two grid with a few tiles per nearby point. This balances the cost of
    rasterization against the cost of testing false positives.
    """
    grids = materialize(_choose_ring_grids(points, bboxes))
    grid_spec = {
        "west": lit(0.0),
        "south": lit(0.0),
        "cell_size": F.pow(lit(2.0), "grid"),
    }
    segments = _split_edges_by_cell(
        spread(edges.join(grids, list(RING)), *RING).withColumns(grid_spec)
    )
    boundary_tiles = segments.groupBy(*_CELL).agg(count_if("exits").alias("exits"))
    north_to_south = Window.partitionBy(*RING, "column").orderBy(desc("row"))
    is_inside_below = F.sum("exits").over(north_to_south) % 2 == 1
    last_row = coalesce(
        when(is_inside_below, lead("row").over(north_to_south) + 1), "row"
    )
    tiles = boundary_tiles.withColumn("last_row", last_row).withColumn(
        "row", explode(sequence("row", "last_row"))
    )
    return (
        _assign_point_tiles(points, grids)
        .join(tiles.join(grids, list(RING)), _TILE)
        .select("lon", "lat", *RING)
    )


def _choose_ring_grids(points: DataFrame, bboxes: DataFrame) -> DataFrame:
    """Choose each ring's `grid` level from the point count in the up to four tiles that cover its bounding box.

    Rings with no points in those tiles are dropped.
    """
    coarse_grids = bboxes.withColumn(
        "grid", greatest(ceil(log2("extent")), lit(_FINEST_BOX_GRID))
    )
    tile_columns = coarse_grids.withColumn(
        "column", explode(sequence(_tile_index("west"), _tile_index("east")))
    )
    tiles = tile_columns.withColumn(
        "row", explode(sequence(_tile_index("south"), _tile_index("north")))
    )
    point_counts = tiles.join(
        _assign_point_tiles(points, coarse_grids).groupBy(*_TILE).count(), _TILE
    )
    n_subdivisions = ceil(log2(_TILES_PER_POINT * F.sum("count")) / 2)
    return point_counts.groupBy(*RING).agg(
        (F.max("grid") - n_subdivisions).alias("grid")
    )


def _assign_point_tiles(points: DataFrame, rings: DataFrame) -> DataFrame:
    """Assign each point to a tile at every `grid` level used by `rings`."""
    with_grids = points.withColumn(
        "grids", scalar_aggregate(rings, collect_set("grid"))
    )
    tile_indices = {"column": _tile_index("lon"), "row": _tile_index("lat")}
    return with_grids.select(
        "lon", "lat", explode_outer("grids").alias("grid")
    ).withColumns(tile_indices)


def _tile_index(coordinate: str) -> Column:
    return floor(col(coordinate) / F.pow(lit(2.0), "grid"))


def _split_edges_by_cell(edges: DataFrame) -> DataFrame:
    """Clip each edge to the grid columns it spans, returning one row per segment and cell it passes through.

    Segments run east from (`x0`, `y0`) to (`x1`, `y1`). `exits` flags the cell from which the edge continues into the
    next column.
    """
    x, y, next_x, next_y, column = map(col, ("x", "y", "next_x", "next_y", "column"))
    west_x = least(x, next_x)
    east_x = greatest(x, next_x)
    west_y = when(x <= next_x, y).otherwise(next_y)
    east_y = when(x <= next_x, next_y).otherwise(y)

    def clip_endpoint(
        suffix: str,
        is_clipped: Column,
        grid_line: Column,
        vertex_x: Column,
        vertex_y: Column,
    ) -> list[Column]:
        line_x = col("west") + grid_line * col("cell_size")
        fraction = least(greatest((line_x - x) / (next_x - x), lit(0.0)), lit(1.0))
        return [
            when(is_clipped, line_x).otherwise(vertex_x).alias(f"x{suffix}"),
            when(is_clipped, y + fraction * (next_y - y))
            .otherwise(vertex_y)
            .alias(f"y{suffix}"),
        ]

    extends_west = column > _grid_column(west_x)
    extends_east = column < _grid_column(east_x)
    segments = edges.withColumn(
        "column", explode_outer(sequence(_grid_column(x), _grid_column(next_x)))
    ).select(
        "*",
        *clip_endpoint("0", extends_west, column, west_x, west_y),
        *clip_endpoint("1", extends_east, column + 1, east_x, east_y),
    )
    cells = segments.withColumn(
        "row", explode_outer(sequence(_grid_row(col("y0")), _grid_row(col("y1"))))
    )
    return cells.select(
        *_CELL,
        "x0",
        "y0",
        "x1",
        "y1",
        (extends_east & (col("row") == _grid_row(col("y1")))).alias("exits"),
    )


def _crossings_in_cell(candidates: DataFrame, segments: DataFrame) -> DataFrame:
    """Count how many times each segment in a point's cell crosses the point's path within that cell."""
    lon, lat, x0, y0, x1, y1 = map(col, ("lon", "lat", "x0", "y0", "x1", "y1"))
    crosses_east = when(
        (y0 > lat) != (y1 > lat), lon < x0 + (x1 - x0) * (lat - y0) / (y1 - y0)
    ).otherwise(False)
    crosses_north = col("exits") & (y1 > lat)
    crossings = crosses_east.cast("int") + crosses_north.cast("int")
    return candidates.join(segments, _CELL).select(
        lon, lat, *RING, crossings.alias("crossings")
    )


def _crossings_further_north(candidates: DataFrame, segments: DataFrame) -> DataFrame:
    """Count the ring's crossings of the grid line east of a point's cell, over all rows north of that cell."""
    query_cells = candidates.select(*_CELL, lit(False).alias("exits"))
    exit_flags = (
        segments.where("exits").select(*_CELL, "exits").unionByName(query_cells)
    )
    exit_counts = exit_flags.groupBy(*_CELL).agg(count_if("exits").alias("exits"))
    north_window = (
        Window.partitionBy(*RING, "column")
        .orderBy(desc("row"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cell_crossings = exit_counts.withColumn(
        "crossings", F.sum("exits").over(north_window)
    )
    return candidates.join(cell_crossings, _CELL).select(
        "lon", "lat", *RING, "crossings"
    )
