"""Polygon ring geometry, computed per edge so that no task has to load a whole ring."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    floor,
    lead,
    max_by,
    min_by,
    signum,
    struct,
    try_divide,
    when,
)

RING = ("region", "polygon_id")

# Consecutive `vertex_order` values per block. They are unique, so this also caps the number of vertices in a block.
BLOCK_VERTICES = 1 << 14

# A ring's area is treated as zero if it is at most this fraction of the sum of its absolute cross products.
_ROUNDING_ERROR = 1e-12


def vertex_block(size: int) -> Column:
    """Return a vertex's block index within its ring."""
    return floor(col("vertex_order") / size)


def ring_edges(vertices: DataFrame, block_size: int = BLOCK_VERTICES) -> DataFrame:
    """Return one edge per vertex of each closed ring, from (`x`, `y`) to (`next_x`, `next_y`).

    Vertices are linked within blocks first. Each block's last vertex is then linked to the next block's first.
    """
    points = vertices.withColumns(
        {"block": vertex_block(block_size), "point": struct("x", "y")}
    )
    block_window = Window.partitionBy(*RING, "block").orderBy("vertex_order")
    inner_edges = points.select(
        *RING, "point", lead("point").over(block_window).alias("next")
    ).dropna(subset="next")

    blocks = points.groupBy(*RING, "block").agg(
        min_by("point", "vertex_order").alias("head"),
        max_by("point", "vertex_order").alias("point"),
    )
    ring_window = Window.partitionBy(*RING).orderBy("block")
    next_block_start = coalesce(
        lead("head").over(ring_window), first("head").over(ring_window)
    )
    edges = inner_edges.unionByName(
        blocks.select(*RING, "point", next_block_start.alias("next"))
    )
    return edges.select(
        *RING, "point.*", col("next.x").alias("next_x"), col("next.y").alias("next_y")
    )


def region_shapes(vertices: DataFrame) -> DataFrame:
    """Compute each region's `n_polygons`, `n_vertices`, `area` and centroid (`x`, `y`) from planar coordinates."""
    x, y, next_x, next_y = map(col, ("x", "y", "next_x", "next_y"))
    # Shoelace term: twice the signed area between an edge and the origin, in a form that is stable for short edges.
    cross_product = ((x + next_x) * (next_y - y) - (y + next_y) * (next_x - x)) / 2
    rings = (
        ring_edges(vertices)
        .groupBy(*RING)
        .agg(
            count("*").alias("n_vertices"),
            F.sum(cross_product / 2).alias("area"),
            F.sum(F.abs(cross_product)).alias("swept"),
            F.sum(cross_product * (x + next_x) / 6).alias("x_moment"),
            F.sum(cross_product * (y + next_y) / 6).alias("y_moment"),
        )
    )
    orientation = when(
        F.abs("area") > _ROUNDING_ERROR * col("swept"), signum("area")
    ).otherwise(0.0)
    area = F.sum(orientation * col("area"))
    return rings.groupBy("region").agg(
        count("*").alias("n_polygons"),
        F.sum("n_vertices").alias("n_vertices"),
        area.alias("area"),
        try_divide(F.sum(orientation * col("x_moment")), area).alias("x"),
        try_divide(F.sum(orientation * col("y_moment")), area).alias("y"),
    )
