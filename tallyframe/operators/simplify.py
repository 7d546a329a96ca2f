"""Douglas-Peucker simplification of outlines that keeps shared borders identical."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    hypot,
    inline,
    inline_outer,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from tallyframe.operators.batches import to_struct_lists
from tallyframe.operators.rings import BLOCK_VERTICES, RING, vertex_block
from tallyframe.workspace import materialize, stored

_POINT = ["lon", "lat"]


@stored
def mark_kept(
    vertices: DataFrame, tolerance: float, piece_size: int = BLOCK_VERTICES
) -> DataFrame:
    """Add a `kept` flag. Dropped vertices deviate by at most `tolerance` times their ring's bounding box diagonal.

    Long rings are processed in chunks. Spans between kept vertices within a chunk are simplified locally. For a span
    that crosses a chunk boundary, each chunk emits its farthest vertex as a candidate, and the farthest candidate is
    kept. The result for an isolated ring is therefore independent of the chunking.

    A point kept by one ring is kept by every ring that shares it, which prevents gaps. This can push a neighbouring
    ring beyond its own tolerance, so the check repeats until convergence; each iteration adds far fewer points.
    """
    chunks = materialize(_split_into_chunks(vertices, tolerance, piece_size))
    new_points = chunks.where("kept").select(*_POINT).distinct()
    while not new_points.isEmpty():
        flagged = chunks.join(new_points.withColumn("added", lit(True)), _POINT, "left")
        chunks = materialize(
            flagged.withColumn("kept", coalesce("added", "kept")).drop("added")
        )
        new_points = materialize(_next_points_to_keep(chunks))
    return chunks.select(*vertices.columns, "kept")


def _split_into_chunks(
    vertices: DataFrame, tolerance: float, piece_size: int
) -> DataFrame:
    """Split rings into chunks of under 2 * `piece_size` vertices, add the distance `limit` and keep ring endpoints."""
    with_block = vertices.withColumn("block", vertex_block(piece_size))
    axes = (*_POINT, "vertex_order")
    bounds = [
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in axes
        for bound in ("min", "max")
    ]
    blocks = with_block.groupBy(*RING, "block").agg(count("*").alias("size"), *bounds)
    window = Window.partitionBy(*RING)
    width, height = (
        F.max(f"max_{axis}").over(window) - F.min(f"min_{axis}").over(window)
        for axis in _POINT
    )
    vertices_before = F.sum("size").over(window.orderBy("block")) - col("size")
    chunks = blocks.select(
        *RING,
        "block",
        floor(vertices_before / piece_size).alias("piece"),
        (tolerance * hypot(width, height)).alias("limit"),
        array(
            F.min("min_vertex_order").over(window),
            F.max("max_vertex_order").over(window),
        ).alias("ends"),
    )
    joined = with_block.join(chunks, [*RING, "block"])
    return joined.withColumn("kept", array_contains("ends", col("vertex_order"))).drop(
        "block", "ends"
    )


def _next_points_to_keep(chunks: DataFrame) -> DataFrame:
    """Run one simplification iteration and return the additional points to keep."""
    fields = ["vertex_order", *_POINT, "limit", "kept"]
    anchor = when(col("kept"), struct(*fields))
    chunk_anchors = chunks.groupBy(*RING, "piece").agg(
        F.min(anchor).alias("first"), F.max(anchor).alias("last")
    )
    window = Window.partitionBy(*RING).rowsBetween(Window.unboundedPreceding, -1)
    nearest = array(
        F.max("last").over(window.orderBy("piece")),
        F.min("first").over(window.orderBy(desc("piece"))),
    )
    # Pad each chunk with its ring's nearest kept vertex on either side, flagged as `borrowed`.
    padding = chunk_anchors.withColumn("around", nearest).select(
        *RING, "piece", inline(array_compact("around"))
    )
    vertices = chunks.withColumn("borrowed", lit(False)).unionByName(
        padding.withColumn("borrowed", lit(True))
    )
    line = sort_array(collect_list(struct(*fields, "borrowed"))).alias("line")
    search_udf = arrow_udf(
        _find_candidate_points,
        "array<struct<contest: bigint, rank: double, lon: double, lat: double>>",
    )
    candidates = (
        vertices.groupBy(*RING, "piece")
        .agg(line)
        .select(*RING, "piece", inline_outer(search_udf("line")))
    )
    farthest_point = min_by(struct(*_POINT), struct("rank", "piece")).alias("point")
    return (
        candidates.dropna()
        .groupBy(*RING, "contest")
        .agg(farthest_point)
        .select("point.*")
        .distinct()
    )


def _find_candidate_points(lines: pa.Array) -> pa.Array:
    """Return the candidate points to keep for each line, vectorized across all lines in the batch.

    Candidates for the same cross-chunk span share the grouping key `contest`; `rank` is their negated distance.
    """
    flat = lines.flatten()
    order, lon, lat, limit, was_kept, is_padding = (
        field.to_numpy(zero_copy_only=False) for field in flat.flatten()
    )
    is_kept = was_kept.copy()
    group_id = order.copy()
    rank = np.zeros(len(flat))

    points = lon + 1j * lat
    pending = np.flatnonzero(~is_kept)
    while len(pending):
        anchors = np.flatnonzero(is_kept)
        span = np.searchsorted(anchors, pending)
        start, end = anchors[span - 1], anchors[span]
        distance = _segment_distance(points[pending], points[start], points[end])
        max_distance = np.zeros(len(anchors))
        np.maximum.at(max_distance, span, distance)
        exceeds_limit = max_distance[span] > limit[pending]
        crosses_boundary = is_padding[start] | is_padding[end]
        group_id[pending[crosses_boundary]], rank[pending] = (
            order[start[crosses_boundary]],
            -distance,
        )
        is_farthest = exceeds_limit & (distance == max_distance[span])
        is_kept[
            pending[is_farthest][np.unique(span[is_farthest], return_index=True)[1]]
        ] = True
        pending = pending[exceeds_limit & ~crosses_boundary & ~is_kept[pending]]

    added = np.flatnonzero(is_kept & ~was_kept)
    counts = np.diff(
        np.searchsorted(added, lines.value_lengths().to_numpy().cumsum()), prepend=0
    )
    return to_struct_lists(
        counts,
        contest=group_id[added],
        rank=rank[added],
        lon=lon[added],
        lat=lat[added],
    )


def _segment_distance(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute point-to-segment distances, with coordinates given as complex numbers."""
    projection = np.divide(
        point - start, end - start, out=np.zeros_like(point), where=end != start
    ).real
    return np.abs(point - start - np.clip(projection, 0, 1) * (end - start))
