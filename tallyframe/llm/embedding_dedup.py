"""Near-duplicate detection for embeddings, using an exact similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity of at least `t` lie within a squared distance of `2 - 2t`. If their dimensions are
split into blocks, at least one block stays within its proportional share of that distance. A range join per block
therefore finds every matching pair, and applying a random rotation first makes all blocks equally selective.

The joins run on int8-quantized codes. Original vectors are fetched and verified only if they have a candidate match.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    sqrt,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FloatType

from tallyframe.llm.cells import map_cells, split_into_cells
from tallyframe.llm.joins import deduplicate_by_id, split_by_bloom_filter
from tallyframe.llm.range_join import find_nearby_pairs, is_within_distance
from tallyframe.llm.tasks import apply_batch_udf, flatten_with_offsets
from tallyframe.operators.components import connected_components
from tallyframe.operators.skew import skew_aware_join
from tallyframe.workspace import materialize, stored

# Rotated coordinates are quantized to int8, with this many steps per standard deviation.
_QUANTIZATION_STEPS_PER_STDDEV = 36
_ROTATION_PASSES = 3
# When sizing tiles, a vector counts as one row per this many dimensions.
_DIMS_PER_ROW = 64
# Up to this many dimensions, dot products of quantized codes are exact in single precision.
_SINGLE_PRECISION_DIMS = 128

_ENTRY_COLUMNS = ["id", "weight", "start", "width", "cell", "is_home"]


@stored
def near_duplicate_vectors(
    rows: DataFrame,
    threshold: float = 0.95,
    block_dims: int = 8,
    tile_rows: int = 32_768,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least `threshold`, with no false negatives.

    Returns each id with `n_links`, `component_id` (the minimum id in its connected component) and `kept`. Vectors that
    are null, empty or zero, or that contain a null or non-finite element, are never linked; neither are vectors of
    different lengths. The output has one row per id; rows with a null id are dropped.

    Identical vectors are deduplicated before the join. A block has `block_dims` dimensions, or the square root of the
    vector length if larger. A task holds two tiles of about `tile_rows` 64-dimensional vectors, or fewer longer ones,
    so a very long vector is processed whole. Tasks return link counts and a spanning forest instead of pairs.
    """
    is_float32 = rows.select(vector).schema[0].dataType.elementType == FloatType()
    vector_col = col(vector) if is_float32 else col(vector).cast("array<double>")
    vectors = deduplicate_by_id(
        rows.select(col(key).alias("id"), vector_col.alias("vector")), "id"
    )
    encoded_col = apply_batch_udf(
        _encode, "digest binary, codes array<tinyint>", "vector"
    ).alias("encoded")
    encoded = materialize(vectors.select("id", encoded_col).select("id", "encoded.*"))
    valid = encoded.where(col("digest").isNotNull())
    agg_exprs = (
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("codes").alias("codes"),
    )
    distinct = materialize(valid.groupBy("digest").agg(*agg_exprs))

    edges = _find_edges_by_cell(
        distinct, vectors, BlockJoin(threshold, block_dims), tile_rows
    )
    link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(edges.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
    stats = distinct.join(link_counts, "id", "left").join(roots, "id", "left")
    stats = stats.select(
        "digest", "copies", n_links, coalesce("root", "id").alias("root")
    ).where("n_links > 0")
    joined = skew_aware_join(
        valid.drop("codes"), materialize(stats), ["digest"], "copies"
    )
    all_rows = joined.unionByName(
        encoded.where(col("digest").isNull()).select("id"), allowMissingColumns=True
    )
    component_id = coalesce("root", "id")
    result = all_rows.select(
        "id", zeroifnull("n_links"), component_id, component_id == col("id")
    )
    return result.toDF(key, "n_links", "component_id", "kept")


def rotate_and_quantize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize and rotate each row of a matrix, then quantize it to int8.

    The rotation alternates random sign flips with the Hartley transform, which is orthogonal and needs no dense matrix.
    """
    rotated = _l2_normalize(vectors)
    for signs in np.random.RandomState(0).choice(
        [-1.0, 1.0], (_ROTATION_PASSES, vectors.shape[1])
    ):
        spectrum = np.fft.fft(rotated * signs, norm="ortho")
        rotated = spectrum.real - spectrum.imag
    return (
        (rotated * (_QUANTIZATION_STEPS_PER_STDDEV * math.sqrt(vectors.shape[1])))
        .round()
        .clip(-127, 127)
        .astype(np.int8)
    )


@dataclass(frozen=True)
class BlockJoin:
    """Per-block range joins. Each pair is assigned to the first block in which it matches, to avoid double counting."""

    threshold: float
    block_dims: int

    @property
    def axis_budget(self) -> int:
        """The squared distance allowed per dimension between the quantized codes of linked vectors."""
        # Rounding moves two coordinates at most one step further apart, and clipping only brings them closer.
        return math.ceil(
            (
                math.sqrt(max(0.0, 2 - 2 * self.threshold))
                * _QUANTIZATION_STEPS_PER_STDDEV
                + 1.001
            )
            ** 2
        )

    def block_tests(
        self, rows: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Range-join one or two tiles on their cell's block, skipping pairs where neither row is in its home cell."""
        start = rows["start"][0].as_py()
        width = rows["width"][0].as_py()
        codes = _lists_to_matrix(rows["codes"])
        tiles = rows["tile"].to_numpy()
        is_home = rows["is_home"].to_numpy()
        points = codes[:, start : start + width].astype(_exact_float_dtype(codes))
        in_low, in_high = (tiles == rows[side][0].as_py() for side in ("low", "high"))
        home_indices = np.flatnonzero(in_low & is_home)
        max_sq_dist = self.axis_budget * points.shape[1]
        if rows["low"][0] == rows["high"][0]:
            yield from find_nearby_pairs(points, home_indices, None, max_sq_dist)
        else:
            yield from find_nearby_pairs(
                points,
                np.flatnonzero(in_high & is_home),
                np.flatnonzero(in_low),
                max_sq_dist,
            )
        yield from find_nearby_pairs(
            points, home_indices, np.flatnonzero(in_high & ~is_home), max_sq_dist
        )

    def screen(self, rows: pa.Table) -> pa.Table:
        """Return the entries that have at least one candidate match."""
        has_candidate = np.zeros(len(rows), bool)
        for left, right, _ in self._candidates(rows):
            has_candidate[left] = has_candidate[right] = True
        return rows.select(_ENTRY_COLUMNS).filter(has_candidate)

    def verify(self, rows: pa.Table) -> pa.Table:
        """Verify candidates by exact cosine similarity and return each linked vector's `links` count and `root`."""
        rows = rows.sort_by("id")
        unit_vectors = _l2_normalize(_lists_to_matrix(rows["vector"]))
        copies = rows["copies"].to_numpy()
        links = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for left, right, is_candidate in self._candidates(rows):
            is_link = is_candidate & (
                unit_vectors[left] @ unit_vectors[right].T >= self.threshold
            )
            links[left] += is_link @ copies[right]
            links[right] += copies[left] @ is_link
            left_idx, right_idx = (
                is_link & (roots[left, None] != roots[right])
            ).nonzero()
            _union_components(roots, left[left_idx], right[right_idx])
        return pa.table(
            {"id": rows["id"], "links": links, "root": rows["id"].take(roots)}
        ).filter(links > 0)

    def _candidates(
        self, rows: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield pairs whose codes are within range both overall and in this block, but not in any earlier block."""
        codes = _lists_to_matrix(rows["codes"])
        start = rows["start"][0].as_py()
        width = rows["width"][0].as_py()

        def is_within_range(
            left: np.ndarray, right: np.ndarray, axes: slice
        ) -> np.ndarray:
            left_codes, right_codes = (
                codes[side, axes].astype(_exact_float_dtype(codes))
                for side in (left, right)
            )
            return is_within_distance(
                left_codes, right_codes, self.axis_budget * left_codes.shape[1]
            )

        for left, right, is_close in self.block_tests(rows):
            left, right, is_close = _compact_pair_mask(left, right, is_close)
            left, right, is_close = _compact_pair_mask(
                left, right, is_close & is_within_range(left, right, slice(None))
            )
            if len(left):
                for prev_start in range(0, start, width):
                    is_close &= ~is_within_range(
                        left, right, slice(prev_start, prev_start + width)
                    )
                yield _compact_pair_mask(left, right, is_close)


@stored
def _find_edges_by_cell(
    distinct: DataFrame, vectors: DataFrame, join: BlockJoin, tile_rows: int
) -> DataFrame:
    """Return one row per task and linked vector, with its `id` and its task-local `links` count and `root`."""
    entries = split_into_cells(
        _build_block_points(distinct, join), join.block_dims, tile_rows
    )
    # An int8 code is one eighth the size of a double, so a tile of codes can hold eight times as many rows.
    codes = distinct.select("id", "codes")
    schema = entries.select(_ENTRY_COLUMNS).schema
    candidates = materialize(
        map_cells(entries, codes, 8 * tile_rows, join.screen, schema).distinct()
    )
    encoded, originals = (
        split_by_bloom_filter(df, candidates, "id")[0]
        for df in (distinct.drop("digest"), vectors)
    )
    id_type = distinct.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, links bigint, root {id_type}"
    return map_cells(
        candidates, encoded.join(originals, "id"), tile_rows, join.verify, schema
    )


def _build_block_points(encoded: DataFrame, join: BlockJoin) -> DataFrame:
    """Explode each vector into one point per block, where a block spans `width` dimensions from offset `start`."""
    dims = size("codes")
    start = col("start")
    width = col("width")
    with_width = encoded.withColumn(
        "width", greatest(lit(join.block_dims), floor(sqrt(dims)).cast("int"))
    )
    return with_width.withColumn(
        "start", explode(sequence(lit(0), dims - 1, width))
    ).select(
        "id",
        start,
        width,
        ceil(dims / _DIMS_PER_ROW).alias("weight"),
        xxhash64(dims, start).alias("cell"),
        F.slice("codes", start + 1, join.block_dims).cast("array<int>").alias("point"),
        (least(width, dims - start).cast("bigint") * join.axis_budget).alias("budget"),
    )


def _encode(vectors: pa.Array) -> pa.Array:
    """Compute each vector's `digest` and quantized `codes`; both are null for invalid vectors."""
    flat_values, offsets = flatten_with_offsets(vectors)
    values = flat_values.fill_null(math.nan).to_numpy()
    lengths = np.diff(offsets)
    digests = [None] * len(vectors)
    codes = [None] * len(vectors)
    for dims in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == dims)
        matrix = values[offsets[rows, None] + np.arange(dims)]
        is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        for row, original, quantized in zip(
            rows[is_valid], matrix[is_valid], rotate_and_quantize(matrix[is_valid])
        ):
            digests[row], codes[row] = hashlib.sha256(original).digest()[:16], quantized
    fields = [pa.array(digests, pa.binary()), pa.array(codes, pa.list_(pa.int8()))]
    return pa.StructArray.from_arrays(fields, ["digest", "codes"])


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _exact_float_dtype(codes: np.ndarray) -> type:
    return np.float32 if codes.shape[1] <= _SINGLE_PRECISION_DIMS else np.float64


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest absolute value first so the squares do not overflow or underflow.
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True).astype(np.float64)
    return scaled / np.sqrt((scaled * scaled).sum(axis=-1, keepdims=True))


def _compact_pair_mask(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the all-false rows and columns of `mask`, along with their indices in `left` and `right`."""
    columns = np.flatnonzero(mask.any(axis=0))
    mask = mask.take(columns, axis=1)
    rows = mask.any(axis=1)
    return left[rows], right[columns], mask[rows]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each pair in place, so `roots` points to each component's minimum row index."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
