"""In-memory range join over the points in a single task, with bounding-box pruning on all dimensions."""

from collections.abc import Iterator

import numpy as np

_KD_LEAF_SIZE = 128
_CANDIDATE_BATCH_SIZE = 8_192


def find_nearby_pairs(
    points: np.ndarray,
    left: np.ndarray,
    right: np.ndarray | None,
    max_sq_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of `left` indices, `right` indices, and a mask of the pairs within squared distance `max_sq_distance`.

    Each matching pair is reported once. If `right` is None, `left` is self-joined. Rows are partitioned into k-d tree
    leaves, and each leaf is compared only with points within range of its bounding box.
    """
    left_leaves = list(_iter_kd_leaves(points, left))
    right_leaves = (
        left_leaves if right is None else list(_iter_kd_leaves(points, right))
    )
    if not right_leaves:
        return
    lows, highs = (
        np.array([reducer(points[leaf], axis=0) for leaf in right_leaves])
        for reducer in (np.min, np.max)
    )
    for leaf_index, leaf in enumerate(left_leaves):
        leaf_points = points[leaf]
        low = leaf_points.min(axis=0)
        high = leaf_points.max(axis=0)
        nearby_leaves = np.flatnonzero(
            _squared_box_distances(low, high, lows, highs) <= max_sq_distance
        )
        if right is None:
            yield leaf, leaf, np.triu(
                is_within_distance(leaf_points, leaf_points, max_sq_distance), 1
            )
            nearby_leaves = nearby_leaves[nearby_leaves > leaf_index]
        candidates = np.concatenate(
            [leaf[:0], *(right_leaves[i] for i in nearby_leaves)]
        )
        candidate_points = points.take(candidates, axis=0)
        candidates = candidates[
            _squared_box_distances(low, high, candidate_points, candidate_points)
            <= max_sq_distance
        ]
        for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            batch = candidates[start : start + _CANDIDATE_BATCH_SIZE]
            yield leaf, batch, is_within_distance(
                leaf_points, points.take(batch, axis=0), max_sq_distance
            )


def is_within_distance(
    left: np.ndarray, right: np.ndarray, max_sq_distance: float
) -> np.ndarray:
    """Return a pairwise mask of the `left` and `right` rows whose squared distance is at most `max_sq_distance`."""
    margins = left @ right.T
    margins -= np.einsum("ij,ij->i", right, right) / 2
    return margins >= (np.einsum("ij,ij->i", left, left)[:, None] - max_sq_distance) / 2


def _iter_kd_leaves(points: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices in each leaf of a k-d tree over `points[indices]`."""
    if len(indices) > _KD_LEAF_SIZE:
        node_points = points.take(indices, axis=0)
        order = node_points[:, node_points.var(axis=0).argmax()].argpartition(
            len(indices) // 2
        )
        for half in np.array_split(indices[order], 2):
            yield from _iter_kd_leaves(points, half)
    elif len(indices):
        yield indices


def _squared_box_distances(
    low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    gaps = np.maximum(lows - high, low - highs).clip(min=0)
    return np.einsum("ij,ij->i", gaps, gaps)
