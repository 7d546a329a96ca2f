"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import jobs, jobs_sql
from tallyframe.llm.cells import split_into_cells
from tallyframe.llm.embedding_dedup import (
    BlockJoin,
    near_duplicate_vectors,
    rotate_and_quantize,
)
from tallyframe.llm.range_join import find_nearby_pairs
from tests.builders import values
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import reference_connected_components, with_conflicting_columns


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def test_job_matches_reference_sql(spark, sample_tables):
    expected = run_sql(sample_tables, jobs_sql.EMBEDDING_COMPONENTS)
    assert_same_rows(jobs.embedding_components(spark, sample_tables), expected)


@pytest.mark.parametrize(
    ("dims", "threshold", "tile_rows"),
    [(64, 0.95, 32_768), (21, 0.9, 150), (3, 0.99, 100)],
)
def test_clusters_near_threshold_match_brute_force(spark, dims, threshold, tile_rows):
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(60, dims))[np.maximum(rng.integers(-30, 60, 900), 0)]
    vectors = (
        centroids + math.sqrt(1 - threshold) * rng.normal(size=centroids.shape)
    ) * rng.uniform(1, 9, (900, 1))
    vectors = np.concatenate([vectors, vectors[[0] * 150 + [1, 2]]])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, count - 1, roots[i], i == roots[i])
        for i, count in enumerate(adjacency.sum(axis=1))
    ]
    df = embeddings(spark, enumerate(vectors.tolist()))
    assert (
        values(near_duplicate_vectors(df, threshold, tile_rows=tile_rows)) == expected
    )


def test_invalid_vectors_match_nothing_and_magnitude_is_ignored(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    rows = [
        *enumerate(invalid),
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (22, [1e-300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    result = near_duplicate_vectors(
        with_conflicting_columns(
            embeddings(spark, [*rows, rows[-2], (None, [1.0, 0.0])]), "vector"
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(12)]
    assert values(result) == [
        *singletons,
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
    ]
    assert near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_high_dimensional_vectors_are_not_truncated(spark):
    first, second = np.random.default_rng(0).normal(size=(2, 50_000))
    vectors = [
        first,
        first + 0.3 * second,
        np.concatenate([first[:40_000], second[40_000:]]),
    ]
    result = near_duplicate_vectors(
        embeddings(spark, enumerate(vector.tolist() for vector in vectors))
    )
    assert values(result) == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]


def test_splitting_yields_small_cells_and_covers_each_nearby_pair_once(spark):
    points = np.random.default_rng(0).normal(0, 40, (1_500, 3)).round().astype(int)
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id bigint, point array<int>"
    )
    assignments = split_into_cells(
        df.selectExpr("*", "1 AS weight", "0L AS cell", "150 AS budget"), 3, 5
    ).toPandas()
    pair_counts = np.zeros((len(points), len(points)), int)
    for _, cell in assignments.groupby("cell"):
        pair_counts[np.ix_(cell.id, cell.id)] += np.logical_or.outer(
            cell.is_home.to_numpy(), cell.is_home.to_numpy()
        )
    assert (
        pair_counts[((points[:, None] - points) ** 2).sum(axis=2) <= 150] == 1
    ).all()
    home_counts = assignments.groupby("cell").is_home.sum()
    assert len(home_counts) > 300 and home_counts.max() < 10


def test_fraction_of_pairs_compared_decreases_with_block_size():
    def fraction_compared(n_vectors):
        block = rotate_and_quantize(
            np.random.default_rng(0).normal(size=(n_vectors, 64))
        )[:, :8].astype(np.float32)
        comparisons = find_nearby_pairs(
            block, np.arange(n_vectors), None, 8 * BlockJoin(0.95, 8).axis_budget
        )
        return sum(is_close.size for *_, is_close in comparisons) / math.comb(
            n_vectors, 2
        )

    small, medium, large = map(fraction_compared, (2_000, 8_000, 32_000))
    assert large < 0.7 * medium < 0.7 * 0.7 * small
