"""Tests for the geometry operators against reference implementations that process one whole ring at a time."""

import math
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, expr, lit, sin

from tallyframe.operators import containment
from tallyframe.operators.borders import HOT_POINT_REGIONS, CLIQUE_POINTS, Borders
from tallyframe.operators.components import connected_components
from tallyframe.operators.containment import containing_rings
from tallyframe.operators.rings import region_shapes, ring_edges
from tallyframe.operators.simplify import mark_kept
from tallyframe.plans.outlines import simplify_outlines
from tallyframe.schemas import OUTLINE_VERTICES
from tallyframe.workspace import materialize
from tests.builders import ring_rows, square, values


def outlines(spark, rings):
    return spark.createDataFrame(ring_rows(rings, first_order=-9), OUTLINE_VERTICES)


def to_xy_columns(vertices_df):
    return vertices_df.withColumnsRenamed({"lon": "x", "lat": "y"})


def star(seed, size, corners=40):
    rng = np.random.default_rng(seed)
    centre = complex(*rng.uniform(-3, 3, 2))
    points = centre + size * rng.uniform(0.3, 1, corners) * np.exp(
        1j * np.linspace(0, math.tau, corners, False)
    )
    return [(point.real, point.imag) for point in points.tolist()]


def test_edges_close_each_ring_across_blocks(spark):
    rings = [("a", star(1, 1, corners=23)), ("a", square(9, 9)), ("b", [(5.0, 5.0)])]
    edges_df = ring_edges(to_xy_columns(outlines(spark, rings)), block_size=5)
    expected = [
        (*start, *end) for _, ring in rings for start, end in pairwise([*ring, ring[0]])
    ]
    assert values(edges_df, "x", "y", "next_x", "next_y") == sorted(expected)


def test_area_and_centroid_ignore_winding_order_and_duplicate_closing_vertex(spark):
    degenerate_ring = [(0.1, 0.2), (0.7, 0.3), (0.9, 1.3), (0.7, 0.3)]
    rings = [
        ("isles", [*square(0, 0), (0, 0)]),
        ("isles", square(4, 0, 2)[::-1]),
        ("line", degenerate_ring),
    ]
    isles_row, line_row = values(region_shapes(to_xy_columns(outlines(spark, rings))))
    assert isles_row[1:] == pytest.approx((2, 9, 5, 4.1, 0.9))
    assert line_row == ("line", 1, 4, 0, None, None)


def contains(ring, lon, lat):
    edges = [
        (a, b) for a, b in pairwise([*ring, ring[0]]) if (a[1] > lat) != (b[1] > lat)
    ]
    return (
        sum(lon < a[0] + (b[0] - a[0]) * (lat - a[1]) / (b[1] - a[1]) for a, b in edges)
        % 2
    )


def test_containment_matches_brute_force_ray_casting(spark):
    rings = [
        (f"star {size}", star(seed, size)) for seed, size in enumerate([0.3, 1, 2, 9])
    ]
    rings += [
        ("bow tie", [(-2, -2), (2, 2), (2, -2), (-2, 2)]),
        ("diamond", [(0, -1), (1, 0), (0, 1), (-1, 0)]),
    ]
    # The corners of this stepped ring and the first test points all lie on the ring's own grid lines.
    corners = [(5, 5), (6, 5), (7, 5), (7, 6), (6, 6), (6, 7), (5, 7), (5, 6), (5, 5)]
    rings += [
        (
            "steps",
            [
                point
                for a, b in pairwise(corners)
                for point in np.linspace(a, b, 4, False).tolist()
            ],
        )
    ]
    points = [(6.0, 5.5), (5.5, 6.0), (6.5, 6.5), (7.0, 6.5), (6.5, 7.0), (5.5, 6.5)]
    points += [
        (0.5, 0.0),
        (0.5, 0.0),
        *map(tuple, np.random.default_rng(0).uniform(-4, 4, (1500, 2)).tolist()),
    ]
    matches_df = containing_rings(
        spark.createDataFrame(points, "lon double, lat double"), outlines(spark, rings)
    )
    expected = {
        (*point, region)
        for point in points
        for region, ring in rings
        if contains(ring, *point)
    }
    assert values(matches_df, "lon", "lat", "region") == sorted(expected)


def test_containment_avoids_point_edge_cross_join_on_large_sawtooth_ring(spark):
    vertices_df = spark.range(200_001).selectExpr(
        "id AS vertex_order", "double(id) AS lon", "double(id & 1) AS lat"
    )
    sawtooth_df = vertices_df.withColumns({"region": lit("saw"), "polygon_id": lit(1)})
    matches_df = containing_rings(
        vertices_df.selectExpr("lon + 0.25 AS lon", "0.5D AS lat"), sawtooth_df
    )
    assert values(
        matches_df.groupBy(expr("lon % 2").alias("place_in_tooth")).count()
    ) == [(1.25, 100_000)]


def test_containment_prunes_candidates_when_bounding_boxes_overlap(spark, monkeypatch):
    corners = [(x, y) for x in range(24) for y in range(24)]
    rings = [
        (f"{x} {y}", [*square(x, y), (x, y + 0.01), (-9.3, -7.1)]) for x, y in corners
    ]
    points = list(
        map(tuple, np.random.default_rng(0).uniform(0, 24, (2_000, 2)).tolist())
    )
    candidate_counts = []

    def materialize_spy(df):
        if {"lon", "polygon_id"} <= set(df.columns):
            candidate_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr(containment, "materialize", materialize_spy)
    matches_df = containing_rings(
        spark.createDataFrame(points, "lon double, lat double"), outlines(spark, rings)
    )
    expected = [
        (*point, region)
        for point in points
        for region, ring in rings
        if contains(ring, *point)
    ]
    assert values(matches_df, "lon", "lat", "region") == sorted(expected)
    assert (
        0
        < 5 * sum(candidate_counts)
        < sum(lon < x + 1 and lat < y + 1 for lon, lat in points for x, y in corners)
    )


def compute_neighbour_stats(vertices_df, *limits):
    """Compute neighbour statistics, using each region's numeric name as its value."""
    regions_df = vertices_df.select(
        "region", col("region").cast("double").alias("value")
    ).distinct()
    return Borders.of(vertices_df, *limits).with_neighbour_mean(regions_df, "value")


@pytest.mark.parametrize(
    "limits", [(1, CLIQUE_POINTS), (1, 3), (4, CLIQUE_POINTS), (HOT_POINT_REGIONS, 1)]
)
def test_neighbour_stats_match_brute_force_pairwise_comparison(spark, limits):
    rng = np.random.default_rng(0)
    shapes = [
        [(0, 0)] * (i % 2) + rng.integers(0, 7, (5, 2)).tolist() for i in range(40)
    ]
    shapes += shapes[:3] * 2 + [[(0, 0), (90, 90)], [(0, 0), (91, 91)]]
    point_sets = [set(map(tuple, shape)) for shape in shapes]
    region_ids = range(len(shapes))
    adjacency = [
        [b for b in region_ids if a != b and len(point_sets[a] & point_sets[b]) > 1]
        for a in region_ids
    ]
    stats_df = compute_neighbour_stats(
        outlines(spark, [(str(i), shape) for i, shape in enumerate(shapes)]), *limits
    )
    expected = [
        (i, len(neighbours), np.mean(neighbours) if neighbours else None)
        for i, neighbours in enumerate(adjacency)
    ]
    assert values(stats_df, "value", "n_neighbours", "neighbour_mean") == expected


@pytest.mark.parametrize(
    ("points", "n_pairs"),
    [
        ("-1, id, id + 1", 99_999),
        ("1, 2, 3", 50_000 * 99_999),
        ("-2, -1, id, id + 1", 50_000 * 99_999),
    ],
)
def test_vertices_shared_by_all_regions_do_not_cause_join_explosion(
    spark, points, n_pairs
):
    vertices_df = spark.range(100_000).selectExpr(
        "string(id) AS region", f"explode(array({points})) AS lon", "0 AS lat"
    )
    assert values(
        compute_neighbour_stats(vertices_df).agg(F.sum("n_neighbours").alias("total"))
    ) == [2 * n_pairs]


def test_grid_halves_each_sharing_two_points_use_cliques_instead_of_pairs(spark):
    points_expr = "array(-1 - id % 2, -3 - id % 2, id % 100, 100 + id div 100)"
    vertices_df = spark.range(10_000).selectExpr(
        "string(id) AS region", f"explode({points_expr}) AS lon", "0 AS lat"
    )
    borders = Borders.of(vertices_df)
    assert (
        borders.links.isEmpty()
        and borders.pairs.isEmpty()
        and borders.cliques.count() == 11 * 10_000
    )
    regions_df = spark.range(10_000).selectExpr(
        "string(id) AS region", "double(id) AS value"
    )
    expected = [
        (i, 4_999, (sum(range(i % 2, 10_000, 2)) - i) / 4_999) for i in range(10_000)
    ]
    assert (
        values(
            borders.with_neighbour_mean(regions_df, "value"),
            "value",
            "n_neighbours",
            "neighbour_mean",
        )
        == expected
    )
    components_df = connected_components(borders.spanning_edges())
    assert values(components_df.groupBy("root").count()) == [("0", 4_999), ("1", 4_999)]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = np.random.default_rng(0).permutation(300).tolist()
    edges = [
        *pairwise(path_nodes),
        *((399, leaf) for leaf in range(300, 399)),
        (400, 401),
        (401, 402),
        (402, 400),
        (9, 9),
    ]
    roots = values(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    )
    component_ranges = [(0, 300), (300, 400), (400, 403)]
    assert roots == [
        (node, root)
        for root, stop in component_ranges
        for node in range(root + 1, stop)
    ]


def distance(point, start, end):
    segment_fraction = (
        min(max(((point - start) / (end - start)).real, 0), 1) if end != start else 0
    )
    return abs(point - start - segment_fraction * (end - start))


def douglas_peucker_count(line, epsilon):
    max_distance, index = max(
        ((distance(line[i], line[0], line[-1]), i) for i in range(1, len(line) - 1)),
        default=(0, 0),
    )
    if max_distance <= epsilon:
        return min(len(line), 2)
    return (
        douglas_peucker_count(line[: index + 1], epsilon)
        + douglas_peucker_count(line[index:], epsilon)
        - 1
    )


def check_simplification(marked_df, tolerance):
    """Check tolerance and shared-vertex consistency; return the retained vertex count relative to Douglas-Peucker."""
    rows = values(
        marked_df, "region", "polygon_id", "vertex_order", "lon", "lat", "kept"
    )
    assert len({row[3:] for row in rows}) == len({row[3:5] for row in rows})
    reference_count = 0
    for _, ring in groupby(rows, key=lambda row: row[:2]):
        line, keep_mask = zip(
            *((complex(lon, lat), is_kept) for *_, lon, lat, is_kept in ring)
        )
        epsilon = tolerance * math.hypot(np.ptp(np.real(line)), np.ptp(np.imag(line)))
        assert keep_mask[0] and keep_mask[-1]
        for start, end in pairwise(np.flatnonzero(keep_mask)):
            assert all(
                distance(point, line[start], line[end]) <= epsilon
                for point in line[start + 1 : end]
            )
        reference_count += douglas_peucker_count(line, epsilon)
    return sum(row[-1] for row in rows) / reference_count


def test_simplification_respects_tolerance_and_shared_borders_with_few_extra_vertices(
    spark, odd_tables
):
    assert check_simplification(simplify_outlines(spark, odd_tables), 0.01) < 1.2


def test_long_border_between_small_and_large_rings_is_simplified_in_chunks(spark):
    border = [(math.sin(step / 9) / 20, step / 300) for step in range(301)]
    rings = [
        ("small", [*border, (-0.3, 0.5)]),
        ("large", [(9, -9), (9, 9), *border[::-1], (9, -9)]),
    ]
    marked_df = mark_kept(outlines(spark, rings), 0.01, piece_size=100)
    # With or without chunking, the large ring must retain every border vertex that the small ring needs.
    assert check_simplification(marked_df, 0.01) <= 1.1 * check_simplification(
        mark_kept(outlines(spark, rings), 0.01), 0.01
    )
    assert (marked_df.count(), marked_df.where("kept").count() < 150) == (606, True)


def test_chunking_does_not_change_simplified_vertex_count(spark):
    ring = [
        (math.cos(step / 50) * (2 + math.sin(step / 17)), math.sin(step / 50))
        for step in range(315)
    ]
    assert (
        check_simplification(
            mark_kept(outlines(spark, [("cut", ring)]), 0.03, piece_size=16), 0.03
        )
        == 1
    )


def test_very_long_ring_retains_same_vertex_count_as_douglas_peucker(spark):
    angle = col("id") * math.tau / 400_000
    vertex_cols = col("id"), lit("circle"), lit(1), cos(angle), sin(angle)
    circle_df = spark.range(400_000).select(*vertex_cols).toDF(*OUTLINE_VERTICES.names)
    # A 1/8 arc deviates from its chord by 0.076 and a 1/16 arc by 0.019; the distance threshold is 0.028.
    assert values(mark_kept(circle_df, 0.01).groupBy("kept").count()) == [
        (False, 399_983),
        (True, 17),
    ]
