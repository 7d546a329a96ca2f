"""Tests for importing outlines from GeoJSON. Malformed files are synthetic."""

import json

import pytest

from tallyframe.plans.maps import rate_map_data
from tallyframe.plans.outlines import import_outlines
from tallyframe.session import preferring
from tallyframe.sources.geojson import MAX_WHOLE_FILE_BYTES, read_outlines
from tallyframe.sources.json_arrays import detach_elements, read_fragments
from tests.builders import add_table_file, january, square, values

EDGE_CASE_POINTS = [
    (0.1 + 0.2, -0.0),
    (2e-308, 1e23),
    (-179.99999999999997, 5),
    (0.1 + 0.2, -0.0),
]


def make_feature(name, geometry_type, coordinates):
    properties = {"other": {"nested": [1]}, "NAME": name}
    return {
        "geometry": {
            "coordinates": coordinates,
            "bbox": [0] * 4,
            "type": geometry_type,
        },
        "properties": properties,
        "id": 7,
    }


FEATURES = [
    make_feature('Île "d\'Or" ', "MultiPolygon", [[EDGE_CASE_POINTS], [[(9, 9, 120)]]]),
    make_feature("Lake", "Polygon", [square(0, 0, 3), square(1, 1)]),
    make_feature("Town", "Point", (1, 2)),
    {"type": "Feature", "geometry": None, "properties": None},
]
RINGS = [
    ("Lake", 1, square(0, 0, 3)),
    ("Lake", 2, square(1, 1)),
    ('Île "d\'Or" ', 1, EDGE_CASE_POINTS),
]
RINGS += [('Île "d\'Or" ', 2, [(9, 9)])]


def to_point_rows(rings):
    return [
        (name, ring, position, *point)
        for name, ring, points in rings
        for position, point in enumerate(points, 1)
    ]


def test_import_preserves_coordinates_overwrites_outlines_and_feeds_rate_maps(
    spark, tmp_path
):
    path = tmp_path / "states.geojson"
    tables_dir = add_table_file(tmp_path, "state_dim", [{"name": "LAKE", "fips": 1}])
    add_table_file(
        tmp_path,
        "state_history",
        [{"fips": 1, "incident_rate": 2.5, "add_date": january(1)}],
    )
    path.write_text(json.dumps(make_feature(48, "Polygon", [[(1, 2)]])))
    assert values(import_outlines(spark, str(path), "NAME", tables_dir)) == [
        ("48", 1, 1, "48", 1, 1, 1, 2)
    ]

    collection = {"features": FEATURES, "crs": {}, "type": "FeatureCollection"}
    path.write_text(
        json.dumps(collection, indent="\t", ensure_ascii=False), "utf-8-sig"
    )
    vertices_df = import_outlines(spark, str(path), "NAME", tables_dir)
    assert values(
        vertices_df, "name", "ring", "position", "lon", "lat"
    ) == to_point_rows(RINGS)
    vertex_keys = values(vertices_df, "polygon_id", "position", "vertex_order")
    assert [order for *_, order in vertex_keys] == list(range(1, 14)) and len(
        {row[0] for row in vertex_keys}
    ) == 4
    vertex_counts_df = (
        rate_map_data(spark, tables_dir)
        .where("metric = 'incidence'")
        .groupBy("region", "rate")
        .count()
    )
    assert values(vertex_counts_df) == [("lake", 2.5, 8), ('île "d\'or" ', None, 5)]


def test_reads_newline_delimited_geojson_across_splits_and_excludes_holes(
    spark, tmp_path
):
    (tmp_path / "states.geojsonl").write_text("\n".join(map(json.dumps, FEATURES)))
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        vertices_df = read_outlines(
            spark, str(tmp_path), "NAME", by_line=True, holes=False
        )
    assert values(
        vertices_df, "name", "ring", "position", "lon", "lat"
    ) == to_point_rows([RINGS[0], *RINGS[2:]])


@pytest.mark.parametrize("split_bytes", [211, 1 << 20])
def test_large_file_outlines_are_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    names = ['}, {"a": [', "ends in \\", '\\"},{', "{{{", "]}é", "line\nbreak"]
    edge_cases = [
        make_feature(name, "Polygon", [square(i, 0)]) for i, name in enumerate(names)
    ]
    drafts = [make_feature("Draft", "Polygon", [[(0, 0)]])] * 2
    crs = {"type": "name", "properties": {"name": "plane"}, "more": {}}
    collection = {
        "drafts": drafts,
        "features": [*FEATURES, None, *edge_cases[:3]],
        "crs": crs,
        "last": [{}, {}],
    }
    (tmp_path / "spacious.json").write_text(
        json.dumps(collection, indent=0, ensure_ascii=False) + "\n", "utf-8-sig"
    )
    (tmp_path / "compact.json").write_text(
        json.dumps({"crs": crs, "features": edge_cases[3:]}, separators=",:")
    )
    (tmp_path / "single.json").write_text(
        json.dumps(make_feature("Alone", "Polygon", [EDGE_CASE_POINTS]))
    )
    small_feature = {
        "properties": {"NAME": "Small"},
        "geometry": {"type": "Polygon", "coordinates": [[(1, 2)]]},
    }
    (tmp_path / "small.json").write_text(json.dumps(small_feature))

    with preferring(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        vertices_df = read_outlines(spark, str(tmp_path), "NAME", whole_file_bytes=120)
    rings = [*RINGS, *((name, 1, square(i, 0)) for i, name in enumerate(names))]
    rings += [("Alone", 1, EDGE_CASE_POINTS), ("Small", 1, [(1, 2)])]
    assert sorted(
        values(vertices_df, "name", "ring", "position", "lon", "lat")
    ) == sorted(to_point_rows(rings))


def test_row_size_is_bounded_for_single_line_feature_collection(spark, tmp_path):
    features = [
        make_feature(f"Region {i}", "Polygon", [square(i, 0)]) for i in range(2_000)
    ]
    (tmp_path / "states.geojson").write_text(json.dumps({"features": features}))
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        fragments_df = read_fragments(spark, str(tmp_path))
        assert fragments_df.select("split_start").distinct().count() > 5
        rows = detach_elements(fragments_df).collect()
    assert max(len(row.text) for row in rows) < 400
    assert sorted(row.text for row in rows if row.run) == sorted(
        map(json.dumps, features[:-1])
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [MAX_WHOLE_FILE_BYTES, 0], ids=["whole", "split"]
)
@pytest.mark.parametrize(
    ("text", "message"),
    [
        (json.dumps({"features": FEATURES})[:-30], "FAILED_READ_FILE|MALFORMED"),
        (json.dumps(make_feature("Flat", "MultiPolygon", [square(0, 0)])), "MALFORMED"),
        (
            json.dumps(make_feature(None, "Polygon", [square(0, 0)])),
            "lacks the property",
        ),
    ],
    ids=["cut short", "nested wrongly", "nameless"],
)
def test_read_outlines_raises_on_invalid_input(
    spark, tmp_path, text, message, whole_file_bytes
):
    (tmp_path / "states.geojson").write_text(text)
    with pytest.raises(Exception, match=message):
        read_outlines(spark, str(tmp_path), "NAME", whole_file_bytes=whole_file_bytes)
