"""Edge-case tests for the feed, history and outline jobs, with hand-computed expected results."""

import math
from datetime import datetime

import pytest

from tallyframe.plans import feed_quality, feed_series, loads, maps, outlines, raw_files
from tests.builders import (
    add_table_file,
    add_wide_table,
    january,
    ring_rows,
    square,
    state_report,
    values,
    world_report,
)


def listed(day, published_day, feed="state", **extra_fields):
    file_name = f"01-{day:02}-2021.csv"
    published_at = datetime(2021, 1, published_day)
    return {
        "file_id": day,
        "feed": feed,
        "file_name": file_name,
        "published_at": published_at,
        **extra_fields,
    }


@pytest.fixture
def world_tables(tmp_path):
    """World reports covering a missing day, a correction, a late-starting place, a null count and a null country."""
    reports = [
        world_report(1, "A", 5),
        world_report(3, "A", 3),
        world_report(3, "A", 4),
        world_report(4, "B", None),
    ]
    reports += [world_report(2, "A", 50, admin2="late"), world_report(5, None, 9)]
    return add_table_file(tmp_path, "world_reports", reports)


def test_late_starting_place_does_not_inflate_country_trend(spark, world_tables):
    trend_df = feed_series.country_daily_trend(spark, world_tables)
    assert values(trend_df) == [
        ("A", january(1), 0, None),
        ("A", january(2), 0, None),
        ("A", january(3), -1, None),
    ]


def test_counts_are_forward_filled_to_latest_date_with_any_count(spark, world_tables):
    filled_df = feed_series.gap_filled_place_series(spark, world_tables)
    assert values(filled_df, "district", "date", "confirmed", "days_stale") == [
        (None, january(1), 5, 0),
        (None, january(2), 5, 1),
        (None, january(3), 4, 0),
        ("late", january(2), 50, 0),
        ("late", january(3), 50, 1),
    ]


def test_published_table_has_empty_cells_for_days_without_counts(spark, world_tables):
    headers = "1/1/21,1/2/21,1/3/21,1/4/21"
    published_df = feed_series.publish_country_wide_table(spark, world_tables)
    assert values(published_df) == [("A", headers, "5,50,7,"), ("B", headers, ",,,")]


def test_increments_span_history_and_newer_reports(spark, tmp_path):
    history = [
        {"province_state": "Alpha", "add_date": january(day), "confirmed": n}
        for day, n in [(1, 10), (2, 0)]
    ]
    add_table_file(tmp_path, "state_history", history)
    reports = [
        state_report(2, confirmed=99),
        state_report(4, confirmed=8),
        state_report(4, confirmed=7, deaths=1),
    ]
    increments_df = feed_series.state_report_increments(
        spark, add_table_file(tmp_path, "state_reports", reports)
    )
    assert values(increments_df.drop("state")) == [
        (january(1), 10, 0, 0, 0, None),
        (january(4), 8, 1, -2, 1, 3),
    ]


def test_positivity_compares_last_records_of_consecutive_weeks(spark, tmp_path):
    totals = [
        (3, 10, 100),
        (9, 99, 999),
        (10, 30, 150),
        (10, 15, 200),
        (11, 16, 200),
        (25, 50, 900),
    ]
    reports = [
        state_report(day, confirmed=cases, total_test_results=tests)
        for day, cases, tests in totals
    ]
    weekly_df = feed_series.weekly_test_positivity(
        spark, add_table_file(tmp_path, "state_reports", reports)
    )
    assert values(weekly_df.drop("state")) == [
        (january(4), 5, 100, 5),
        (january(11), 1, 0, None),
    ]


def test_gap_audit_finds_closed_and_open_gaps_after_first_seen_date(spark, tmp_path):
    records = [("A", 1), ("A", 1), ("A", 4), ("B", 5), ("B", 6), (None, 1)]
    add_table_file(
        tmp_path,
        "state_history",
        [{"province_state": name, "add_date": january(day)} for name, day in records],
    )
    assert values(
        feed_quality.history_gap_audit(
            spark, add_table_file(tmp_path, "country_history", [])
        )
    ) == [
        ("state", "A", january(2), january(3), 2, False),
        ("state", "A", january(5), january(6), 2, True),
    ]


def test_file_is_late_only_if_newer_file_in_same_feed_arrived_strictly_earlier(
    spark, tmp_path
):
    add_table_file(
        tmp_path,
        "report_files",
        [listed(1, 9), listed(2, 5), listed(3, 5), listed(4, 1, feed="world")],
    )
    add_table_file(tmp_path, "state_reports", [state_report(1)] * 2)
    add_table_file(tmp_path, "world_reports", [world_report(1, "A")])
    tables_dir = add_table_file(
        tmp_path, "report_lines", [{"line_id": 1, "file_id": 1, "line_text": ""}]
    )
    late_files_df = feed_quality.late_file_losses(spark, tables_dir)
    assert values(late_files_df) == [
        ("state", january(1), datetime(2021, 1, 9), datetime(2021, 1, 5), 3)
    ]


def test_header_drift_reports_missing_extra_and_reordered_columns(spark, tmp_path):
    headers = ["A,B,C", "﻿A,B,C", "C,A", "A,B,b,C", None]
    add_table_file(
        tmp_path,
        "report_files",
        [listed(day, day, header_line=text) for day, text in enumerate(headers, 1)],
    )
    tables_dir = add_table_file(
        tmp_path, "report_lines", [{"line_id": 1, "file_id": 3, "line_text": ""}]
    )
    drift_df = raw_files.header_drift_report(spark, tables_dir).drop("feed")
    assert values(drift_df) == [
        ("01-03-2021.csv", "B", "", True, 1),
        ("01-04-2021.csv", "", "b", False, 0),
    ]


def test_pending_file_is_available_if_published_by_end_of_day(spark, tmp_path):
    add_table_file(tmp_path, "state_history", [{"add_date": january(25)}])
    add_table_file(tmp_path, "country_history", [])
    tables_dir = add_table_file(
        tmp_path,
        "report_files",
        [listed(26, 28), listed(27, 29), listed(28, 28, feed="world")],
    )
    pending = values(
        loads.pending_report_dates(spark, tables_dir), "feed", "date", "available"
    )
    assert pending == [
        ("state", january(26), True),
        ("state", january(27), False),
        ("state", january(28), False),
    ]


@pytest.fixture
def map_tables(tmp_path):
    """Map tables where states A, B and C are adjacent in a row, D touches C only at a corner, and E has no rate."""
    corners = {"a": (0, 40), "b": (1, 40), "c": (2, 40), "d": (3, 41), "e": (0, 41)}
    add_table_file(
        tmp_path,
        "outline_vertices",
        ring_rows([(name, square(*corner)) for name, corner in corners.items()]),
    )
    add_table_file(
        tmp_path,
        "state_dim",
        [{"name": name, "fips": fips} for fips, name in enumerate("ABCDE", 1)],
    )
    rates = [(1, 5, 0.0), (2, 5, 30.0), (3, 5, 30.0), (4, 5, 50.0), (1, 2, 7.0)]
    history = [
        {"fips": fips, "add_date": january(day), "incident_rate": rate}
        for fips, day, rate in rates
    ]
    return add_table_file(tmp_path, "state_history", history)


def test_neighbour_rates_require_shared_edge_and_include_zero_rates(spark, map_tables):
    assert values(outlines.neighbour_rates(spark, map_tables)) == [
        ("a", 0, 2, 1, 30),
        ("b", 30, 2, 2, 15),
        ("c", 30, 1, 1, 30),
        ("d", 50, 0, 0, None),
        ("e", None, 1, 1, 0),
    ]


def test_hotspot_clusters_include_median_rate_and_do_not_merge_at_corners(
    spark, map_tables
):
    clusters_df = outlines.hotspot_clusters(spark, map_tables)
    assert values(clusters_df) == [
        ("b", 30, "b", 2),
        ("c", 30, "b", 2),
        ("d", 50, "d", 1),
    ]


def test_zero_rate_falls_back_to_earlier_nonzero_rate(spark, map_tables):
    rates_df = maps.last_known_state_rates(spark, map_tables).where(
        "name IN ('A', 'B', 'E')"
    )
    assert values(rates_df, "name", "incident_rate", "days_stale") == [
        ("A", 7, 3),
        ("B", 30, 0),
        ("E", None, None),
    ]


def test_map_frames_share_scale_and_are_not_forward_filled(spark, map_tables, tmp_path):
    rates = [(1, 1, 5), (2, 2, 10), (3, 9, 99)]
    reports = [
        state_report(day, fips=fips, incident_rate=rate) for day, fips, rate in rates
    ]
    frames_df = maps.rate_map_frames(
        spark, add_table_file(tmp_path, "state_reports", reports)
    ).where("region = 'a'")
    positions = [
        row[2] for row in values(frames_df, "metric", "date", "scale_position")
    ]
    assert positions == [0.75, None, None] + [0.5, None, None]


def test_one_degree_square_area_approximates_spherical_area(spark, map_tables):
    shape = (
        outlines.outline_areas_and_centres(spark, map_tables)
        .where("region = 'a'")
        .first()
    )
    expected_area = (
        6371**2
        * math.radians(1)
        * (math.sin(math.radians(41)) - math.sin(math.radians(40)))
    )
    assert (shape.n_polygons, shape.n_vertices, shape.area_km2) == (
        1,
        4,
        pytest.approx(expected_area, rel=1e-4),
    )


def test_spatial_join_prefers_own_state_then_first_alphabetically(spark, tmp_path):
    add_table_file(
        tmp_path,
        "outline_vertices",
        ring_rows([("b", square(-1, -1, 3)), ("a", square(1, 1, 2))]),
    )
    places = [
        ("B", 1.5, 1.5),
        (None, 1.5, 1.5),
        ("A", 0.5, 0.0),
        ("A", 9.0, 9.0),
        ("B", 0.0, 0.0),
        ("B", None, 1.0),
    ]
    states, lons, lats = zip(*places)
    tables_dir = add_wide_table(
        tmp_path,
        "cases",
        [],
        [(state, None, []) for state in states],
        long_=lons,
        lat=lats,
    )
    assert values(
        outlines.locate_places_in_outlines(spark, tables_dir).drop("state")
    ) == [
        (1, "own_state", "b"),
        (2, "other_state", "a"),
        (3, "other_state", "b"),
        (4, "outside", None),
        (5, "no_coordinates", None),
        (6, "no_coordinates", None),
    ]
