"""Tests for each report, load and map step against hand-computed results on a small shared dataset."""

from datetime import datetime
from functools import partial

import pytest

from tallyframe.plans import (
    cumulative,
    feed_steps,
    loads,
    map_steps,
    panels,
    trends,
    wide_steps,
)
from tests.builders import (
    add_table_file,
    add_wide_table,
    january,
    ring_rows,
    state_report,
    values,
    world_report,
)

FIRST, SECOND, THIRD = DAYS = [january(day) for day in (1, 2, 3)]
EVENING = datetime(2021, 1, 2, 21, 5)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("steps")
    add_wide_table(
        tables_dir,
        "cases",
        DAYS,
        [("A", "x", [10, 15, 1214]), ("A", None, [1, 2, 3]), ("B", "y", [None, 4, 3])],
    )
    add_wide_table(
        tables_dir,
        "deaths",
        DAYS,
        [("A", "x", [0, 1, 3]), ("C", "z", [5, 5, 6])],
        fips=[11, 31],
        population=[9, 9],
    )
    state_reports = [
        state_report(2, "A", confirmed=1, last_update="soon"),
        state_report(
            3,
            "A",
            confirmed=2,
            case_fatality_ratio=1.5,
            last_update="2021-01-02 21:05:00",
        ),
        state_report(3, "B"),
        state_report(3, "Abroad", country_region="us"),
        state_report(3, "Stray", file_name="01-03-2021.csv.bak"),
    ]
    world_reports = [
        world_report(1, "N", 3, 1, 1, province_state="p", last_update="2021-01-02"),
        world_report(
            1, "N", 4, None, None, province_state="q", last_update="2021-01-02"
        ),
        world_report(2, None, 5, last_update="2021-02-30"),
        world_report(2, "N", 6, file_name="notes.csv"),
    ]
    state_history = [
        {"province_state": "A", "fips": 1, "incident_rate": 9.0, "add_date": FIRST},
        {
            "province_state": "A",
            "fips": 1,
            "incident_rate": 4.0,
            "add_date": SECOND,
            "last_update": EVENING,
        },
        {"province_state": "B", "fips": 2, "incident_rate": 2.0, "add_date": SECOND},
        {"province_state": "Ship", "fips": 9, "incident_rate": 7.0, "add_date": SECOND},
    ]
    rows_by_table = {
        "state_reports": state_reports,
        "world_reports": world_reports,
        "state_history": state_history,
        "country_history": [],
        "state_dim": [
            {"abbr": "AL", "name": "Álpha", "fips": 1},
            {"abbr": "BE", "name": "BETA", "fips": 2},
        ],
        "outline_vertices": ring_rows(
            [("álpha", [(-10, 39)]), ("beta", [(10, 39)]), ("lake", [(0, 45)])]
        ),
        "report_files": [
            {
                "file_id": 1,
                "feed": "cases",
                "header_line": "UID,1/1/21,13/1/21,01/02/21",
            }
        ],
        "report_lines": [
            {"line_id": line_id, "file_id": 1, "line_text": ""} for line_id in range(2)
        ],
    }
    for name, rows in rows_by_table.items():
        add_table_file(tables_dir, name, rows)
    return str(tables_dir)


def make_case(job, columns, expected, where="true"):
    return pytest.param(
        job, columns.split(), where, expected, id=getattr(job, "func", job).__name__
    )


STATE_FILTER = "level = 'state'"
WIDE_CASES = [
    make_case(
        wide_steps.slim_wide_table,
        "*",
        [(11, "x", "A", 0, 1, 3), (31, "z", "C", 5, 5, 6)],
    ),
    make_case(wide_steps.raw_day_columns, "date n_lines", [(FIRST, 2), (SECOND, 2)]),
    make_case(
        wide_steps.place_totals,
        "date cumulative",
        [(FIRST, None), (SECOND, 4), (THIRD, 3)],
        "state = 'B'",
    ),
    make_case(
        wide_steps.named_places,
        "metric uid",
        [("cases", 1), ("cases", 3), ("deaths", 1), ("deaths", 2)],
    ),
    make_case(
        wide_steps.case_increments,
        "uid daily_new",
        [(1, 5), (2, 0), (3, None)],
        "day(date) = 2",
    ),
    make_case(
        partial(wide_steps.charted_death_increments, cutoff=SECOND),
        "uid daily_new",
        [(1, 2), (2, 1)],
    ),
    make_case(
        wide_steps.national_totals,
        "day(date) cumulative",
        [(1, 11), (2, 21), (3, 1220)],
        "metric = 'cases'",
    ),
    make_case(
        wide_steps.case_jurisdictions,
        "concat_ws('/',state,county)",
        ["", "A", "A/x", "B", "B/y"],
    ),
    make_case(
        wide_steps.death_jurisdictions,
        "state county n_places",
        [(None, None, 2), ("A", None, 1), ("A", "x", 1)],
    ),
    make_case(
        wide_steps.jurisdiction_increments,
        "daily_new",
        [0, 0, 1, 3, 5, 1198],
        "level = 'nation'",
    ),
    make_case(
        wide_steps.jurisdiction_totals,
        "metric total",
        [("cases", 1203), ("deaths", 4)],
        "level = 'nation'",
    ),
    make_case(
        wide_steps.formatted_totals,
        "state total_text",
        [("A", "1,204"), ("A", "3"), ("B", "-1")],
        STATE_FILTER,
    ),
    make_case(
        wide_steps.totals_tree,
        "county total",
        [("x", 3), ("x", 1204), ("y", -1)],
        "level = 'county'",
    ),
    make_case(
        wide_steps.joined_totals,
        "cum_confirmed cum_deaths",
        [(4, None), (17, 1)],
        f"{STATE_FILTER} AND day(date) = 2",
    ),
    make_case(
        wide_steps.changes_of_totals,
        "daily_new",
        [0, 1, 2, 6, 11, 1200],
        f"{STATE_FILTER} AND state = 'A'",
    ),
    make_case(
        cumulative.last_cumulative,
        "state total",
        [("A", 3), ("A", 1217), ("B", None), ("B", 3)],
        STATE_FILTER,
    ),
    make_case(
        panels.sorted_panel, "uid position", [(1, 2), (2, 5), (3, 8)], "day(date) = 2"
    ),
    make_case(
        partial(panels.death_panel_preview, size=3),
        "position uid deaths",
        [(1, 1, 0), (2, 2, 5), (3, 1, 1)],
    ),
    make_case(
        trends.daily_chart_labels,
        "output_name",
        ["A/xConfirmed.png", "A/xDeaths.png"],
        "county = 'x'",
    ),
]
FEED_CASES = [
    make_case(
        feed_steps.feed_profiles,
        "n_rows n_filled",
        [(4, 3), (5, 0)],
        "column_name = 'deaths'",
    ),
    make_case(
        feed_steps.dated_world_reports,
        "confirmed add_date",
        [(3, FIRST), (4, FIRST), (5, SECOND)],
    ),
    make_case(
        feed_steps.world_place_reports,
        "country province deaths",
        [("N", "p", 1), ("N", "q", None)],
    ),
    make_case(
        feed_steps.world_update_times,
        "report_date updated_at n_rows",
        [(None, None, 1), (FIRST, datetime(2021, 1, 2), 2), (SECOND, None, 1)],
    ),
    make_case(feed_steps.all_country_totals, "*", [("N", FIRST, 7, None, 0, FIRST)]),
    make_case(
        feed_steps.domestic_reports,
        "province_state confirmed",
        [("A", 1), ("A", 2), ("B", None)],
    ),
    make_case(
        feed_steps.zero_filled_reports,
        "confirmed lat iso3",
        [(0, 0.0, None), (1, 0.0, None), (2, 0.0, None)],
    ),
    make_case(
        feed_steps.timed_reports, "last_update", [None, EVENING, datetime(2021, 1, 3)]
    ),
    make_case(
        feed_steps.conformed_reports,
        "confirmed mortality_rate",
        [(None, None), (1, None), (2, 1.5)],
    ),
    make_case(
        feed_steps.state_history_with_pending,
        "day(add_date) province_state confirmed",
        [
            (1, "A", None),
            (2, "A", None),
            (2, "B", None),
            (2, "Ship", None),
            (3, "A", 2),
            (3, "B", 0),
        ],
    ),
    make_case(
        feed_steps.history_date_labels,
        "file_name iso_date updated",
        [
            ("01-01-2021.csv", "2021-01-01", None),
            ("01-02-2021.csv", "2021-01-02", "January 02, 2021 09:05PM"),
        ],
        "province_state = 'A'",
    ),
    make_case(
        loads.store_state_history,
        "fips add_date",
        [(1, FIRST), (1, SECOND), (2, SECOND), (9, SECOND)],
    ),
    make_case(loads.high_water_marks, "*", [("state", SECOND), ("world", None)]),
    make_case(
        partial(loads.pending_dates, as_of=january(4)),
        "feed date",
        [("state", THIRD), ("state", january(4))],
    ),
]
MAP_CASES = [
    make_case(map_steps.outline_points, "*", [(4, "lake", 2, 0.0, 45.0)], "lat > 40"),
    # The projection's cone constant is 0.6682; the radii of the 39th and 45th parallels are 1.1630 and 1.0582.
    make_case(
        map_steps.projected_points,
        "round(x,3) round(y,3)",
        [(-0.135, -1.155), (0.0, -1.058), (0.135, -1.155)],
    ),
    make_case(
        map_steps.state_regions, "abbr region", [("AL", "álpha"), ("BE", "beta")]
    ),
    make_case(
        map_steps.latest_state_rows,
        "fips incident_rate",
        [(1, 4.0), (2, 2.0), (9, 7.0)],
    ),
    make_case(
        map_steps.named_state_rates,
        "abbr incident_rate",
        [("AL", 4.0), ("AL", 9.0), ("BE", 2.0)],
    ),
    make_case(
        map_steps.states_by_rate, "abbr incident_rate", [("AL", 4.0), ("BE", 2.0)]
    ),
    make_case(
        map_steps.rated_points,
        "region incident_rate",
        [("beta", 2.0), ("lake", None), ("álpha", 4.0)],
    ),
    make_case(
        map_steps.region_colours,
        "rate scale_position",
        [(None, None), (2, 0.75), (4, 1)],
        "metric = 'incidence'",
    ),
]


@pytest.mark.parametrize(
    ("job", "columns", "where", "expected"), WIDE_CASES + FEED_CASES + MAP_CASES
)
def test_step_returns_expected_rows(spark, tables, job, columns, where, expected):
    result_df = job(spark, tables).where(where).selectExpr(*columns)
    assert (
        values(
            result_df.toDF(*(f"column_{i}" for i, _ in enumerate(result_df.columns)))
        )
        == expected
    )
