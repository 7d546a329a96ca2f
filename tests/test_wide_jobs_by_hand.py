"""Boundary tests for the wide-table jobs, with manually calculated expected results."""

from functools import partial

import pytest

from tallyframe.operators.apportion import share_out
from tallyframe.plans import indicators, panels, wide_quality
from tallyframe.plans.raw_files import scan_wide_csv
from tests.builders import (
    FIRST_DAY,
    add_table_file,
    add_wide_table,
    date_range,
    january,
    state_report,
    values,
)


@pytest.fixture
def wide(tmp_path):
    """Return a writer for wide tables of (state, county, totals) rows. Dates start on Monday 4 January by default."""

    def write_table(metric, *places, days=None, **attributes):
        return add_wide_table(
            tmp_path,
            metric,
            days or date_range(FIRST_DAY, len(places[0][2])),
            places,
            **attributes,
        )

    return write_table


def counties(df):
    return df.where("level = 'county'")


def test_rolling_average_uses_seven_calendar_days_with_missing_date_columns(
    spark, wide
):
    wide("cases", ("A", "x", [0, 7, 7, 7, 7, 7, 7, 7, 0]))
    tables = wide(
        "deaths",
        ("A", "x", [0, 14, 21, 21]),
        days=[january(day) for day in (4, 5, 11, 12)],
    )
    averages = values(
        counties(indicators.seven_day_average(spark, tables)),
        "metric",
        "date",
        "average",
    )
    assert [row[2] for row in averages] == [0, 1, 1, 1, 1, 1, 1, 1, -1] + [0, 2, 3, 1]


def test_weekly_growth_requires_two_full_weeks_and_prior_week_cases(spark, wide):
    tables = wide("cases", ("A", "x", [5] * 7 + [15] * 7 + [55] * 7 + [75] * 7 + [76]))
    weeks = values(
        counties(indicators.weekly_growth(spark, tables)).drop(
            "level", "state", "county"
        )
    )
    assert [row[1:4] for row in weeks] == [
        (7, 0, None),
        (7, 10, None),
        (7, 40, 4),
        (7, 20, 0.5),
        (1, 1, None),
    ]
    assert [row[4] for row in weeks] == [None, None, pytest.approx(3.5), None, None]


def test_deaths_lagging_cases_by_two_days_correlate_perfectly_at_lag_two(spark, wide):
    wide(
        "cases",
        ("A", "x", [0, 10, 10, 40, 60, 60]),
        ("Flat", "y", [1] * 6),
        ("Only cases", "z", [1] * 6),
    )
    tables = wide("deaths", ("A", "x", [0, 0, 0, 1, 1, 4]), ("Flat", "y", range(6)))
    lags_df = indicators.case_death_lag(spark, tables).where("lag_days IN (2, 5)")
    perfect_corr = pytest.approx(1)
    assert values(lags_df) == [
        ("A", 2, 4, perfect_corr),
        ("A", 5, 1, None),
        ("Flat", 2, 4, None),
        ("Flat", 5, 1, None),
    ]


def test_rates_use_latest_common_date_and_require_positive_denominator(spark, wide):
    wide(
        "cases",
        ("A", "full", [50, 99]),
        ("A", "no cases", [0, 9]),
        ("A", "no deaths", [5, 9]),
    )
    tables = wide(
        "deaths",
        ("A", "full", [2]),
        ("A", "no cases", [1]),
        ("A", "unlisted", [1]),
        population=[500, 0, 50],
    )
    assert values(
        indicators.jurisdiction_rates(spark, tables)
        .where("state = 'A'")
        .drop("level", "state")
    ) == [
        (None, 55, 4, 550, 10_000, 400 / 55),
        ("full", 50, 2, 500, 10_000, 4),
        ("no cases", 0, 1, 0, None, None),
        ("no deaths", 5, None, None, None, None),
    ]


def test_top_ten_counties_use_two_week_window_and_break_ties_by_name(spark, wide):
    places = [
        ("A", name, [0, 500] + [500 + (name == "l")] * 14) for name in "abcdefghijklZ"
    ]
    wide("cases", *places)
    tables = wide("deaths", *places, population=[0, None] + [100] * 11)
    top_counties = values(
        indicators.top_counties_by_incidence(spark, tables),
        "position",
        "county",
        "rate",
    )
    assert [row[1:] for row in top_counties] == [
        ("l", 1000),
        *((name, 0) for name in "Zcdefghij"),
    ]


def test_curve_starts_at_100_cases_and_continues_below_threshold(spark, wide):
    tables = wide("cases", ("A", "x", [99, 100, None, 250]), ("A", "never", [99] * 4))
    curve_df = counties(indicators.days_since_hundredth_case(spark, tables))
    assert values(curve_df, "county", "day_number", "multiple") == [
        ("x", 0, 1),
        ("x", 1, 0),
        ("x", 2, 2.5),
    ]


def test_wave_peak_uses_earliest_date_and_requires_20_weekly_cases(spark, wide):
    tables = wide(
        "cases",
        ("A", "x", [0] * 10 + [20] * 60 + [50] * 9),
        ("B", "small", [0] * 10 + [19] * 69),
    )
    peaks = values(
        counties(indicators.wave_peaks(spark, tables)), "wave", "date", "week_cases"
    )
    assert [(wave, (day - FIRST_DAY).days, cases) for wave, day, cases in peaks] == [
        (1, 7, 20),
        (2, 67, 30),
    ]


def test_weekday_factor_is_seven_for_monday_only_reporting_and_null_for_flat_totals(
    spark, wide
):
    wide("cases", ("A", "x", [3] * 7 + [17]))
    pattern_df = indicators.weekday_reporting_pattern(
        spark, wide("deaths", ("A", "x", [3] * 8))
    )
    assert [row[2] for row in values(pattern_df, "metric", "weekday", "factor")] == [
        7
    ] + [0] * 6 + [None] * 7


def test_backlog_spike_requires_seven_day_baseline(spark, wide):
    tables = wide(
        "cases",
        (None, None, [*range(0, 32, 4), 49]),
        ("A", "short", [None, *range(7), 99]),
    )
    assert values(wide_quality.backlog_spikes(spark, tables)) == [
        (1, None, None, january(12), 21, 4)
    ]


def test_downward_corrections_include_both_metrics_and_recovery_dates(spark, wide):
    wide("cases", ("A", None, [5, None, 3, 5]))
    corrections_df = wide_quality.downward_corrections(
        spark, wide("deaths", ("A", "x", [2, 2, 1, 1]))
    )
    assert values(corrections_df, "metric", "date", "fall", "recovered_on") == [
        ("cases", january(6), 2, january(7)),
        ("deaths", january(6), 1, None),
    ]


def test_stalled_reporting_requires_seven_consecutive_days_and_at_least_100_cases(
    spark, wide
):
    series = [
        [100] * 7 + [90],
        [100] * 6 + [101] * 2,
        [99] * 8,
        [100] * 3 + [None] + [100] * 4,
        [0] + [200] * 7,
    ]
    stalls_df = wide_quality.stalled_reporting_spells(
        spark, wide("cases", *(("A", "x", totals) for totals in series))
    )
    actual = values(stalls_df, "uid", "end_date", "n_days", "jump_after")
    assert actual == [(1, january(10), 7, -10), (5, january(11), 7, None)]


def test_increment_methods_differ_on_initial_totals_null_totals_and_null_counties(
    spark, wide
):
    gaps_df = wide_quality.increment_method_gap(
        spark, wide("cases", ("A", "x", [2, 5, None]), ("A", None, [0, 1, 1]))
    )
    assert values(
        gaps_df.where("level = 'state'"), "date", "by_place", "by_total", "gap"
    ) == [
        (january(4), 0, 2, 2),
        (january(5), 3, 4, 1),
        (january(6), 0, -5, -5),
    ]
    assert values(counties(gaps_df), "gap") == [-5, 2]


def test_validation_counts_violations_per_place_and_rule(spark, wide):
    wide(
        "cases",
        ("A", "x", [3, 2, 1]),
        ("A", "x", [3, None, 1]),
        (None, None, [0, 0, 0]),
    )
    tables = wide("deaths", ("A", "x", [0]), ("A", "X", [0]))
    assert values(wide_quality.validate_wide_tables(spark, tables)) == [
        ("cases", 1, "falling_cells", 2),
        ("cases", 1, "repeated_name", 2),
        ("cases", 2, "null_cells", 1),
        ("cases", 2, "repeated_name", 2),
        ("cases", 3, "no_county", 1),
        ("cases", 3, "no_state", 1),
        ("deaths", 2, "unmatched", 1),
    ]


def test_reconciles_county_sums_against_max_reported_state_total(spark, wide, tmp_path):
    wide(
        "cases",
        ("A", "x", [2, 0]),
        ("A", None, [3, 0]),
        ("B", "y", [None, 0]),
        ("C", "z", [1, 0]),
    )
    totals = [("A", 4), ("A", 5), ("B", 7), ("C", None), ("D", 1)]
    tables = add_table_file(
        tmp_path,
        "state_reports",
        [state_report(4, state, confirmed=count) for state, count in totals],
    )
    assert values(
        wide_quality.reconcile_counties_with_states(spark, tables),
        "state",
        "gap",
        "status",
    ) == [
        ("A", 0, "equal"),
        ("B", 7, "different"),
        ("C", None, "no_report"),
        ("D", None, "no_counties"),
    ]


def test_previous_edition_is_parsed_from_csv_and_compared_cell_by_cell(
    spark, wide, tmp_path
):
    wide("cases", ("A", "x", [1, 5, None, None]), ("A", "y", [9] * 4))
    header = "Province_State,Admin2,1/4/21,1/5/21,1/6/21,1/7/21"
    add_table_file(
        tmp_path,
        "report_files",
        [{"file_id": 1, "feed": "cases", "header_line": header}],
    )
    # The second line is a synthetic, deliberately malformed record.
    lines = [
        {"line_id": n, "file_id": 1, "line_text": text}
        for n, text in enumerate(["A,x,1.0,7,3,", "A,y,1.5,,,"])
    ]
    tables = add_table_file(tmp_path, "report_lines", lines)
    assert values(scan_wide_csv(spark, tables), "county", "cumulative") == [
        ("x", None),
        ("x", 1),
        ("x", 3),
        ("x", 7),
    ]
    assert values(wide_quality.wide_edition_revisions(spark, tables)) == [
        ("A", "x", january(5), 7, 5, -2),
        ("A", "x", january(6), 3, None, None),
    ]


def test_long_panel_increments_preview_profile_catalog_and_state_sums(spark, wide):
    wide("cases", ("A", "x", [1, None, 4, 6]), ("A", None, [0, 2, 2, 1]))
    tables = wide("deaths", ("A", "x ", [0]))
    increments_df = panels.place_daily_increments(spark, tables).where(
        "metric = 'cases'"
    )
    assert [row[2] for row in values(increments_df, "uid", "date", "daily_new")] == [
        0,
        None,
        None,
        2,
    ] + [0] * 4
    preview = values(panels.panel_preview(spark, tables), "position", "confirmed")
    assert preview == list(enumerate([1, 0, None, 2, 4, 2, 6, 1], 1))
    profile = values(
        panels.profile_panel_columns(spark, tables).where("metric = 'cases'"),
        "column_name",
        "n_filled",
    )
    assert dict(profile) == {
        "fips": 0,
        "county": 4,
        "state": 8,
        "date": 8,
        "cumulative": 7,
        "daily_new": 6,
    }
    assert values(
        panels.jurisdiction_catalog(spark, tables).drop("level", "state")
    ) == [
        (None, 2, 1, True, True),
        ("x", 1, 0, True, False),
        ("x ", 0, 1, False, False),
    ]
    states = values(panels.state_increments_with_territories(spark, tables))
    assert [row[2:] for row in states] == [(0, 0), (2, 2), (0, 0), (1, -1)]


@pytest.mark.parametrize("per_task", [3, 100])
def test_allocates_unassigned_cases_by_largest_remainder_and_breaks_ties_by_name(
    spark, wide, monkeypatch, per_task
):
    monkeypatch.setattr(
        wide_quality, "share_out", partial(share_out, counties_per_task=per_task)
    )
    county_keys = [
        ("A", county) for county in ("a", "Z", "m", "m", "empty", "Unassigned")
    ] + [("C", "p"), ("C", "q")]
    wide(
        "deaths",
        *((*key, [0] * 3) for key in county_keys),
        population=[1, 1, 1, 2, -4, 50, 3 * 10**18, 10**18],
    )
    unassigned_totals = {"A": [5, 7, -1], "B": [0, 3, 3], "C": [0, 10**18 + 2, None]}
    unassigned_rows = [
        (state, "Unassigned", totals) for state, totals in unassigned_totals.items()
    ]
    places = [(*key, [0, 0, 0]) for key in [*county_keys, ("B", "unpeopled")]] + [
        ("D", "alone", [1, 2, 4]),
        *unassigned_rows,
    ]
    result_df = wide_quality.allocate_unassigned_cases(
        spark, wide("cases", *places, ("A", "m", [0, 10, 10]))
    )
    rows = values(result_df, "state", "county", "date", "allocated", "adjusted")
    assert {
        day2[:2]: (day2[3:], day3[3:]) for day2, day3 in zip(rows[1::3], rows[2::3])
    } == {
        ("A", "Unassigned"): ((-2, 0), (8, 0)),
        ("A", "Z"): ((1, 1), (-2, -2)),
        ("A", "a"): ((0, 0), (-1, -1)),
        ("A", "empty"): ((0, 0), (0, 0)),
        ("A", "m"): ((1, 11), (-5, -5)),
        ("B", "Unassigned"): ((0, 3), (0, 0)),
        ("B", "unpeopled"): ((0, 0), (0, 0)),
        ("C", "Unassigned"): ((-(10**18) - 2, 0), (0, 0)),
        ("C", "p"): ((75 * 10**16 + 2,) * 2, (0, 0)),
        ("C", "q"): ((25 * 10**16,) * 2, (0, 0)),
        ("D", "alone"): ((0, 1), (0, 2)),
    }
