"""Tests for indicators and anomaly detection on time series with known results."""

import math

import pytest

from tallyframe.operators.anomalies import find_decreases, find_spikes
from tallyframe.operators.transmission import reproduction_numbers, serial_interval
from tallyframe.operators.waves import find_peak_days
from tallyframe.plans.feed_quality import country_renames
from tallyframe.plans.wide_quality import spread_backlogs
from tests.builders import (
    add_table_file,
    add_wide_table,
    date_range,
    january,
    make_panel,
    values,
    world_report,
)


def test_reproduction_number_is_one_for_constant_series_and_tracks_growth(spark):
    series = [
        [round(10**6 * growth**day) for day in range(21)] for growth in (0.9, 1, 1.1)
    ]
    estimates_df = reproduction_numbers(
        make_panel(spark, *series, [0] * 20 + [5]), interval_mean=5, interval_sd=0.6
    )
    *r_values, r_without_prior_cases = [
        r for _, r in values(estimates_df.where("date = '2021-01-24'"), "uid", "r")
    ]
    assert r_values == pytest.approx([0.9**5, 1, 1.1**5], rel=0.01)
    assert r_without_prior_cases is None


@pytest.mark.parametrize(("mean", "sd"), [(4.7, 2.9), (12, 5), (40, 1)])
def test_serial_interval_preserves_mean_for_short_and_long_intervals(mean, sd):
    pmf = serial_interval(mean, sd, coverage=0.9999)
    assert sum(lag * probability for lag, probability in pmf.items()) == pytest.approx(
        mean, rel=0.01
    )


def test_reproduction_number_matches_closed_form_for_long_serial_interval(spark):
    series = [round(10**6 * math.exp(0.03 * day)) for day in range(60)]
    estimates = values(
        reproduction_numbers(
            make_panel(spark, series), interval_mean=12, interval_sd=5
        ),
        "r",
    )
    assert estimates[0] == pytest.approx(
        (1 + 0.03 * 5**2 / 12) ** (12 / 5) ** 2, rel=0.001
    )


def test_find_decreases_skips_nulls_and_reports_unrecovered_decreases(spark):
    decreases_df = find_decreases(
        make_panel(spark, [9, None, 7, 8, None, 9, 2], days=date_range(january(1), 7))
    )
    assert values(decreases_df, "date", "fall", "recovered_on") == [
        (january(3), 2, january(6)),
        (january(7), 7, None),
    ]


def test_spike_must_exceed_median_threshold_with_enough_baseline_days(spark):
    def to_cumulative(*increments):
        return [None] * (9 - len(increments)) + [
            sum(increments[:day]) for day in range(len(increments) + 1)
        ]

    baseline = [2, 2, 2, 2, 8, 8, 8, 8]
    series = [
        to_cumulative(*baseline, 26),
        to_cumulative(*baseline, 25),
        to_cumulative(*[0] * 6, 99),
        to_cumulative(*[0] * 7, 20),
    ]
    panel = make_panel(spark, *series)
    assert values(
        find_spikes(panel, at_least=20, factor=5, baseline_days=14), "uid", "baseline"
    ) == [(0, 5.0), (3, 0.0)]


def test_peak_ties_resolve_to_earliest_day(spark):
    peaks_df = find_peak_days(
        make_panel(spark, [5, 1, 5, 0, 0, 2, 0, 0, 4]),
        "height",
        at_least=3,
        reach_days=2,
    )
    assert values(peaks_df, "index") == [0, 8]


def test_backlog_is_redistributed_as_integers_preserving_total(spark, tmp_path):
    tables_dir = add_wide_table(
        tmp_path,
        "cases",
        date_range(january(1), 5),
        [("Alpha", "Adams", [90, 100, 100, 100, 110])],
    )
    redistributed = values(
        spread_backlogs(spark, tables_dir, min_days=3),
        "date",
        "reported_new",
        "spread_new",
    )
    assert redistributed == [
        (january(3), 0, 3),
        (january(4), 0, 3),
        (january(5), 10, 4),
    ]


def test_country_renames_ignores_case_changes_and_reassigned_places(spark, tmp_path):
    records = [
        (1, "Old", 1),
        (2, "New ", 1),
        (1, "Same", 2),
        (2, "SAME", 2),
        (1, "Same", 3),
        (2, "Other", 3),
    ]
    reports = [
        world_report(day, name, lat=float(lat), long_=0.0) for day, name, lat in records
    ]
    renames_df = country_renames(
        spark, add_table_file(tmp_path, "world_reports", reports)
    )
    assert values(renames_df) == [("old", "new", january(1), january(2), 1)]
