"""Tests for reshaping, differencing, aggregating and smoothing time series stored as array columns."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, rand

from tallyframe.days import monday_of
from tallyframe.operators.panel import Panel, day_columns
from tallyframe.operators.smoothing import fit_weights, smooth
from tests.builders import date_range, january, make_panel, values


def collect_series(panel):
    return [series for _, series in values(panel.frame, "uid", "series")]


def test_day_columns_are_sorted_chronologically():
    columns_by_date = day_columns(["d_1_2_21", "UID", "10/1/20", "d_9_30_20"])
    assert list(columns_by_date.values()) == ["d_9_30_20", "10/1/20", "d_1_2_21"]


@pytest.mark.parametrize(
    "columns", [["uid", "remarks"], ["d_2_30_20"], ["d_1_2_20", "01/02/20"]]
)
def test_day_columns_rejects_invalid_or_duplicate_dates(columns):
    with pytest.raises(ValueError, match=columns[-1]):
        day_columns(columns)


def test_null_total_propagates_to_current_and_next_difference(spark):
    panel = make_panel(spark, [1, None, 4, 6, 5])
    assert collect_series(panel.changes()) == [[None, None, None, 2, -1]]
    assert collect_series(panel.changes_from_zero()) == [[1, None, None, 2, -1]]


def test_windows_and_periods_use_calendar_dates_when_days_are_missing(spark):
    panel = make_panel(
        spark, [1, 2, 4, None, 16], days=[january(day) for day in (2, 3, 5, 6, 20)]
    )
    assert collect_series(panel.moving_sum(before=1, after=2)) == [[3, 7, 4, 4, 16]]
    weekly = panel.per_period(monday_of)
    assert (weekly.days, collect_series(weekly)) == (
        (date(2020, 12, 28), january(4), january(18)),
        [[3, 4, 16]],
    )
    assert collect_series(panel.on([january(20), january(4), january(2)])) == [
        [16, None, 1]
    ]


def test_panel_without_days_has_no_rows(spark):
    assert (
        make_panel(spark, [1, 2])
        .after(january(31))
        .sum_by("uid")
        .rows("count")
        .isEmpty()
    )


@pytest.mark.parametrize("length", [1, 32, 33, 100])
def test_sums_are_exact_for_any_number_of_days(spark, length):
    counts = np.random.default_rng(length).integers(-(2**55), 2**55, (9, length))
    panel = make_panel(spark, *counts.tolist()).with_column("uid", col("uid") > 2)
    assert collect_series(panel.sum_by("uid")) == [
        counts[:3].sum(axis=0).tolist(),
        counts[3:].sum(axis=0).tolist(),
    ]


def test_all_null_sum_is_zero_unless_keep_nulls_is_set(spark):
    panel = make_panel(spark, [None, 1], [None, None])
    assert values(panel.sum_by().frame) == [[0, 1]]
    assert values(panel.sum_by(keep_nulls=True).frame) == [[None, 1]]


def test_long_format_round_trip_preserves_series(spark):
    series = [
        [None if day % 5 == 0 else day * place for day in range(70)]
        for place in range(3)
    ]
    panel = make_panel(spark, *series)
    shuffled_df = panel.rows("count").dropna(subset="count").orderBy(rand(1))
    assert (
        collect_series(Panel.from_long(shuffled_df, ["uid"], "count", panel.days))
        == series
    )


@pytest.mark.parametrize(
    ("window", "degree", "length"), [(21, 2, 21), (21, 2, 50), (7, 3, 12), (5, 0, 9)]
)
def test_trend_matches_local_polynomial_fit(spark, window, degree, length):
    counts = np.random.default_rng(length).integers(-50, 1000, length)
    window_starts = np.clip(np.arange(length) - window // 2, 0, length - window)
    expected = [
        np.polyval(
            np.polyfit(range(window), counts[start : start + window], degree),
            index - start,
        )
        for index, start in enumerate(window_starts)
    ]
    smoothed_df = smooth(
        make_panel(spark, counts.tolist()).rows("count"), window, degree
    )
    assert [
        trend for _, trend in values(smoothed_df, "date", "trend")
    ] == pytest.approx(expected)


def test_smoothing_preserves_quadratic_exactly(spark):
    smoothed_df = smooth(
        make_panel(spark, [3 * day * day - 90 * day for day in range(40)]).rows("count")
    )
    assert all(count == trend for count, trend in values(smoothed_df, "count", "trend"))


def test_short_series_has_null_trend(spark):
    short_panel = make_panel(spark, range(20), days=date_range(january(1), 20))
    assert values(smooth(short_panel.rows("count")), "trend") == [None] * 20


def test_fit_weights_rejects_even_window_size():
    with pytest.raises(ValueError, match="odd"):
        fit_weights(20, 2)
