"""Tests for history loads and revisions, including crash recovery."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tallyframe.operators.feeds import WORLD_FEED, country_totals
from tallyframe.plans import loads, revisions
from tallyframe.plans.nightly import nightly_load_and_map, read_run_log
from tallyframe.schemas import WORLD_REPORTS
from tests.builders import (
    add_table_file,
    list_data_files,
    january,
    ring_rows,
    square,
    state_report,
    values,
    world_report,
)
from tests.crashes import crash_in_write


def state_history_row(day, state="Alpha", **metrics):
    return {"province_state": state, "add_date": january(day), **metrics}


def country_history_row(day, country, confirmed=1, deaths=0):
    return {
        "country": country,
        "confirmed": confirmed,
        "deaths": deaths,
        "add_date": january(day),
    }


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def state_tables(tmp_path):
    """Create a state history ending on January 1 and report files for January 1, 2, 4 and 6."""
    for day in (1, 2, 4, 6):
        full_report = state_report(
            day,
            confirmed=10 * day,
            fips=1,
            incident_rate=1.5 * day,
            last_update="2021-01-07 05:30:00",
        )
        add_table_file(
            tmp_path,
            "state_reports",
            [
                full_report,
                state_report(day, "Sparse"),
                state_report(day, country_region="us"),
            ],
        )
    return add_table_file(
        tmp_path, "state_history", [state_history_row(1, confirmed=7)]
    )


def collect_days(history_df):
    return [day.day for day in values(history_df, "add_date")]


def test_state_load_appends_pending_days_once_and_skips_late_files(
    spark, state_tables, tmp_path, output
):
    history_df = loads.load_state_daily(spark, state_tables, output, january(5))
    assert values(
        history_df, "add_date", "province_state", "confirmed", "lat", "last_update"
    ) == [
        (january(1), "Alpha", 7, None, None),
        (january(2), "Alpha", 20, 0.0, datetime(2021, 1, 7, 5, 30)),
        (january(2), "Sparse", 0, 0.0, datetime(2021, 1, 2)),
        (january(4), "Alpha", 40, 0.0, datetime(2021, 1, 7, 5, 30)),
        (january(4), "Sparse", 0, 0.0, datetime(2021, 1, 4)),
    ]
    files_before = list_data_files(tmp_path / "output")
    add_table_file(tmp_path, "state_reports", [state_report(3)])
    loads.load_state_daily(spark, state_tables, output, january(5))
    assert list_data_files(tmp_path / "output") == files_before
    assert collect_days(
        loads.load_state_daily(spark, state_tables, output, january(9))
    ) == [1, 2, 2, 4, 4, 6, 6]


def test_load_restarts_from_first_pending_day_after_partial_write(
    spark, state_tables, output
):
    loads.store_state_history(spark, state_tables, output)
    with crash_in_write(after_storing="add_date = '2021-01-06'"):
        loads.load_state_daily(spark, state_tables, output, january(9))
    assert collect_days(
        loads.load_state_daily(spark, state_tables, output, january(2))
    ) == [1, 2, 2, 6, 6]
    assert collect_days(
        loads.load_state_daily(spark, state_tables, output, january(9))
    ) == [1, 2, 2, 4, 4, 6, 6]


def test_retry_completes_interrupted_initial_copy(spark, tmp_path, output):
    tables = add_table_file(
        tmp_path, "state_history", [state_history_row(1), state_history_row(2)]
    )
    with crash_in_write(after_storing="add_date = '2021-01-02'"):
        loads.store_state_history(spark, tables, output)
    assert collect_days(loads.store_state_history(spark, tables, output)) == [1, 2]


def test_empty_history_loads_all_days_through_as_of_date(spark, tmp_path):
    add_table_file(
        tmp_path, "world_reports", [world_report(day, "A") for day in (1, 2, 9)]
    )
    tables = add_table_file(tmp_path, "country_history", [])
    assert collect_days(loads.load_world_daily(spark, tables, as_of=january(5))) == [
        1,
        2,
    ]


def test_resume_overwrites_partially_written_day(spark, state_tables):
    totals_df = loads.resume_interrupted_load(spark, state_tables, as_of=january(3))
    assert values(totals_df, "outcome", "n_rows", "confirmed") == [
        ("added", 2, 20),
        ("replaced", 2, 10),
    ]


def test_null_count_invalidates_country_total_unless_missing_as_zero(spark):
    rows = [
        ("North", 10, 1, 5),
        ("North", 20, 2, None),
        ("South", 4, None, 1),
        ("South", 6, 1, 1),
        (None, 1, 1, 1),
    ]
    reports_df = spark.createDataFrame(
        [world_report(1, *row) for row in rows], WORLD_REPORTS
    )
    columns = ("country", "confirmed", "deaths", "recovered")
    assert values(country_totals(reports_df), *columns) == [
        ("North", 30, 3, 0),
        ("South", 10, None, 2),
    ]
    assert values(country_totals(reports_df, missing_as_zero=True), *columns) == [
        ("North", 30, 3, 5),
        ("South", 10, 1, 2),
    ]


def test_incremental_backfill_matches_single_run(spark, tmp_path, output):
    tables = add_table_file(
        tmp_path,
        "world_reports",
        [world_report(day, "A", day) for day in (1, 2, 3, 8, 9)],
    )
    for end_day in (3, 5, 8):
        incremental_df = loads.backfill_country_history(
            spark, tables, output, january(2), january(end_day)
        )
    assert collect_days(incremental_df) == [2, 3, 8]
    assert values(incremental_df) == values(
        loads.backfill_country_history(spark, tables, None, january(2), january(8))
    )


def test_skipped_days_are_loaded_once_without_modifying_existing_days(
    spark, tmp_path, output
):
    add_table_file(
        tmp_path,
        "country_history",
        [country_history_row(1, "A"), country_history_row(3, "A")],
    )
    tables = add_table_file(
        tmp_path, "world_reports", [world_report(day, "A", 50) for day in (1, 2, 3, 4)]
    )
    assert collect_days(loads.load_skipped_days(spark, tables, output)) == [2]
    assert loads.load_skipped_days(spark, tables, output).isEmpty()
    assert values(
        loads.open_history(spark, output, WORLD_FEED).read(), "confirmed"
    ) == [1, 1, 50]


def test_upsert_keeps_latest_row_per_state_and_day(spark, tmp_path, output):
    existing_rows = [
        state_history_row(1, None),
        state_history_row(2, confirmed=1),
        state_history_row(2, confirmed=2),
        state_history_row(3),
    ]
    add_table_file(tmp_path, "state_history", existing_rows)
    revised_reports = [
        state_report(3, confirmed=99, last_update="not a time"),
        state_report(3, confirmed=5, last_update="2021-01-05", iso3="USA"),
        state_report(4, confirmed=6),
    ]
    tables = add_table_file(tmp_path, "state_reports", revised_reports)

    first_run_df = revisions.upsert_state_revisions(spark, tables, output)
    assert values(first_run_df, "confirmed", "action") == [
        (2, "kept"),
        (5, "updated"),
        (6, "inserted"),
    ]
    merged_df = loads.store_state_history(spark, tables, output)
    assert values(merged_df, "confirmed", "iso3") == [(2, None), (5, "USA"), (6, None)]
    files_before = list_data_files(tmp_path / "output")
    second_run_df = revisions.upsert_state_revisions(spark, tables, output)
    assert values(second_run_df, "action") == ["kept", "unchanged", "unchanged"]
    assert list_data_files(tmp_path / "output") == files_before


@pytest.fixture
def restated_tables(tmp_path):
    existing_rows = [
        (1, "Unfed"),
        (2, "Same"),
        (2, "Changed"),
        (2, "Changed"),
        (2, "Gone"),
        (2, None),
        (3, "Last"),
    ]
    add_table_file(
        tmp_path,
        "country_history",
        [country_history_row(*row) for row in existing_rows],
    )
    reports = [
        world_report(2, "Same"),
        world_report(2, "Changed", None),
        world_report(2, "New"),
        world_report(3, None),
    ]
    return add_table_file(tmp_path, "world_reports", reports)


RESTATED_ROWS = [(None, 1), ("Changed", None), ("New", 1), ("Same", 1), ("Unfed", 1)]


def test_restatement_applies_change_log_and_is_idempotent(
    spark, restated_tables, output
):
    changes_df = revisions.restate_country_history(spark, restated_tables, output)
    expected = [
        ("Changed", "update"),
        ("Gone", "delete"),
        ("Last", "delete"),
        ("New", "insert"),
    ]
    assert values(changes_df, "country", "action") == expected
    assert (
        values(
            loads.open_history(spark, output, WORLD_FEED).read(), "country", "confirmed"
        )
        == RESTATED_ROWS
    )
    assert revisions.restate_country_history(spark, restated_tables, output).isEmpty()


def test_retry_restores_rows_lost_in_interrupted_overwrite(
    spark, restated_tables, output
):
    history = loads.get_or_copy_history(spark, restated_tables, output, WORLD_FEED)
    with crash_in_write(after_storing="country = 'New'"):
        revisions.restate_country_history(spark, restated_tables, output)
    assert history.read().where(col("country").isNull()).isEmpty()
    revisions.restate_country_history(spark, restated_tables, output)
    assert values(history.read(), "country", "confirmed") == RESTATED_ROWS


def test_nightly_run_recovers_from_previous_failure(
    spark, state_tables, tmp_path, output
):
    add_table_file(tmp_path, "country_history", [country_history_row(1, "A")])
    add_table_file(
        tmp_path, "world_reports", [world_report(day, "A") for day in (2, 3)]
    )
    add_table_file(tmp_path, "state_dim", [{"name": "Alpha", "fips": 1}])
    with pytest.raises(Exception, match="outline_vertices"):
        nightly_load_and_map(spark, state_tables, output, january(2))

    add_table_file(
        tmp_path,
        "outline_vertices",
        ring_rows([("alpha", square(0, 0)), ("beta", square(1, 0))]),
    )
    assert values(nightly_load_and_map(spark, state_tables, output, january(5))) == [
        ("country_history", january(3), 1, None),
        ("incidence_map", january(4), 4, 6.0),
        ("mortality_map", january(4), 4, 0.0),
        ("state_history", january(4), 2, None),
    ]
    assert collect_days(spark.read.parquet(f"{output}/state_history")) == [
        1,
        2,
        2,
        4,
        4,
    ]
    run_log_df = read_run_log(spark, output)
    assert values(
        run_log_df, "run_number", "step", "status", "rows_added", "mark_after", "as_of"
    ) == [
        (1, "maps", "failed", None, None, january(2)),
        (1, "state_load", "ok", 2, january(2), january(2)),
        (1, "world_load", "ok", 1, january(2), january(2)),
        (2, "maps", "ok", None, None, january(5)),
        (2, "state_load", "ok", 2, january(4), january(5)),
        (2, "world_load", "ok", 1, january(3), january(5)),
    ]
    assert "outline_vertices" in values(run_log_df, "error")[-1]


def test_last_day_is_reloaded_after_all_its_rows_are_deleted(spark, tmp_path, output):
    add_table_file(
        tmp_path,
        "country_history",
        [country_history_row(1, "A"), country_history_row(2, "A")],
    )
    tables = add_table_file(tmp_path, "world_reports", [world_report(2, None)])
    assert values(
        revisions.restate_country_history(spark, tables, output), "action"
    ) == ["delete"]
    assert loads.open_history(spark, output, WORLD_FEED).last_day() == january(1)
    add_table_file(tmp_path, "world_reports", [world_report(2, "B")])
    assert values(loads.load_world_daily(spark, tables, output), "country") == [
        "A",
        "B",
    ]


def test_first_nightly_run_handles_empty_histories(spark, tmp_path):
    for table_name in (
        "state_history",
        "country_history",
        "world_reports",
        "state_dim",
        "outline_vertices",
    ):
        add_table_file(tmp_path, table_name, [])
    tables = add_table_file(
        tmp_path, "state_reports", [state_report(1), state_report(2)]
    )
    assert values(
        nightly_load_and_map(spark, tables), "product", "latest_date", "n_rows"
    ) == [
        ("country_history", None, 0),
        ("incidence_map", january(2), 0),
        ("mortality_map", january(2), 0),
        ("state_history", january(2), 2),
    ]
