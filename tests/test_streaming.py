"""Tests that streams produce the same table regardless of batching, arrival order, replays or crashes."""

import re
import shutil
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyframe.streaming import state_feed, state_feed_sql, world_feed, world_feed_sql
from tests.builders import (
    add_table_file,
    list_data_files,
    january,
    state_report,
    values,
    world_report,
)
from tests.compare import assert_same_rows, run_sql
from tests.crashes import crash_in_write

STREAM_CASES = [
    (
        state_feed.stream_state_reports,
        "state_reports",
        state_feed_sql.STREAM_STATE_REPORTS,
    ),
    (
        state_feed.stream_current_state_table,
        "state_reports",
        state_feed_sql.STREAM_CURRENT_STATE_TABLE,
    ),
    (
        state_feed.stream_state_trends,
        "state_reports",
        state_feed_sql.STREAM_STATE_TRENDS,
    ),
    (
        state_feed.stream_latest_rates,
        "state_reports",
        state_feed_sql.STREAM_LATEST_RATES,
    ),
    (
        world_feed.stream_country_totals,
        "world_reports",
        world_feed_sql.STREAM_COUNTRY_TOTALS,
    ),
    (
        world_feed.stream_distinct_reports,
        "world_reports",
        world_feed_sql.STREAM_DISTINCT_REPORTS,
    ),
    (
        world_feed.stream_place_increments,
        "world_reports",
        world_feed_sql.STREAM_PLACE_INCREMENTS,
    ),
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    STREAM_CASES,
    ids=[job.__name__ for job, _, _ in STREAM_CASES],
)
def test_stream_handles_out_of_order_rows_across_restarts(
    spark, odd_tables, tmp_path, output, job, table, sql
):
    shutil.copytree(f"{odd_tables}/state_dim.parquet", tmp_path / "state_dim.parquet")
    rows = pq.read_table(f"{odd_tables}/{table}.parquet")
    for batch_indices in np.array_split(
        np.random.default_rng(0).permutation(len(rows)), 2
    ):
        result_df = job(
            spark, add_table_file(tmp_path, table, rows.take(batch_indices)), output
        )
    assert_same_rows(result_df, run_sql(odd_tables, sql))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [STREAM_CASES[2], STREAM_CASES[6]],
    ids=["trends", "increments"],
)
def test_incremental_series_updates_match_full_recompute(
    spark, odd_tables, tmp_path, output, job, table, sql
):
    rows = pq.read_table(f"{odd_tables}/{table}.parquet")
    days = np.array(
        [
            int(name[3:5]) if re.match(r"01-\d\d-", name) else 0
            for name in rows["file_name"].to_pylist()
        ]
    )
    sparse_reports = [
        state_report(day, "Sparse", confirmed=day * day) for day in (1, 30)
    ]
    add_table_file(
        tmp_path, table, [sparse_reports[0] | {"file_name": "11-10-2020.csv"}]
    )
    job(
        spark,
        add_table_file(tmp_path, table, rows.filter((days < 25) & (days != 20))),
        output,
    )
    add_table_file(
        tmp_path, table, [sparse_reports[1], state_report(30, "New", confirmed=5)]
    )
    job(spark, add_table_file(tmp_path, table, rows.filter(days >= 25)), output)
    tables_dir = add_table_file(tmp_path, table, rows.filter(days == 20))
    assert_same_rows(job(spark, tables_dir, output), run_sql(tables_dir, sql))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    STREAM_CASES[4:],
    ids=[job.__name__ for job, _, _ in STREAM_CASES[4:]],
)
def test_batch_is_replayed_after_mid_write_crash(
    spark, tmp_path, output, job, table, sql
):
    tables_dir = add_table_file(
        tmp_path,
        table,
        [world_report(day, country, day) for day in (1, 3) for country in "AB"],
    )
    job(spark, tables_dir, output)
    add_table_file(
        tmp_path,
        table,
        [world_report(1, "A", 1), world_report(2, "A", 9), world_report(3, "A", 10)],
    )
    with crash_in_write(after_storing="confirmed > 8"):
        job(spark, tables_dir, output)
    assert_same_rows(job(spark, tables_dir, output), run_sql(tables_dir, sql))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    STREAM_CASES[:4],
    ids=[job.__name__ for job, _, _ in STREAM_CASES[:4]],
)
def test_replay_of_uncommitted_state_feed_batch_is_idempotent(
    spark, tmp_path, output, job, table, sql
):
    add_table_file(tmp_path, "state_dim", [{"name": "Alpha", "fips": 1}])
    for days in ((1, 3), (2, 3, 4)):
        tables_dir = add_table_file(
            tmp_path,
            table,
            [state_report(day, fips=1, confirmed=day * len(days)) for day in days],
        )
        job(spark, tables_dir, output)
    # Delete the last batch's commit file to simulate a crash just before the checkpoint commit.
    for commit_file in tmp_path.glob("output/*_checkpoint/commits/*1*"):
        commit_file.unlink()
    assert_same_rows(job(spark, tables_dir, output), run_sql(tables_dir, sql))


def test_file_count_per_day_does_not_grow_with_input_splits(spark, tmp_path, output):
    for split in range(16):
        tables_dir = add_table_file(
            tmp_path,
            "state_reports",
            [state_report(day, f"State {split}") for day in (1, 2, 3)],
        )
    assert state_feed.stream_state_reports(spark, tables_dir, output).count() == 48
    assert len(list_data_files(tmp_path / "output")) == 3


def test_total_stays_null_after_late_null_value(spark, tmp_path, output):
    for confirmed in (5, None, 7):
        tables_dir = add_table_file(
            tmp_path, "world_reports", [world_report(1, "A", confirmed, deaths=1)]
        )
        totals_df = world_feed.stream_country_totals(spark, tables_dir, output)
    assert values(totals_df, "confirmed", "deaths") == [(None, 3)]


def test_late_file_corrects_next_increment_and_rewrites_only_affected_partitions(
    spark, tmp_path, output
):
    tables_dir = add_table_file(
        tmp_path,
        "world_reports",
        [world_report(day, "A", 10 * day) for day in (1, 4, 5)],
    )
    world_feed.stream_place_increments(spark, tables_dir, output)
    files_before = list_data_files(tmp_path / "output")
    add_table_file(
        tmp_path, "world_reports", [world_report(2, "A", 12), world_report(5, "A", 49)]
    )
    increments_df = world_feed.stream_place_increments(spark, tables_dir, output)
    assert values(increments_df, "confirmed", "daily_new") == [
        (10, 0),
        (12, 2),
        (40, 28),
        (50, 10),
    ]
    rewritten_partitions = {
        path.parent.name for path in list_data_files(tmp_path / "output") - files_before
    }
    assert rewritten_partitions == {"date=2021-01-02", "date=2021-01-04"}


def test_late_file_does_not_overwrite_newer_row(spark, tmp_path, output):
    for report in (
        state_report(5, confirmed=1),
        state_report(4, confirmed=99, last_update="2021-02-01"),
    ):
        current_df = state_feed.stream_current_state_table(
            spark, add_table_file(tmp_path, "state_reports", [report]), output
        )
    assert values(current_df) == [("Alpha", january(5), datetime(2021, 1, 5), 1, 0)]


def test_latest_rates_are_empty_when_latest_day_has_no_state_dim_match(
    spark, tmp_path, output
):
    add_table_file(tmp_path, "state_dim", [{"name": "Alpha", "fips": 1}])
    tables_dir = add_table_file(
        tmp_path, "state_reports", [state_report(1, fips=1, incident_rate=2.0)]
    )
    assert values(
        state_feed.stream_latest_rates(spark, tables_dir, output),
        "region",
        "incident_rate",
    ) == [("alpha", 2.0)]
    add_table_file(tmp_path, "state_reports", [state_report(2, fips=99)])
    assert state_feed.stream_latest_rates(spark, tables_dir, output).isEmpty()
