"""Tests for the trend reports, using tables small enough to verify by hand."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyframe.operators.hierarchy import roll_up, roll_up_series
from tallyframe.operators.panel import Panel, WideLayout
from tallyframe.plans import cumulative, panels, trend_refresh, trends, wide_steps
from tallyframe.plans.trends_sql import DAILY_TREND_REPORT
from tallyframe.session import preferring
from tallyframe.sources import remote
from tallyframe.sources.report_tree import make_folder_partitioner
from tests.builders import add_wide_table, list_data_files, date_range, values
from tests.compare import assert_same_rows, run_sql

DAYS = date_range(date(2020, 1, 26), 4)

# Synthetic data with a byte order mark, a quoted name, a repeated header and a non-numeric count.
CASES_CSV = """\ufeffUID,Admin2,Province_State,1/27/20,1/28/20,1/29/20
1,"Adams, ""Old"" Town",Alpha,5,9.0,8
UID,Admin2,Province_State,1/27/20,1/28/20,1/29/20
2,Baker,Alpha,1,pending,4
3,Clark,Alpha,,1,3
"""
DEATHS_CSV = "Province_State,Admin2,Population,1/29/20,1/27/20\r\nAlpha,Clark,10,2,1\r\nBeta,Dean,10,5,0\r\n"


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("wide")
    cases = [
        ("Alpha", "Adams", [2, 5, 9, 8]),
        ("Alpha", "Baker", [0, 1, 1, 4]),
        ("Beta", "Adams", [1, 1, 3, 6]),
        ("Gamma", None, [4, 6, 7, 9]),
    ]
    deaths = [
        ("Alpha", "Adams", [0, 1, 2]),
        ("Alpha", "Baker", [0, 0, 1]),
        ("Beta", "Adams", [0, 0, 0]),
        ("Beta", "Clark", [0, 0, 2]),
        ("Gamma", None, [1, 1, 1]),
    ]
    add_wide_table(tables_dir, "cases", DAYS, cases)
    return add_wide_table(tables_dir, "deaths", [DAYS[0], DAYS[1], DAYS[3]], deaths)


def test_daily_report_computes_increments_per_place_before_aggregating(spark, tables):
    series = {}
    for *key, _, daily_new in values(
        trends.daily_trends(spark, tables),
        "metric",
        "state",
        "county",
        "date",
        "daily_new",
    ):
        series.setdefault(tuple(key), []).append(daily_new)
    expected = {
        (None, None): ([6, 5], [4]),
        ("Alpha", None): ([4, 2], [2]),
        ("Beta", None): ([2, 3], [2]),
        ("Gamma", None): ([0, 0], [0]),
        ("Alpha", "Adams"): ([4, -1], [1]),
        ("Alpha", "Baker"): ([0, 3], [1]),
        ("Beta", "Adams"): ([2, 3], [0]),
    }
    assert series == {
        (m, *names): counts
        for names, pair in expected.items()
        for m, counts in zip(("cases", "deaths"), pair)
    }


def test_cumulative_report_aggregates_before_computing_increments(spark, tables):
    nation_df = cumulative.cumulative_trend_report(spark, tables).where(
        "level = 'nation'"
    )
    assert values(
        nation_df, "cum_confirmed", "new_cases", "cum_deaths", "new_deaths"
    ) == [
        (7, 7, 1, 1),
        (13, 6, 2, 1),
        (20, 7, None, None),
        (27, 7, 6, None),
    ]


def test_count_unnamed_includes_places_with_null_county(spark, tables):
    gamma_df = wide_steps.case_increments(spark, tables, count_unnamed=True).where(
        "state = 'Gamma'"
    )
    assert values(gamma_df, "date", "daily_new") == list(zip(DAYS, [0, 2, 1, 2]))


def test_chart_labels(spark, tables):
    run_time = datetime(2021, 3, 5, 18, 7)
    columns = ("total", "title", "caption", "output_name")
    daily_df = trends.daily_chart_labels(spark, tables, run_time).where(
        "metric = 'deaths' AND county = 'Baker'"
    )
    caption = "Cumulative:  1 deaths\nUpdated:  March 05, 2021 06:07PM"
    assert values(daily_df, *columns) == [
        (1, "Baker - Deaths per Day", caption, "Alpha/BakerDeaths.png")
    ]
    summary_df = cumulative.cumulative_summary(spark, tables, run_time).where(
        "metric = 'cases' AND level = 'nation'"
    )
    caption = "Cumulative: 27 cases\nUpdated: Fri Mar  5 18:07:00 2021"
    assert values(summary_df, *columns) == [
        (27, "US - New Cases Per Day", caption, "USConfirmed.png")
    ]


def test_caption_includes_source_when_given(spark, tables):
    captions = values(
        trends.jurisdiction_summary(spark, tables, source="100% Health"), "caption"
    )
    assert {caption.splitlines()[2] for caption in captions} == {"Source: 100% Health"}


def test_csv_report_has_same_rows_as_parquet_report(spark, odd_tables, tmp_path):
    report_df = trends.daily_trend_report(
        spark, odd_tables, str(tmp_path), file_format="csv"
    )
    assert_same_rows(report_df, run_sql(odd_tables, DAILY_TREND_REPORT))
    (nation_file,) = tmp_path.glob("daily_trends/level=nation/*/*.csv")
    assert nation_file.read_text().startswith(
        "metric,state,county,date,daily_new,trend\n"
    )


def test_report_partitions_counties_by_state_and_is_overwritten_on_rerun(
    spark, tables, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    trends.daily_trend_report(spark, tables, str(tmp_path))
    county_dirs = sorted((tmp_path / "daily_trends" / "level=county").iterdir())
    assert [set(pq.read_table(path)["state"].to_pylist()) for path in county_dirs] == [
        {"Alpha"},
        {"Beta"},
    ]

    for metric in ("cases", "deaths"):
        new_tables_dir = add_wide_table(
            tmp_path / "others", metric, DAYS, [("Delta", "Dean", [1, 2, 3, 4])]
        )
    assert set(
        values(trends.daily_trend_report(spark, new_tables_dir, str(tmp_path)), "state")
    ) == {None, "Delta"}
    assert (tmp_path / "notes.txt").exists()


def test_report_does_not_overwrite_unmanaged_directory(spark, tables, tmp_path):
    (tmp_path / "index").mkdir()
    with pytest.raises(FileExistsError):
        trends.jurisdiction_summary(spark, tables, str(tmp_path))


def test_trend_job_reads_path_and_url_and_quarantines_bad_lines(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "cases.csv").write_text(CASES_CSV, encoding="utf-8")
    (tmp_path / "deaths.csv").write_text(DEATHS_CSV, encoding="utf-8")
    monkeypatch.setattr(remote, "DOWNLOADED_SCHEMES", ("file",))
    output = str(tmp_path / "report")
    report_df = trends.run_trend_job(
        spark, str(tmp_path / "cases.csv"), (tmp_path / "deaths.csv").as_uri(), output
    )

    assert values(
        report_df.where("level <> 'state'"), "metric", "county", "date", "daily_new"
    ) == [
        ("cases", None, DAYS[2], 4),
        ("cases", None, DAYS[3], 1),
        ("cases", 'Adams, "Old" Town', DAYS[2], 4),
        ("cases", 'Adams, "Old" Town', DAYS[3], -1),
        ("cases", "Clark", DAYS[2], 0),
        ("cases", "Clark", DAYS[3], 2),
        ("deaths", None, DAYS[3], 6),
        ("deaths", "Clark", DAYS[3], 1),
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine/cases")
    assert values(quarantine_df, "reason", "bad_column") == [
        ("bad_count", "1/28/20"),
        ("header", None),
    ]
    assert spark.read.parquet(f"{output}/index").count() == 7


@pytest.mark.parametrize(
    ("stored_days", "revised_days"), [(60, 10), (21, 10), (15, 15)]
)
def test_incremental_refresh_matches_full_rebuild(
    spark, tmp_path, stored_days, revised_days
):
    days = date_range(date(2020, 3, 2), stored_days + 8)
    tables_dir = add_wide_table(
        tmp_path,
        "cases",
        days,
        [("Alpha", "Adams", [n**3 // 50 + n % 4 for n in range(len(days))])],
    )
    add_wide_table(tmp_path, "deaths", days, [])
    changes_df = trend_refresh.incremental_trend_refresh(
        spark, tables_dir, tables_dir, stored_until=days[stored_days - 1]
    )

    assert values(changes_df, "action") == ["insert"] * 8 + ["update"] * revised_days
    rebuilt_df = trends.daily_trends(spark, tables_dir).where("level = 'county'")
    columns = ("date", "daily_new", "trend")
    assert values(
        spark.read.parquet(f"{tables_dir}/county_trends"), *columns
    ) == values(rebuilt_df, *columns)


def test_refresh_is_idempotent_and_does_not_rewrite_finalized_weeks(spark, tmp_path):
    days = date_range(date(2020, 3, 2), 50)
    tables_dir = add_wide_table(
        tmp_path,
        "cases",
        days,
        [("Alpha", "Adams", [n * n + n % 3 for n in range(50)])],
    )
    first_week_dir = tmp_path / "county_trends" / "week=2020-03-02"

    def refresh():
        trend_refresh.incremental_trend_refresh(
            spark, tables_dir, tables_dir, stored_until=days[44]
        )
        return values(
            spark.read.parquet(f"{tables_dir}/county_trends")
        ), list_data_files(first_week_dir)

    assert refresh() == refresh()


def test_panel_export_is_globally_sorted_in_file_name_order(
    spark, odd_tables, tmp_path
):
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        panels.sorted_panel_export(spark, odd_tables, str(tmp_path))
    files = sorted(list_data_files(tmp_path))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, len(positions) + 1))


def test_index_maps_each_chart_to_its_series_with_path_unsafe_names(spark, tmp_path):
    states = ["a/b", "A/B", "..", "é" * 1_500]
    add_wide_table(
        tmp_path,
        "cases",
        DAYS,
        [(state, "../x", [0, 1, 2 + n, 1]) for n, state in enumerate(states)],
    )
    tables_dir = add_wide_table(
        tmp_path,
        "deaths",
        DAYS,
        [("a/b", "../x", [0, 0, 1, 3]), ("Unlisted", "y", [0, 0, 0, 4])],
    )
    index_df = trends.chart_data_index(spark, tables_dir, f"{tmp_path}/out")
    county_charts = (
        index_df.where("level = 'county'").orderBy("metric", "peak").collect()
    )
    assert [
        (chart.output_name, chart.n_points, chart.total, chart.peak)
        for chart in county_charts
    ] == [
        *(
            (f"{state}/../xConfirmed.png", 2, 0, 1 + n)
            for n, state in enumerate(states)
        ),
        ("a/b/../xDeaths.png", 2, 3, 2),
    ]
    for chart in county_charts:
        assert set(
            pq.read_table(f"{tmp_path}/out/daily_trends/{chart.location}")[
                "state"
            ].to_pylist()
        ) == {chart.state}
    assert values(index_df.where("level = 'nation'"), "metric", "total") == [
        ("cases", 0),
        ("deaths", 7),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/out/index"), "location") == values(
        index_df, "location"
    )


def test_index_parses_file_paths_only_after_aggregation(spark, tables):
    plan = (
        trends.chart_data_index(spark, tables)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    pre_aggregation_plan = plan.rpartition("Aggregate")[2].partition("\n")[2]
    assert (
        "file_path" in pre_aggregation_plan
        and "regexp_extract" not in pre_aggregation_plan
    )


def test_only_large_partitions_are_split_across_tasks(spark):
    places_df = spark.range(300).selectExpr(
        "string(greatest(id, 199)) AS state", "string(id) AS county"
    )
    parts_df = (
        make_folder_partitioner(places_df, series_per_file=50)(roll_up(places_df))
        .select("level", "folder", "part")
        .distinct()
    )
    part_counts = values(parts_df.groupBy("level", "folder").count(), "count", "level")
    assert part_counts == [(1, "county")] * 100 + [
        (1, "nation"),
        (3, "state"),
        (4, "county"),
    ]


def test_roll_up_supports_custom_layout_and_levels(spark):
    rows = [("N", "a", "x", 1, 2), ("N", "a", None, 10, 20), ("N", None, "z", 100, 200)]
    wide_df = spark.createDataFrame(
        rows, ["Land", "Bezirk", "Kreis", "1/1/21", "1/2/21"]
    )
    panel = Panel.from_wide(
        wide_df, layout=WideLayout(["Bezirk", "Kreis"], levels=["Land"])
    )
    assert values(roll_up_series(panel, ["state", "bezirk", "kreis"]).frame) == [
        ("bezirk", "N", "a", None, [11, 22]),
        ("kreis", "N", "a", "x", [1, 2]),
        ("nation", None, None, None, [111, 222]),
        ("state", "N", None, None, [111, 222]),
    ]
