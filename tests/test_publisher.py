"""Tests for fetching and loading raw daily files. All files, including the malformed lines, are synthetic."""

import io
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyarrow.fs import LocalFileSystem

from tallyframe.operators.feeds import STATE_FEED, WORLD_FEED
from tallyframe.plans.feed_quality import validate_world_reports
from tallyframe.plans.nightly import (
    NightlyConfig,
    control_totals,
    read_run_log,
    run_nightly,
)
from tallyframe.plans.publisher import (
    catch_up_from_publisher,
    fetch_reports,
    read_day_files,
)
from tallyframe.plans.raw_files import (
    load_state_from_csv,
    load_world_from_csv,
    quarantine_bad_lines,
)
from tallyframe.session import preferring
from tallyframe.sources import remote
from tallyframe.sources.tables import read_table
from tallyframe.streaming.day_files import stream_day_files, stream_histories
from tests.builders import (
    add_table_file,
    list_data_files,
    january,
    ring_rows,
    square,
    values,
)
from tests.crashes import crash_in_write

FILES = {
    "world/01-01-2021.csv": "Country_Region,Confirmed,Deaths\nIsle d'Or,1,0\nIsle d'Or,2.0,1\n",
    "world/01-03-2021.csv": '\ufeffDeaths,Note,COUNTRY_REGION,Confirmed\n2,"a, b",Évre,7\n\n3,,Évre,"1,204"\n4,,Évre',
    "world/01-03-2021.csv.bak": "Country_Region,Confirmed\nStray,1\n",
    "world/notes.csv": "Country_Region,Confirmed\nStray,1\n",
    "state/01-02-2021.csv": "",
}


@pytest.fixture
def site(tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "site" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    return tmp_path / "site"


def pattern(site):
    return site.as_uri() + "/{feed}/{file_name}"


def test_fetch_copies_files_unchanged_and_skips_missing_files(spark, site, tmp_path):
    landing_dir = tmp_path / "landing zone"
    fetched_df = fetch_reports(
        spark, pattern(site), str(landing_dir), january(1), january(3)
    )
    assert values(fetched_df, "feed", "date", "found", "n_lines") == [
        ("state", january(1), False, None),
        ("state", january(2), True, 0),
        ("state", january(3), False, None),
        ("world", january(1), True, 3),
        ("world", january(2), False, None),
        ("world", january(3), True, 5),
    ]
    contents = {
        str(path.relative_to(landing_dir)): path.read_text(encoding="utf-8")
        for path in landing_dir.glob("*/*")
    }
    assert contents == {
        name: text for name, text in FILES.items() if name.endswith("2021.csv")
    }


def test_fetch_fails_on_unreadable_file(spark, site, tmp_path):
    (site / "state" / "01-01-2021.csv").mkdir()
    with pytest.raises(Exception, match="Is a directory"):
        fetch_reports(
            spark, pattern(site), str(tmp_path / "landing"), january(1), january(1)
        )


def test_download_skips_404_and_raises_other_http_errors(monkeypatch, tmp_path):
    def raise_http_error(url, timeout):
        raise HTTPError(url, int(url.rpartition("/")[2]), "refused", {}, None)

    monkeypatch.setattr(remote, "urlopen", raise_http_error)
    assert remote.download(
        "https://example.org/404", LocalFileSystem(), str(tmp_path / "file")
    ) == (None, None)
    with pytest.raises(HTTPError):
        remote.download(
            "https://example.org/503", LocalFileSystem(), str(tmp_path / "file")
        )


def test_truncated_download_raises_and_leaves_no_file(monkeypatch, tmp_path):
    truncated_response = addinfourl(io.BytesIO(b"a,b\n"), {"Content-Length": "9"}, "")
    monkeypatch.setattr(remote, "urlopen", lambda url, timeout: truncated_response)
    with pytest.raises(OSError, match="4 of 9"):
        remote.download(
            "https://example.org/file", LocalFileSystem(), str(tmp_path / "file")
        )
    assert not list(tmp_path.iterdir())


def test_catch_up_parses_each_file_with_its_own_header(spark, site, tmp_path):
    output = str(tmp_path / "output")

    def load_new_rows(as_of):
        new_df = catch_up_from_publisher(
            spark, pattern(site), WORLD_FEED, output, january(as_of), start=january(1)
        )
        return values(new_df, "country", "confirmed", "deaths", "recovered", "add_date")

    assert load_new_rows(2) == [("Isle d'Or", 3, 1, 0, january(1))]
    assert load_new_rows(4) == [("Évre", 7, 2, 0, january(3))]
    assert load_new_rows(3) == []
    assert values(spark.read.parquet(f"{output}/quarantine/world"), "reason") == [
        "bad_count",
        "blank",
        "field_count",
    ]


def test_header_applies_to_all_input_splits_of_a_file(spark, tmp_path):
    lines = ["Confirmed,Province_State", *(f"{i},State {i}" for i in range(500))]
    (tmp_path / "01-01-2021.csv").write_text("\n".join(lines))
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = read_day_files(
            spark,
            str(tmp_path),
            STATE_FEED,
            january(1),
            january(1),
            str(tmp_path / "output"),
        )
    assert values(df, "confirmed") == list(range(500))


def test_fatality_ratio_is_read_from_either_column_name(spark, tmp_path):
    (tmp_path / "01-01-2021.csv").write_text("Mortality_Rate\n1.5\n")
    (tmp_path / "01-02-2021.csv").write_text("Case_Fatality_Ratio\n2.5\n")
    df = read_day_files(
        spark,
        str(tmp_path),
        STATE_FEED,
        january(1),
        january(2),
        str(tmp_path / "output"),
    )
    assert values(df, "case_fatality_ratio") == [1.5, 2.5]


def test_file_stream_loads_late_files_without_duplicates(spark, site, tmp_path):
    def run_stream():
        history_df = stream_day_files(
            spark, str(site / "world"), WORLD_FEED, str(tmp_path / "output")
        )
        return values(history_df, "add_date", "confirmed")

    assert run_stream() == [(january(1), 3), (january(3), 7)]
    (site / "world" / "01-02-2021.csv").write_text("Confirmed,Country_Region\n5,Late\n")
    assert (
        run_stream()
        == run_stream()
        == [(january(1), 3), (january(2), 5), (january(3), 7)]
    )


def test_both_streams_recover_from_crash_and_load_late_file_with_new_header(
    spark, site, tmp_path
):
    output = str(tmp_path / "output")
    (site / "state" / "01-09-2021.csv").write_text(
        "Province_State,Country_Region,Confirmed\nA,US,9\nA,US,9\nB,us,1\n"
    )
    with crash_in_write(after_storing="add_date = '2021-01-01'"):
        stream_histories(spark, str(site), output)
    (site / "state" / "01-04-2021.csv").write_text(
        'Deaths,Country_Region,Province_State\n4,US,"Two\nlines"\nx,US,C'
    )
    assert values(stream_histories(spark, str(site), output)) == [
        ("state", january(4), "Two\nlines", 0, 4, 0),
        *[("state", january(9), "A", 9, 0, 0)] * 2,
        ("world", january(1), "Isle d'Or", 3, 1, 0),
        ("world", january(3), "Évre", 7, 2, 0),
    ]
    assert values(spark.read.parquet(f"{output}/quarantine/state"), "line_text") == [
        "x,US,C"
    ]


def test_int64_overflow_is_quarantined_and_leading_zeros_are_ignored(spark, tmp_path):
    counts = [2**63 - 1, f"-{2**63}.0", f"{'0' * 30}7", 2**63, -(2**63) - 1]
    add_table_file(
        tmp_path,
        "report_files",
        [{"file_id": 1, "feed": "world", "file_name": "f", "header_line": "Deaths"}],
    )
    lines = [
        {"line_id": line_id, "file_id": 1, "line_text": str(count)}
        for line_id, count in enumerate(counts)
    ]
    assert values(
        quarantine_bad_lines(spark, add_table_file(tmp_path, "report_lines", lines)),
        "line_id",
    ) == [3, 4]


@pytest.mark.parametrize(
    ("feed", "load"), [("state", load_state_from_csv), ("world", load_world_from_csv)]
)
def test_rerun_clears_quarantine_for_fixed_file_and_partition_for_malformed_file(
    spark, tmp_path, feed, load
):
    def run_load(version, lines_by_day):
        metadata = {"feed": feed, "header_line": "Confirmed,Country_Region"}
        files = [
            {"file_id": day, "file_name": f"01-0{day}-2021.csv", **metadata}
            for day in lines_by_day
        ]
        add_table_file(tmp_path / version, "report_files", files)
        rows = [
            {"line_id": day, "file_id": day, "line_text": text}
            for day, text in lines_by_day.items()
        ]
        return values(
            load(
                spark,
                add_table_file(tmp_path / version, "report_lines", rows),
                f"{tmp_path}/out",
            ),
            "confirmed",
        )

    assert run_load("first", {1: "1,US", 2: "pending,US", 3: "3.0,US"}) == [1, 3]
    assert run_load("second", {2: "2,US", 3: "3.5,US"}) == [1, 2]
    assert {
        path.parent.name for path in list_data_files(tmp_path / "out" / "quarantine")
    } == {"add_date=2021-01-03"}


def test_nightly_run_uses_per_feed_url_and_history_name_and_logs_failure(
    spark, site, tmp_path
):
    (tmp_path / "us_01-02-2021.csv").write_text(
        "Country_Region,FIPS,Incident_Rate,Confirmed\nUS,1,2.5,9\n"
    )
    (unreadable_path := site / "world" / "01-02-2021.csv").mkdir()
    for name in ("state_history", "country_history"):
        add_table_file(tmp_path, name, [{"add_date": january(1)}])
    add_table_file(tmp_path, "state_dim", [{"name": "Alpha", "fips": 1}])
    add_table_file(tmp_path, "outline_vertices", ring_rows([("alpha", square(0, 0))]))
    (tmp_path / "nightly.toml").write_text(
        f"""tables = "{tmp_path}"
        output = "{tmp_path}/out"
        feeds.state = {{ url_pattern = "{tmp_path.as_uri()}/us_{{file_name}}", history = "us_daily" }}
        feeds.world = {{ url_pattern = "{site.as_uri()}/world/{{file_name}}", history = "world_daily" }}"""
    )
    config = NightlyConfig.from_file(f"{tmp_path}/nightly.toml", today=january(3))
    with pytest.raises(Exception, match="Is a directory"):
        run_nightly(spark, config)
    unreadable_path.rmdir()
    run_nightly(spark, config)

    assert values(
        read_run_log(spark, config.output),
        "run_number",
        "step",
        "status",
        "rows_added",
        "mark_before",
    ) == [
        (1, "maps", "skipped", None, None),
        (1, "state_load", "ok", 1, january(1)),
        (1, "world_load", "failed", 0, january(1)),
        (2, "maps", "ok", None, None),
        (2, "state_load", "ok", 0, january(2)),
        (2, "world_load", "ok", 1, january(1)),
    ]
    assert {path.parts[-2] for path in tmp_path.glob("out/*/add_date=*")} == {
        "us_daily",
        "world_daily",
    }
    assert values(control_totals(spark, config)) == [
        ("country_history", january(1), None, 1, 0, None),
        ("country_history", january(3), None, 1, 7, None),
        ("incidence", january(2), "alpha", None, None, 2.5),
        ("mortality", january(2), "alpha", None, None, 0.0),
        ("state_history", january(1), None, 1, 0, None),
        ("state_history", january(2), None, 1, 9, None),
    ]


def test_each_line_is_accepted_or_quarantined_exactly_once(
    spark, sample_tables, tmp_path
):
    quarantined_ids = values(
        quarantine_bad_lines(spark, sample_tables, str(tmp_path)), "line_id"
    )
    accepted_ids = values(
        spark.read.parquet(f"{tmp_path}/lines/verdict=accepted"), "line_id"
    )
    assert quarantined_ids
    assert sorted(quarantined_ids + accepted_ids) == values(
        read_table(spark, sample_tables, "report_lines"), "line_id"
    )


def test_each_validated_row_is_written_once_as_passed_or_quarantined(
    spark, odd_tables, tmp_path
):
    validate_world_reports(spark, odd_tables, str(tmp_path))
    written_df = spark.read.parquet(f"{tmp_path}/world_rows")
    reports_df = read_table(spark, odd_tables, "world_reports")
    assert values(written_df, *reports_df.columns) == values(reports_df)
    outcomes_df = written_df.selectExpr(
        "verdict", "size(broken_rules) > 0 AS is_broken"
    ).distinct()
    assert values(outcomes_df) == [("passed", False), ("quarantine", True)]
