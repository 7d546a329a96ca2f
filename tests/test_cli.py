"""Tests for the command-line interface."""

from datetime import date

import pytest

from tallyframe import cli
from tallyframe.plans.nightly import NightlyConfig
from tests.builders import add_table_file, january, values


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Provide a function that runs a CLI command in the test Spark session and returns its saved result."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main(["--save", str(tmp_path / "result"), *map(str, args)])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


def test_run_accepts_job_parameters_as_options(run, tmp_path):
    add_table_file(tmp_path, "state_history", [{"add_date": january(2)}])
    add_table_file(tmp_path, "country_history", [])
    assert values(
        run("run", "pending_dates", "--tables", tmp_path, "--as-of", "2021-01-03"),
        "date",
    ) == [january(3)]


def test_catch_up_loads_both_feeds(run, tmp_path):
    for feed in ("state", "world"):
        (tmp_path / f"{feed}-01-02-2021.csv").write_text(
            "Country_Region,Confirmed\nUS,1\nUS,2\n"
        )
    date_args = ["--start", "2021-01-01", "--as-of", "2021-01-03"]
    loaded_df = run(
        "catch-up",
        "--url-pattern",
        tmp_path.as_uri() + "/{feed}-{file_name}",
        "--output",
        tmp_path,
        *date_args,
    )
    assert values(loaded_df) == [("state", january(2), 2), ("world", january(2), 1)]


def test_cumulative_report_accepts_custom_descriptive_columns_and_levels(
    run, spark, tmp_path
):
    date_headers = ",".join(f"1/{day}/21" for day in range(1, 13))
    # Synthetic data, including one row with non-numeric counts.
    lines = [
        f"Code,Kreis,Land,{date_headers}",
        f"x,K,L,{','.join(map(str, range(100, 1300, 100)))}",
        "y,M,L" + ",?" * 12,
    ]
    (tmp_path / "cases.csv").write_text("\n".join(lines))
    (tmp_path / "deaths.csv").write_text(
        f"Land,Kreis,{date_headers}\nL,Elsewhere{',2' * 12}"
    )
    path_args = [
        "--cases",
        (tmp_path / "cases.csv").as_uri(),
        "--deaths",
        tmp_path / "deaths.csv",
        "--output",
        tmp_path,
    ]
    with pytest.raises(ValueError, match="'code' is neither"):
        run("cumulative", *path_args, "--levels", "Land", "Kreis")
    report_df = run(
        "cumulative", *path_args, "--levels", "Land", "Kreis", "--descriptive", "Code"
    )

    assert values(report_df.where("date = '2021-01-02'").drop("date")) == [
        ("county", "L", "K", 200, 100, None, None),
        ("nation", None, None, 200, 100, 2, 0),
        ("state", "L", None, 200, 100, 2, 0),
    ]
    chart = (
        spark.read.parquet(f"{tmp_path}/cumulative_index")
        .where("output_name = 'L/KConfirmed.png'")
        .first()
    )
    assert (chart.subtitle, chart.caption.splitlines()[0]) == (
        "with smoothed trend line",
        "Cumulative: 1,200 cases",
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/spline_trends/{chart.location}"), "fit"
    ) == pytest.approx([100] * 80)
    assert values(spark.read.parquet(f"{tmp_path}/quarantine/cases"), "reason") == [
        "bad_count"
    ]


def test_run_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert "daily_trend_report" in capsys.readouterr().out


def test_nightly_as_of_date_defaults_to_today(tmp_path):
    path = tmp_path / "nightly.toml"
    path.write_text('tables = "in"\noutput = "out"\n')
    assert NightlyConfig.from_file(str(path), today=january(9)) == NightlyConfig(
        "in", "out", january(9)
    )
    path.write_text('tables = "in"\noutput = "out"\nas_of = 2020-12-01\n')
    assert NightlyConfig.from_file(str(path), today=january(9)).as_of == date(
        2020, 12, 1
    )
