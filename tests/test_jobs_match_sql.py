"""Tests that each job with a reference SQL query matches its results and has a scalable physical plan."""

import re
from importlib import import_module
from importlib.util import find_spec

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyframe.catalog import discover_table_jobs
from tallyframe.operators.panel import day_columns
from tests.builders import add_table_file
from tests.compare import assert_same_rows, physical_plan, run_sql


def _get_reference_sql(job):
    sql_module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(sql_module_name), job.__name__.upper(), None)
        if find_spec(sql_module_name)
        else None
    )


@pytest.mark.parametrize(
    "job", [job for job in discover_table_jobs().values() if _get_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, odd_tables, job):
    result_df = job(spark, odd_tables)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )
    assert_same_rows(result_df, run_sql(odd_tables, _get_reference_sql(job)))


@pytest.fixture(scope="module")
def gappy_tables(sample_tables, tmp_path_factory):
    """Wide tables missing all of August and a random sample of other dates, with columns in random order."""
    tables_dir = tmp_path_factory.mktemp("gappy")
    rng = np.random.default_rng(0)
    for name in ("cases_wide", "deaths_wide"):
        table = pq.read_table(f"{sample_tables}/{name}.parquet")
        date_cols = day_columns(table.column_names)
        pruned_table = table.drop_columns(
            [
                col
                for day, col in date_cols.items()
                if day.month == 8 or rng.random() < 0.1
            ]
        )
        add_table_file(
            tables_dir,
            name,
            pruned_table.select(rng.permutation(pruned_table.num_columns).tolist()),
        )
    return str(tables_dir)


@pytest.mark.parametrize(
    "name",
    [
        "backlog_spikes",
        "case_death_lag",
        "cumulative_trend_report",
        "days_since_hundredth_case",
        "reproduction_number",
        "seven_day_average",
        "wave_peaks",
        "weekly_growth",
    ],
)
def test_calendar_based_jobs_handle_missing_date_columns(spark, gappy_tables, name):
    job = discover_table_jobs()[name]
    assert_same_rows(
        job(spark, gappy_tables), run_sql(gappy_tables, _get_reference_sql(job))
    )


def test_only_jobs_with_fitted_approximate_or_free_form_output_lack_reference_sql():
    assert {
        name
        for name, job in discover_table_jobs().items()
        if not _get_reference_sql(job)
    } == {
        "approx_increment_quantiles",
        "approx_rate_legend_breaks",
        "approx_reporting_places",
        "chart_data_index",
        "cluster_county_curves",
        "decompose_waves",
        "forecast_new_cases",
        "monotone_cumulative_fit",
        "predict_deaths_from_cases",
        "simplify_outlines",
        "spline_trend_report",
        "spline_trends",
    }
