"""Physical plan tests that catch scalability problems not visible on small datasets."""

import re
from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from tallyframe.operators.feeds import filter_by_date_range, state_snapshots
from tallyframe.operators.skew import skew_aware_join
from tallyframe.plans import (
    cumulative,
    indicators,
    panels,
    trends,
    wide_quality,
    wide_steps,
)
from tallyframe.session import preferring
from tallyframe.sources.tables import read_table
from tallyframe.workspace import materialize, new_temp_path, stored
from tests.builders import january, values
from tests.compare import physical_plan

PER_PLACE_JOBS = [
    panels.place_daily_increments,
    wide_quality.downward_corrections,
    wide_quality.stalled_reporting_spells,
    wide_quality.backlog_spikes,
    wide_quality.monotone_cumulative_fit,
]
ROLLUP_JOBS = [
    trends.daily_trends,
    wide_steps.joined_totals,
    wide_quality.increment_method_gap,
    indicators.seven_day_average,
    indicators.wave_peaks,
    indicators.weekly_growth,
    indicators.case_death_lag,
    indicators.days_since_hundredth_case,
]


@pytest.fixture
def plan_of(spark, sample_tables):
    """Yield a function that returns a job's physical plan, using small input splits to simulate a large table."""
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        yield lambda job: physical_plan(job(spark, sample_tables))


@pytest.mark.parametrize("job", PER_PLACE_JOBS)
def test_per_place_jobs_do_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


@pytest.mark.parametrize("job", PER_PLACE_JOBS + ROLLUP_JOBS)
def test_series_are_not_recomputed_in_filters_or_shuffled_to_single_partition(
    plan_of, job
):
    assert not re.search(r"Filter .*lambdafunction|SinglePartition", plan_of(job))


def test_daily_trends_uses_no_python_udfs_or_window_functions(plan_of):
    assert not re.search("Python|Arrow|Window", plan_of(trends.daily_trends))


@pytest.mark.parametrize("module", [trends, cumulative])
def test_trend_report_series_use_two_shuffles_and_no_sort_merge_join(
    plan_of, monkeypatch, module
):
    monkeypatch.setattr(module, "publish_tree", lambda df, *args: df)
    plan = plan_of(
        trends.daily_trend_report
        if module is trends
        else cumulative.cumulative_trend_report
    )
    series_plan = plan.partition("BroadcastExchange")[0]
    assert series_plan.count("Exchange") == series_plan.count("FileScan") == 2
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [wide_steps.joined_totals, indicators.case_death_lag])
def test_series_arrays_are_not_broadcast(plan_of, job):
    assert "Broadcast" not in plan_of(job)


@pytest.mark.parametrize(
    ("job", "n_days"),
    [
        (panels.jurisdiction_catalog, 0),
        (cumulative.cumulative_summary, 1),
        (indicators.top_counties_by_incidence, 15),
    ],
)
def test_unused_day_columns_are_pruned(plan_of, job, n_days):
    assert len(set(re.findall(r"d_\d+_\d+_\d+:bigint", plan_of(job)))) == n_days


def test_load_pushes_down_file_name_and_country_filters(spark, sample_tables):
    pending_df = filter_by_date_range(
        read_table(spark, sample_tables, "state_reports"), january(1), january(2)
    )
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema", physical_plan(state_snapshots(pending_df))
    )[1]
    assert "In(file_name, [01-01-2021.csv,01-02-2021.csv])" in pushed_filters
    assert "EqualTo(country_region,US)" in pushed_filters


def test_temp_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = "hdfs://cluster/scratch/"
    assert new_temp_path(mock_spark, "step").startswith(
        "hdfs://cluster/scratch/tallyframe/step-"
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_temp_path(mock_spark, "step")


def test_preferred_config_does_not_override_session_and_is_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with preferring(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_preferred_config_stays_set_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.files.openCostInBytes"
    with ExitStack() as outer_context:
        outer_context.enter_context(preferring(spark, {config_key: "5"}))
        with preferring(spark, {config_key: "5"}):
            outer_context.close()
            assert spark.conf.get(config_key) == "5"
    assert spark.conf.get(config_key, None) is None


def test_stored_deletes_intermediate_files_and_keeps_input_and_result(spark):
    temp_dirs = []

    def materialize_and_track(df):
        materialized_df = materialize(df)
        temp_dirs.append(Path(urlsplit(materialized_df.inputFiles()[0]).path).parent)
        return materialized_df

    result_df = stored(
        lambda df: materialize_and_track(
            stored(materialize_and_track)(materialize_and_track(df))
        )
    )(materialize_and_track(spark.range(3)))
    assert [temp_dir.exists() for temp_dir in temp_dirs] == [True, False, False, True]
    assert result_df.count() == 3


def test_stored_deletes_temp_files_on_failure(spark):
    temp_files = []

    def materialize_and_fail():
        temp_files.extend(materialize(spark.range(3)).inputFiles())
        raise KeyError

    with pytest.raises(KeyError):
        stored(materialize_and_fail)()
    assert temp_files and not any(
        Path(urlsplit(file).path).exists() for file in temp_files
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    shuffle_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with preferring(spark, shuffle_config):
        joined_df = skew_aware_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "count"
        )
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).agg(count("*").alias("n")), "n"
        )
        assert values(joined_df, "count") == [1] * 6_000 + [3_000] * 3_000
    assert max(partition_sizes) < 1.3 * min(partition_sizes)
