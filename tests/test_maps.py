"""Tests for choropleth maps of the latest snapshot and for distributed ranking."""

import numpy as np
import pytest
from pyspark.sql.functions import day

from tallyframe.operators.ordering import exact_median, with_ranks
from tallyframe.plans.map_steps import states_by_rate
from tallyframe.plans.maps import (
    incidence_map_tiles,
    latest_state_rates,
    rate_map_data,
    rate_map_labels,
)
from tallyframe.session import preferring
from tests.builders import (
    add_table_file,
    add_wide_table,
    date_range,
    january,
    ring_rows,
    square,
    values,
)

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Create tables where Gamma has no outline, Delta has no row on the latest day, and FIPS 9 is not in state_dim."""
    tables_dir = tmp_path_factory.mktemp("maps")
    rates = [
        (1, 2, 100.0, 4.0),
        (2, 2, 200.0, 1.0),
        (3, 2, 400.0, 2.0),
        (4, 1, 50.0, 9.0),
        (9, 2, 900.0, 9.0),
    ]
    history_rows = [
        {"fips": f, "add_date": january(d), "incident_rate": i, "mortality_rate": m}
        for f, d, i, m in rates
    ]
    add_table_file(tables_dir, "state_history", history_rows)
    state_names = ["Alpha", "Beta", "Gamma", "Delta"]
    add_table_file(
        tables_dir,
        "state_dim",
        [{"name": name, "fips": fips} for fips, name in enumerate(state_names, 1)],
    )
    outlines = [
        (region, square(-100 + offset, 40))
        for offset, region in enumerate(["alpha", "beta", "delta"])
    ]
    return add_table_file(tables_dir, "outline_vertices", ring_rows(outlines))


def test_legend_range_uses_only_latest_rates_of_states_with_outlines(spark, tables):
    labels_df = rate_map_labels(spark, tables, disease="Flu")
    assert values(labels_df, "title", "subtitle", "legend_title", "output_name") == [
        (
            "US Flu Incidence Rate",
            "cases per 100k population",
            "Case Rate",
            "USIncidenceRate.png",
        ),
        (
            "US Flu Mortality Rate",
            "deaths per 100 cases",
            "Mortality Rate",
            "USMortalityRate.png",
        ),
    ]
    assert values(
        labels_df,
        "metric",
        "map_date",
        "n_regions",
        "n_rated",
        "legend_low",
        "legend_high",
    ) == [
        ("incidence", january(2), 3, 2, 100.0, 200.0),
        ("mortality", january(2), 3, 2, 1.0, 4.0),
    ]


def test_tiles_split_at_higher_zoom_and_have_null_rate_for_zero_population(
    spark, tmp_path
):
    days = date_range(january(2), 3)
    places = [
        (None, None, totals)
        for totals in ([1, 3, 2], [0, None, 9], [0, 5, 5], [0, 7, 7])
    ]
    add_wide_table(
        tmp_path,
        "cases",
        days,
        places,
        long_=[-0.1, -0.9, 0.0, 181.0],
        lat=[0.0, 0.3, 0.0, 1.0],
    )
    tables = add_wide_table(tmp_path, "deaths", days, places[:1], population=[1_000])
    tiles_df = incidence_map_tiles(spark, tables, finest_zoom=2).withColumn(
        "week_start", day("week_start")
    )
    assert values(tiles_df) == [
        (0, -1, 0, 4, 2, 1_000, -1, -100.0),
        (0, -1, 0, 28, 2, 1_000, 2, 200.0),
        (2, -4, 1, 4, 1, 0, 0, None),
        (2, -4, 1, 28, 1, 0, 0, None),
        (2, -1, 0, 4, 1, 1_000, -1, -100.0),
        (2, -1, 0, 28, 1, 1_000, 2, 200.0),
    ]


def test_latest_rates_are_ranked_per_metric(spark, tables):
    ranked = values(
        latest_state_rates(spark, tables), "region", "incident_rank", "mortality_rank"
    )
    assert ranked == [("alpha", 1, 3), ("beta", 2, 1), ("gamma", 3, 2)]


def test_states_are_sorted_by_selected_rate(spark, tables):
    assert [
        row.name for row in states_by_rate(spark, tables, "mortality").collect()
    ] == ["Beta", "Gamma", "Alpha"]


def test_map_data_joins_rates_to_outlines_and_scales_over_mapped_states(
    spark, tables, tmp_path
):
    map_df = rate_map_data(spark, tables, str(tmp_path)).select(
        "metric", "region", "rate", "scale_position"
    )
    assert values(map_df.distinct()) == [
        ("incidence", "alpha", 100, 0.75),
        ("incidence", "beta", 200, 1.0),
        ("incidence", "delta", None, None),
        ("mortality", "alpha", 4, 1.0),
        ("mortality", "beta", 1, 0.625),
        ("mortality", "delta", None, None),
    ]
    assert {path.name for path in tmp_path.glob("maps/metric=*")} == {
        "metric=incidence",
        "metric=mortality",
    }


def test_ranks_across_range_partitions_match_global_rank(spark):
    numbers = (
        [None] * 3
        + [0] * 100
        + np.random.default_rng(0).integers(-40, 40, 200).tolist()
    )
    df = spark.createDataFrame([(number,) for number in numbers], "value bigint")
    with preferring(spark, NO_COALESCE_CONFIG):
        ranked = values(with_ranks(df, {"value": "rank"}))
    sorted_values = [value for value, _ in ranked]
    assert ranked == [(value, sorted_values.index(value) + 1) for value in values(df)]


@pytest.mark.parametrize(
    ("numbers", "median"),
    [([3, 1, None, 9], 3), ([1, 2, 5, 9], 3.5), ([1, 4, 4, 9], 4), ([None], None)],
)
def test_exact_median(spark, numbers, median):
    df = spark.createDataFrame([(number,) for number in numbers], "value bigint")
    with preferring(spark, NO_COALESCE_CONFIG):
        assert spark.range(1).select(exact_median(df, "value")).first()[0] == median
