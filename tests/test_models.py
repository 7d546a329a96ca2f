"""Tests for models and approximations against reference implementations, synthetic data and holdout periods."""

from datetime import date, timedelta

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyframe.days import parse_column_date
from tallyframe.operators import forecasting
from tallyframe.operators.anomalies import fit_isotonic, pool_adjacent_violators
from tallyframe.operators.clustering import cluster_shapes
from tallyframe.operators.forecasting import forecast_increments
from tallyframe.operators.splines import SplineBasis, spline_trend
from tallyframe.operators.waves import gaussian_waves
from tallyframe.plans import models
from tallyframe.plans.cumulative import spline_trend_report
from tallyframe.plans.cumulative_sql import CUMULATIVE_TREND_REPORT
from tallyframe.plans.feed_quality import approx_reporting_places
from tallyframe.plans.indicators import approx_increment_quantiles
from tallyframe.plans.maps import approx_rate_legend_breaks
from tallyframe.plans.shared_sql import (
    CELLS,
    JURISDICTION_SUMS,
    STATE_FEED,
    STEPS,
    WORLD_FEED,
)
from tallyframe.plans.wide_quality import monotone_cumulative_fit
from tests.builders import FIRST_DAY, add_table_file, make_panel, values, world_report
from tests.compare import run_sql


def frame(tables, sql):
    return run_sql(tables, sql).to_pandas()


def copy_with_perturbed_totals(tables, target_dir, **start_dates):
    """Copy the wide tables in reverse row order, tripling each metric's totals from its start date onward."""
    for metric, start_date in start_dates.items():
        table = pq.read_table(f"{tables}/{metric}_wide.parquet")[::-1]
        for index, name in enumerate(table.column_names):
            if (parse_column_date(name) or date.min) >= start_date:
                table = table.set_column(index, name, pc.multiply(table[name], 3))
        add_table_file(target_dir, f"{metric}_wide", table)
    return str(target_dir)


def natural_spline_basis(x, knots):
    """Return the truncated power basis for natural cubic splines, with the knot range scaled to [0, 1]."""
    x, knots = ((value - knots[0]) / (knots[-1] - knots[0]) for value in (x, knots))
    cubic_terms = [
        (np.maximum(x - knot, 0) ** 3 - np.maximum(x - 1, 0) ** 3) / (1 - knot)
        for knot in knots[:-1]
    ]
    return np.column_stack(
        [np.ones_like(x), x, *(term - cubic_terms[-1] for term in cubic_terms[:-1])]
    )


def test_spline_matches_reference_reml_fit_in_different_basis():
    days = np.delete(np.arange(120.0), [17, 18, 60])
    counts = 40 * np.sin(days / 15) + np.random.default_rng(0).normal(0, 25, len(days))
    basis = SplineBasis.build(days, knots=10, points=80)
    knots = np.quantile(days, np.linspace(0, 1, 10))
    design = natural_spline_basis(days, knots)
    grid_design = natural_spline_basis(basis.grid, knots)
    curvature = (
        np.diff(natural_spline_basis(np.linspace(0, 119, 2001), knots), 2, axis=0)
        * 2000**1.5
    )

    def fit_reference(penalty):
        normal_matrix = design.T @ design + penalty * curvature.T @ curvature
        coefficients = np.linalg.solve(normal_matrix, design.T @ counts)
        rss = ((counts - design @ coefficients) ** 2).sum()
        deviance = rss + penalty * ((curvature @ coefficients) ** 2).sum()
        reml_score = (
            (len(days) - 2) * np.log(deviance)
            + np.linalg.slogdet(normal_matrix)[1]
            - 8 * np.log(penalty)
        )
        variance = rss / (
            len(days) - np.trace(np.linalg.solve(normal_matrix, design.T @ design))
        )
        return (
            reml_score,
            grid_design @ coefficients,
            np.sqrt(
                variance
                * np.diag(grid_design @ np.linalg.solve(normal_matrix, grid_design.T))
            ),
        )

    _, expected_fit, expected_se = min(
        map(fit_reference, np.geomspace(1e-8, 1, 2000)), key=lambda result: result[0]
    )
    (fit,), (se,) = basis.fit(counts[None])
    assert fit == pytest.approx(expected_fit, abs=0.2)
    assert se == pytest.approx(expected_se, rel=0.01)


def test_confidence_band_has_near_nominal_coverage():
    days = np.arange(300.0)
    basis = SplineBasis.build(days, knots=10, points=80)
    fit, se = basis.fit(
        50 * np.sin(days / 50)
        + np.random.default_rng(0).normal(0, 20, (300, len(days)))
    )
    assert (
        0.92 < (np.abs(fit - 50 * np.sin(basis.grid / 50)) <= 1.96 * se).mean() < 0.99
    )


def test_spline_preserves_zero_and_linear_series_and_skips_short_series(spark):
    curves_df = spline_trend(make_panel(spark, [0] * 10, range(10)), points=4)
    bands = np.array(values(curves_df, "uid", "point", "lower", "fit", "upper"))[:, 2:]
    assert bands == pytest.approx(
        np.repeat([[0], [0], [0], [0], [0], [3], [6], [9]], 3, axis=1), abs=1e-6
    )
    assert spline_trend(make_panel(spark, range(9))).isEmpty()


def test_spline_report_error_is_close_to_unpenalised_fit(spark, sample_tables):
    group_keys = ["metric", "level", "state", "county"]
    observations_sql = f"""
        SELECT unnest(['cases', 'deaths']) AS metric, level, state, county, date - DATE '1970-01-01' AS x,
               unnest([new_cases, new_deaths]) AS y
        FROM ({CUMULATIVE_TREND_REPORT}) ORDER BY x"""
    series = (
        frame(sample_tables, observations_sql)
        .dropna(subset="y")
        .fillna("")
        .groupby(group_keys)
    )
    curves = (
        spline_trend_report(spark, sample_tables)
        .orderBy("point")
        .toPandas()
        .fillna("")
        .groupby(group_keys)
    )
    assert curves.size().to_dict() == dict.fromkeys(series.groups, 80)
    squared_errors = {}
    for key, observed in series:
        x = observed.x.to_numpy(float)
        y = observed.y.to_numpy(float)
        curve = curves.get_group(key)
        assert curve.x.to_numpy() == pytest.approx(np.linspace(x[0], x[-1], 80))
        design = natural_spline_basis(x, np.quantile(x, np.linspace(0, 1, 10)))
        fits = np.array(
            [np.interp(x, curve.x, curve.fit), design @ np.linalg.lstsq(design, y)[0]]
        )
        squared_errors[key[:2]] = squared_errors.get(key[:2], 0) + (
            (fits - y) ** 2
        ).sum(axis=1)
    assert all(
        report_rss <= 1.1 * unpenalised_rss
        for report_rss, unpenalised_rss in squared_errors.values()
    )


@given(st.lists(st.lists(st.integers(-1000, 1000), max_size=12), max_size=4))
def test_pool_adjacent_violators_matches_min_max_formula(batch):
    def fit_min_max(totals):
        indices = range(len(totals))
        return [
            max(
                min(np.mean(totals[a : b + 1]) for b in indices[i:])
                for a in indices[: i + 1]
            )
            for i in indices
        ]

    pooled = pool_adjacent_violators(
        np.array(sum(batch, []), int), np.cumsum([0, *map(len, batch)])
    )
    assert pooled == pytest.approx(
        [value for totals in batch for value in fit_min_max(totals)]
    )


def test_isotonic_fit_skips_nulls_and_preserves_non_decreasing_series(spark):
    fitted_df = fit_isotonic(
        make_panel(spark, [1, 6, None, 3], [None] * 4, [None, 2, 2, 5])
    )
    rows = [
        (uid, (day - FIRST_DAY).days, value)
        for uid, day, value in values(fitted_df, "uid", "date", "fitted")
    ]
    assert rows == [
        (0, 0, 1),
        (0, 1, 4.5),
        (0, 3, 4.5),
        (2, 1, 2),
        (2, 2, 2),
        (2, 3, 5),
    ]


def test_fitted_totals_are_non_decreasing_and_preserve_sum(spark, odd_tables):
    by_place = (
        monotone_cumulative_fit(spark, odd_tables)
        .toPandas()
        .sort_values("date")
        .groupby("uid")
    )
    assert by_place.fitted.is_monotonic_increasing.all()
    assert by_place.fitted.sum().to_numpy() == pytest.approx(
        by_place.cumulative.sum().to_numpy()
    )


def test_recovers_synthetic_waves_and_skips_non_positive_series(spark):
    true_waves = [(80, 300, 15), (150, 120, 22), (290, 500, 30)]
    expected_counts = sum(
        height * np.exp(-0.5 * ((np.arange(364) - day) / sd) ** 2)
        for day, height, sd in true_waves
    )
    counts = np.random.default_rng(0).poisson(expected_counts).tolist()
    waves = (
        gaussian_waves(make_panel(spark, counts, [0] * 364, [-1] * 364))
        .orderBy("wave")
        .collect()
    )
    assert [(wave.uid, wave.wave) for wave in waves] == [(0, 1), (0, 2), (0, 3)]
    for wave, (day, height, sd) in zip(waves, true_waves):
        assert abs(wave.peak_date - FIRST_DAY - timedelta(days=day)).days <= 2
        assert (wave.peak_height, wave.width_days) == pytest.approx(
            (height, 2.355 * sd), rel=0.06
        )
    assert sum(wave.size for wave in waves) == pytest.approx(sum(counts), rel=0.02)


def test_detects_six_to_eight_equal_waves(spark):
    true_peaks = [(np.arange(n_waves) + 0.5) * 364 / n_waves for n_waves in (6, 7, 8)]
    curves = [
        200 * np.exp(-0.5 * ((np.arange(364) - days[:, None]) / 9) ** 2).sum(axis=0)
        for days in true_peaks
    ]
    waves = values(
        gaussian_waves(
            make_panel(spark, *np.random.default_rng(0).poisson(curves).tolist())
        )
    )
    assert [(peak - FIRST_DAY).days for _, _, peak, *_ in waves] == pytest.approx(
        np.concatenate(true_peaks), abs=2
    )
    assert min(wave[-1] for wave in waves) > 0.98


def test_waves_explain_most_variation_in_high_volume_series(spark, sample_tables):
    waves_pdf = models.decompose_waves(spark, sample_tables).toPandas()
    assert np.isfinite(
        waves_pdf[["peak_height", "width_days", "size", "explained"]]
    ).all(axis=None)
    assert waves_pdf.groupby("level").explained.median().min() > 0.8
    curves_pdf = (
        waves_pdf.fillna("")
        .groupby(["state", "county"])
        .agg({"size": "sum", "explained": "min"})
    )
    assert curves_pdf[curves_pdf["size"] > 1000].explained.min() > 0.5


@pytest.mark.parametrize("learn_until", [date(2020, 9, 16), date(2021, 1, 17)])
def test_forecasts_beat_recent_mean_baseline_without_data_leakage(
    spark, sample_tables, tmp_path, learn_until
):
    baseline_sql = f"""
        WITH {JURISDICTION_SUMS}
        SELECT state, county, date, daily_new,
               greatest(avg(daily_new) FILTER (date <= '{learn_until}') OVER (PARTITION BY state, county), 0) AS mean
        FROM sums
        WHERE metric = 'cases' AND level = 'county' AND date - DATE '{learn_until}' BETWEEN -13 AND 14
        QUALIFY date > '{learn_until}'"""
    forecasts_df = models.forecast_new_cases(spark, sample_tables, learn_until)
    daily_pdf = forecasts_df.toPandas().merge(
        frame(sample_tables, baseline_sql), how="outer"
    )
    assert (daily_pdf.actual == daily_pdf.daily_new).all() and (
        daily_pdf.forecast >= 0
    ).all()
    assert (daily_pdf.forecast - daily_pdf.actual).abs().sum() < 0.95 * (
        daily_pdf["mean"] - daily_pdf.actual
    ).abs().sum()

    perturbed_tables = copy_with_perturbed_totals(
        sample_tables, tmp_path, cases=learn_until + timedelta(days=1)
    )
    rerun_df = models.forecast_new_cases(spark, perturbed_tables, learn_until)
    assert values(rerun_df.drop("actual")) == values(forecasts_df.drop("actual"))


def test_forecasts_learn_trend_persistence_and_weekday_seasonality(spark):
    def forecast_next_week(increments):
        panel = (
            make_panel(spark, increments)
            .with_column("state", lit("A"))
            .with_column("county", lit("B"))
        )
        return [
            value
            for _, value in values(
                forecast_increments(panel, panel.days[-1], 7), "date", "forecast"
            )
        ]

    growth_series = [round(1000 * 1.03**day) for day in range(147)]
    assert forecast_next_week(growth_series[:140]) == pytest.approx(
        growth_series[140:], rel=0.02
    )
    mondays_only = [700, 0, 0, 0, 0, 0, 0]
    reporting_gap = [0] * 70
    monday, *other_days = forecast_next_week(
        mondays_only * 10 + reporting_gap + [3] * 14
    )
    assert monday > 15 > 1 > max(other_days)


def test_forecast_parameter_search_does_not_shuffle_counties(spark, monkeypatch):
    plans = []
    original_forecasts = forecasting._forecasts

    def capture_plan(*args):
        df = original_forecasts(*args)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(forecasting, "_forecasts", capture_plan)
    panel = (
        make_panel(spark, [5] * 42)
        .with_column("state", lit("A"))
        .with_column("county", lit("B"))
    )
    assert values(
        forecast_increments(panel, panel.days[-1], 7), "forecast"
    ) == pytest.approx([5] * 7, abs=0.01)
    assert len(plans) > 1
    assert not any(
        "Exchange" in plan.replace("BroadcastExchange", "") for plan in plans
    )


def test_death_predictions_beat_historical_mean_without_target_leakage(
    spark, sample_tables, tmp_path
):
    baseline_sql = f"""
        WITH {JURISDICTION_SUMS},
        weeks AS (
            SELECT state, date_trunc('week', date)::DATE AS week_start, sum(daily_new)::BIGINT AS deaths
            FROM sums WHERE metric = 'deaths' AND level = 'state' GROUP BY ALL
        )
        SELECT *, avg(deaths) FILTER (week_start < '2020-11-30') OVER (PARTITION BY state) AS mean
        FROM weeks QUALIFY week_start >= '2020-11-30'"""
    predictions_df = models.predict_deaths_from_cases(spark, sample_tables)
    weekly_pdf = predictions_df.toPandas().merge(
        frame(sample_tables, baseline_sql), how="outer"
    )
    assert (weekly_pdf.actual == weekly_pdf.deaths).all() and (
        weekly_pdf.predicted >= 0
    ).all()
    assert (weekly_pdf.predicted - weekly_pdf.actual).abs().sum() < 0.5 * (
        weekly_pdf["mean"] - weekly_pdf.actual
    ).abs().sum()

    perturbed_tables = copy_with_perturbed_totals(
        sample_tables, tmp_path, cases=date(2021, 1, 25), deaths=date(2020, 11, 30)
    )
    rerun_df = models.predict_deaths_from_cases(spark, perturbed_tables)
    assert values(rerun_df.drop("actual")) == values(predictions_df.drop("actual"))


def best_k_means_cost(points, clusters, runs):
    costs = []
    for seed in range(runs):
        centroids = np.random.default_rng(seed).choice(points, clusters, replace=False)
        for _ in range(100):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_curve_clustering_is_near_reference_k_means_cost_and_deterministic(
    spark, sample_tables, tmp_path
):
    monthly_cases_sql = f"""
        WITH {CELLS}, {STEPS}
        SELECT state, county, date_trunc('month', date) AS month, sum(greatest(increment, 0))::BIGINT AS cases
        FROM steps WHERE metric = 'cases' AND state IS NOT NULL AND county IS NOT NULL GROUP BY ALL"""
    cases_pdf = frame(sample_tables, monthly_cases_sql).pivot(
        index=["state", "county"], columns="month", values="cases"
    )
    cases_pdf = cases_pdf[cases_pdf.sum(axis=1) >= 100]
    shapes_pdf = cases_pdf.div(cases_pdf.sum(axis=1), axis=0)
    result_df = models.cluster_county_curves(spark, sample_tables)
    clusters_pdf = result_df.toPandas().set_index(["state", "county"]).sort_index()

    assert clusters_pdf.total.to_dict() == cases_pdf.sum(axis=1).to_dict()
    centroid_offsets = shapes_pdf - shapes_pdf.groupby(clusters_pdf.cluster).transform(
        "mean"
    )
    assert clusters_pdf.distance.to_numpy() == pytest.approx(
        np.linalg.norm(centroid_offsets, axis=1)
    )
    assert (clusters_pdf.distance**2).sum() <= 1.1 * best_k_means_cost(
        shapes_pdf.to_numpy(), clusters=4, runs=10
    )
    rerun_df = models.cluster_county_curves(
        spark, copy_with_perturbed_totals(sample_tables, tmp_path, cases=date.max)
    )
    assert values(rerun_df.drop("distance")) == values(result_df.drop("distance"))


@pytest.mark.parametrize("count", [0, 3])
def test_clustering_handles_fewer_points_than_clusters(spark, count):
    df = spark.createDataFrame(
        [(uid, [0.5, 0.5]) for uid in range(count)], "uid bigint, shape array<double>"
    )
    assert (
        values(cluster_shapes(df, ["uid"], clusters=4), "cluster", "distance")
        == [(0, 0.0)] * count
    )


def test_increment_percentiles_match_nearest_rank_method(spark, odd_tables):
    sorted_changes_sql = f"""
        WITH {CELLS}, {STEPS}
        SELECT metric, date, list(change ORDER BY change) FROM steps
        WHERE change IS NOT NULL AND date > '2020-01-27' GROUP BY ALL ORDER BY ALL"""
    expected = [
        (
            metric,
            day,
            len(changes),
            *(
                changes[(percentile * len(changes) - 1) // 100]
                for percentile in (50, 90, 99)
            ),
        )
        for metric, day, changes in frame(odd_tables, sorted_changes_sql).itertuples(
            index=False
        )
    ]
    assert values(approx_increment_quantiles(spark, odd_tables)) == expected


def test_legend_breaks_are_observed_rates_near_exact_deciles(spark, odd_tables):
    reports_pdf = frame(
        odd_tables,
        f"WITH {STATE_FEED} SELECT incident_rate, case_fatality_ratio FROM state_feed",
    )
    rates = {
        "incidence": reports_pdf.incident_rate,
        "mortality": reports_pdf.case_fatality_ratio,
    }
    breaks = values(approx_rate_legend_breaks(spark, odd_tables))
    assert [row[:2] for row in breaks] == [
        (metric, decile) for metric in rates for decile in range(1, 10)
    ]
    for metric, decile, n_values, upper_bound in breaks:
        sorted_rates = np.sort(rates[metric][rates[metric] > 0])
        ranks = np.flatnonzero(sorted_rates == upper_bound) + 1
        assert n_values == len(sorted_rates)
        assert np.abs(ranks - n_values * decile / 10).min() <= 0.001 * n_values + 1


def test_approx_place_counts_are_close_to_exact_counts(spark, odd_tables):
    exact_counts_sql = f"""
        WITH {WORLD_FEED}
        SELECT period, start, count(*), count(DISTINCT place)
        FROM (
            SELECT unnest(['day', 'week', 'all']) AS period, (country_region, province_state, admin2) AS place,
                   unnest([add_date, date_trunc('week', add_date)::DATE, NULL]) AS start
            FROM world_feed WHERE country_region IS NOT NULL
        )
        GROUP BY ALL ORDER BY ALL"""
    expected = frame(odd_tables, exact_counts_sql).itertuples(index=False)
    for approx_row, exact_row in zip(
        values(approx_reporting_places(spark, odd_tables)), expected, strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] == pytest.approx(exact_row[3], rel=0.03)


def test_high_cardinality_place_estimate_ignores_duplicates_and_row_order(
    spark, tmp_path
):
    reports = [world_report(4, "A", admin2=str(place_id)) for place_id in range(70_000)]
    baseline = values(
        approx_reporting_places(
            spark, add_table_file(tmp_path, "world_reports", reports)
        ),
        "n_places",
    )
    with_duplicates = values(
        approx_reporting_places(
            spark, add_table_file(tmp_path, "world_reports", reports[::-2])
        ),
        "n_places",
    )
    assert baseline == with_duplicates == pytest.approx([70_000] * 3, rel=0.03)
