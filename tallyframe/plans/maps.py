"""Incidence and mortality choropleth maps: state rates joined to state outlines and mapped to a colour scale."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    floor,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from tallyframe.days import monday_of
from tallyframe.functions.arrays import date_array, int_array
from tallyframe.functions.labels import map_labels
from tallyframe.functions.ratios import rate
from tallyframe.operators.feeds import (
    filter_domestic,
    list_report_dates,
    select_reported_rates,
)
from tallyframe.operators.ordering import with_ranks
from tallyframe.operators.rates import (
    RATE_COLUMNS,
    with_scale_position,
    latest_snapshot,
    latest_rates_by_region,
    project,
    region_rates,
    state_names,
    with_state_names,
)
from tallyframe.operators.relational import scalar_aggregate, sum_or_zero
from tallyframe.parallel import run_concurrently
from tallyframe.plans.defaults import DISEASE
from tallyframe.sources.data_sets import publish
from tallyframe.sources.tables import read_panel, read_places, read_table
from tallyframe.workspace import materialize, new_temp_path, temporary_copy

_DECILE_ACCURACY = 2000
_MAP_TABLES = ("state_history", "state_dim", "outline_vertices")


class Maps(NamedTuple):
    """Published data for both maps: the coloured `vertices`, and one row of `labels` per map."""

    vertices: DataFrame
    labels: DataFrame


def latest_state_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest snapshot's incidence and mortality for states in `state_dim`, each ranked ascending."""
    latest = latest_snapshot(read_table(spark, tables, "state_history"))
    enriched = with_state_names(latest, read_table(spark, tables, "state_dim"))
    rates = materialize(
        enriched.select("abbr", "name", "fips", "region", *RATE_COLUMNS.values())
    )
    return with_ranks(
        rates, {"incident_rate": "incident_rank", "mortality_rate": "mortality_rank"}
    )


def rate_map_data(
    spark: SparkSession, tables: str, output: str | None = None, disease: str = DISEASE
) -> DataFrame:
    """Return the projected outline vertices with their state's latest rate and colour, written to `output/maps`."""
    inputs = (read_table(spark, tables, name) for name in _MAP_TABLES)
    return publish_maps(
        *inputs, output or new_temp_path(spark, "maps"), disease
    ).vertices


def rate_map_labels(
    spark: SparkSession, tables: str, output: str | None = None, disease: str = DISEASE
) -> DataFrame:
    """Return each map's titles, file name, date and legend range, written to `map_labels` beside `maps` in `output`.

    The legend spans the minimum to the maximum rate of the `n_rated` outlined regions with a non-null rate.
    """
    inputs = (read_table(spark, tables, name) for name in _MAP_TABLES)
    return publish_maps(*inputs, output or new_temp_path(spark, "maps"), disease).labels


def publish_maps(
    history: DataFrame,
    states: DataFrame,
    vertices: DataFrame,
    output: str,
    disease: str = DISEASE,
) -> Maps:
    """Write the map vertices to `output/maps` and the labels to `output/map_labels`, both partitioned by metric."""
    spark = history.sparkSession
    with temporary_copy(
        spark, latest_rates_by_region(history, states, vertices)
    ) as rates:
        map_vertices = with_scale_position(
            project(vertices).join(rates, "region", "left"), shown=rates
        )
        datasets = {
            "maps": map_vertices[
                "metric",
                "region",
                "polygon_id",
                "vertex_order",
                "x",
                "y",
                "rate",
                "scale_position",
            ],
            "map_labels": _build_map_labels(rates, history, disease),
        }
        return Maps(
            *run_concurrently(
                spark,
                lambda name: publish(datasets[name], output, name, "metric"),
                list(datasets),
            )
        )


def _build_map_labels(rates: DataFrame, history: DataFrame, disease: str) -> DataFrame:
    label_structs = [
        struct(
            lit(metric).alias("metric"),
            struct(
                *(
                    lit(text).alias(name)
                    for name, text in map_labels(metric, disease).items()
                )
            ).alias("texts"),
            count("*").alias("n_regions"),
            count(column).alias("n_rated"),
            F.min(column).alias("legend_low"),
            F.max(column).alias("legend_high"),
        )
        for metric, column in RATE_COLUMNS.items()
    ]
    labels = rates.agg(array(*label_structs).alias("maps")).select(inline("maps"))
    map_date = scalar_aggregate(history, F.max("add_date")).alias("map_date")
    return labels.select(
        "metric",
        "texts.*",
        map_date,
        "n_regions",
        "n_rated",
        "legend_low",
        "legend_high",
    )


def incidence_map_tiles(
    spark: SparkSession, tables: str, output: str | None = None, finest_zoom: int = 6
) -> DataFrame:
    """Compute weekly new cases per 100,000 people on a square tile grid, to map areas without outlines.

    Each even zoom level up to `finest_zoom` has `2 ** zoom` tiles per degree. All places with valid coordinates are
    included, regardless of their names; (0, 0) is treated as missing. Tiles are written to `output/map_tiles`,
    partitioned by zoom.
    """
    lon, lat = col("long_"), col("lat")
    has_valid_coords = (
        lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    )
    weekly = (
        read_panel(spark, tables, "cases")
        .where(has_valid_coords)
        .changes()
        .per_period(monday_of)
    )
    populations = read_places(spark, tables, "deaths").select("uid", "population")
    places = weekly.transform(
        lambda df: df.select("uid", lon, lat, "series").join(populations, "uid", "left")
    )
    places_by_zoom = places.with_column(
        "zoom", explode(int_array(range(0, finest_zoom + 1, 2)))
    )
    tile_x, tile_y = (
        floor(degrees * F.pow(lit(2), "zoom")).cast("int") for degrees in (lon, lat)
    )
    group_keys = [
        "zoom",
        tile_x.alias("tile_x"),
        tile_y.alias("tile_y"),
        col("date").alias("week_start"),
    ]
    aggs = (
        count("*").alias("n_places"),
        sum_or_zero("population"),
        sum_or_zero("new_cases"),
    )
    tiles = places_by_zoom.rows("new_cases").groupBy(*group_keys).agg(*aggs)
    tile_rates = tiles.withColumn("rate", rate("new_cases", 100_000, "population"))
    return publish(
        tile_rates, output or new_temp_path(spark, "maps"), "map_tiles", "zoom"
    )


def rate_map_frames(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build time series map frames: each outlined state's rate and colour per report date, on one scale per metric.

    Frames are written to `output/map_frames`, partitioned by metric and date.
    """
    reports = read_table(spark, tables, "state_reports")
    regions = read_table(spark, tables, "outline_vertices").select("region").distinct()
    daily_rates = region_rates(
        select_reported_rates(reports),
        read_table(spark, tables, "state_dim"),
        "add_date",
    )
    rates = materialize(
        daily_rates.withColumnRenamed("add_date", "date").join(
            regions, "region", "left_semi"
        )
    )
    date_spine = regions.withColumn(
        "date", explode(date_array(list_report_dates(filter_domestic(reports))))
    )
    frames = with_scale_position(
        date_spine.join(rates, ["region", "date"], "left").hint("rebalance", "date"),
        shown=rates,
    )
    columns = ["metric", "date", "region", "rate", "scale_position"]
    return publish(
        frames.select(columns),
        output or new_temp_path(spark, "maps"),
        "map_frames",
        "metric",
        "date",
    )


def last_known_state_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the most recent valid rates and their age in days for each state in `state_dim`.

    This lets a map show states missing from the latest snapshot. Missing rates are stored as 0, so only rows with
    positive incidence are valid.
    """
    history = read_table(spark, tables, "state_history")
    latest = F.max(struct(col("add_date").alias("rate_date"), *RATE_COLUMNS.values()))
    valid_rates = (
        history.where(col("incident_rate") > 0)
        .groupBy("fips")
        .agg(latest.alias("newest"))
    )
    state_rates = state_names(read_table(spark, tables, "state_dim")).join(
        valid_rates, "fips", "left"
    )
    days_stale = datediff(
        scalar_aggregate(history, F.max("add_date")), "newest.rate_date"
    )
    return state_rates.select(
        "fips", "name", "newest.*", days_stale.alias("days_stale")
    )


def approx_rate_legend_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate deciles of positive state rates across all days, for use as equal-frequency legend breaks."""
    reported = select_reported_rates(read_table(spark, tables, "state_reports"))
    by_metric = reported.select(
        *(col(column).alias(metric) for metric, column in RATE_COLUMNS.items())
    )
    rates = by_metric.unpivot([], list(RATE_COLUMNS), "metric", "rate").where(
        col("rate") > 0
    )
    breaks = percentile_approx(
        "rate", [decile / 10 for decile in range(1, 10)], _DECILE_ACCURACY
    )
    return (
        rates.groupBy("metric")
        .agg(count("*").alias("n_values"), breaks.alias("breaks"))
        .select(
            "metric", "n_values", posexplode("breaks").alias("index", "upper_bound")
        )
        .select("metric", (col("index") + 1).alias("decile"), "n_values", "upper_bound")
    )
