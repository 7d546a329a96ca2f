"""State outline jobs: import, areas, adjacency, hotspot clustering, simplification and point-in-polygon lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tallyframe.functions.geo import EARTH_RADIUS_KM, region_key
from tallyframe.operators.borders import Borders
from tallyframe.operators.components import connected_components
from tallyframe.operators.containment import containing_rings
from tallyframe.operators.ordering import exact_median
from tallyframe.operators.rates import latest_rates_by_region, project
from tallyframe.operators.rings import region_shapes
from tallyframe.operators.simplify import mark_kept
from tallyframe.sources.data_sets import publish
from tallyframe.sources.geojson import read_outlines
from tallyframe.sources.tables import read_places, read_table
from tallyframe.workspace import materialize, scratch_steps, stored


def import_outlines(
    spark: SparkSession,
    geojson: str,
    name_property: str,
    output: str,
    by_line: bool = False,
    holes: bool = True,
) -> DataFrame:
    """Import GeoJSON outlines into the `outline_vertices` table in `output` and return the written table.

    Set `output` to the input table directory to use these outlines in the map jobs. A rerun overwrites a previous
    import, but never a table from another source. See `read_outlines` for the columns and options.
    """
    with scratch_steps():
        return publish(
            read_outlines(spark, geojson, name_property, by_line, holes),
            output,
            "outline_vertices.parquet",
        )


def outline_areas_and_centres(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each region's area and centroid (its label position) in the equal-area projection."""
    shapes = region_shapes(project(read_table(spark, tables, "outline_vertices")))
    area = (col("area") * EARTH_RADIUS_KM**2).alias("area_km2")
    return shapes.select("region", "n_polygons", "n_vertices", area, "x", "y")


@stored
def locate_places_in_outlines(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each place as `own_state`, `other_state` or `outside` using a point-in-polygon test.

    Places with null coordinates, or the publisher's (0, 0) placeholder, get the status `no_coordinates`.
    """
    places = read_places(spark, tables, "cases").select(
        "uid", "state", col("long_").alias("lon"), "lat"
    )
    lon, lat = col("lon"), col("lat")
    has_coords = lon.isNotNull() & lat.isNotNull() & ((lon != 0) | (lat != 0))
    coord_cols = ["lon", "lat"]
    vertices = read_table(spark, tables, "outline_vertices")
    keyed_places = places.withColumn("region", region_key(col("state")))
    # Most places fall within their reported state, so only the unmatched ones are tested against all outlines.
    matched = (
        containing_rings(keyed_places.where(has_coords), vertices)
        .select(*coord_cols, "region")
        .distinct()
    )
    unmatched = (
        keyed_places.where(has_coords)
        .join(matched, [*coord_cols, "region"], "left_anti")
        .select(*coord_cols)
    )
    other_regions = (
        containing_rings(unmatched, vertices)
        .groupBy(*coord_cols)
        .agg(F.min("region").alias("first_region"))
    )
    own_regions = matched.withColumn("own_region", col("region"))
    joined = keyed_places.join(own_regions, [*coord_cols, "region"], "left").join(
        other_regions, coord_cols, "left"
    )
    status = (
        when(~has_coords, "no_coordinates")
        .when(col("own_region").isNotNull(), "own_state")
        .when(col("first_region").isNotNull(), "other_state")
        .otherwise("outside")
    )
    region = coalesce("own_region", "first_region")
    return joined.select("uid", "state", status.alias("status"), region.alias("region"))


@stored
def neighbour_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each outlined region's latest incidence rate and the mean rate of its adjacent regions."""
    vertices = read_table(spark, tables, "outline_vertices")
    return Borders.of(vertices).with_neighbour_mean(
        _latest_incidence(spark, tables, vertices), "rate"
    )


@stored
def hotspot_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Group adjacent regions whose latest incidence is at or above the median into connected components.

    Each cluster is named after its alphabetically first region.
    """
    vertices = read_table(spark, tables, "outline_vertices")
    rates = _latest_incidence(spark, tables, vertices)
    hotspots = materialize(rates.where(col("rate") >= exact_median(rates, "rate")))
    components = connected_components(
        Borders.of(vertices.join(hotspots, "region", "left_semi")).spanning_edges()
    )
    sizes = components.groupBy(col("root").alias("cluster")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = hotspots.join(
        components.withColumnRenamed("node", "region"), "region", "left"
    )
    clustered = members.withColumn("cluster", coalesce("root", "region")).join(
        sizes, "cluster", "left"
    )
    return clustered.select("region", "rate", "cluster", "cluster_size").fillna(
        {"cluster_size": 1}
    )


def simplify_outlines(
    spark: SparkSession, tables: str, tolerance: float = 0.01
) -> DataFrame:
    """Flag each outline vertex as retained or dropped by simplification, with `tolerance` relative to ring diagonal."""
    return mark_kept(read_table(spark, tables, "outline_vertices"), tolerance)


def _latest_incidence(
    spark: SparkSession, tables: str, vertices: DataFrame
) -> DataFrame:
    rates = latest_rates_by_region(
        read_table(spark, tables, "state_history"),
        read_table(spark, tables, "state_dim"),
        vertices,
    )
    return materialize(rates.select("region", col("incident_rate").alias("rate")))
