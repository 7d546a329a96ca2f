"""Read GeoJSON (RFC 7946) outlines into the vertex table used by the map jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyframe.functions.geo import region_key
from tallyframe.operators.ordering import with_rows_before
from tallyframe.sources.json_arrays import RUN_MEMBER, detach_elements, read_fragments
from tallyframe.workspace import materialize

MAX_WHOLE_FILE_BYTES = 32 << 20

# The nesting depth of coordinates depends on the geometry type, so they are initially read as a string.
_FEATURE_SCHEMA = (
    "properties map<string,string>, geometry struct<type string, coordinates string>"
)
_DOCUMENT_SCHEMA = f"features array<struct<{_FEATURE_SCHEMA}>>, {_FEATURE_SCHEMA}"
_RINGS_SCHEMA = "array<array<array<double>>>"
_FAILFAST_OPTIONS = {"mode": "FAILFAST"}
_RUN_SLICES = 256


def read_outlines(
    spark: SparkSession,
    path: str,
    name_property: str = "name",
    by_line: bool = False,
    holes: bool = True,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read Polygon and MultiPolygon features from a file, directory or glob, returning one row per ring vertex.

    Each row has the `outline_vertices` columns, the feature's original `name`, the `ring` number within the feature
    and the vertex's `position` in the ring (both 1-based). Altitudes and other geometry types are ignored. The map
    jobs treat every ring as land, so pass `holes=False` to exclude interior rings.

    Each file contains a FeatureCollection or a single Feature. Files up to `whole_file_bytes` are parsed by one task;
    larger files are split at feature boundaries, regardless of formatting. If `by_line` is set, each line is a separate
    document. Malformed JSON or an outline without `name_property` raises an error.
    """
    if by_line:
        features = _explode_features(
            spark.read.schema(_DOCUMENT_SCHEMA).options(**_FAILFAST_OPTIONS).json(path)
        )
    else:
        features = _read_features(spark, path, whole_file_bytes)
    name = try_element_at("properties", lit(name_property)).alias("name")
    exploded = features.select(
        name,
        posexplode_outer(_extract_rings(col("geometry"), holes)).alias(
            "ring", "points"
        ),
    )
    non_empty = exploded.withColumn("size", array_size("points")).where(col("size") > 0)
    rings = materialize(non_empty.withColumn("serial", monotonically_increasing_id()))
    if not rings.where(col("name").isNull()).isEmpty():
        raise ValueError(f"An outline in {path} lacks the property {name_property!r}.")

    offsets = with_rows_before(
        rings.drop("points"), [col("name"), col("ring"), col("serial")], col("size")
    )
    rings_with_offsets = (
        rings.select("serial", "points").hint("merge").join(offsets, "serial")
    )
    return rings_with_offsets.select(
        "*", posexplode("points").alias("index", "point")
    ).select(
        "name",
        (col("ring") + 1).alias("ring"),
        (col("index") + 1).alias("position"),
        region_key(col("name")).alias("region"),
        (col("rows_before") + 1).alias("polygon_id"),
        (col("rows_before") + 1 + col("index")).alias("vertex_order"),
        col("point")[0].alias("lon"),
        col("point")[1].alias("lat"),
    )


def _explode_features(documents: DataFrame) -> DataFrame:
    return documents.select(
        inline(coalesce("features", array(struct("properties", "geometry"))))
    )


def _read_features(spark: SparkSession, path: str, whole_file_bytes: int) -> DataFrame:
    documents = (
        spark.read.schema(_DOCUMENT_SCHEMA)
        .options(multiLine=True, **_FAILFAST_OPTIONS)
        .json(path)
    )
    small_file_features = _explode_features(
        documents.where(col("_metadata.file_size") <= whole_file_bytes)
    )
    fragments = read_fragments(spark, path, over_bytes=whole_file_bytes)
    return (
        small_file_features
        if fragments.isEmpty()
        else small_file_features.union(_parse_fragment_features(fragments))
    )


def _parse_fragment_features(fragments: DataFrame) -> DataFrame:
    """Parse the features still inline in each root object, plus those detached from its `features` array."""
    objects = detach_elements(fragments)
    run = col("run")
    root_objects = objects.where(run.isNull())
    run_ids = from_json(
        "text", f"features array<struct<{RUN_MEMBER} bigint>>", _FAILFAST_OPTIONS
    )["features"][RUN_MEMBER]
    runs = root_objects.select("file_id", explode(run_ids).alias("run")).dropna()
    # A single run may contain all of a file's features, so salt the join key to avoid skew.
    salted_runs = runs.withColumn(
        "slice", explode(sequence(lit(0), lit(_RUN_SLICES - 1)))
    )
    salted_objects = objects.where(run.isNotNull()).withColumn(
        "slice", pmod(F.hash("text"), _RUN_SLICES)
    )
    detached = salted_objects.join(
        salted_runs, ["file_id", "run", "slice"], "left_semi"
    )
    return _explode_features(_parse_json(root_objects, _DOCUMENT_SCHEMA)).union(
        _parse_json(detached, _FEATURE_SCHEMA)
    )


def _parse_json(objects: DataFrame, schema: str) -> DataFrame:
    return objects.select(inline(array(from_json("text", schema, _FAILFAST_OPTIONS))))


def _extract_rings(geometry: Column, holes: bool) -> Column:
    geom_type = geometry["type"]
    coordinates = geometry["coordinates"]
    polygon, multipolygon = (
        from_json(coordinates, schema, _FAILFAST_OPTIONS)
        for schema in (_RINGS_SCHEMA, f"array<{_RINGS_SCHEMA}>")
    )
    polygons = when(geom_type == "Polygon", array(polygon)).when(
        geom_type == "MultiPolygon", multipolygon
    )
    return flatten(
        polygons if holes else transform(polygons, lambda rings: F.slice(rings, 1, 1))
    )
