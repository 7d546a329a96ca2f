"""Split large JSON objects on their array elements, so that no task has to load a whole file.

Files are read as fragments delimited by opening braces, which Spark can find in any input split. Three prefix sums
then determine whether a fragment starts inside a string, its nesting depth, and the element it belongs to. The sums
use only a few numeric columns per fragment; the text is joined back at the end.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from tallyframe.workspace import materialize, stored

RUN_MEMBER = "tallyframe_run"

_SPLIT_KEYS = ["file_id", "split_start"]
# Nesting depth inside an array element: root object > array > element object.
_ELEMENT_DEPTH = 3
_ESCAPE_PATTERN = r"(?s)\\."
_STRING_PATTERN = r'"[^"]*+(?:"|\z)'
_OBJECT_SEPARATOR_PATTERN = r"\}\s*+,\s*+\z"


def read_fragments(spark: SparkSession, path: str, over_bytes: int = 0) -> DataFrame:
    """Read the UTF-8 files at `path` that are larger than `over_bytes` as `text` fragments split on opening braces."""
    raw_df = spark.read.text(path, lineSep="{").where(
        col("_metadata.file_size") > over_bytes
    )
    return raw_df.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("piece_id"),
        col("value").alias("text"),
    )


@stored
def detach_elements(pieces: DataFrame) -> DataFrame:
    """Reassemble the output of `read_fragments` into small JSON objects, with columns `file_id`, `run` and `text`.

    An object in a top-level array is extracted to its own row if another object follows it; consecutive objects share
    a `run`. The remainder of the file becomes one more row, with a null `run`. In that row, each run is replaced by a
    placeholder object holding the run number under `RUN_MEMBER`, which identifies the source array. The input is not
    validated: a malformed file produces a malformed row.
    """
    pieces = materialize(pieces)
    sorted_fragments = sort_array(
        collect_list(struct("split_start", "piece_id", "text"))
    )
    grouped = (
        pieces.hint("merge")
        .join(_locate_fragments(pieces), "piece_id")
        .groupBy("file_id", "run", "part")
    )
    assembled_df = grouped.agg(
        array_join(sorted_fragments["text"], "{").alias("text"),
        bool_or("detaches").alias("detaches"),
    )
    text = when(col("part") == 0, col("text")).otherwise(concat(lit("{"), "text"))
    parts_df = materialize(assembled_df.withColumn("text", text))

    detached_df = parts_df.where("detaches")
    placeholder = format_string(f'{{"{RUN_MEMBER}":%d}},', "run")
    placeholders_df = (
        detached_df.groupBy("file_id", "run")
        .agg(F.min("part").alias("part"))
        .withColumn("text", placeholder)
    )
    remainder_df = (
        parts_df.where(~col("detaches"))
        .select(placeholders_df.columns)
        .union(placeholders_df)
    )
    remainder_text = array_join(
        sort_array(collect_list(struct("part", "text")))["text"], ""
    ).alias("text")
    elements_df = detached_df.select(
        "file_id",
        "run",
        regexp_replace("text", _OBJECT_SEPARATOR_PATTERN, "}").alias("text"),
    )
    return elements_df.unionByName(
        remainder_df.groupBy("file_id").agg(remainder_text), allowMissingColumns=True
    )


def _locate_fragments(fragments_df: DataFrame) -> DataFrame:
    """Assign each fragment a `part`, which extends to the start of the next element, and a `run`.

    `detaches` flags the last fragment of each element to extract.
    """
    text_without_escapes = concat(regexp_replace("text", _ESCAPE_PATTERN, ""), lit("{"))
    stats_df = fragments_df.withColumn("plain", text_without_escapes).select(
        *_SPLIT_KEYS,
        "piece_id",
        _count_occurrences(col("plain"), '"').alias("quotes"),
        _depth_change(col("plain")).alias("from_outside"),
        _depth_change(concat(lit('"'), "plain")).alias("from_inside"),
        col("text").rlike(_OBJECT_SEPARATOR_PATTERN).alias("ends_object"),
    )
    quote_counts_df = _with_prefix_sums(
        materialize(stats_df), {"quotes_before": col("quotes")}
    )
    depth_delta = when(col("quotes_before") % 2 == 0, col("from_outside")).otherwise(
        col("from_inside")
    )
    depths_df = _with_prefix_sums(quote_counts_df, {"depth": depth_delta})
    ends_outside_string = (col("quotes_before") + col("quotes")) % 2 == 0
    ends_part = ends_outside_string & (col("depth") + depth_delta == _ELEMENT_DEPTH)
    ends_run = ends_part & ~col("ends_object")
    numbered_df = _with_prefix_sums(
        depths_df, {"part": ends_part.cast("int"), "run": ends_run.cast("int")}
    )
    return numbered_df.select(
        "piece_id", "part", "run", (ends_part & ~ends_run).alias("detaches")
    )


def _with_prefix_sums(
    fragments_df: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum of each value per file. The file-level window sees only one total per split."""
    split_totals_df = fragments_df.groupBy(_SPLIT_KEYS).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    file_window = Window.partitionBy("file_id").orderBy("split_start")
    offsets_df = split_totals_df.withColumns(
        {name: F.sum(name).over(file_window) - col(name) for name in values}
    )
    split_window = Window.partitionBy(_SPLIT_KEYS).orderBy("piece_id")
    prefix_sums = {
        name: col(name) + F.sum(value).over(split_window) - value
        for name, value in values.items()
    }
    return materialize(
        fragments_df.join(offsets_df, _SPLIT_KEYS).withColumns(prefix_sums)
    )


def _depth_change(text: Column) -> Column:
    """Return the net change in nesting depth, assuming `text` starts outside a string and has no escape sequences."""
    text_without_strings = regexp_replace(text, _STRING_PATTERN, "")
    return _count_occurrences(text_without_strings, "{[") - _count_occurrences(
        text_without_strings, "}]"
    )


def _count_occurrences(text: Column, characters: str) -> Column:
    return sum(
        octet_length(text) - octet_length(replace(text, lit(character)))
        for character in characters
    )
