"""Raw CSV parsing: each line is parsed against its own file's header, and malformed lines are returned separately."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    bool_or,
    coalesce,
    col,
    explode,
    explode_outer,
    get,
    least,
    lit,
    lower,
    md5,
    min_by,
    nullif,
    regexp_extract,
    size,
    struct,
    transform,
    trim,
    try_url_decode,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, StructField, StructType

from tallyframe.functions.arrays import date_array, let
from tallyframe.functions.csv_text import (
    csv_fields,
    ends_in_quotes,
    real_number,
    whole_number,
    strip_bom,
    strip_line_ending,
)
from tallyframe.functions.dates import header_date, report_date
from tallyframe.operators.panel import (
    PLACE_NAMES,
    Panel,
    WideLayout,
    descriptive_columns,
)
from tallyframe.parallel import spread_small_scan
from tallyframe.schemas import HEADER_ALIASES, DOUBLE, STRING, LONG
from tallyframe.sources import remote
from tallyframe.sources.csv_records import merge_multiline_records, numbered_lines
from tallyframe.sources.tables import read_table
from tallyframe.sources.url_lines import RANGE_BYTES, read_url_lines
from tallyframe.workspace import materialize

_VALIDATION_COLUMNS = ("reason", "bad_column", "line_text")

# Parsing a line costs far more than shuffling it, so repartition unless every core already has several splits.
_SPLITS_PER_CORE = 2

# Maps each data type to two array columns: the names of the columns of that type, and a line's values for them.
_ARRAY_COLUMNS_BY_TYPE = {
    STRING: ("names", "fields"),
    LONG: ("whole_names", "wholes"),
    DOUBLE: ("real_names", "reals"),
}


@dataclass(frozen=True)
class RawCsv:
    """CSV files represented as two DataFrames, so that a file of any size can be processed in parallel.

    `files` has `file_id`, `feed`, `file_name` and `header_line`. `lines` has `line_id`, `file_id` and `line_text`
    for every line after the header, and for the header itself if `with_headers` is set. Each line is a full record,
    terminated by an unquoted LF, CRLF or CR. Quoted line breaks are preserved. Files are split only at line feeds.
    """

    files: DataFrame
    lines: DataFrame
    with_headers: bool = False

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_path: str) -> RawCsv:
        """Read CSV files from the `report_files` and `report_lines` tables."""
        lines = spread_small_scan(
            read_table(spark, tables_path, "report_lines"), _SPLITS_PER_CORE
        )
        return cls(read_table(spark, tables_path, "report_files"), lines)

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: Sequence[str], feed: str) -> RawCsv:
        """Read a feed from `paths`, which may be files, directories or globs. Each file must start with a header."""
        lines = spark.read.text(list(paths), lineSep="\n").select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )
        # Rescanning the text at parse time is cheaper than materializing it. However, Spark may split the files
        # differently on each scan, so the lines are materialized if multiline records need merging.
        return cls._from_lines(numbered_lines(lines), feed)

    @classmethod
    def from_urls(
        cls,
        spark: SparkSession,
        urls: Sequence[str],
        feed: str,
        range_bytes: int = RANGE_BYTES,
        skip_absent: bool = False,
    ) -> RawCsv:
        """Read a feed from `urls`, fetching each file once in parallel byte ranges. See `read_url_lines`."""
        lines = materialize(
            numbered_lines(read_url_lines(spark, urls, range_bytes, skip_absent))
        )
        return cls._from_lines(lines, feed)

    @classmethod
    def from_sources(
        cls, spark: SparkSession, sources: Sequence[str], feed: str
    ) -> RawCsv:
        """Read a feed either from web URLs or from paths and URLs that Spark supports natively."""
        needs_download = any(
            urlsplit(source).scheme in remote.DOWNLOADED_SCHEMES for source in sources
        )
        return (cls.from_urls if needs_download else cls.from_paths)(
            spark, sources, feed
        )

    @classmethod
    def _from_lines(cls, lines: DataFrame, feed: str) -> RawCsv:
        text = col("line_text")
        split_start = col("split_start")
        header = min_by(text, when(split_start == 0, col("line_id"))).alias(
            "header_line"
        )
        files = materialize(
            lines.groupBy("file_id").agg(
                header, bool_or(ends_in_quotes(text)).alias("spans_lines")
            )
        )
        if not files.where("spans_lines").isEmpty():
            lines = merge_multiline_records(lines)
            if not files.where(ends_in_quotes(col("header_line"))).isEmpty():
                files = materialize(
                    lines.where(split_start == 0).groupBy("file_id").agg(header)
                )
        file_name = regexp_extract("file_id", r"\A[^?#]*/([^/?#]*)", 1)
        file_metadata = files.select(
            "file_id",
            lit(feed).alias("feed"),
            coalesce(
                try_url_decode(F.replace(file_name, lit("+"), lit("%2B"))), file_name
            ).alias("file_name"),
            strip_line_ending(col("header_line")).alias("header_line"),
        )
        records = lines.select(
            "line_id", "file_id", strip_line_ending(text).alias("line_text")
        )
        return cls(
            file_metadata,
            spread_small_scan(records, _SPLITS_PER_CORE),
            with_headers=True,
        )

    def of_feed(self, feed: str) -> RawCsv:
        """Filter to the files of the given feed."""
        return replace(self, files=self.files.where(col("feed") == feed))

    def day_files(self) -> RawCsv:
        """Filter to the files named after a report date."""
        return replace(
            self, files=self.files.where(report_date(col("file_name")).isNotNull())
        )

    def day_columns(self) -> DataFrame:
        """Return `file_id` and `date` for every date column in each file's header."""
        return (
            self._headed_files()
            .join(self._layout_days(), "layout")
            .select("file_id", "date")
        )

    def check(self, schema: StructType, day_cells: bool = False) -> DataFrame:
        """Validate every line after the header and return it with a rejection `reason`, which is null if valid.

        The reason is the first that applies of `blank`, `header` (a repeated header), `field_count` and `bad_count`.
        `bad_count` means that `bad_column` cannot be parsed as the numeric type declared in `schema`. If `day_cells`
        is set, date columns are also validated as integers.
        """
        validated = self._checked(self._number_layouts(schema, day_cells))
        return self._verdicts(
            materialize(validated) if self.with_headers else validated
        )

    def parse(self, schema: StructType) -> tuple[DataFrame, DataFrame]:
        """Return the accepted lines parsed with `schema`, and the rejected lines in the format of `check`.

        Fields are matched by name, case-insensitively. Missing columns and empty fields are null. Accepted rows also
        include `line_id`, `file_id`, `feed` and `file_name`.
        """
        return self._parse(self._number_layouts(schema, day_cells=False), schema)

    def parse_wide(self, schema: StructType) -> tuple[Panel, DataFrame]:
        """Like `parse`, but for files with any number of date columns, which are collected into each row's series."""
        panel, rejected = self._parse_series(schema)
        return panel.transform(lambda df: df.withColumnsRenamed(PLACE_NAMES)), rejected

    def parse_places(self, layout: WideLayout) -> tuple[Panel, DataFrame]:
        """Like `parse_wide`, but select only `state`, `county` and the series.

        Raises ValueError if a header name is neither a descriptive column in `layout` nor a date.
        """
        headers = self._layouts().select(explode("names").alias("name"))
        expected = [name.lower() for name in (*layout.descriptive, *layout.levels)]
        if unexpected := headers.where(
            header_date(col("name")).isNull() & ~col("name").isin(expected)
        ).first():
            raise ValueError(
                f"Column {unexpected.name!r} is neither descriptive nor a date."
            )
        panel, rejected = self._parse_series(
            StructType([StructField(name, STRING) for name in layout.names])
        )
        return (
            panel.transform(
                lambda df: df.select(*descriptive_columns(df, layout), "series")
            ),
            rejected,
        )

    def _parse_series(self, schema: StructType) -> tuple[Panel, DataFrame]:
        dates = sorted(
            row.date for row in self._layout_days().select("date").distinct().collect()
        )
        date_indexes = _indexes_of(
            date_array(dates), transform("whole_names", header_date)
        )
        layouts = self._number_layouts(schema, day_cells=True).withColumn(
            "day_slots", date_indexes
        )
        series = let(
            col("wholes"),
            lambda values: transform("day_slots", lambda index: get(values, index)),
        )
        accepted, rejected = self._parse(layouts, schema, series.alias("series"))
        return Panel(accepted, tuple(dates)), rejected

    def _headed_files(self) -> DataFrame:
        return self.files.dropna(subset="header_line").withColumn(
            "layout", md5("header_line")
        )

    def _layouts(self) -> DataFrame:
        """Return the distinct headers, so that header processing is not repeated for every file."""
        header = strip_bom(col("header_line")).alias("header")
        headers = self._headed_files().select("layout", header).distinct()
        return headers.withColumn(
            "names", transform(csv_fields(col("header")), _normalize_column_name)
        )

    def _layout_days(self) -> DataFrame:
        headers = self._layouts().select("layout", explode_outer("names").alias("name"))
        return headers.select("layout", header_date(col("name")).alias("date")).dropna()

    def _number_layouts(self, schema: StructType, day_cells: bool) -> DataFrame:
        """Return the layouts with the names and field indexes of their integer and double columns."""

        def has_type(data_type: DataType, column: Column) -> Column:
            return column["name"].isin(
                [field.name for field in schema if field.dataType == data_type]
            )

        def is_integer_column(column: Column) -> Column:
            return has_type(LONG, column) | (
                header_date(column["name"]).isNotNull() & day_cells
            )

        columns = transform(
            "names",
            lambda name, index: struct(name.alias("name"), index.alias("index")),
        )
        double_columns = F.filter(columns, lambda column: has_type(DOUBLE, column))
        integer_columns = F.filter(columns, is_integer_column)
        return self._layouts().withColumns(
            {
                "n_fields": size("names"),
                "whole_names": integer_columns["name"],
                "whole_fields": integer_columns["index"],
                "real_names": double_columns["name"],
                "real_fields": double_columns["index"],
            }
        )

    def _checked(self, layouts: DataFrame) -> DataFrame:
        """Return the lines with their `fields`, parsed numeric values (`wholes`, `reals`) and validation result."""

        def parse_numbers(indexes: str, parser: Callable[[Column], Column]) -> Column:
            return transform(indexes, lambda index: parser(get("fields", index)))

        def first_invalid_index(indexes: str, values: str) -> Column:
            def index_if_invalid(index: Column, value: Column) -> Column:
                return when(value.isNull() & (get("fields", index) != ""), index)

            return array_min(zip_with(indexes, values, index_if_invalid))

        text = col("line_text")
        first_bad = least(
            first_invalid_index("whole_fields", "wholes"),
            first_invalid_index("real_fields", "reals"),
        )
        reason = (
            when((text == col("header_line")) & self.with_headers, "header")
            .when(trim(text) == "", "blank")
            .when(text == col("header"), "header")
            .when(size("fields") != col("n_fields"), "field_count")
            .when(col("first_bad").isNotNull(), "bad_count")
        )
        bad_column = when(
            col("reason") == "bad_count", get(csv_fields(col("header")), "first_bad")
        )
        return (
            self.lines.join(self._headed_files(), "file_id")
            .join(layouts, "layout")
            .withColumn("fields", csv_fields(text))
            .withColumn("wholes", parse_numbers("whole_fields", whole_number))
            .withColumn("reals", parse_numbers("real_fields", real_number))
            .withColumn("first_bad", first_bad)
            .withColumn("reason", reason)
            .withColumn("bad_column", bad_column)
        )

    def _parse(
        self, layouts: DataFrame, schema: StructType, *extra_cols: Column
    ) -> tuple[DataFrame, DataFrame]:
        indexes = [
            _index_of(col(_ARRAY_COLUMNS_BY_TYPE[field.dataType][0]), lit(field.name))
            for field in schema
        ]
        df = self._checked(layouts.withColumn("slots", F.array(*indexes)))
        data_cols = [
            _field_value(field, get("slots", i)) for i, field in enumerate(schema)
        ]
        is_rejected = col("reason").isNotNull()
        error_cols = [
            "reason",
            "bad_column",
            when(is_rejected, col("line_text")).alias("line_text"),
        ]
        # Materialize once so that the accepted and rejected outputs do not each parse the full input.
        parsed = materialize(
            df.select(
                "line_id",
                "file_id",
                "feed",
                "file_name",
                *error_cols,
                *data_cols,
                *extra_cols,
            )
        )
        return parsed.where(~is_rejected).drop(*_VALIDATION_COLUMNS), self._verdicts(
            parsed.where(is_rejected)
        )

    def _verdicts(self, df: DataFrame) -> DataFrame:
        """Select the validation results, excluding each file's first header since it is not a duplicate."""
        if self.with_headers:
            headers = (
                df.where(col("reason") == "header")
                .groupBy("file_id")
                .agg(F.min("line_id").alias("line_id"))
            )
            df = df.join(headers, "line_id", "left_anti")
        return df.select("line_id", "feed", "file_name", *_VALIDATION_COLUMNS)


def _normalize_column_name(header: Column) -> Column:
    name = lower(header)
    for alias, canonical_name in HEADER_ALIASES.items():
        name = when(name == alias, canonical_name).otherwise(name)
    return name


def _field_value(field: StructField, index: Column) -> Column:
    value = get(_ARRAY_COLUMNS_BY_TYPE[field.dataType][1], index)
    return (nullif(value, lit("")) if field.dataType == STRING else value).alias(
        field.name
    )


def _index_of(array: Column, value: Column) -> Column:
    """Return the zero-based index of `value` in `array`, or -1 if it is not found."""
    return (array_position(array, value) - 1).cast("int")


def _indexes_of(values: Column, array: Column) -> Column:
    return let(
        array,
        lambda bound_array: transform(
            values, lambda value: _index_of(bound_array, value)
        ),
    )
