"""Tests for column expressions on hand-picked values. Malformed inputs are synthetic."""

import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyframe.days import parse_column_date, day_header
from tallyframe.functions.csv_text import csv_fields, real_number, whole_number
from tallyframe.functions.dates import days_after, header_date, parse_time, report_date
from tallyframe.functions.geo import project_albers, scale_position
from tallyframe.functions.labels import folder_name, format_total


def evaluate(spark, column_fn, inputs, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in inputs], f"value {data_type}"
    )
    return [row[0] for row in input_df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_report_date_requires_valid_date_and_exact_file_name_format(spark):
    invalid = [
        "02-29-2021.csv",
        "2-9-2020.csv",
        "02-29-2020.csv.bak",
        "02-29-2020.csv\n",
        "01-01-0000.csv",
        "",
        None,
    ]
    assert_maps(
        spark,
        report_date,
        {"02-29-2020.csv": date(2020, 2, 29), **dict.fromkeys(invalid)},
    )


def test_day_headers_parse_identically_in_spark_and_python(spark):
    expected = {
        "1/22/20": date(2020, 1, 22),
        "12/01/99": date(2099, 12, 1),
        "2/30/20": None,
        "1/2/2020": None,
    }
    assert_maps(spark, header_date, expected)
    assert {header: parse_column_date(header) for header in expected} == expected


@given(st.dates(date(2000, 1, 1), date(2099, 12, 31)))
def test_day_header_round_trips(day):
    assert parse_column_date(day_header(day)) == day


def test_parse_time_accepts_two_formats_without_time_zone(spark):
    dst_gap_case = {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)}
    invalid = [
        "0000-00-00 00:00:00",
        "2021-01-05T04:00:00",
        "2021-01-05 24:00:00",
        "1/5/21 4:00",
        "2021-01-05 ",
        None,
    ]
    expected = {
        "2021-01-05": datetime(2021, 1, 5),
        **dst_gap_case,
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, parse_time, expected)


def test_days_after_is_null_for_watermark_on_or_after_end_date(spark):
    end_date = date(2021, 1, 5)
    expected = {
        date(2021, 1, 3): [date(2021, 1, 4), end_date],
        end_date: None,
        date(2021, 1, 9): None,
        None: None,
    }
    assert_maps(
        spark, lambda watermark: days_after(watermark, lit(end_date)), expected, "date"
    )


def test_integer_parsing(spark):
    invalid = ["37.5", "1,204", "pending", " 1", "1e3", "+1", "9" * 20, ""]
    valid = {"12": 12, "-3": -3, "1001.0": 1001, "9007199254740993.0": 9007199254740993}
    assert_maps(spark, whole_number, {**valid, **dict.fromkeys(invalid)})


def test_float_parsing(spark):
    assert_maps(
        spark,
        real_number,
        {"-1.5": -1.5, "2e-3": 0.002, ".5": 0.5, "NaN": None, "1d": None, "1,2": None},
    )


@settings(max_examples=5)
@given(
    st.lists(
        st.lists(st.text(' ,"\\aé', max_size=6), min_size=2, max_size=5),
        min_size=40,
        max_size=40,
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert evaluate(spark, csv_fields, buffer.getvalue().splitlines()) == records


def test_csv_fields_parses_very_long_quoted_field(spark):
    field = 'a,"' * 20_000
    assert evaluate(spark, csv_fields, ['1,"' + field.replace('"', '""') + '",']) == [
        ["1", field, ""]
    ]


def test_format_total_adds_thousands_separators(spark):
    assert_maps(
        spark,
        format_total,
        {1234567: "1,234,567", -1000: "-1,000", 0: "0", None: "NA"},
        "bigint",
    )


def test_folder_names_are_short_path_safe_and_unique(spark):
    names = ["Évre", "èvre", "a/b", "a b", "A B", "", "..", "x" * 2000, "x" * 2001]
    folders = evaluate(spark, folder_name, names)
    assert len({folder.lower() for folder in folders}) == len(names)
    assert all(
        len(folder) < 100 and folder.isascii() and not set(folder) & set("/. ")
        for folder in folders
    )


@pytest.mark.parametrize(
    ("lon", "lat", "expected"),
    [
        (-96, 39, (0, -1.163020)),
        (-75, 40, (0.277766, -1.111375)),
        (-120, 45, (-0.292340, -1.017022)),
    ],
)
def test_albers_projection(spark, lon, lat, expected):
    projected = (
        spark.range(1)
        .select(*project_albers(lit(lon), lit(lat), lit(-96)).values())
        .first()
    )
    assert tuple(projected) == pytest.approx(expected, abs=1e-6)


def test_colour_scale_is_centred_on_midpoint(spark):
    expected = {6.0: 0.0, 10.0: 0.5, 12.0: 0.75, None: None}
    assert_maps(
        spark,
        lambda rate: scale_position(rate, lit(4.0), midpoint=10),
        expected,
        "double",
    )
    assert_maps(
        spark,
        lambda rate: scale_position(rate, lit(0.0)),
        {0.0: 0.5, None: None},
        "double",
    )
