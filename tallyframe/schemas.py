"""Schema definitions for the feeds, history tables and lookup tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Descriptive columns of a wide table. All other columns must be date columns.
WIDE_PLACE = schema(
    uid=LONG,
    iso2=STRING,
    iso3=STRING,
    code3=LONG,
    fips=LONG,
    admin2=STRING,
    province_state=STRING,
    country_region=STRING,
    lat=DOUBLE,
    long_=DOUBLE,
    combined_key=STRING,
    population=LONG,
)

# Descriptive columns that hold place names.
WIDE_NAMES = schema(province_state=STRING, admin2=STRING)

# Columns of a daily report file in the state feed.
STATE_FILE = schema(
    province_state=STRING,
    country_region=STRING,
    last_update=STRING,
    lat=DOUBLE,
    long_=DOUBLE,
    confirmed=LONG,
    deaths=LONG,
    recovered=LONG,
    active=LONG,
    fips=LONG,
    incident_rate=DOUBLE,
    total_test_results=LONG,
    people_hospitalized=LONG,
    case_fatality_ratio=DOUBLE,
    uid=LONG,
    iso3=STRING,
    testing_rate=DOUBLE,
    hospitalization_rate=DOUBLE,
)

# A daily report's header may use the history table's name for a column instead.
HEADER_ALIASES = {"mortality_rate": "case_fatality_ratio"}

# Columns of a daily report file in the world feed that are used to compute country totals.
WORLD_FILE = schema(country_region=STRING, confirmed=LONG, deaths=LONG, recovered=LONG)

STATE_REPORTS = StructType([StructField("file_name", STRING), *STATE_FILE])

WORLD_REPORTS = schema(
    file_name=STRING,
    admin2=STRING,
    province_state=STRING,
    country_region=STRING,
    last_update=STRING,
    lat=DOUBLE,
    long_=DOUBLE,
    confirmed=LONG,
    deaths=LONG,
    recovered=LONG,
    active=LONG,
    combined_key=STRING,
)

STATE_HISTORY = schema(
    province_state=STRING,
    country_region=STRING,
    last_update=TIMESTAMP_NTZ,
    lat=DOUBLE,
    long_=DOUBLE,
    confirmed=LONG,
    deaths=LONG,
    recovered=LONG,
    active=LONG,
    fips=LONG,
    incident_rate=DOUBLE,
    total_test_results=LONG,
    people_hospitalized=LONG,
    mortality_rate=DOUBLE,
    uid=LONG,
    iso3=STRING,
    testing_rate=DOUBLE,
    hospitalization_rate=DOUBLE,
    add_date=DATE,
)

COUNTRY_HISTORY = schema(
    country=STRING,
    last_update=DATE,
    confirmed=LONG,
    deaths=LONG,
    recovered=LONG,
    add_date=DATE,
)

STATE_DIM = schema(abbr=STRING, name=STRING, fips=LONG)

OUTLINE_VERTICES = schema(
    vertex_order=LONG, region=STRING, polygon_id=LONG, lon=DOUBLE, lat=DOUBLE
)

REPORT_FILES = schema(
    file_id=LONG,
    feed=STRING,
    file_name=STRING,
    published_at=TIMESTAMP_NTZ,
    header_line=STRING,
)

REPORT_LINES = schema(line_id=LONG, file_id=LONG, line_text=STRING)

TABLES = {
    "state_reports": STATE_REPORTS,
    "world_reports": WORLD_REPORTS,
    "state_history": STATE_HISTORY,
    "country_history": COUNTRY_HISTORY,
    "state_dim": STATE_DIM,
    "outline_vertices": OUTLINE_VERTICES,
    "report_files": REPORT_FILES,
    "report_lines": REPORT_LINES,
    "archive_lines": REPORT_LINES,
}
