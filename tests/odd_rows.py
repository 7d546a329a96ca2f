"""Edge-case rows to append to the input tables. All rows, including malformed ones, are synthetic test data."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import add_table_file, ring_rows, square, state_report, world_report

LONG_NAME = 'Ünïon/of "Many", Districts ' * 45

_FILE_NAMES = [
    "02-30-2021.csv",
    "1-2-2021.csv",
    "01-02-2021.csv\n",
    "01-02-2021.CSV",
    "x01-02-2021.csv",
    "",
]
_TIMES = [
    "2021-02-30",
    "2021-01-01 25:00:00",
    "2021-1-1",
    " 2021-01-01",
    "2021-01-01 05:30",
    "2021-03-14 02:30:00",
    "",
]
_COUNTRIES = [
    "",
    " padded ",
    'a "quoted", name',
    "back\\slash",
    "two\nlines",
    "null",
    "#hash",
]


def _make_place_rows(date_columns: list[str], metric: str) -> list[dict]:
    def make_row(state, county, total_fn, **extra_fields):
        return {
            "province_state": state,
            "admin2": county,
            **{column: total_fn(n) for n, column in enumerate(date_columns)},
            **extra_fields,
        }

    rows = [
        make_row("", "", lambda n: 3 * n, population=10),
        make_row("US", "US", lambda n: n * n, population=0),
        make_row(LONG_NAME, LONG_NAME, lambda n: 100 + n // 9 * 40),
        make_row("Twin", "Same", lambda n: n, population=-5, lat=10.5, long_=-100.5),
        make_row(
            "Twin",
            "Same",
            lambda n: None if n % 3 == 0 else 2 * n,
            population=50,
            lat=10.5,
            long_=-99.5,
        ),
        make_row("twin", "Same ", lambda n: 10**9 * n, lat=0.0, long_=-99.5),
        make_row("Twin", "Blank", lambda n: None, population=7),
        make_row("Twin", "Falling", lambda n: 150 - n, population=7),
        make_row("Twin", None, lambda n: 5 * n),
        make_row(None, "Stray", lambda n: 7 * n),
        make_row(None, None, lambda n: n),
        make_row(f"Only {metric}", "Lone", lambda n: n // 2),
    ]
    return [{"uid": -index, **row} for index, row in enumerate(rows)]


def _state_history_row(state, fips, incident_rate, mortality_rate, day=15):
    rates = {"incident_rate": incident_rate, "mortality_rate": mortality_rate}
    return {
        "province_state": state,
        "fips": fips,
        "add_date": date(2020, 11, day),
        **rates,
    }


def _file_listing_row(file_id, feed, file_name, header):
    published_at = datetime(2021, 1, 29)
    return {
        "file_id": file_id,
        "feed": feed,
        "file_name": file_name,
        "header_line": header,
        "published_at": published_at,
    }


_RAW_LINES = {
    -1: [
        'US,"12",1e2,A',
        'US,"",,""',
        "US,1.50,1,B",
        "US,1,north,C",
        " US,-0.0,.5, D ",
        "US,1,2,E,",
        "   ",
        "",
    ],
    -2: [
        '"a ""b"", c",4',
        'half"quote,5',
        '"open,6',
        "X,",
        "X,7.0",
        ",8",
        f'"{"long, " * 2000}",9',
    ],
    -3: ["a line under no header"],
    -4: ["1,Twin,Same,4,2", "1.5,Twin,Same,4,2", ",Twin,Blank,,", "3,Twin,Falling,x,1"],
    -5: ["a line of no listed file"],
}

_ROWS = {
    "state_reports": [
        *(state_report(2, file_name=name, confirmed=5) for name in _FILE_NAMES),
        *(
            state_report(3, "Clock", last_update=timestamp, confirmed=9, deaths=n)
            for n, timestamp in enumerate(_TIMES)
        ),
        state_report(
            31, "", fips=-1, confirmed=-4, incident_rate=-1e6, case_fatality_ratio=0.0
        ),
        state_report(31, None, incident_rate=3.0),
    ],
    "world_reports": [
        *(world_report(2, "Nowhere", file_name=name) for name in _FILE_NAMES),
        *(world_report(3, "Clock", last_update=timestamp) for timestamp in _TIMES),
        *(world_report(day, country, day) for country in _COUNTRIES for day in (4, 9)),
        world_report(5, "Swap", 1, province_state="a"),
        world_report(6, "Swap", 2, admin2="a"),
        world_report(5, "Silent", None, None, None),
    ],
    "state_history": [
        _state_history_row("Twin", -1, -1e6, None),
        _state_history_row("Twin", -1, None, None),
        _state_history_row(None, -2, 1e5, 0.0),
        _state_history_row("", None, 1.0, 1.0, day=1),
        _state_history_row("Old", -3, 2.0, None, day=2),
    ],
    "country_history": [
        {"country": name, "add_date": date(2020, 11, 10)}
        for name in ("", None, "Gone", "Gone")
    ],
    "state_dim": [
        {"name": "TWIN", "fips": -1},
        {"name": None, "fips": -1},
        {"name": "Éast", "fips": -2},
        {"name": None, "fips": -3},
        {"name": "Zero", "fips": 0},
        {"name": "Uncoded"},
    ],
    "outline_vertices": ring_rows(
        [
            ("twin", square(-101, 10)),
            ("éast", square(-100, 10)[::-1]),
            ("corner", square(-99, 11)),
            ("cover", square(-102.25, 9.25, 5)),
            ("dot", [(-90, 10)]),
            ("stick", [(-90, 10), (-89, 11), (-90, 10)]),
        ],
        first_order=-50,
    ),
    "report_files": [
        _file_listing_row(
            -1,
            "state",
            "03-01-2021.csv",
            "\ufeffcountry_region,Confirmed,LAT,Province_State",
        ),
        _file_listing_row(-2, "world", "03-01-2021.csv", "Country_Region,Confirmed"),
        _file_listing_row(-3, "world", "03-02-2021.csv", None),
        _file_listing_row(
            -4, "cases", "extra.csv", "UID,Province_State,Admin2,12/31/20,2/1/20"
        ),
    ],
    "report_lines": [
        {"line_id": 100 * file_id + index, "file_id": file_id, "line_text": text}
        for file_id, lines in _RAW_LINES.items()
        for index, text in enumerate(lines)
    ],
}


def copy_with_edge_case_rows(source_dir: Path, target_dir: Path) -> str:
    """Copy the tables from `source_dir` to `target_dir`, append the edge-case rows, and return `target_dir`."""
    for table_name in ("cases_wide", "deaths_wide", *_ROWS):
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        date_columns = [
            column for column in table.column_names if column.startswith("d_")
        ]
        rows = (
            _make_place_rows(date_columns, table_name.removesuffix("_wide"))
            if date_columns
            else _ROWS[table_name]
        )
        add_table_file(target_dir, table_name, table)
        add_table_file(target_dir, table_name, pa.Table.from_pylist(rows, table.schema))
    return str(target_dir)
