"""Reference SQL for the raw CSV jobs."""

from pyspark.sql.types import StructType

from tallyframe.plans.shared_sql import (
    COUNTRY_ROWS,
    FIELDS,
    REPORT_DATE,
    STATE_ROWS,
    raw_cells_cte,
)
from tallyframe.schemas import DOUBLE, STATE_FILE, STRING, LONG, WORLD_FILE

_VALUE_SQL_BY_TYPE = {
    STRING: "field",
    LONG: "whole",
    DOUBLE: "try_cast(field AS DOUBLE)",
}


def parsed_feed_cte(feed: str, schema: StructType) -> str:
    """Build the `<feed>_lines` CTE, which parses a feed's valid lines into typed rows with a report date."""
    select_list = ", ".join(
        f"max({_VALUE_SQL_BY_TYPE[c.dataType]}) FILTER (lower(name) = '{c.name}') AS {c.name}"
        for c in schema
    )
    cast_failed = " OR ".join(
        f"(lower(name) = '{c.name}' AND {_VALUE_SQL_BY_TYPE[c.dataType]} IS NULL)"
        for c in schema
    )
    return f"""{FIELDS},
{feed}_lines AS (
    SELECT file_name, {select_list}, {REPORT_DATE} AS add_date
    FROM fields
    WHERE feed = '{feed}' AND add_date IS NOT NULL
    GROUP BY line_id, file_name
    HAVING NOT bool_or(field IS NOT NULL AND ({cast_failed}))
)"""


LOAD_STATE_FROM_CSV = f"""
WITH {parsed_feed_cte("state", STATE_FILE)}, state_feed AS (FROM state_lines WHERE country_region = 'US'), {STATE_ROWS}
SELECT * FROM state_rows"""

LOAD_WORLD_FROM_CSV = f"""
WITH {parsed_feed_cte("world", WORLD_FILE)}, world_feed AS (FROM world_lines), {COUNTRY_ROWS}
SELECT * FROM country_rows"""

SCAN_WIDE_CSV = f"""
WITH {FIELDS}, {raw_cells_cte("cells", "date IS NOT NULL OR name IN ('UID', 'FIPS')")}
SELECT metric, uid AS line_id, place_uid AS uid, fips, state, county, date, cell AS cumulative FROM cells"""

QUARANTINE_BAD_LINES = f"""
WITH {FIELDS},
bad_counts AS (
    SELECT line_id, arg_min(name, place) AS name
    FROM fields
    WHERE not_whole AND (date IS NOT NULL OR name IN ('Confirmed', 'Deaths', 'Recovered'))
    GROUP BY line_id
)
SELECT line_id, feed, file_name,
       CASE WHEN trim(line_text, ' ') = '' THEN 'blank' WHEN line_text = header THEN 'header'
            WHEN len(names) <> len(raw_fields) THEN 'field_count' WHEN name IS NOT NULL THEN 'bad_count' END AS reason,
       CASE WHEN reason = 'bad_count' THEN name END AS bad_column, line_text
FROM lines LEFT JOIN bad_counts USING (line_id)
WHERE reason IS NOT NULL"""

HEADER_DRIFT_REPORT = f"""
WITH files AS (
    SELECT *, arg_min(names, {REPORT_DATE}) OVER (PARTITION BY feed) AS baseline
    FROM (SELECT *, string_split(ltrim(header_line, chr(65279)), ',') AS names FROM report_files)
    WHERE feed IN ('state', 'world') AND header_line IS NOT NULL AND {REPORT_DATE} IS NOT NULL
)
SELECT feed, file_name,
       coalesce(array_to_string(list_filter(baseline, lambda name: NOT list_contains(names, name)), ','), '')
           AS missing,
       coalesce(array_to_string(list_filter(names, lambda name: NOT list_contains(baseline, name)), ','), '')
           AS extra,
       list_filter(names, lambda name, i: list_contains(baseline, name) AND list_position(names, name) = i)
           <> list_filter(baseline, lambda name, i: list_contains(names, name) AND list_position(baseline, name) = i)
           AS reordered,
       (SELECT count(*) FROM report_lines WHERE report_lines.file_id = files.file_id) AS n_lines
FROM files
WHERE names <> baseline"""
