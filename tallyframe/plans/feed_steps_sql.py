"""SQL equivalents of the history load steps."""

from tallyframe.plans.shared_sql import (
    COUNTRY_ROWS,
    PARSED_TIME,
    REPORT_DATE,
    STATE_FEED,
    STATE_ROWS,
    WORLD_FEED,
)
from tallyframe.schemas import STATE_FILE, TABLES, STRING

FEED_PROFILES = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, '{column.name}' AS column_name, '{column.dataType.simpleString()}' AS column_type,
       count(*) AS n_rows, count({column.name}) AS n_filled
FROM {feed}_reports"""
    for feed in ("state", "world")
    for column in TABLES[f"{feed}_reports"]
)

DATED_WORLD_REPORTS = f"WITH {WORLD_FEED} SELECT * FROM world_feed"

WORLD_PLACE_REPORTS = f"""
WITH {WORLD_FEED}
SELECT country_region AS country, province_state AS province, admin2 AS district, add_date AS date,
       confirmed, deaths, recovered
FROM world_feed
WHERE country_region IS NOT NULL"""

WORLD_UPDATE_TIMES = f"""
SELECT file_name, last_update, count(*) AS n_rows, {REPORT_DATE} AS report_date, {PARSED_TIME} AS updated_at
FROM world_reports
GROUP BY file_name, last_update"""

ALL_COUNTRY_TOTALS = f"WITH {WORLD_FEED}, {COUNTRY_ROWS} SELECT * FROM country_rows"

DOMESTIC_REPORTS = f"WITH {STATE_FEED} SELECT * FROM state_feed"

_ZERO_FILLED = ", ".join(
    f"coalesce({c.name}, 0) AS {c.name}" for c in STATE_FILE if c.dataType != STRING
)

ZERO_FILLED_REPORTS = (
    f"WITH {STATE_FEED} SELECT * REPLACE ({_ZERO_FILLED}) FROM state_feed"
)

TIMED_REPORTS = f"""
WITH {STATE_FEED}
SELECT * REPLACE (CASE WHEN last_update IS NULL THEN add_date::TIMESTAMP ELSE {PARSED_TIME} END AS last_update)
FROM state_feed"""

CONFORMED_REPORTS = f"""
SELECT * EXCLUDE (file_name) RENAME (case_fatality_ratio AS mortality_rate) FROM ({TIMED_REPORTS})"""

STATE_HISTORY_WITH_PENDING = f"""
WITH {STATE_FEED}, {STATE_ROWS}
SELECT * FROM state_history
UNION ALL
SELECT * FROM state_rows WHERE add_date > ALL (SELECT add_date FROM state_history)"""

HISTORY_DATE_LABELS = """
SELECT province_state, strftime(add_date, '%m-%d-%Y.csv') AS file_name, strftime(add_date, '%Y-%m-%d') AS iso_date,
       strftime(last_update, '%B %d, %Y %I:%M%p') AS updated
FROM state_history"""
