"""Reference SQL for the panel jobs."""

from tallyframe.plans.shared_sql import CELLS, PLACES, STEPS

PLACE_DAILY_INCREMENTS = f"""
WITH {CELLS}, {STEPS}
SELECT metric, uid, fips, state, county, date, cell AS cumulative, daily_new FROM steps"""

STATE_INCREMENTS_WITH_TERRITORIES = f"""
WITH {CELLS}, {STEPS}
SELECT state, date, coalesce(sum(change), 0)::BIGINT AS daily_new,
       coalesce(sum(change) FILTER (county IS NULL), 0)::BIGINT AS without_county
FROM steps
WHERE metric = 'cases' AND state IS NOT NULL AND date > DATE '2020-01-27'
GROUP BY state, date"""

SORTED_PANEL = f"""
WITH {CELLS}
SELECT row_number() OVER (ORDER BY state NULLS LAST, county NULLS LAST, date, uid) AS position,
       state, county, date, uid, cell AS cumulative
FROM cells
WHERE metric = 'cases'"""

SORTED_PANEL_EXPORT = SORTED_PANEL


def _preview_query(metric: str, value_col: str) -> str:
    return f"""
WITH {CELLS}
SELECT row_number() OVER (ORDER BY date, uid)::INT AS position, uid, fips, county, state, date, cell AS {value_col}
FROM cells
WHERE metric = '{metric}'
QUALIFY position <= 1000"""


PANEL_PREVIEW = _preview_query("cases", "confirmed")

DEATH_PANEL_PREVIEW = _preview_query("deaths", "deaths")

PROFILE_PANEL_COLUMNS = f"""
SELECT metric,
       unnest(['fips', 'county', 'state', 'date', 'cumulative', 'daily_new']) AS column_name,
       unnest(['bigint', 'string', 'string', 'date', 'bigint', 'bigint']) AS column_type,
       count(*) AS n_rows,
       unnest([count(fips), count(county), count(state), count(date), count(cumulative), count(daily_new)])
           AS n_filled
FROM ({PLACE_DAILY_INCREMENTS})
GROUP BY metric"""

JURISDICTION_CATALOG = f"""
WITH {PLACES}
SELECT level, state, county,
       count(*) FILTER (metric = 'cases') AS case_rows, count(*) FILTER (metric = 'deaths') AS death_rows,
       case_rows > 0 AS case_report, case_rows > 0 AND death_rows > 0 AS death_report
FROM (
    SELECT metric, 'state' AS level, state, NULL AS county FROM places
    UNION ALL
    SELECT metric, 'county', state, county FROM places WHERE county IS NOT NULL
)
WHERE state IS NOT NULL
GROUP BY level, state, county"""
