"""Reference SQL for the intermediate steps of the trend reports."""

from tallyframe.plans.cumulative_sql import CUMULATIVE_TREND_REPORT
from tallyframe.plans.shared_sql import CELLS, JURISDICTION_SUMS, PLACES, STEPS
from tallyframe.plans.trends_sql import INCREMENT_TOTALS

SLIM_WIDE_TABLE = "SELECT fips, admin2, province_state, COLUMNS('^d_') FROM deaths_wide"

RAW_DAY_COLUMNS = """
SELECT file_id, try_strptime(name, '%m/%d/%y')::DATE AS date, n_lines
FROM (SELECT file_id, unnest(string_split(header_line, ',')) AS name FROM report_files)
JOIN (SELECT file_id, count(*) AS n_lines FROM report_lines GROUP BY file_id) USING (file_id)
WHERE date IS NOT NULL"""

PLACE_TOTALS = f"WITH {CELLS} SELECT metric, uid, state, county, date, cell AS cumulative FROM cells"

NAMED_PLACES = (
    f"WITH {PLACES} SELECT * FROM places WHERE state IS NOT NULL AND county IS NOT NULL"
)

CASE_INCREMENTS = f"WITH {CELLS}, {STEPS} SELECT uid, state, county, date, daily_new FROM steps WHERE metric = 'cases'"

CHARTED_DEATH_INCREMENTS = f"""
WITH {CELLS}, {STEPS}
SELECT uid, state, county, date, daily_new FROM steps WHERE metric = 'deaths' AND date > DATE '2020-01-27'"""

NATIONAL_TOTALS = f"""
WITH {CELLS} SELECT metric, date, coalesce(sum(cell), 0)::BIGINT AS cumulative FROM cells GROUP BY metric, date"""

_MEMBERS = f"""{PLACES},
members AS (
    SELECT metric, 'nation' AS level, NULL AS state, NULL AS county FROM places
    UNION ALL
    SELECT metric, 'state', state, NULL FROM places WHERE state IS NOT NULL
    UNION ALL
    SELECT metric, 'county', state, county FROM places WHERE state IS NOT NULL AND county IS NOT NULL
)"""

CASE_JURISDICTIONS = f"WITH {_MEMBERS} SELECT DISTINCT level, state, county FROM members WHERE metric = 'cases'"

DEATH_JURISDICTIONS = f"""
WITH {_MEMBERS}
SELECT level, state, county, count(*) FILTER (metric = 'deaths') AS n_places
FROM members
GROUP BY level, state, county
HAVING n_places > 0 AND (level = 'nation' OR bool_or(metric = 'cases'))"""

JURISDICTION_INCREMENTS = f"WITH {JURISDICTION_SUMS} SELECT metric, level, state, county, date, daily_new FROM sums"

JURISDICTION_TOTALS = INCREMENT_TOTALS

FORMATTED_TOTALS = (
    f"SELECT *, format('{{:,}}', total) AS total_text FROM ({INCREMENT_TOTALS})"
)

TOTALS_TREE = INCREMENT_TOTALS

JOINED_TOTALS = f"SELECT level, state, county, date, cum_confirmed, cum_deaths FROM ({CUMULATIVE_TREND_REPORT})"

CHANGES_OF_TOTALS = f"""
WITH {JURISDICTION_SUMS}
SELECT metric, level, state, county, date,
       cumulative - lag(cumulative, 1, 0) OVER (PARTITION BY metric, state, county ORDER BY date) AS daily_new
FROM sums"""
