"""Batch SQL equivalents of the state streams' final tables, computed over the full feed."""

from tallyframe.plans.shared_sql import STATE_FEED, STATE_ROWS, trend_query

STREAM_STATE_REPORTS = f"WITH {STATE_FEED}, {STATE_ROWS} SELECT * FROM state_rows"

STREAM_CURRENT_STATE_TABLE = f"""
WITH {STATE_FEED}, {STATE_ROWS}
SELECT province_state AS state, add_date, last_update, confirmed, deaths
FROM state_rows
WHERE province_state IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state ORDER BY add_date DESC, last_update DESC NULLS LAST, confirmed DESC, deaths DESC
) = 1"""

STREAM_STATE_TRENDS = f"""
WITH {STATE_FEED},
increments AS (
    SELECT province_state AS state, add_date AS date,
           coalesce(max(confirmed) - lag(max(confirmed)) OVER (PARTITION BY province_state ORDER BY add_date), 0)
               AS daily_new
    FROM state_feed
    WHERE province_state IS NOT NULL AND confirmed IS NOT NULL
    GROUP BY province_state, add_date
)
{trend_query("increments", "state")}"""

STREAM_LATEST_RATES = f"""
WITH {STATE_FEED}
SELECT fips, min(name) AS name, lower(min(name)) AS region, add_date,
       max(coalesce(incident_rate, 0)) AS incident_rate, max(coalesce(case_fatality_ratio, 0)) AS mortality_rate
FROM state_feed JOIN state_dim USING (fips)
WHERE add_date = (SELECT max(add_date) FROM state_feed)
GROUP BY fips, add_date"""
