"""Reference SQL for the revision jobs."""

from tallyframe.plans.shared_sql import COUNTRY_ROWS, STATE_FEED, STATE_ROWS, WORLD_FEED


def _latest_rows_query(source: str) -> str:
    return f"""
    FROM (
        SELECT province_state, add_date, last_update, coalesce(confirmed, 0) AS confirmed, coalesce(deaths, 0) AS deaths
        FROM {source}
        WHERE province_state IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY province_state, add_date ORDER BY last_update DESC NULLS LAST, confirmed DESC, deaths DESC
    ) = 1"""


UPSERT_STATE_REVISIONS = f"""
WITH {STATE_FEED}, {STATE_ROWS}, fed AS ({_latest_rows_query("state_rows")}), held AS ({_latest_rows_query("state_history")})
SELECT fed.*,
       CASE WHEN held.confirmed IS NULL THEN 'inserted'
            WHEN fed.last_update IS DISTINCT FROM held.last_update
              OR fed.confirmed <> held.confirmed OR fed.deaths <> held.deaths THEN 'updated'
            ELSE 'unchanged' END AS action
FROM fed LEFT JOIN held USING (province_state, add_date)
UNION ALL
SELECT *, 'kept' FROM held ANTI JOIN fed USING (province_state, add_date)"""

RESTATE_COUNTRY_HISTORY = f"""
WITH {WORLD_FEED}, {COUNTRY_ROWS},
held AS (
    SELECT country, add_date, max(confirmed) AS confirmed, max(deaths) AS deaths
    FROM country_history
    WHERE country IS NOT NULL
    GROUP BY country, add_date
)
SELECT country, add_date,
       CASE WHEN o.country IS NULL THEN 'insert' WHEN n.country IS NULL THEN 'delete'
            WHEN o.confirmed IS DISTINCT FROM n.confirmed OR o.deaths IS DISTINCT FROM n.deaths THEN 'update'
       END AS action,
       o.confirmed AS old_confirmed, n.confirmed AS new_confirmed, o.deaths AS old_deaths, n.deaths AS new_deaths
FROM held o FULL JOIN country_rows n USING (country, add_date)
WHERE action IS NOT NULL
  AND add_date IN (SELECT add_date FROM world_feed INTERSECT SELECT add_date FROM country_history)"""
