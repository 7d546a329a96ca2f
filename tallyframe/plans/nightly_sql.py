"""Reference SQL for the nightly pipeline's run summary."""

from tallyframe.plans.loads_sql import LOAD_STATE_DAILY, LOAD_WORLD_DAILY

NIGHTLY_LOAD_AND_MAP = f"""
WITH states AS ({LOAD_STATE_DAILY}), countries AS ({LOAD_WORLD_DAILY}),
mapped AS (
    SELECT vertex_order, incident_rate, mortality_rate
    FROM states JOIN state_dim USING (fips) JOIN outline_vertices ON region = lower(name)
    WHERE add_date = (SELECT max(add_date) FROM states)
)
SELECT 'state_history' AS product, max(add_date) AS latest_date,
       count(*) - (SELECT count(*) FROM state_history) AS n_rows, NULL::DOUBLE AS top_rate
FROM states
UNION ALL
SELECT 'country_history', max(add_date), count(*) - (SELECT count(*) FROM country_history), NULL FROM countries
UNION ALL
SELECT 'incidence_map', (SELECT max(add_date) FROM states), count(DISTINCT vertex_order), max(incident_rate)
FROM mapped
WHERE incident_rate IS NOT NULL
UNION ALL
SELECT 'mortality_map', (SELECT max(add_date) FROM states), count(DISTINCT vertex_order), max(mortality_rate)
FROM mapped
WHERE mortality_rate IS NOT NULL"""
