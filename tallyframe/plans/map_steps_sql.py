"""SQL equivalents of the rate map steps."""

from tallyframe.plans.shared_sql import LATEST_RATES, PROJECTED, SCALE_POSITION

OUTLINE_POINTS = (
    "SELECT vertex_order, region, polygon_id, lon, lat FROM outline_vertices"
)

PROJECTED_POINTS = f"WITH {PROJECTED} SELECT * FROM projected"

STATE_REGIONS = "SELECT abbr, name, fips, lower(name) AS region FROM state_dim"

LATEST_STATE_ROWS = "SELECT * FROM state_history WHERE add_date = (SELECT max(add_date) FROM state_history)"

NAMED_STATE_RATES = """
SELECT abbr, name, fips, add_date, incident_rate, mortality_rate
FROM (SELECT fips, add_date, max(COLUMNS('^(incident|mortality)_rate$')) FROM state_history GROUP BY ALL)
JOIN state_dim USING (fips)"""

STATES_BY_RATE = (
    f"WITH {LATEST_RATES} SELECT abbr, name, fips, incident_rate FROM latest"
)

RATED_POINTS = f"""
WITH {LATEST_RATES}
SELECT region, vertex_order, polygon_id, lon, lat, incidence AS incident_rate, mortality AS mortality_rate
FROM outline_vertices JOIN region_rates USING (region)"""

REGION_COLOURS = f"""
WITH {LATEST_RATES}
SELECT region, metric, rate, {SCALE_POSITION} AS scale_position
FROM region_rates UNPIVOT INCLUDE NULLS (rate FOR metric IN (incidence, mortality))"""
