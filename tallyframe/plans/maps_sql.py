"""SQL equivalents of the map jobs."""

from tallyframe.plans.shared_sql import (
    CELLS,
    LATEST_RATES,
    PROJECTED,
    SCALE_POSITION,
    STATE_FEED,
    STEPS,
)

LATEST_STATE_RATES = f"""
WITH {LATEST_RATES}
SELECT *, rank() OVER (ORDER BY incident_rate NULLS FIRST) AS incident_rank,
       rank() OVER (ORDER BY mortality_rate NULLS FIRST) AS mortality_rank
FROM latest"""

RATE_MAP_DATA = f"""
WITH {LATEST_RATES}, {PROJECTED}
SELECT metric, region, polygon_id, vertex_order, x, y, rate, {SCALE_POSITION} AS scale_position
FROM projected
JOIN (FROM region_rates UNPIVOT INCLUDE NULLS (rate FOR metric IN (incidence, mortality))) USING (region)"""

RATE_MAP_LABELS = f"""
WITH {LATEST_RATES}
SELECT unnest(['incidence', 'mortality']) AS metric,
       unnest(['US Outbreak Incidence Rate', 'US Outbreak Mortality Rate']) AS title,
       unnest(['cases per 100k population', 'deaths per 100 cases']) AS subtitle,
       unnest(['Case Rate', 'Mortality Rate']) AS legend_title,
       unnest(['USIncidenceRate.png', 'USMortalityRate.png']) AS output_name,
       (SELECT max(add_date) FROM state_history) AS map_date, count(*) AS n_regions,
       unnest([count(incidence), count(mortality)]) AS n_rated,
       unnest([min(incidence), min(mortality)]) AS legend_low, unnest([max(incidence), max(mortality)]) AS legend_high
FROM region_rates"""

INCIDENCE_MAP_TILES = f"""
WITH {CELLS}, {STEPS},
weeks AS (
    SELECT uid, date_trunc('week', date)::DATE AS week_start, coalesce(sum(change), 0) AS cases
    FROM steps WHERE metric = 'cases' GROUP BY ALL
),
tiles AS (
    SELECT zoom, floor(c.long_ * 2 ^ zoom)::INT AS tile_x, floor(c.lat * 2 ^ zoom)::INT AS tile_y, week_start,
           count(*) AS n_places, coalesce(sum(d.population), 0)::BIGINT AS population, sum(cases)::BIGINT AS new_cases
    FROM weeks JOIN cases_wide c USING (uid) LEFT JOIN deaths_wide d USING (uid), unnest([0, 2, 4, 6]) zooms(zoom)
    WHERE abs(c.lat) <= 90 AND abs(c.long_) <= 180 AND (c.lat <> 0 OR c.long_ <> 0)
    GROUP BY ALL
)
SELECT *, CASE WHEN population > 0 THEN 100000 * new_cases / population END AS rate FROM tiles"""

RATE_MAP_FRAMES = f"""
WITH {STATE_FEED},
slots AS (
    SELECT region, unnest((SELECT list(DISTINCT add_date) FROM state_feed)) AS date
    FROM (SELECT DISTINCT region FROM outline_vertices)
),
daily AS (
    SELECT lower(name) AS region, add_date AS date,
           max(coalesce(incident_rate, 0)) AS incidence, max(coalesce(case_fatality_ratio, 0)) AS mortality
    FROM state_feed JOIN state_dim USING (fips)
    GROUP BY ALL
)
SELECT metric, date, region, rate, {SCALE_POSITION} AS scale_position
FROM (FROM slots LEFT JOIN daily USING (region, date))
UNPIVOT INCLUDE NULLS (rate FOR metric IN (incidence, mortality))"""

LAST_KNOWN_STATE_RATES = """
SELECT fips, name, add_date AS rate_date, incident_rate, mortality_rate,
       ((SELECT max(add_date) FROM state_history) - add_date)::INT AS days_stale
FROM (SELECT fips, min(name) AS name FROM state_dim WHERE fips IS NOT NULL GROUP BY fips)
LEFT JOIN (FROM state_history WHERE incident_rate > 0) USING (fips)
QUALIFY row_number() OVER (
    PARTITION BY fips ORDER BY add_date DESC, incident_rate DESC, mortality_rate DESC NULLS LAST
) = 1"""
