"""Reference SQL for the outline jobs."""

from tallyframe.plans.shared_sql import LATEST_RATES, PROJECTED

_BORDERS = """
points AS (SELECT DISTINCT region, lon, lat FROM outline_vertices),
borders AS (
    SELECT a.region, b.region AS neighbour
    FROM points a JOIN points b USING (lon, lat)
    WHERE a.region <> b.region
    GROUP BY ALL
    HAVING count(*) >= 2
)"""


def _edges_cte(source: str) -> str:
    return f"""
edges AS (
    SELECT *, coalesce(lead(x) OVER ring, first(x) OVER ring) AS x2,
           coalesce(lead(y) OVER ring, first(y) OVER ring) AS y2
    FROM {source}
    WINDOW ring AS (PARTITION BY region, polygon_id ORDER BY vertex_order)
)"""


OUTLINE_AREAS_AND_CENTRES = f"""
WITH {PROJECTED}, {_edges_cte("projected")},
rings AS (
    SELECT region, count(*) AS n, sum(x * y2 - x2 * y) / 2 AS area,
           sum((x + x2) * (x * y2 - x2 * y)) / nullif(6 * area, 0) AS cx,
           sum((y + y2) * (x * y2 - x2 * y)) / nullif(6 * area, 0) AS cy
    FROM edges
    GROUP BY region, polygon_id
)
SELECT region, count(*) AS n_polygons, sum(n)::BIGINT AS n_vertices, sum(abs(area)) * 6371 * 6371 AS area_km2,
       sum(abs(area) * cx) / nullif(sum(abs(area)), 0) AS x, sum(abs(area) * cy) / nullif(sum(abs(area)), 0) AS y
FROM rings
GROUP BY region"""

LOCATE_PLACES_IN_OUTLINES = f"""
WITH {_edges_cte("(SELECT * RENAME (lon AS x, lat AS y) FROM outline_vertices)")},
hits AS (
    SELECT uid, region
    FROM cases_wide JOIN edges ON lat >= least(y, y2) AND lat < greatest(y, y2)
    WHERE long_ < x + (x2 - x) * (lat - y) / (y2 - y) AND NOT (long_ = 0 AND lat = 0)
    GROUP BY uid, region, polygon_id
    HAVING count(*) & 1 = 1
)
SELECT uid, province_state AS state,
       CASE WHEN long_ IS NULL OR lat IS NULL OR (long_ = 0 AND lat = 0) THEN 'no_coordinates'
            WHEN region = lower(province_state) THEN 'own_state'
            WHEN region IS NOT NULL THEN 'other_state' ELSE 'outside' END AS status,
       region
FROM cases_wide LEFT JOIN hits USING (uid)
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY status <> 'own_state', region) = 1"""

NEIGHBOUR_RATES = f"""
WITH {LATEST_RATES}, {_BORDERS}
SELECT own.region, own.incidence AS rate, count(neighbour) AS n_neighbours, count(other.incidence) AS n_rated,
       avg(other.incidence) AS neighbour_mean
FROM region_rates own
LEFT JOIN borders ON borders.region = own.region
LEFT JOIN region_rates other ON other.region = neighbour
GROUP BY own.region, own.incidence"""

HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE {LATEST_RATES}, {_BORDERS},
hot AS (SELECT region, incidence AS rate FROM region_rates QUALIFY incidence >= median(incidence) OVER ()),
reach AS (
    SELECT region, region AS reached FROM hot
    UNION
    SELECT reach.region, neighbour
    FROM reach JOIN borders ON borders.region = reached JOIN hot ON hot.region = neighbour
)
SELECT region, rate, min(reached) AS cluster, count(*) AS cluster_size
FROM hot JOIN reach USING (region)
GROUP BY region, rate"""
