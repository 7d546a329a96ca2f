"""Common table expressions shared by the `_sql` modules.

The reference SQL uses the DuckDB dialect, reads the input tables by name, and assumes each job's default
parameters. It favors readability over performance and is run only by the tests.
"""

# One row per place in each wide table.
PLACES = """
places AS (
    SELECT 'cases' AS metric, uid, province_state AS state, admin2 AS county FROM cases_wide
    UNION ALL
    SELECT 'deaths', uid, province_state, admin2 FROM deaths_wide
)"""

# Both wide tables, unpivoted to one row per metric, place and date.
CELLS = """
cells AS (
    SELECT metric, uid, fips, province_state AS state, admin2 AS county,
           strptime(day, 'd_%m_%d_%y')::DATE AS date, cell
    FROM (
        SELECT 'cases' AS metric, * FROM cases_wide UNPIVOT INCLUDE NULLS (cell FOR day IN (COLUMNS('^d_')))
        UNION ALL BY NAME
        SELECT 'deaths' AS metric, * FROM deaths_wide UNPIVOT INCLUDE NULLS (cell FOR day IN (COLUMNS('^d_')))
    )
)"""

# `cells` with the raw difference from the previous day column and the increment used by the daily report.
STEPS = """
steps AS (
    SELECT *,
           row_number() OVER series AS day_no,
           cell - lag(cell) OVER series AS change,
           CASE WHEN day_no = 1 OR state IS NULL OR county IS NULL THEN 0 ELSE change END AS daily_new,
           coalesce(daily_new, 0) AS increment
    FROM cells
    WINDOW series AS (PARTITION BY metric, uid ORDER BY date)
)"""

# `steps` rolled up to the nation and to the states and counties present in the case table.
SUMS = """
all_sums AS (
    SELECT metric, level, state, county, date,
           sum(increment)::BIGINT AS daily_new, coalesce(sum(cell), 0)::BIGINT AS cumulative
    FROM (
        SELECT metric, 'nation' AS level, NULL AS state, NULL AS county, date, increment, cell FROM steps
        UNION ALL
        SELECT metric, 'state', state, NULL, date, increment, cell FROM steps WHERE state IS NOT NULL
        UNION ALL
        SELECT metric, 'county', state, county, date, increment, cell FROM steps
        WHERE state IS NOT NULL AND county IS NOT NULL
    )
    GROUP BY ALL
),
sums AS (
    SELECT * FROM all_sums s
    SEMI JOIN (SELECT DISTINCT state, county FROM all_sums WHERE metric = 'cases' OR level = 'nation') k
        ON s.state IS NOT DISTINCT FROM k.state AND s.county IS NOT DISTINCT FROM k.county
)"""

JURISDICTION_SUMS = f"{CELLS}, {STEPS}, {SUMS}"

# Rows of `sums` after the chart cutoff, and expressions for each jurisdiction's chart name and file name.
CHARTED = "(SELECT metric, level, state, county, date, daily_new FROM sums WHERE date > DATE '2020-01-27')"
CHART_NAME = "coalesce(county, state, 'US')"
OUTPUT_NAME = f"""
if(level = 'county', state || '/', '') || {CHART_NAME} || if(metric = 'cases', 'Confirmed.png', 'Deaths.png')"""

REPORT_DATE = r"""
CASE WHEN regexp_full_match(file_name, '\d\d-\d\d-\d{4}\.csv')
     THEN try_strptime(file_name, '%m-%d-%Y.csv')::DATE END"""

PARSED_TIME = r"""
CASE WHEN regexp_full_match(last_update, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
     THEN try_strptime(last_update, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"""

# State feed (US only) and world feed rows that have a valid report date.
STATE_FEED = f"""
state_feed AS (
    SELECT *, {REPORT_DATE} AS add_date FROM state_reports WHERE country_region = 'US' AND add_date IS NOT NULL
)"""
WORLD_FEED = f"""
world_feed AS (SELECT *, {REPORT_DATE} AS add_date FROM world_reports WHERE add_date IS NOT NULL)"""

# `state_feed` mapped to the state history schema.
STATE_ROWS = f"""
state_rows AS (
    SELECT province_state, country_region,
           CASE WHEN last_update IS NULL THEN add_date::TIMESTAMP ELSE {PARSED_TIME} END AS last_update,
           coalesce(lat, 0) AS lat, coalesce(long_, 0) AS long_,
           coalesce(confirmed, 0) AS confirmed, coalesce(deaths, 0) AS deaths,
           coalesce(recovered, 0) AS recovered, coalesce(active, 0) AS active,
           coalesce(fips, 0) AS fips, coalesce(incident_rate, 0) AS incident_rate,
           coalesce(total_test_results, 0) AS total_test_results,
           coalesce(people_hospitalized, 0) AS people_hospitalized,
           coalesce(case_fatality_ratio, 0) AS mortality_rate, coalesce(uid, 0) AS uid, iso3,
           coalesce(testing_rate, 0) AS testing_rate,
           coalesce(hospitalization_rate, 0) AS hospitalization_rate, add_date
    FROM state_feed
)"""

# `world_feed` aggregated to the country history schema.
COUNTRY_ROWS = """
country_rows AS (
    SELECT country_region AS country, add_date AS last_update,
           CASE WHEN bool_and(confirmed IS NOT NULL) THEN sum(confirmed) END::BIGINT AS confirmed,
           CASE WHEN bool_and(deaths IS NOT NULL) THEN sum(deaths) END::BIGINT AS deaths,
           CASE WHEN bool_and(recovered IS NOT NULL) THEN sum(recovered) ELSE 0 END::BIGINT AS recovered,
           add_date
    FROM world_feed
    WHERE country_region IS NOT NULL
    GROUP BY country_region, add_date
)"""

# Confirmed cases per place and date in the world feed, with the change from the previous date.
PLACE_COUNTS = f"""{WORLD_FEED},
place_counts AS (
    SELECT *, coalesce(confirmed - lag(confirmed) OVER (PARTITION BY country, province, district ORDER BY date), 0)
              AS daily_new
    FROM (
        SELECT country_region AS country, province_state AS province, admin2 AS district, add_date AS date,
               max(confirmed) AS confirmed
        FROM world_feed
        WHERE country_region IS NOT NULL AND confirmed IS NOT NULL
        GROUP BY ALL
    )
)"""

# The latest history snapshot joined to the state dimension, and its maximum rates per outline region.
LATEST_RATES = """
latest AS (
    SELECT abbr, name, fips, lower(name) AS region, incident_rate, mortality_rate
    FROM state_history JOIN state_dim USING (fips)
    WHERE add_date = (SELECT max(add_date) FROM state_history)
),
region_rates AS (
    SELECT region, max(incident_rate) AS incidence, max(mortality_rate) AS mortality
    FROM (SELECT DISTINCT region FROM outline_vertices) LEFT JOIN latest USING (region)
    GROUP BY region
)"""

PROJECTED = """
projected AS (
    SELECT vertex_order, region, polygon_id, rho * sin(theta) AS x, -rho * cos(theta) AS y
    FROM (
        SELECT *, (sin(radians(39)) + sin(radians(45))) / 2 AS n,
               sqrt(cos(radians(39)) ^ 2 + 2 * n * sin(radians(39)) - 2 * n * sin(radians(lat))) / n AS rho,
               n * radians(lon - (min(lon) OVER () + max(lon) OVER ()) / 2) AS theta
        FROM outline_vertices
    )
)"""

SCALE_POSITION = """
CASE WHEN rate = 0 THEN 0.5 ELSE 0.5 + rate / (2 * max(abs(rate)) OVER (PARTITION BY metric)) END"""

# `lines` joins each raw line to its header. `fields` has one row per field, skipping lines with a wrong field count.
FIELDS = r"""
lines AS (
    SELECT line_id, feed, file_name, line_text, ltrim(header_line, chr(65279)) AS header,
           string_split(header, ',') AS names,
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw_fields
    FROM report_lines JOIN report_files USING (file_id)
    WHERE header_line IS NOT NULL
),
fields AS (
    SELECT line_id, feed, file_name, place, name,
           nullif(CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '') AS field,
           CASE WHEN regexp_full_match(field, '-?\d+(\.0)?') THEN try(split_part(field, '.', 1)::BIGINT) END AS whole,
           field IS NOT NULL AND whole IS NULL AS not_whole,
           try_strptime(name, '%m/%d/%y')::DATE AS date
    FROM (
        SELECT *, unnest(names) AS name, unnest(raw_fields) AS raw, generate_subscripts(names, 1) AS place
        FROM lines
        WHERE len(names) = len(raw_fields)
    )
)"""


def raw_cells_cte(cte_name: str, integer_field_filter: str = "date IS NOT NULL") -> str:
    """Build a `cells`-style CTE from raw wide lines, skipping any with a non-integer in `integer_field_filter` fields."""
    return f"""
{cte_name} AS (
    SELECT feed AS metric, line_id AS uid, place_uid, fips, state, county, date, whole AS cell
    FROM fields
    JOIN (
        SELECT line_id, max(whole) FILTER (name = 'UID') AS place_uid, max(whole) FILTER (name = 'FIPS') AS fips,
               max(field) FILTER (name = 'Province_State') AS state, max(field) FILTER (name = 'Admin2') AS county
        FROM fields
        GROUP BY line_id
        HAVING NOT bool_or(not_whole AND ({integer_field_filter}))
    ) USING (line_id)
    WHERE feed IN ('cases', 'deaths') AND date IS NOT NULL
)"""


def trend_query(source: str, partition_keys: str) -> str:
    """Build a query that adds `trend` to `source`: a closed-form, 21-point quadratic Savitzky-Golay fit of `daily_new`."""
    return f"""
SELECT * EXCLUDE (i, n, points, centre, t, y, m0, m1, m2),
       CASE WHEN n >= 21
            THEN (48070 * m0 + 1311 * t * m1 + 5 * (3 * t * t - 110) * (3 * m2 - 110 * m0)) / 1009470 END AS trend
FROM (
    SELECT *, list_sum(y) AS m0,
           list_sum(list_transform(y, lambda value, k: (k - 11) * value)) AS m1,
           list_sum(list_transform(y, lambda value, k: (k - 11) * (k - 11) * value)) AS m2
    FROM (
        SELECT *, least(greatest(i, 11), n - 10) AS centre, i - centre AS t,
               points[centre - 9 - greatest(i - 20, 1) : centre + 11 - greatest(i - 20, 1)] AS y
        FROM (
            SELECT *, row_number() OVER series AS i, count(*) OVER (PARTITION BY {partition_keys}) AS n,
                   list(daily_new) OVER (series ROWS BETWEEN 20 PRECEDING AND 20 FOLLOWING) AS points
            FROM {source}
            WINDOW series AS (PARTITION BY {partition_keys} ORDER BY date)
        )
    )
)"""
