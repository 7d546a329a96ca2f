"""Reference SQL queries for the feed data quality checks."""

from tallyframe.plans.shared_sql import PARSED_TIME, REPORT_DATE, WORLD_FEED

VALIDATE_WORLD_REPORTS = f"""
WITH checks AS (
    SELECT file_name,
           country_region IS NULL AS no_country,
           confirmed IS NULL OR deaths IS NULL AS missing_count,
           confirmed < 0 OR deaths < 0 OR recovered < 0 AS negative_count,
           deaths > confirmed AS deaths_over_confirmed,
           last_update IS NOT NULL AND {PARSED_TIME} IS NULL AS bad_time,
           count(*) OVER (PARTITION BY file_name, country_region, province_state, admin2) > 1 AS repeated_place
    FROM world_reports
)
SELECT file_name, rule, count(*) AS n_rows, count(*) FILTER (broken) AS n_failed
FROM checks UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (file_name))))
GROUP BY file_name, rule"""

HISTORY_GAP_AUDIT = """
WITH present AS (
    SELECT *, max(add_date) OVER (PARTITION BY feed) AS last_day
    FROM (
        SELECT 'state' AS feed, province_state AS name, add_date FROM state_history
        UNION
        SELECT 'world', country, add_date FROM country_history
    )
),
expected AS (
    SELECT feed, name, last_day, unnest(generate_series(min(add_date), last_day, INTERVAL 1 DAY))::DATE AS add_date
    FROM present
    WHERE name IS NOT NULL
    GROUP BY feed, name, last_day
),
absent AS (
    SELECT *, add_date - row_number() OVER (PARTITION BY feed, name ORDER BY add_date)::INT AS run
    FROM expected ANTI JOIN present USING (feed, name, add_date)
)
SELECT feed, name, min(add_date) AS gap_start, max(add_date) AS gap_end, count(*)::INT AS n_days,
       max(add_date) = last_day AS still_open
FROM absent
GROUP BY feed, name, last_day, run"""

LATE_FILE_LOSSES = f"""
WITH files AS (
    SELECT *, {REPORT_DATE} AS date FROM report_files WHERE feed IN ('state', 'world') AND date IS NOT NULL
),
timed AS (
    SELECT *, (SELECT min(published_at) FROM files g WHERE g.feed = f.feed AND g.date > f.date) AS overtaken_at
    FROM files f
)
SELECT feed, date, published_at, overtaken_at,
       (SELECT count(*) FROM state_reports r WHERE t.feed = 'state' AND r.file_name = t.file_name)
     + (SELECT count(*) FROM world_reports r WHERE t.feed = 'world' AND r.file_name = t.file_name)
     + (SELECT count(*) FROM report_lines l WHERE l.file_id = t.file_id) AS n_rows
FROM timed t
WHERE overtaken_at < published_at"""

COUNTRY_RENAMES = f"""
WITH {WORLD_FEED},
sightings AS (SELECT *, lower(trim(country_region, ' ')) AS name FROM world_feed WHERE country_region IS NOT NULL),
locations AS (
    SELECT first(name ORDER BY add_date, name) AS old_name, last(name ORDER BY add_date, name) AS new_name
    FROM sightings
    WHERE lat IS NOT NULL AND long_ IS NOT NULL
    GROUP BY lat, long_, province_state, admin2
)
SELECT old_name, new_name, old_until, new_from, count(*) AS n_places
FROM locations
JOIN (SELECT name AS old_name, max(add_date) AS old_until FROM sightings GROUP BY name) USING (old_name)
JOIN (SELECT name AS new_name, min(add_date) AS new_from FROM sightings GROUP BY name) USING (new_name)
WHERE old_until < new_from
GROUP BY ALL"""
