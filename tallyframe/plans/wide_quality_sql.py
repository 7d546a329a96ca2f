"""Reference SQL for the data quality checks on the wide tables."""

from tallyframe.plans.shared_sql import (
    CELLS,
    FIELDS,
    JURISDICTION_SUMS,
    PLACES,
    STATE_FEED,
    STEPS,
    raw_cells_cte,
)

VALIDATE_WIDE_TABLES = f"""
WITH {PLACES}, {CELLS}, {STEPS},
named AS (FROM places WHERE state IS NOT NULL AND county IS NOT NULL)
SELECT metric, uid, 'no_state' AS rule, 1::BIGINT AS n_found FROM places WHERE state IS NULL
UNION ALL
SELECT metric, uid, 'no_county', 1 FROM places WHERE county IS NULL
UNION ALL
SELECT metric, uid, 'repeated_name', count(*) OVER (PARTITION BY metric, state, county) AS n FROM named QUALIFY n > 1
UNION ALL
SELECT metric, uid, 'unmatched', 1
FROM named a ANTI JOIN named b ON a.state = b.state AND a.county = b.county AND a.metric <> b.metric
UNION ALL
SELECT metric, uid, 'null_cells', count(*) FROM steps WHERE cell IS NULL GROUP BY metric, uid
UNION ALL
SELECT metric, uid, 'falling_cells', count(*) FROM steps WHERE change < 0 GROUP BY metric, uid"""

DOWNWARD_CORRECTIONS = f"""
WITH {CELLS},
falls AS (
    SELECT metric, uid, state, county, date, lag(cell) OVER (PARTITION BY metric, uid ORDER BY date) AS previous,
           cell AS cumulative, previous - cell AS fall
    FROM cells
    WHERE cell IS NOT NULL
    QUALIFY fall > 0
)
SELECT f.*, min(c.date) AS recovered_on
FROM falls f LEFT JOIN cells c ON c.metric = f.metric AND c.uid = f.uid AND c.date > f.date AND c.cell >= f.previous
GROUP BY ALL"""

STALLED_REPORTING_SPELLS = f"""
WITH {CELLS}, {STEPS},
runs AS (
    SELECT *, count(*) FILTER (change IS DISTINCT FROM 0) OVER series AS run, lead(change) OVER series AS jump
    FROM steps
    WHERE metric = 'cases'
    WINDOW series AS (PARTITION BY uid ORDER BY date)
)
SELECT uid, state, county, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS n_days,
       cell AS cumulative, max(jump) FILTER (jump <> 0) AS jump_after
FROM runs
WHERE cell >= 100
GROUP BY uid, state, county, run, cell
HAVING count(*) >= 7"""

SPREAD_BACKLOGS = f"""
SELECT uid, state, county, start_date + step::INT AS date, if(step = n_days, jump_after, 0) AS reported_new,
       jump_after * step // n_days - jump_after * (step - 1) // n_days AS spread_new
FROM (SELECT *, unnest(generate_series(1, n_days)) AS step FROM ({STALLED_REPORTING_SPELLS}) WHERE jump_after > 0)"""

BACKLOG_SPIKES = f"""
WITH {CELLS}, {STEPS}
SELECT uid, state, county, date, change AS daily_new, median(change) OVER fortnight AS baseline
FROM steps
WHERE metric = 'cases'
WINDOW fortnight AS (
    PARTITION BY uid ORDER BY date RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY count(change) OVER fortnight >= 7 AND change >= 20 AND change > 5 * baseline"""

INCREMENT_METHOD_GAP = f"""
WITH {JURISDICTION_SUMS}
SELECT level, state, county, date, daily_new AS by_place,
       cumulative - lag(cumulative, 1, 0) OVER (PARTITION BY state, county ORDER BY date) AS by_total,
       by_total - by_place AS gap
FROM sums
WHERE metric = 'cases'
QUALIFY gap <> 0"""

RECONCILE_COUNTIES_WITH_STATES = f"""
WITH {CELLS}, {STATE_FEED},
days AS (SELECT add_date AS date FROM state_feed INTERSECT SELECT date FROM cells WHERE metric = 'cases'),
counties AS (
    SELECT state, date, coalesce(sum(cell), 0)::BIGINT AS county_total FROM cells WHERE metric = 'cases' GROUP BY ALL
),
reports AS (SELECT province_state AS state, add_date AS date, max(confirmed) AS reported FROM state_feed GROUP BY ALL)
SELECT state, date, county_total, reported, reported - county_total AS gap,
       CASE WHEN county_total IS NULL THEN 'no_counties' WHEN reported IS NULL THEN 'no_report'
            WHEN gap = 0 THEN 'equal' ELSE 'different' END AS status
FROM counties FULL JOIN reports USING (state, date)
WHERE state IS NOT NULL AND date IN (FROM days)"""

WIDE_EDITION_REVISIONS = f"""
WITH {CELLS}, {FIELDS}, {raw_cells_cte("old_cells")},
earlier AS (
    SELECT state, county, date, sum(cell)::BIGINT AS old_value FROM old_cells WHERE metric = 'cases' GROUP BY ALL
),
later AS (SELECT state, county, date, sum(cell)::BIGINT AS new_value FROM cells WHERE metric = 'cases' GROUP BY ALL)
SELECT state, county, date, old_value, new_value, new_value - old_value AS revision
FROM (FROM later SEMI JOIN earlier USING (state, county)) LEFT JOIN earlier USING (state, county, date)
WHERE date IN (SELECT date FROM earlier) AND old_value IS DISTINCT FROM new_value"""

ALLOCATE_UNASSIGNED_CASES = f"""
WITH {CELLS}, {STEPS},
counties AS (
    SELECT state, county, date, sum(increment)::BIGINT AS reported
    FROM steps WHERE metric = 'cases' AND state IS NOT NULL AND county IS NOT NULL GROUP BY ALL
),
weights AS (
    SELECT province_state AS state, admin2 AS county, sum(population) AS weight
    FROM deaths_wide WHERE population > 0 AND county <> 'Unassigned' GROUP BY ALL
),
quotas AS (
    SELECT *, sum(reported) FILTER (county = 'Unassigned') OVER day AS pool, sum(weight) OVER day AS total,
           abs(pool) * weight // total AS whole, abs(pool) * weight % total AS rest
    FROM counties LEFT JOIN weights USING (state, county)
    WINDOW day AS (PARTITION BY state, date)
),
shares AS (
    SELECT *, row_number() OVER (day ORDER BY rest DESC NULLS LAST, county) AS place,
           abs(pool) - sum(whole) OVER day AS left_over, sign(pool) * (whole + (place <= left_over)::INT) AS share
    FROM quotas
    WINDOW day AS (PARTITION BY state, date)
)
SELECT state, county, date, reported,
       coalesce(if(county = 'Unassigned', -sum(share) OVER (PARTITION BY state, date), share), 0)::BIGINT AS allocated,
       reported + allocated AS adjusted
FROM shares"""
