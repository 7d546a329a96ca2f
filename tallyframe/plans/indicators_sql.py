"""SQL equivalents of the indicator jobs."""

from tallyframe.plans.shared_sql import CELLS, JURISDICTION_SUMS, STEPS

SEVEN_DAY_AVERAGE = f"""
WITH {JURISDICTION_SUMS}
SELECT metric, level, state, county, date, daily_new,
       sum(daily_new) OVER (PARTITION BY metric, state, county ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING) / 7
           AS average
FROM sums
QUALIFY date > DATE '2020-01-27'"""

WEEKLY_GROWTH = f"""
WITH {JURISDICTION_SUMS},
weeks AS (
    SELECT level, state, county, date_trunc('week', date)::DATE AS week_start,
           count(*)::INT AS n_days, sum(daily_new)::BIGINT AS new_cases
    FROM sums
    WHERE metric = 'cases'
    GROUP BY ALL
)
SELECT this.*,
       CASE WHEN this.n_days = 7 AND prior.n_days = 7 AND prior.new_cases > 0
            THEN this.new_cases / prior.new_cases END AS growth,
       CASE WHEN growth > 1 THEN 7 * ln(2) / ln(growth) END AS doubling_days
FROM weeks this
LEFT JOIN weeks prior
    ON this.state IS NOT DISTINCT FROM prior.state AND this.county IS NOT DISTINCT FROM prior.county
   AND this.week_start = prior.week_start + 7"""

REPRODUCTION_NUMBER = f"""
WITH {JURISDICTION_SUMS},
reported AS (SELECT level, state, county, date, daily_new FROM sums WHERE metric = 'cases'),
days AS (
    SELECT level, state, county, date, max(daily_new) AS cases
    FROM (
        FROM reported
        UNION ALL
        SELECT level, state, county, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE, 0
        FROM reported
        GROUP BY level, state, county
    )
    GROUP BY ALL
),
intervals AS (
    SELECT delay, density / sum(density) OVER () AS share
    FROM (
        SELECT range AS delay, delay ^ ((4.7 / 2.9) ^ 2 - 1) * exp(-delay * 4.7 / 2.9 ^ 2) AS density
        FROM range(1, 200)
        QUALIFY sum(density) OVER (ORDER BY delay) - density < 0.9999 * sum(density) OVER ()
    )
),
due AS (
    SELECT state, county, date + delay::INT AS date, sum(cases * share) AS sources
    FROM days, intervals
    GROUP BY ALL
),
weeks AS (
    SELECT level, d.state, d.county, d.date, sum(cases) OVER week::BIGINT AS week_cases,
           0.2 + nullif(sum(sources) OVER week, 0) AS rate
    FROM days d
    LEFT JOIN due ON d.state IS NOT DISTINCT FROM due.state AND d.county IS NOT DISTINCT FROM due.county
                 AND d.date = due.date
    WINDOW week AS (PARTITION BY d.state, d.county ORDER BY d.date RANGE INTERVAL 6 DAYS PRECEDING)
    QUALIFY d.date >= min(d.date) OVER () + 6 + (SELECT max(delay) FROM intervals)::INT
)
SELECT level, state, county, date, week_cases, (1 + week_cases) / rate AS r, sqrt(1 + week_cases) / rate AS r_sd
FROM weeks"""

WAVE_PEAKS = f"""
WITH {JURISDICTION_SUMS},
weeks AS (
    SELECT level, state, county, date,
           sum(daily_new) OVER (
               PARTITION BY state, county ORDER BY date
               RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 3 DAYS FOLLOWING
           )::BIGINT AS week_cases
    FROM sums
    WHERE metric = 'cases'
),
rivals AS (
    SELECT *,
           max(week_cases) OVER (series RANGE BETWEEN INTERVAL 42 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
               AS earlier,
           max(week_cases) OVER (series RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 42 DAYS FOLLOWING)
               AS later
    FROM weeks
    WINDOW series AS (PARTITION BY state, county ORDER BY date)
)
SELECT level, state, county, row_number() OVER (PARTITION BY state, county ORDER BY date)::INT AS wave,
       date, week_cases
FROM rivals
WHERE week_cases >= 20 AND week_cases > coalesce(earlier, 0) AND week_cases >= coalesce(later, 0)"""

WEEKDAY_REPORTING_PATTERN = f"""
WITH {JURISDICTION_SUMS},
days AS (
    SELECT *, avg(daily_new) OVER (PARTITION BY metric, state) AS mean
    FROM (FROM all_sums WHERE level = 'state' QUALIFY date > min(date) OVER (PARTITION BY metric))
)
SELECT metric, state, isodow(date)::INT AS weekday, count(*)::INT AS n_days, sum(daily_new)::BIGINT AS total,
       CASE WHEN max(mean) > 0 THEN avg(daily_new) / max(mean) END AS factor
FROM days
GROUP BY metric, state, weekday"""

DAYS_SINCE_HUNDREDTH_CASE = f"""
WITH {JURISDICTION_SUMS}
SELECT level, state, county, (date - min(date) FILTER (cumulative >= 100) OVER series)::INT AS day_number,
       date, cumulative, cumulative / arg_min(cumulative, date) FILTER (cumulative >= 100) OVER series AS multiple
FROM sums
WHERE metric = 'cases'
WINDOW series AS (PARTITION BY state, county)
QUALIFY day_number >= 0"""

JURISDICTION_RATES = f"""
WITH {JURISDICTION_SUMS},
closing AS (
    FROM sums
    WHERE date = (SELECT max(date) FROM (SELECT date FROM cells GROUP BY date HAVING count(DISTINCT metric) = 2))
),
people AS (
    SELECT ['county', 'state', NULL, 'nation'][grouping(province_state, admin2) + 1] AS level,
           province_state AS state, admin2 AS county, coalesce(sum(population), 0)::BIGINT AS population
    FROM deaths_wide
    GROUP BY ROLLUP (province_state, admin2)
)
SELECT c.level, c.state, c.county, c.cumulative AS confirmed, d.cumulative AS deaths, p.population,
       CASE WHEN p.population > 0 THEN 100000 * confirmed / p.population END AS incident_rate,
       CASE WHEN confirmed > 0 THEN 100 * deaths / confirmed END AS mortality_rate
FROM (FROM closing WHERE metric = 'cases') c
LEFT JOIN (FROM closing WHERE metric = 'deaths') d
    ON c.state IS NOT DISTINCT FROM d.state AND c.county IS NOT DISTINCT FROM d.county
LEFT JOIN people p
    ON c.level = p.level AND c.state IS NOT DISTINCT FROM p.state AND c.county IS NOT DISTINCT FROM p.county"""

TOP_COUNTIES_BY_INCIDENCE = f"""
WITH {CELLS}, {STEPS},
recent AS (
    SELECT state, county, sum(increment)::BIGINT AS new_cases
    FROM (FROM steps WHERE metric = 'cases' QUALIFY day_no > max(day_no) OVER () - 14)
    GROUP BY state, county
),
people AS (
    SELECT province_state AS state, admin2 AS county, sum(population)::BIGINT AS population
    FROM deaths_wide
    GROUP BY ALL
)
SELECT state, row_number() OVER (PARTITION BY state ORDER BY rate DESC, county)::INT AS position,
       county, new_cases, population, rate
FROM (SELECT *, 100000 * new_cases / population AS rate FROM recent JOIN people USING (state, county))
WHERE population > 0
QUALIFY position <= 10"""

CASE_DEATH_LAG = f"""
WITH {JURISDICTION_SUMS},
deaths AS (FROM sums WHERE metric = 'deaths' AND level = 'state'),
cases AS (
    SELECT *, unnest(range(29))::INT AS lag_days
    FROM sums
    WHERE metric = 'cases' AND level = 'state' AND date > DATE '2020-01-27' AND state IN (SELECT state FROM deaths)
)
SELECT c.state, lag_days, count(d.date)::INT AS n_pairs,
       nullif(corr(c.daily_new, d.daily_new), 'NaN'::DOUBLE) AS correlation
FROM cases c LEFT JOIN deaths d ON c.state = d.state AND d.date = c.date + lag_days
GROUP BY c.state, lag_days"""
