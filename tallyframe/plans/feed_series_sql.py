"""Reference SQL queries for the time series built from the daily feeds."""

from tallyframe.plans.shared_sql import (
    PLACE_COUNTS,
    STATE_FEED,
    WORLD_FEED,
    trend_query,
)

COUNTRY_DAILY_TREND = f"""
WITH {PLACE_COUNTS},
countries AS (SELECT country, date, sum(daily_new)::BIGINT AS daily_new FROM place_counts GROUP BY country, date)
{trend_query("countries", "country")}"""

STATE_REPORT_INCREMENTS = f"""
WITH {STATE_FEED},
totals AS (
    SELECT province_state AS state, add_date AS date, max(confirmed) AS confirmed, max(coalesce(deaths, 0)) AS deaths
    FROM (
        SELECT province_state, add_date, confirmed, deaths FROM state_history
        UNION ALL
        SELECT province_state, add_date, confirmed, deaths FROM state_feed
        WHERE add_date > ALL (SELECT add_date FROM state_history)
    )
    WHERE province_state IS NOT NULL AND confirmed > 0
    GROUP BY ALL
)
SELECT *, coalesce(confirmed - lag(confirmed) OVER series, 0) AS new_cases,
       coalesce(deaths - lag(deaths) OVER series, 0) AS new_deaths, (date - lag(date) OVER series)::INT AS gap_days
FROM totals
WINDOW series AS (PARTITION BY state ORDER BY date)"""

GAP_FILLED_PLACE_SERIES = f"""
WITH {PLACE_COUNTS},
calendar AS (
    SELECT country, province, district,
           unnest(generate_series(min(date), (SELECT max(date) FROM place_counts), INTERVAL 1 DAY))::DATE AS date
    FROM place_counts
    GROUP BY country, province, district
)
SELECT d.*, p.confirmed, (d.date - p.date)::INT AS days_stale
FROM calendar d
ASOF JOIN place_counts p
    ON d.country = p.country AND d.province IS NOT DISTINCT FROM p.province
   AND d.district IS NOT DISTINCT FROM p.district AND d.date >= p.date"""

WEEKLY_TEST_POSITIVITY = f"""
WITH {STATE_FEED},
closing AS (
    SELECT province_state AS state, date_trunc('week', add_date)::DATE AS week_start, confirmed, total_test_results
    FROM state_feed
    WHERE confirmed IS NOT NULL AND total_test_results IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY state, week_start ORDER BY add_date DESC, total_test_results DESC, confirmed DESC
    ) = 1
)
SELECT this.state, this.week_start, this.confirmed - prior.confirmed AS new_cases,
       this.total_test_results - prior.total_test_results AS new_tests,
       CASE WHEN new_tests > 0 THEN 100 * new_cases / new_tests END AS positivity
FROM closing this JOIN closing prior ON this.state = prior.state AND this.week_start = prior.week_start + 7"""

PUBLISH_COUNTRY_WIDE_TABLE = f"""
WITH {WORLD_FEED},
totals AS (
    SELECT country_region AS country, add_date AS date, sum(confirmed) AS cell
    FROM world_feed
    WHERE country_region IS NOT NULL
    GROUP BY ALL
),
slots AS (
    SELECT country, unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM totals))::DATE AS date
    FROM (SELECT DISTINCT country FROM totals)
)
SELECT country, string_agg(strftime(date, '%-m/%-d/%y'), ',' ORDER BY date) AS day_headers,
       string_agg(coalesce(cell::VARCHAR, ''), ',' ORDER BY date) AS cells
FROM slots LEFT JOIN totals USING (country, date)
GROUP BY country"""
