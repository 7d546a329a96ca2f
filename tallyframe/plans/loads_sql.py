"""SQL equivalents of the history load results."""

from tallyframe.plans.shared_sql import COUNTRY_ROWS, STATE_FEED, STATE_ROWS, WORLD_FEED

PENDING_STATE_ROWS = f"""
WITH {STATE_FEED}, {STATE_ROWS}
SELECT * FROM state_rows WHERE add_date > ALL (SELECT add_date FROM state_history) AND add_date <= DATE '2021-01-28'"""

PENDING_COUNTRY_ROWS = f"""
WITH {WORLD_FEED}, {COUNTRY_ROWS}
SELECT * FROM country_rows
WHERE add_date > ALL (SELECT add_date FROM country_history) AND add_date <= DATE '2021-01-28'"""

STORE_STATE_HISTORY = "SELECT * FROM state_history"

LOAD_STATE_DAILY = (
    f"SELECT * FROM state_history UNION ALL SELECT * FROM ({PENDING_STATE_ROWS})"
)

LOAD_WORLD_DAILY = (
    f"SELECT * FROM country_history UNION ALL SELECT * FROM ({PENDING_COUNTRY_ROWS})"
)

BACKFILL_COUNTRY_HISTORY = f"""
WITH {WORLD_FEED}
SELECT country_region AS country, add_date AS last_update,
       coalesce(sum(confirmed), 0)::BIGINT AS confirmed, coalesce(sum(deaths), 0)::BIGINT AS deaths,
       coalesce(sum(recovered), 0)::BIGINT AS recovered, add_date
FROM world_feed
WHERE country_region IS NOT NULL AND add_date BETWEEN DATE '2020-01-22' AND DATE '2021-02-10'
GROUP BY country_region, add_date"""

RESUME_INTERRUPTED_LOAD = f"""
WITH {STATE_FEED}, {STATE_ROWS},
reloaded AS (
    FROM state_rows WHERE add_date >= ALL (SELECT add_date FROM state_history) AND add_date <= DATE '2021-01-28'
)
SELECT add_date, outcome, count(*) AS n_rows, count(DISTINCT province_state) AS n_states,
       coalesce(sum(confirmed), 0)::BIGINT AS confirmed, coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM (
    SELECT *, if(add_date IN (SELECT add_date FROM state_history), 'replaced', 'added') AS outcome FROM reloaded
    UNION ALL
    SELECT *, 'kept' FROM state_history ANTI JOIN reloaded USING (add_date)
)
GROUP BY add_date, outcome"""

LOAD_SKIPPED_DAYS = f"""
WITH {WORLD_FEED}, {COUNTRY_ROWS}
SELECT * FROM country_rows ANTI JOIN country_history USING (add_date)
WHERE add_date < (SELECT max(add_date) FROM country_history)"""

HIGH_WATER_MARKS = """
SELECT 'state' AS feed, max(add_date) AS mark FROM state_history
UNION ALL
SELECT 'world', max(add_date) FROM country_history"""

PENDING_DATES = f"""
SELECT feed, unnest(generate_series(mark + 1, DATE '2021-01-28', INTERVAL 1 DAY))::DATE AS date, mark
FROM ({HIGH_WATER_MARKS})"""

PENDING_REPORT_DATES = f"""
SELECT *, EXISTS (
    FROM report_files f
    WHERE f.feed = p.feed AND f.file_name = p.file_name AND f.published_at < TIMESTAMP '2021-01-29 00:00:00'
) AS available
FROM (SELECT *, strftime(date, '%m-%d-%Y.csv') AS file_name FROM ({PENDING_DATES})) p"""
