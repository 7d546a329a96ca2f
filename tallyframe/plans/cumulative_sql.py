"""Reference SQL queries for the cumulative report."""

from tallyframe.plans.shared_sql import CHART_NAME, JURISDICTION_SUMS, OUTPUT_NAME

TOTALS_AND_CHANGES_OF_SUMS = """
SELECT c.level, c.state, c.county, c.date,
       c.cumulative AS cum_confirmed, c.cumulative - lag(c.cumulative, 1, 0) OVER series AS new_cases,
       d.cumulative AS cum_deaths, d.cumulative - lag(d.cumulative, 1, 0) OVER series AS new_deaths
FROM (FROM sums WHERE metric = 'cases') c
LEFT JOIN (FROM sums WHERE metric = 'deaths') d
    ON c.state IS NOT DISTINCT FROM d.state AND c.county IS NOT DISTINCT FROM d.county AND c.date = d.date
WINDOW series AS (PARTITION BY c.level, c.state, c.county ORDER BY c.date)"""

CUMULATIVE_TREND_REPORT = f"WITH {JURISDICTION_SUMS} {TOTALS_AND_CHANGES_OF_SUMS}"

LAST_CUMULATIVE = f"""
SELECT unnest(['cases', 'deaths']) AS metric, level, state, county, unnest([cum_confirmed, cum_deaths]) AS total
FROM (FROM ({CUMULATIVE_TREND_REPORT}) QUALIFY date = max(date) OVER ())"""

CUMULATIVE_SUMMARY = f"""
SELECT *,
       {CHART_NAME} || if(metric = 'cases', ' - New Cases Per Day', ' - Deaths per Day') AS title,
       'Cumulative: ' || coalesce(format('{{:,}}', total), 'NA') || ' ' || metric || chr(10)
           || 'Updated: Wed Feb 10 06:30:00 2021' AS caption,
       {OUTPUT_NAME} AS output_name
FROM ({LAST_CUMULATIVE})"""
