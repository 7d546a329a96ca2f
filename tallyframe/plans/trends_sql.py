"""Reference SQL for the daily report."""

from tallyframe.plans.shared_sql import (
    CHART_NAME,
    CHARTED,
    JURISDICTION_SUMS,
    OUTPUT_NAME,
    trend_query,
)

TRENDS_OF_SUMS = trend_query(CHARTED, "metric, level, state, county")

DAILY_TRENDS = f"WITH {JURISDICTION_SUMS} {TRENDS_OF_SUMS}"

DAILY_TREND_REPORT = DAILY_TRENDS

INCREMENT_TOTALS = f"""
WITH {JURISDICTION_SUMS}
SELECT metric, level, state, county, sum(daily_new)::BIGINT AS total FROM sums GROUP BY ALL"""

DAILY_CHART_LABELS = f"""
SELECT *,
       {CHART_NAME} || if(metric = 'cases', ' - New Cases per Day', ' - Deaths per Day') AS title,
       'Cumulative:  ' || format('{{:,}}', total) || ' ' || metric || chr(10)
           || 'Updated:  February 10, 2021 06:30AM' AS caption,
       {OUTPUT_NAME} AS output_name
FROM ({INCREMENT_TOTALS})"""

JURISDICTION_SUMMARY = DAILY_CHART_LABELS
