"""Batch SQL equivalents of the world streams' final tables, computed over the full feed."""

from tallyframe.plans.shared_sql import COUNTRY_ROWS, PLACE_COUNTS, WORLD_FEED

STREAM_COUNTRY_TOTALS = f"WITH {WORLD_FEED}, {COUNTRY_ROWS} SELECT * FROM country_rows"

STREAM_DISTINCT_REPORTS = """
SELECT file_name, count(*) AS n_rows,
       coalesce(sum(confirmed), 0)::BIGINT AS confirmed, coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM (SELECT DISTINCT * FROM world_reports)
GROUP BY file_name"""

STREAM_PLACE_INCREMENTS = f"WITH {PLACE_COUNTS} SELECT * FROM place_counts"
