"""Reference SQL for the incremental trend refresh, deriving the changed rows from two full rebuilds."""

from tallyframe.plans.shared_sql import CHARTED, JURISDICTION_SUMS, trend_query

INCREMENTAL_TREND_REFRESH = f"""
WITH {JURISDICTION_SUMS},
counties AS (SELECT state, county, date, daily_new FROM {CHARTED} WHERE metric = 'cases' AND level = 'county'),
rebuilt AS ({trend_query("counties", "state, county")}),
stored AS ({trend_query("(FROM counties WHERE date <= DATE '2021-01-24')", "state, county")})
SELECT state, county, date, if(date <= DATE '2021-01-24', 'update', 'insert') AS action,
       rebuilt.daily_new, rebuilt.trend, stored.trend AS old_trend
FROM rebuilt LEFT JOIN stored USING (state, county, date)
WHERE date > DATE '2021-01-14'"""
