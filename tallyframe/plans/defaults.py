"""Default dates and names for jobs. No result depends on the system clock, so runs are reproducible."""

from datetime import date, datetime

# Daily charts start after this date, when reporting had stabilised.
CHART_CUTOFF = date(2020, 1, 27)

# The publisher's earliest report date.
FIRST_REPORT_DAY = date(2020, 1, 22)

# The last date requested by an incremental load.
LOAD_AS_OF = date(2021, 1, 28)

# The update timestamp shown in chart captions. Its date is also the backfill end date.
RUN_TIME = datetime(2021, 2, 10, 6, 30)

# The disease name used in map titles.
DISEASE = "Outbreak"
