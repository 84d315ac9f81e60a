"""Default run dates and times for jobs.

Jobs never read the system clock. Time is always an argument, so any run can be reproduced or backfilled.
"""

from datetime import date, datetime, time, timedelta, timezone

from daybrief.days import DayRange

REPORT_HOUR = time(8, tzinfo=timezone.utc)
RUN_DATE = date(2024, 1, 29)
RUN_TIME = datetime.combine(RUN_DATE, REPORT_HOUR)

LAST_TWO_WEEKS = DayRange.ending(RUN_DATE, 14)
LAST_FOUR_WEEKS = DayRange.ending(RUN_DATE - timedelta(days=1), 28)
HISTORY_RANGE = DayRange(date(2024, 1, 1), date(2024, 1, 30))
