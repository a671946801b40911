"""Default settings for the named jobs, chosen for a store crawled from May 2017 to August 2019."""

from datetime import UTC, date, datetime

from tableaudit.periods import Period

AUDIT_TIME = datetime(2019, 8, 31, 23, tzinfo=UTC)
AUDIT_MONTH = Period.month(AUDIT_TIME.date())
HISTORY_PERIOD = Period(date(2017, 5, 1), date(2019, 8, 31))
SEED = 42
SAMPLE_DAY = date(2019, 7, 16)
SAMPLE_SET_ID = 59_753
