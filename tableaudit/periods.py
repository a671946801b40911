"""Calendar periods for filtering epoch-second columns. Days and months are UTC unless a time zone is specified."""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.epochs import SECONDS_PER_DAY, UTC_ZONE, epoch_to_date

# Length of the repeating Gregorian calendar cycle, in years and in days.
CYCLE_YEARS, CYCLE_DAYS = 400, 146_097
EPOCH_DATE = date(1970, 1, 1)


def to_epoch_seconds(dt: datetime) -> int:
    """Convert ``dt`` to whole Unix epoch seconds. Naive datetimes are treated as UTC."""
    return int(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp())


def epoch_seconds_days_before(dt: datetime, days: int) -> int:
    """Return ``dt`` minus ``days`` in epoch seconds, using fixed 86,400-second days."""
    return to_epoch_seconds(dt) - days * SECONDS_PER_DAY


def to_local_date(dt: datetime, time_zone: str) -> date:
    """The day that holds ``moment`` in a zone such as ``America/New_York``."""
    return datetime.fromtimestamp(to_epoch_seconds(dt), get_time_zone(time_zone)).date()


def to_utc_date(dt: datetime) -> date:
    """Return the UTC date of ``dt``."""
    return to_local_date(dt, UTC_ZONE)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def get_time_zone(name: str) -> ZoneInfo:
    """Look up a time zone by name, raising ``ValueError`` if it is unknown."""
    try:
        return ZoneInfo(name)
    except ZoneInfoNotFoundError:
        raise ValueError(f"unknown time zone {name!r}") from None


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first_day`` to ``last_day`` in ``time_zone``."""

    first_day: date
    last_day: date
    time_zone: str = UTC_ZONE

    def __post_init__(self) -> None:
        get_time_zone(self.time_zone)
        if self.last_day < self.first_day:
            raise ValueError(
                f"the period ends on {self.last_day}, before it starts on {self.first_day}"
            )

    def __str__(self) -> str:
        return f"{self.first_day}/{self.last_day}" + (
            "" if self.time_zone == UTC_ZONE else f"@{self.time_zone}"
        )

    @classmethod
    def parse(cls, text: str) -> "Period":
        """A period written as ``2019-05-01/2019-08-31`` or ``2019-05-01/2019-08-31@America/New_York``."""
        date_range, _, time_zone = text.partition("@")
        first_day, last_day = map(date.fromisoformat, date_range.split("/"))
        return cls(first_day, last_day, time_zone or UTC_ZONE)

    @classmethod
    def day(cls, day: date, time_zone: str = UTC_ZONE) -> "Period":
        """Create a single-day period."""
        return cls(day, day, time_zone)

    @classmethod
    def month(cls, day: date, time_zone: str = UTC_ZONE) -> "Period":
        """Create a period for the calendar month containing ``day``."""
        return cls.day(day, time_zone).whole_months()

    @property
    def start(self) -> int:
        """The inclusive start of the period, in epoch seconds."""
        return self._start_of(self.first_day)

    @property
    def end(self) -> int:
        """The exclusive end of the period, in epoch seconds."""
        return self._start_of(self.last_day + timedelta(days=1))

    def whole_months(self) -> "Period":
        """Return the period expanded to calendar month boundaries."""
        last_day = month_start(self.last_day, 1) - timedelta(days=1)
        return replace(self, first_day=month_start(self.first_day), last_day=last_day)

    def each_month(self) -> list["Period"]:
        """Return the calendar months that overlap the period."""
        n_months = (
            12 * (self.last_day.year - self.first_day.year)
            + self.last_day.month
            - self.first_day.month
            + 1
        )
        return [
            self.month(month_start(self.first_day, offset), self.time_zone)
            for offset in range(n_months)
        ]

    def with_lead_in(self, days: int) -> "Period":
        """Return the period with its start moved back by ``days``."""
        return replace(self, first_day=self.first_day - timedelta(days=days))

    def contains(self, column: str) -> Column:
        """Check whether an epoch column is within the period, using a plain range to allow predicate pushdown."""
        return F.col(column).between(self.start, self.end - 1)

    def touches(self, utc_month_col: str) -> Column:
        """Check whether the UTC month starting on the date in ``utc_month_col`` overlaps the period."""
        first, last = (
            month_start(datetime.fromtimestamp(epoch, UTC).date())
            for epoch in (self.start, self.end - 1)
        )
        return F.col(utc_month_col).between(first, last)

    def days(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one row per ``day`` of the period."""
        epoch_days = spark.range(
            (self.first_day - EPOCH_DATE).days,
            (self.last_day - EPOCH_DATE).days + 1,
            numPartitions=1,
        )
        return epoch_days.select(
            F.date_from_unix_date(F.col("id").cast("int")).alias("day")
        )

    def months(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``month`` that overlaps the period, represented by its first day."""
        return (
            self.whole_months()
            .days(spark)
            .filter(F.dayofmonth("day") == 1)
            .toDF("month")
        )

    def _start_of(self, day: date) -> int:
        return to_epoch_seconds(
            datetime.combine(day, time.min, get_time_zone(self.time_zone))
        )


@dataclass(frozen=True)
class MonthOfYear:
    """A calendar ``month`` (1-12) across all years, in ``time_zone``."""

    month: int
    time_zone: str = UTC_ZONE

    def __post_init__(self) -> None:
        get_time_zone(self.time_zone)
        if not 1 <= self.month <= 12:
            raise ValueError(f"there is no month {self.month}")

    def contains(self, column: str) -> Column:
        """Check whether an epoch column is within this month."""
        return F.month(epoch_to_date(column, self.time_zone)) == self.month

    def touches(self, utc_month_col: str) -> Column:
        """Check whether the UTC month starting on the date in ``utc_month_col`` can overlap this month."""
        month_offsets = [0] if self.time_zone == UTC_ZONE else [-1, 0, 1]
        return F.month(utc_month_col).isin(
            [(self.month + offset - 1) % 12 + 1 for offset in month_offsets]
        )

    def bounds(self, year: int) -> tuple[int, int]:
        """Return the month's ``[start, end)`` epoch seconds in ``year``, even for years outside the range of ``date``."""
        supported_year = (
            year
            if 1 < year < 9_999
            else year % CYCLE_YEARS + (CYCLE_YEARS if year <= 1 else 9_200)
        )
        offset_seconds = (
            (year - supported_year) // CYCLE_YEARS * CYCLE_DAYS * SECONDS_PER_DAY
        )
        period = Period.month(date(supported_year, self.month, 1), self.time_zone)
        return period.start + offset_seconds, period.end + offset_seconds


Span = Period | MonthOfYear
