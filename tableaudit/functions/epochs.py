"""Date expressions for epoch seconds in an explicit time zone, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
UTC_ZONE = "UTC"


def epoch_to_date(column: str, time_zone: str = UTC_ZONE) -> Column:
    """Convert an epoch column to the local date in ``time_zone``."""
    local_seconds = F.col(column)
    if time_zone != UTC_ZONE:
        local_seconds = F.unix_seconds(
            F.from_utc_timestamp(F.timestamp_seconds(local_seconds), time_zone)
        )
    return F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def epoch_to_month(column: str, time_zone: str = UTC_ZONE) -> Column:
    """Convert an epoch column to the first day of its month."""
    return F.trunc(epoch_to_date(column, time_zone), "month")


def day_start_epoch(day: Column, time_zone: str = UTC_ZONE) -> Column:
    """Return the first epoch second of ``day``, even if an offset change such as DST skips or repeats midnight."""
    midnight = (F.lit(0),) * 3
    return F.unix_seconds(
        F.make_timestamp_ltz(
            F.year(day), F.month(day), F.day(day), *midnight, F.lit(time_zone)
        )
    )


def month_column(column: str) -> str:
    """Return the partition column name for a table partitioned by the UTC month of ``column``."""
    return f"{column}_month"


def was_updated(
    first_seen_col: str = "first_seen", last_seen_col: str = "last_seen"
) -> Column:
    """Check whether a row was seen again after it was stored. Return null if either timestamp is null."""
    return F.col(first_seen_col) != F.col(last_seen_col)


def has_valid_lifetime(
    first_seen_col: str = "first_seen", last_seen_col: str = "last_seen"
) -> Column:
    """Check that both timestamps are set and in order. A first-seen timestamp of 0 is treated as unset."""
    return (F.col(first_seen_col) > 0) & (F.col(first_seen_col) <= F.col(last_seen_col))
