from datetime import UTC, date, datetime, timedelta, timezone

import pytest

from tableaudit.periods import Period, to_epoch_seconds, month_start, to_utc_date
from tests.support.stores import at


def test_naive_datetime_is_treated_as_utc():
    assert to_epoch_seconds(datetime(2019, 8, 31, 23)) == to_epoch_seconds(
        datetime(2019, 8, 31, 23, tzinfo=UTC)
    )
    assert to_epoch_seconds(datetime(2019, 8, 31, 23)) == 1567292400


def test_to_utc_date_converts_time_zone():
    assert to_utc_date(
        datetime(2019, 9, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    ) == date(2019, 8, 31)


@pytest.mark.parametrize(
    ("offset", "start"),
    [(0, date(2019, 1, 1)), (-1, date(2018, 12, 1)), (12, date(2020, 1, 1))],
)
def test_month_start_crosses_years(offset, start):
    assert month_start(date(2019, 1, 31), offset) == start


def test_month_period_includes_leap_day():
    february = Period.month(date(2020, 2, 10))
    assert (february.last_day, february.start, february.end) == (
        date(2020, 2, 29),
        at("2020-02-01"),
        at("2020-03-01"),
    )


def test_period_string_round_trips():
    assert str(Period.parse("2019-05-01/2019-08-31")) == "2019-05-01/2019-08-31"


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2019, 2, 1), date(2019, 1, 31))


def test_calendars_include_all_days_and_months_overlapping_period(spark):
    period = Period(date(2018, 12, 30), date(2019, 1, 1))
    assert [str(row.day) for row in period.days(spark).collect()] == [
        "2018-12-30",
        "2018-12-31",
        "2019-01-01",
    ]
    assert [str(row.month) for row in period.months(spark).collect()] == [
        "2018-12-01",
        "2019-01-01",
    ]
