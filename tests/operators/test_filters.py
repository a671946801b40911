from datetime import date, datetime

import pytest

from tableaudit import Period
from tableaudit.operators import filters
from tests.support.comparing import collect_by_key
from tests.support.stores import at


@pytest.fixture
def around(frame):
    """Return a factory for DataFrames with rows at each timestamp and one second before and after it."""
    return lambda *timestamps: frame(
        "time long", [(at(ts) + offset,) for ts in timestamps for offset in (-1, 0, 1)]
    )


def collect_sorted_times(df):
    return sorted(row.time for row in df.collect())


def test_period_includes_start_and_excludes_end(around):
    start, end = at("2019-03-10"), at("2019-03-11")
    filtered_df = filters.filter_period(
        around("2019-03-10", "2019-03-11"), "time", Period.day(date(2019, 3, 10))
    )
    assert collect_sorted_times(filtered_df) == [start, start + 1, end - 1]


def test_time_range_bounds_are_exclusive(around):
    df = around("2019-03-10", "2019-03-11")
    filtered_df = filters.filter_time_range(
        df, "time", after=datetime(2019, 3, 10), before=datetime(2019, 3, 11)
    )
    assert collect_sorted_times(filtered_df) == [
        at("2019-03-10") + 1,
        at("2019-03-11") - 1,
    ]


def test_trailing_days_preserve_time_of_day_and_have_no_upper_bound(around):
    filtered_df = filters.filter_trailing_days(
        around("2019-03-05 12:00", "2030-01-01"), "time", 7, datetime(2019, 3, 12, 12)
    )
    assert collect_sorted_times(filtered_df) == [
        at("2019-03-05 12:00") + 1,
        *collect_sorted_times(around("2030-01-01")),
    ]


def test_month_of_year_matches_any_year(around):
    filtered_df = filters.filter_month_of_year(
        around("2016-03-01", "2019-02-01"), "time", 2
    )
    assert collect_sorted_times(filtered_df) == [
        at("2016-03-01") - 1,
        at("2019-02-01"),
        at("2019-02-01") + 1,
    ]


def test_recent_ids_lower_bound_is_inclusive(frame):
    df = frame("time long", [(3,), (4,), (7,)])
    assert collect_sorted_times(
        filters.filter_recent_ids(df, "time", highest=7, inserted=3)
    ) == [4, 7]


def test_lookup_returns_one_row_per_key_including_missing_keys(frame):
    sets_df = frame("id long, rr_type int", [(1, 48), (2, None), (3, 6)])
    keys_df = frame("set_id long", [(1,), (1,), (2,), (9,), (None,)])
    result = collect_by_key(
        filters.lookup_keys(sets_df, keys_df), "id", "found", "rr_type"
    )
    assert result == {1: (True, 48), 2: (True, None), 9: (False, None)}
