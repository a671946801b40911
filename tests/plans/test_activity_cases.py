"""Tests for the activity and zone reports, using a small dataset with null and boundary timestamps."""

from datetime import date

import pytest

from tableaudit import DNS_STORE
from tableaudit.plans.activity import jobs
from tableaudit.plans.zones.jobs import top_zones_per_month, zone_month_counts
from tests.support.comparing import assert_rows
from tests.support.stores import (
    DAY,
    NOW,
    at,
    make_link_rows,
    make_set_rows,
    write_store,
)

JULY = at("2019-07-01")
AUGUST = at("2019-08-01")
SEPTEMBER = at("2019-09-01")


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return write_store(
        tmp_path_factory.mktemp("activity"),
        rrset=make_set_rows(
            (1, 5, 2, JULY - 1, JULY),
            (2, 5, 2, JULY, JULY),
            (3, None, None, AUGUST, AUGUST - 1),
            (4, 6, 2, None, JULY),
            (5, 5, 2, AUGUST - 1, AUGUST),
            (6, 6, 2, JULY + 1, None),
        ),
        exp_rrset=make_set_rows(
            (1, 6, 2, JULY, AUGUST - 1), (2, 6, 2, None, AUGUST), (3, 7, 2, 0, 0)
        ),
        rrset_exp_rel=make_link_rows(
            (1, AUGUST - 1, 1, 1),
            (2, AUGUST, None, 99),
            (3, SEPTEMBER - 1, 1, 1),
            (4, SEPTEMBER, 1, 1),
            (5, AUGUST, 1, None),
            (6, None, 1, 1),
            (7, at("2018-08-15"), 1, 1),
        ),
    )


def test_newest_sets_uses_exclusive_bounds(spark, tmp_path):
    cutoff = at("2018-10-28 11:10:50")
    lookback_start = NOW - 250 * DAY
    live_rows = [
        dict(id=id_, first_seen=seen)
        for id_, seen in enumerate([cutoff, lookback_start, NOW, None], 1)
    ]
    assert_rows(
        jobs.newest_sets(spark, write_store(tmp_path, rrset=live_rows)),
        ("newest", 4, 1, None, None),
        ("newest", 3, 2, NOW, None),
        ("newest", 2, 3, lookback_start, None),
        ("after_cutoff", 3, 1, NOW, None),
        ("after_cutoff", 2, 2, lookback_start, None),
        ("before_now", 2, 1, lookback_start, None),
        ("before_now", 1, 2, cutoff, None),
        ("last_250_days", 3, 1, NOW, None),
    )


def test_active_set_counts_uses_exclusive_cutoff_and_no_upper_bound(spark, tmp_path):
    review_time = at("2018-10-28 12:00")
    timestamps = [
        NOW - 7 * DAY,
        NOW - 7 * DAY + 1,
        NOW + DAY,
        review_time - 7 * DAY,
        review_time - 30 * DAY,
        None,
    ]
    live_rows = [dict(id=id_, last_seen=seen) for id_, seen in enumerate(timestamps)]
    assert_rows(
        jobs.active_set_counts(spark, write_store(tmp_path, rrset=live_rows)),
        (NOW, 7, NOW - 7 * DAY, 2),
        (review_time, 7, review_time - 7 * DAY, 3),
        (review_time, 30, review_time - 30 * DAY, 4),
    )


def test_daily_activity_counts_inserts_and_updates_for_every_day(spark, store):
    daily_df = jobs.daily_activity(spark, store)
    assert daily_df.count() == 853
    assert_rows(
        daily_df.filter("n_added + n_updated > 0 OR status != 'WARN'"),
        (date(2019, 6, 30), 1, 0, "WARN"),
        (date(2019, 7, 1), 2, 1, "PASS"),
        (date(2019, 7, 31), 1, 1, "PASS"),
        (date(2019, 8, 1), 1, 1, "PASS"),
    )


def test_monthly_activity_returns_one_row_per_active_month(spark, store):
    assert_rows(
        jobs.monthly_activity(spark, store),
        (date(1970, 1, 1), 0, 0, 1, 1),
        (date(2019, 6, 1), 1, 0, 0, 0),
        (date(2019, 7, 1), 3, 2, 1, 1),
        (date(2019, 8, 1), 1, 1, 0, 1),
    )


def test_updated_sets_listing_matches_differing_timestamps_in_either_order(
    spark, store
):
    assert_rows(
        jobs.updated_sets_listing(spark, store),
        (1, 5, 2, JULY - 1, JULY),
        (3, None, None, AUGUST, AUGUST - 1),
    )


def test_linked_rows_listing_returns_current_month_rows_with_archive_id(spark, store):
    assert_rows(
        jobs.linked_rows_listing(spark, store),
        (2, AUGUST, None, 99),
        (3, SEPTEMBER - 1, 1, 1),
    )


def test_archive_change_check_warns_on_null_first_seen(spark, store):
    monthly_df = jobs.archive_change_check(spark, store)
    assert monthly_df.count() == 28
    assert_rows(
        monthly_df.filter("n_sets > 0 OR status != 'PASS'"),
        (date(2019, 7, 1), 1, 1, "PASS"),
        (date(2019, 8, 1), 1, 0, "WARN"),
    )


def test_zone_month_counts_keeps_null_zone_group(spark, store):
    assert_rows(
        zone_month_counts(spark, store),
        (date(2019, 6, 1), 5, 1, JULY - 1),
        (date(2019, 7, 1), 5, 2, JULY),
        (date(2019, 7, 1), 6, 1, JULY + 1),
        (date(2019, 8, 1), None, 1, AUGUST),
    )


def test_top_zones_counts_live_and_archive_and_breaks_ties_by_lowest_zone_id(
    spark, store
):
    assert_rows(
        top_zones_per_month(spark, store),
        (date(1970, 1, 1), 1, 7, 1, 1.0, 0),
        (date(2019, 6, 1), 1, 5, 1, 1.0, 0),
        (date(2019, 7, 1), 1, 5, 2, 0.5, 1),
        (date(2019, 7, 1), 2, 6, 2, 0.5, 0),
    )


def test_crawl_coverage_uses_inclusive_bounds_and_counts_rows_in_each_overlapping_crawl(
    spark, tmp_path
):
    crawls = [(1, 10, 20), (2, 20, 30), (3, 10, None), (4, 30, 10)]
    polls = [
        dict(id=1, table_name=table, crawl_id=1)
        for table in (*DNS_STORE.stats, "key_stats")
    ]
    store = write_store(
        tmp_path,
        run_stats=[
            dict(id=id_, started=started, ended=ended) for id_, started, ended in crawls
        ],
        rrset=[dict(id=id_, first_seen=seen) for id_, seen in enumerate([9, 10, None])],
        exp_rrset=[dict(id=1, first_seen=20)],
        rrset_exp_rel=[dict(id=1, seen=30), dict(id=2, seen=31)],
        stat_rows=[*polls, dict(table_name="key_stats", crawl_id=2)],
    )
    assert_rows(
        jobs.crawl_coverage(spark, store),
        (1, 2, 0, 5, 4, "PASS"),
        (2, 1, 1, 0, 0, "WARN"),
        (3, 0, 0, 0, 0, "UNFINISHED"),
        (4, 0, 0, 0, 0, "PASS"),
    )
