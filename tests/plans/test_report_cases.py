"""Hand-computed test cases for branches that randomly generated stores rarely cover."""

from datetime import date
from hashlib import md5

from tableaudit import Period
from tableaudit.plans.activity.jobs import (
    daily_observed_sets,
    link_population_check,
    set_lifetime_percentiles,
)
from tableaudit.plans.audits.jobs import calendar_volume_check
from tableaudit.plans.integrity.jobs import sampled_integrity_check
from tableaudit.plans.zones.jobs import zone_health_scorecard, zone_volume_check
from tests.support.comparing import collect_by_key
from tests.support.stores import DAY, NOW, at, make_ledger_rows, write_store


def make_rows_with_ids(*groups):
    """Expand ``(count, row)`` pairs into rows with sequential ids."""
    rows = [row for n_copies, row in groups for _ in range(n_copies)]
    return [dict(row, id=id_) for id_, row in enumerate(rows, 1)]


def test_calendar_check_truncates_once_and_handles_huge_and_missing_zone_counts(
    spark, tmp_path
):
    zone_counts = {1: 2**61, 2: 2**61, 3: 2**61, 4: 2**62, 5: 0, 6: 5, 8: 5}
    ledger = [
        dict(
            id=month,
            run_id=month,
            table_name="zones",
            ts=at(f"2019-{month:02}-09"),
            n_rows=n_zones,
        )
        for month, n_zones in zone_counts.items()
    ]
    store = write_store(
        tmp_path,
        count_ledger=ledger,
        rrset=make_rows_with_ids((100, dict(first_seen=at("2019-03-31 23:59:59")))),
        exp_rrset=make_rows_with_ids(
            (100, dict(first_seen=at("2019-01-01"))),
            (33, dict(first_seen=at("2019-04-01"))),
        ),
    )
    result_df = calendar_volume_check(
        spark, store, Period.parse("2019-04-01/2019-08-31")
    )
    assert collect_by_key(result_df, "month", "past_rows", "expected", "status") == {
        date(2019, 4, 1): (200, 133, "PASS"),
        date(2019, 5, 1): (133, None, "SKIPPED"),
        date(2019, 6, 1): (133, 44, "PASS"),
        date(2019, 7, 1): (33, None, "SKIPPED"),
        date(2019, 8, 1): (0, None, "SKIPPED"),
    }


def test_only_earlier_years_can_mask_month_without_archive_ids(spark, tmp_path):
    links = make_rows_with_ids(
        *((1, dict(seen=at(day), exp_set_id=7)) for day in ("2015-03-02", "2020-04-02"))
    )
    store = write_store(tmp_path, rrset_exp_rel=links)
    result_df = link_population_check(
        spark, store, Period.parse("2019-03-01/2019-04-30")
    )
    assert collect_by_key(result_df, "month", "status", "strict_status") == {
        date(2019, 3, 1): ("PASS", "FAIL"),
        date(2019, 4, 1): ("FAIL", "FAIL"),
    }


def test_zone_tolerance_is_inclusive_and_equal_absolute_deviations_share_rank(
    spark, tmp_path
):
    def make_set_groups(zone_id, n_past, n_current):
        return (n_past, dict(zone_id=zone_id, first_seen=at("2019-05-01"))), (
            n_current,
            dict(zone_id=zone_id, first_seen=NOW),
        )

    live_sets = make_rows_with_ids(
        *make_set_groups(1, 302, 0),
        *make_set_groups(2, 3, 101),
        *make_set_groups(None, 3, 102),
        *make_set_groups(4, 0, 7),
    )
    store = write_store(tmp_path, rrset=live_sets)
    assert collect_by_key(
        zone_volume_check(spark, store),
        "zone_id",
        "deviation",
        "status",
        "deviation_rank",
    ) == {
        None: (101, "FAIL", 1),
        1: (-100, "PASS", 2),
        2: (100, "PASS", 2),
        4: (7, "SKIPPED", 4),
    }


def test_zone_gets_first_matching_status(spark, tmp_path):
    week_ago = NOW - 7 * DAY
    sets = [
        (9, 2, NOW),
        (2, 2, 0),
        (3, 1, week_ago),
        (4, 1, NOW + 1),
        (5, 1, week_ago + 1),
    ]
    rows = make_rows_with_ids(
        *(
            (1, dict(zone_id=zone_id, rr_type=rr_type, last_seen=last_seen))
            for zone_id, rr_type, last_seen in sets
        )
    )
    scorecard_df = zone_health_scorecard(
        spark, write_store(tmp_path, rrset=rows, zones=make_rows_with_ids((5, {})))
    )
    statuses = collect_by_key(scorecard_df, "zone_id", "status")
    assert statuses == {
        9: "UNKNOWN",
        1: "EMPTY",
        2: "BROKEN",
        3: "STALE",
        4: "STALE",
        5: "OK",
    }


def test_sampled_check_continues_after_unsigned_sets_and_reports_link_for_last_draw(
    spark, tmp_path
):
    sample_order = sorted(
        range(1, 6), key=lambda id_: md5(f"7:{id_}".encode()).hexdigest()
    )
    store = write_store(
        tmp_path,
        rrset=make_rows_with_ids((5, dict(rr_type=2))),
        exp_rrset=make_rows_with_ids((5, dict(rr_type=2))),
        payload=[dict(table_name="rr", set_id=id_) for id_ in sample_order],
        exp_payload=[dict(table_name="exp_rr", set_id=id_) for id_ in sample_order],
        rrsig=[dict(set_id=sample_order[2])],
        rrset_exp_rel=[dict(id=1, exp_set_id=sample_order[4])],
        count_ledger=make_ledger_rows({"zones": 1}),
    )
    assert sampled_integrity_check(spark, store, seed=7).orderBy(
        "table_name", "draw"
    ).collect() == [
        *(
            ("exp_rrset", draw, sample_order[draw - 1], "UNSIGNED", None)
            for draw in (1, 2, 3, 4)
        ),
        ("exp_rrset", 5, sample_order[4], "UNSIGNED", True),
        *(("rrset", draw, sample_order[draw - 1], "UNSIGNED", None) for draw in (1, 2)),
        ("rrset", 3, sample_order[2], "SIGNED", None),
    ]


def test_sets_overlapping_period_bounds_are_counted_within_period(spark, tmp_path):
    intervals = [
        ("2010-01-01", "2019-05-01"),
        ("2019-05-03", "2019-05-03 12:00"),
        ("2019-05-03", "2030-01-01"),
    ]
    store = write_store(
        tmp_path,
        rrset=make_rows_with_ids(
            *(
                (1, dict(first_seen=at(start), last_seen=at(end)))
                for start, end in intervals
            )
        ),
    )
    observed_df = daily_observed_sets(
        spark, store, Period.parse("2019-05-01/2019-05-04")
    )
    assert collect_by_key(observed_df, "day", "n_observed", "n_started", "n_ended") == {
        date(2019, 5, 1): (1, 0, 1),
        date(2019, 5, 3): (2, 2, 1),
        date(2019, 5, 4): (1, 0, 0),
    }


def test_lifetime_percentiles_at_block_boundaries(spark, tmp_path):
    lifetimes = [(49, 0), (1, 2**16 - 1), (39, 2**16), (10, 2**30), (1, 2**30 + 1)]
    archived_sets = make_rows_with_ids(
        *(
            (n_copies, dict(first_seen=1, last_seen=1 + seconds))
            for n_copies, seconds in lifetimes
        )
    )
    [row] = set_lifetime_percentiles(
        spark, write_store(tmp_path, exp_rrset=archived_sets)
    ).collect()
    assert (row.rr_type, row.n_sets, row.n_unchanged) == (None, 100, 49)
    assert (row.p50, row.p90, row.p99, row.max_seconds) == (
        2**16 - 1,
        2**30,
        2**30,
        2**30 + 1,
    )
