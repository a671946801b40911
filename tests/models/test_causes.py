import random

import pytest

from tableaudit.models.causes import explain_failure_causes
from tableaudit.plans.estimates.jobs import integrity_failure_causes
from tableaudit.plans.integrity.jobs import (
    payload_integrity_full,
    unlinked_archived_sets,
)
from tests.support.comparing import (
    collect_by_key,
    get_physical_plan,
    collect_row_multiset,
)
from tests.support.stores import DAY, at, write_store

CASE_SCHEMA = "check_name string, table_name string, rr_type int, zone_id long, first_seen long, failed boolean"


def test_reports_each_injected_cause_once_and_ignores_noise(frame):
    rng, cases = random.Random(0), []
    for _ in range(20_000):
        table_name = rng.choice(["rrset", "exp_rrset"])
        rr_type = rng.choice([2, 43, 52, None])
        zone = rng.choice([None, *range(40)])
        day = rng.randrange(90)
        failure_rate = 0.9 if day == 17 else 0.5 if (zone, rr_type) == (5, 52) else 0.01
        attributes = (
            table_name,
            rr_type,
            zone,
            at("2019-01-01") + day * DAY if day else None,
        )
        cases += [
            ("planted", *attributes, rng.random() < failure_rate),
            ("noise", *attributes, rng.random() < 0.05),
        ]
        cases.append(("sound", *attributes, False))

    causes = (
        explain_failure_causes(frame(CASE_SCHEMA, cases))
        .orderBy("check_name", "place")
        .collect()
    )
    assert [(row.check_name, row.cause) for row in causes] == [
        ("noise", "all other sets"),
        ("planted", "sets first seen on 2019-01-18"),
        ("planted", "sets of type 52 of zone 5"),
        ("planted", "all other sets"),
        ("sound", "all other sets"),
    ]
    assert [row.failure_rate for row in causes] == pytest.approx(
        [0.05, 0.9, 0.5, 0.01, 0], rel=0.25
    )


def test_full_day_outage_on_dst_transition_is_single_cause(spark, tmp_path):
    timestamps = range(at("2019-03-01"), at("2019-04-01"), 600)
    outage = range(at("2019-03-10 05:00"), at("2019-03-11 04:00"))
    sets = [dict(id=ts, rr_type=2, first_seen=ts) for ts in timestamps]
    payload = [
        dict(table_name="rr", set_id=ts) for ts in timestamps if ts not in outage
    ]
    causes_df = integrity_failure_causes(
        spark, write_store(tmp_path, rrset=sets, payload=payload), "America/New_York"
    )
    assert collect_by_key(causes_df, "cause", "n_sets", "n_failed") == {
        "sets first seen on 2019-03-10": (23 * 6, 23 * 6),
        "all other sets": (len(timestamps) - 23 * 6, 0),
    }


@pytest.mark.parametrize("bad_zones", [600, 5_000])
def test_reports_all_failing_zones_regardless_of_count(spark, bad_zones):
    sets_df = spark.range(20 * bad_zones * 12).selectExpr(
        "'rrset' table_name",
        "2 rr_type",
        "id div 12 zone_id",
        "CAST(NULL AS LONG) first_seen",
        "id",
    )
    injected_df = sets_df.selectExpr(
        "*", "'planted' check_name", "zone_id % 20 = 0 failed"
    )
    noise_df = sets_df.selectExpr(
        "*", "'noise' check_name", "pmod(xxhash64(id), 20) = 0 failed"
    )
    causes_df = explain_failure_causes(injected_df.union(noise_df)).filter(
        "cause != 'all other sets'"
    )
    expected = {("planted", 1, 20 * zone, 12): 1 for zone in range(bad_zones)}
    assert (
        collect_row_multiset(causes_df, "check_name", "place", "zone_id", "n_failed")
        == expected
    )


def test_ranks_causes_by_size_without_broadcast_or_window(frame, as_if_large):
    failures_by_zone = {1: 30, 2: 50, 3: 30, 4: 20}
    cases = [
        ("check", None, None, zone, None, True)
        for zone, count in failures_by_zone.items()
        for _ in range(count)
    ]
    causes_df = explain_failure_causes(
        frame(CASE_SCHEMA, cases + [("check", None, None, 9, None, False)] * 2_000)
    )
    assert collect_by_key(causes_df, "zone_id", "place") == {
        2: 1,
        1: 2,
        3: 2,
        4: 4,
        None: 5,
    }
    assert "Broadcast" not in get_physical_plan(
        causes_df
    ) and "Window" not in get_physical_plan(causes_df)
