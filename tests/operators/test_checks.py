"""Test each audit check with both passing and failing inputs."""

import pytest

from tableaudit import DNS_STORE
from tableaudit.operators import checks
from tableaudit.plans.defaults import AUDIT_TIME
from tableaudit.sources.schemas import COUNT_LEDGER
from tests.support.comparing import collect_by_key
from tests.support.stores import at

STATS_GROWTH = dict.fromkeys(DNS_STORE.stats, 1)

# Each case holds a run's row count deltas (None if not counted), non-PASS findings and non-PASS verdicts.
GROWTH_CASES = {
    "healthy": ({"rrset": 5, "exp_rrset": 3, "rr": 4, **STATS_GROWTH}, set(), {}),
    "archiving only": ({"rrset": -3, "exp_rrset": 3, "rr": -6, "exp_rr": 6}, set(), {}),
    "root grows alone": (
        {"rrset": 5, **STATS_GROWTH},
        {"root_growth rrset FAIL"},
        {"rrset": "GREW_ALONE"},
    ),
    "child grows alone": (
        {"rrsig": 2},
        {"root_idle rrset FAIL", "child_growth rrsig FAIL"},
        {"rrset": "CHILDREN_MOVED", "rrsig": "GREW_ALONE"},
    ),
    "links grow alone": (
        {"rrset_exp_rel": 1},
        {"child_growth rrset_exp_rel FAIL"},
        {"rrset_exp_rel": "GREW_ALONE"},
    ),
    "live loss": (
        {"rrset": -5, "exp_rrset": 2},
        {"row_loss rrset FAIL"},
        {"rrset": "ROW_LOSS"},
    ),
    "set archive loss": (
        {"rrset": 5, "exp_rrset": -2, "rr": 1, **STATS_GROWTH},
        {"row_loss exp_rrset WARN"},
        {},
    ),
    "child archive loss": (
        {"rrset": 5, "ds": 4, "exp_ds": -1, **STATS_GROWTH},
        {"row_loss exp_ds FAIL"},
        {"ds": "ARCHIVE_LOSS"},
    ),
    "stats stall and loss": (
        {"rrset": 1, "rr": 1, **STATS_GROWTH, "key_stats": 0, "zone_stats": -1},
        {"stats_growth key_stats WARN", "row_loss zone_stats WARN"},
        {},
    ),
    "unjudged tables shrink": ({"run_stats": -1, "zones": -1}, set(), {}),
    "a missing count that the root does not need": (
        {"rrset": 1, "rr": 1, "exp_ds": None, **STATS_GROWTH},
        {"row_loss ds SKIPPED", "row_loss exp_ds SKIPPED"},
        {"ds": "SKIPPED"},
    ),
    "a missing count that might have saved the root": (
        {"rrset": 1, "ds": None, **STATS_GROWTH},
        {"row_loss ds SKIPPED", "root_growth rrset SKIPPED"},
        {"ds": "SKIPPED", "rrset": "SKIPPED"},
    ),
}


@pytest.mark.parametrize(
    ("live", "archive", "expected"),
    [
        (4, 0, {"rrset": 4, "exp_rrset": 0}),
        (-1, 3, None),
        (4, -1, None),
        (None, 3, None),
    ],
)
def test_integrity_insert_counts_are_none_on_set_table_row_loss_or_missing_count(
    frame, live, archive, expected
):
    summary_df = frame(
        "table_name string, inserted long",
        [("rrset", live), ("exp_rrset", archive), ("rr", -9)],
    )
    assert checks.get_integrity_insert_counts(summary_df) == expected


@pytest.mark.parametrize(
    ("first_seen", "last_seen", "status"),
    [
        (1, at("2019-08-31"), "PASS"),
        (1, at("2019-08-31") - 1, "WARN"),
        (1, at("2019-09-01"), "WARN"),
        (None, at("2019-08-31"), "WARN"),
        (at("2019-08-31"), at("2019-08-31"), "WARN"),
    ],
)
def test_warns_if_no_set_was_updated_today(frame, first_seen, last_seen, status):
    live_df = frame("first_seen long, last_seen long", [(first_seen, last_seen)])
    assert checks.check_updated_today(live_df, AUDIT_TIME).first().status == status


@pytest.mark.parametrize(
    ("first_seen", "last_seen", "expected"),
    [
        (1, at("2019-08-01"), ("PASS", 0)),
        (at("2019-08-01"), at("2019-08-01"), ("WARN", 1)),
        (None, at("2019-08-01"), ("WARN", 1)),
        (at("2019-07-31"), at("2019-07-31"), ("PASS", 0)),
    ],
)
def test_warns_on_any_unchanged_archived_set_in_current_month(
    frame, first_seen, last_seen, expected
):
    archive_df = frame(
        "first_seen long, last_seen long",
        [(first_seen, last_seen), (1, at("2019-08-09"))],
    )
    finding = checks.check_archive_changed(archive_df, AUDIT_TIME).first()
    assert (finding.status, finding.observed) == expected


@pytest.mark.parametrize(
    ("seen", "match_year", "status"),
    [
        ("2019-08-02", True, "PASS"),
        ("2018-08-02", False, "PASS"),
        ("2018-08-02", True, "FAIL"),
        ("2019-07-31", False, "FAIL"),
    ],
)
def test_previous_year_links_count_unless_match_year_is_set(
    frame, seen, match_year, status
):
    links_df = frame(
        "seen long, exp_set_id long", [(at(seen), 7), (at("2019-08-20"), None)]
    )
    assert (
        checks.check_link_populated(links_df, AUDIT_TIME, match_year=match_year)
        .first()
        .status
        == status
    )


def test_integrity_checks_count_invalid_sets_and_skip_empty_tables(frame):
    rows = [
        ("exp_rrset", "MISSING_PAYLOAD", True),
        ("exp_rrset", "UNMAPPED_TYPE", True),
        ("exp_rrset", "SIGNED", True),
    ]
    outcomes_df = frame("table_name string, outcome string, linked boolean", rows)

    def run_check(check):
        return collect_by_key(check(outcomes_df), "table_name", "status", "observed")

    assert run_check(checks.check_payload_integrity) == {
        "rrset": ("SKIPPED", 0),
        "exp_rrset": ("FAIL", 1),
    }
    assert run_check(checks.check_routed_types) == {
        "rrset": ("SKIPPED", 0),
        "exp_rrset": ("WARN", 1),
    }
    assert run_check(checks.check_link_integrity) == {"rrset_exp_rel": ("PASS", 0)}
