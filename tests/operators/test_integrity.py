import pytest

from tableaudit import DNS_STORE
from tableaudit.operators import integrity, joins
from tests.support.comparing import collect_by_key, collect_row_multiset

LIVE = DNS_STORE.live


@pytest.fixture(scope="module")
def sets(frame):
    return frame(
        "id long, rr_type int",
        [(1, 48), (2, 43), (3, 52), (5, 2), (6, 6), (7, 1), (8, None)],
    )


@pytest.fixture(scope="module")
def payload(frame):
    rows = [
        ("dnskey", 1, 1),
        ("dnskey", 1, 1),
        ("ds", None, 2),
        ("ds", 3, 3),
        ("rr", 4, 5),
        ("rr", 5, 7),
    ]
    return frame(
        "table_name string, id long, set_id long",
        [*rows, ("rr", 6, None), ("rr", None, 99)],
    )


@pytest.fixture(scope="module")
def signatures(frame):
    rows = [("rrsig", id_, set_id) for id_, set_id in enumerate([1, 1, 1, 3, 5, 7])]
    return frame("table_name string, id long, set_id long", rows)


def test_only_rows_in_routed_table_count_as_payload(sets, payload, signatures):
    assert collect_by_key(
        integrity.classify_sets(sets, payload.union(signatures), LIVE), "id", "outcome"
    ) == {
        1: "SIGNED",
        2: "UNSIGNED",
        3: "MISSING_PAYLOAD",
        5: "SIGNED",
        6: "MISSING_PAYLOAD",
        7: "UNMAPPED_TYPE",
        8: "UNMAPPED_TYPE",
    }


def test_joins_preserve_duplicates_and_fan_out_per_signature(sets, payload, signatures):
    assert collect_row_multiset(joins.join_payload(sets, payload, LIVE), "set_id") == {
        (1,): 2,
        (2,): 1,
        (5,): 1,
    }
    assert collect_row_multiset(
        joins.join_payload_and_signatures(sets, payload, signatures, LIVE), "set_id"
    ) == {(1,): 6, (5,): 1}


def test_row_in_wrong_table_is_misplaced_but_not_orphaned(sets, payload):
    counts_by_type = collect_by_key(
        integrity.summarize_routes(sets, payload, LIVE),
        "rr_type",
        "n_routed_rows",
        "n_misplaced_rows",
    )
    assert counts_by_type == {
        48: (2, 0),
        43: (1, 0),
        52: (0, 1),
        2: (1, 0),
        6: (0, 0),
        1: (0, 1),
        None: (0, 0),
    }
    assert collect_by_key(
        integrity.find_orphan_rows(sets, payload), "set_id", "n_rows", "min_id"
    ) == {None: (1, 6), 99: (1, None)}


def test_finds_unlinked_sets_when_links_contain_null_archive_id(frame):
    archive_df = frame("id long", [(5,), (6,), (7,)])
    links_df = frame("exp_set_id long", [(5,), (5,), (None,)])
    assert collect_row_multiset(integrity.find_unlinked_sets(archive_df, links_df)) == {
        (6,): 1,
        (7,): 1,
    }


def test_reconcile_moves_reports_first_matching_problem_per_live_id(frame):
    live_df = frame("id long", [(1,), (2,), (3,)])
    archive_df = frame("id long", [(10,), (11,), (12,)])
    links = [
        (2, None),
        (3, 10),
        (3, 11),
        (4, 99),
        (5, 12),
        (5, 12),
        (6, 10),
        (6, 11),
        (None, 10),
    ]
    problems_df = integrity.reconcile_moves(
        live_df, archive_df, frame("set_id long, exp_set_id long", links)
    )
    assert collect_by_key(problems_df, "set_id", "problem") == {
        1: "NEVER_SIGHTED",
        3: "STILL_LIVE",
        4: "LOST",
        6: "MANY_ARCHIVES",
    }
