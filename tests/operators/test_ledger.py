from datetime import timedelta

import pytest

from tableaudit.operators.ledger import (
    locate_run,
    get_max_ids,
    get_next_run_id,
    build_run_summary,
    compute_snapshot_counts,
)
from tableaudit.plans.defaults import AUDIT_TIME
from tableaudit.sources.schemas import COUNT_LEDGER
from tests.support.comparing import collect_by_key
from tests.support.stores import NOW


@pytest.fixture
def ledger(frame):
    """Return a factory that builds a ledger from (run ID, table, count) rows, assigning IDs in input order."""
    return lambda *rows, ts=0: frame(
        COUNT_LEDGER, [(id_, *row[:2], ts, row[2]) for id_, row in enumerate(rows, 1)]
    )


def test_counts_exclude_null_ids_and_include_duplicates_and_empty_tables(frame):
    ids_df = frame(
        "table_name string, id long", [("a", 5), ("a", 5), ("a", None), ("unlisted", 9)]
    )
    assert collect_by_key(
        compute_snapshot_counts(ids_df, ["a", "b"]), "table_name", "n_rows"
    ) == {"a": 2, "b": 0}
    assert collect_by_key(get_max_ids(ids_df, ["a", "b"]), "table_name", "max_id") == {
        "a": 5,
        "b": None,
    }


def test_first_run_id_is_one(ledger):
    run = locate_run(ledger(), AUDIT_TIME)
    assert (run.run_id, run.previous_run_id, run.last_earlier_id) == (1, None, 0)


def test_resumes_run_with_same_audit_time(ledger):
    ledger_df = ledger((3, "rr", 1)).union(ledger((8, "rr", 1), ts=NOW))
    assert get_next_run_id(ledger_df) == 9
    assert get_next_run_id(ledger_df, AUDIT_TIME + timedelta(days=1)) == 9
    resumed_run = locate_run(ledger_df, AUDIT_TIME)
    assert (resumed_run.run_id, resumed_run.previous_run_id) == (8, 3)


def test_does_not_resume_inherited_run_with_same_audit_time(ledger):
    run = locate_run(ledger((3, "rr", 1), ts=NOW), AUDIT_TIME, first_own_run=4)
    assert (run.run_id, run.previous_run_id, run.recorded) == (4, 3, frozenset())


def test_retrying_older_run_reuses_its_run_id(ledger):
    ledger_df = ledger((3, "rr", 1), ts=NOW).union(ledger((4, "rr", 1), ts=NOW + 60))
    assert get_next_run_id(ledger_df, AUDIT_TIME) == 3


@pytest.mark.parametrize("moved", [0, 4, 10])
def test_archiving_does_not_change_live_table_insert_count(ledger, moved):
    summary_df = build_run_summary(
        ledger(
            (1, "rr", 10),
            (1, "exp_rr", 5),
            (2, "rr", 13 - moved),
            (2, "exp_rr", 5 + moved),
        )
    )
    insert_counts = collect_by_key(
        summary_df.filter("run_id = 2"), "table_name", "inserted"
    )
    assert (insert_counts["rr"], insert_counts["exp_rr"]) == (3, moved)


@pytest.mark.parametrize("table", ["key_stats", "unlisted"])
def test_missing_previous_count_does_not_fall_back_to_older_run(ledger, table):
    summary_df = build_run_summary(
        ledger((1, table, 10), (5, "zones", 1), (9, table, 12))
    )
    assert collect_by_key(
        summary_df.filter("run_id = 9"),
        "table_name",
        "previous_run_id",
        "previous_rows",
    )[table] == (5, 0)


def test_summary_uses_latest_count_per_run_and_reports_zero_gauge_inserts(ledger):
    summary_df = build_run_summary(
        ledger((1, "zones", 9), (1, "zones", 7), (1, "ds", 3))
    )
    metrics = collect_by_key(summary_df, "table_name", "delta", "inserted")
    assert (metrics["zones"], metrics["ds"], metrics["exp_ds"]) == (
        (7, 0),
        (3, None),
        (None, None),
    )
