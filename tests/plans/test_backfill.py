from collections import defaultdict

import pytest

from tableaudit import load_tables
from tableaudit.operators.backfill import plan_archive_id_backfill
from tableaudit.plans.integrity.jobs import link_archive_id_backfill
from tableaudit.sources.versions import get_latest_path
from tests.support.comparing import (
    assert_rows,
    collect_by_key,
    collect_row_multiset,
    sql_rows,
)
from tests.support.stores import make_link_rows, write_store


def expected_backfill_rows(data_dir):
    links = sql_rows(
        data_dir,
        "SELECT id, seen, set_id, exp_set_id FROM rrset_exp_rel WHERE set_id IS NOT NULL",
    )
    live_ids, archive_ids = (
        {row[0] for row in sql_rows(data_dir, f"FROM {name}")}
        for name in ("rrset", "exp_rrset")
    )
    candidates = defaultdict(set)
    set_ids_by_archive_id = defaultdict(set)
    for *_, set_id, exp_set_id in links:
        if exp_set_id in archive_ids:
            candidates[set_id].add(exp_set_id)
            set_ids_by_archive_id[exp_set_id].add(set_id)
    for id_, seen, set_id, exp_set_id in links:
        if exp_set_id is None and set_id not in live_ids:
            if [
                set_ids_by_archive_id[archive_id] for archive_id in candidates[set_id]
            ] == [{set_id}]:
                yield id_, set_id, seen, "FILLED", min(candidates[set_id])
            else:
                yield id_, set_id, seen, (
                    "AMBIGUOUS" if candidates[set_id] else "UNKNOWN"
                ), None


def test_backfills_only_one_to_one_matches(spark, tmp_path):
    id_pairs = [
        (1, 10),
        (1, 10),
        (1, 99),
        (2, 20),
        (2, 21),
        (3, 30),
        (4, 30),
        (5, 99),
        (None, 10),
    ]
    links = [(set_id or 0, None, set_id, None) for set_id in (1, 2, 3, 4, 5, 6, None)]
    links += [(id_, 5, *id_pair) for id_, id_pair in enumerate(id_pairs, 100)]
    archive_rows = [dict(id=id_) for id_ in (10, 20, 21, 30)]
    store = write_store(
        tmp_path,
        rrset=[dict(id=4)],
        exp_rrset=archive_rows,
        rrset_exp_rel=make_link_rows(*links),
    )
    assert collect_by_key(
        link_archive_id_backfill(spark, store), "set_id", "action", "exp_set_id"
    ) == {
        1: ("FILLED", 10),
        **dict.fromkeys([2, 3], ("AMBIGUOUS", None)),
        **dict.fromkeys([5, 6], ("UNKNOWN", None)),
    }


@pytest.mark.parametrize("is_large", [False, True])
def test_backfill_changes_only_filled_rows_and_is_idempotent(
    spark, data_dir, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    expected = list(expected_backfill_rows(data_dir))
    tables = load_tables(spark, data_dir)
    assert_rows(link_archive_id_backfill(spark, data_dir, str(tmp_path)), *expected)

    updates = {row[0]: row[-1] for row in expected}
    backfilled_df = spark.read.parquet(get_latest_path(spark, str(tmp_path)))
    assert_rows(
        backfilled_df,
        *(
            (*row[:3], updates.get(row[0], row[3]))
            for row in collect_row_multiset(tables.links)
        ),
    )
    assert (
        plan_archive_id_backfill(tables.live, tables.archive, backfilled_df)
        .filter("action = 'FILLED'")
        .isEmpty()
    )
