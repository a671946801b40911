"""Jobs that select a few rows from a large table should shuffle little more than those rows."""

import pytest
from pyspark.sql import functions as F

from tableaudit.operators import keys
from tableaudit.operators.backfill import apply_backfill_actions
from tableaudit.operators.quality import find_duplicate_rows
from tableaudit.plans.estimates.jobs import sampled_failure_rate
from tableaudit.plans.integrity.jobs import (
    archive_link_join,
    set_payload_join,
    set_probe,
    snapshot_row_diff,
)
from tests.support.comparing import (
    assert_rows,
    counting_shuffled_rows,
    collect_by_key,
    sum_plan_metric,
    collect_row_multiset,
    collect_plan_metrics,
)
from tests.support.stores import make_link_rows, write_store

N_ROWS = 20_000


@pytest.fixture(autouse=True)
def through_bloom_filters(as_if_large, monkeypatch):
    monkeypatch.setattr(keys, "MAX_LISTED_KEYS", 0)


def test_duplicate_detection_shuffles_only_duplicate_candidates(spark):
    set_id = F.col("id") % (N_ROWS - 100)
    children_df = spark.range(N_ROWS).withColumns(
        {"table_name": F.lit("rr"), "set_id": set_id, "rdata": F.hex(set_id)}
    )
    duplicates_df = find_duplicate_rows(children_df)
    shuffle_metrics = (
        metrics
        for description, metrics in collect_plan_metrics(duplicates_df)
        if description.startswith("Exchange")
    )
    assert (
        max(metrics["shuffleRecordsWritten"] for metrics in shuffle_metrics)
        < N_ROWS / 20
    )
    assert_rows(
        duplicates_df, *(("rr", id_, f"{id_:X}", 2, 2, id_) for id_ in range(100))
    )


def test_snapshot_diff_does_not_shuffle_all_links_for_one_old_missing_set(
    spark, tmp_path
):
    links = make_link_rows(*((id_, 0, id_, id_) for id_ in range(N_ROWS)))
    archived_sets = [dict(id=0), dict(id=N_ROWS - 1)]
    store = write_store(
        tmp_path,
        prev_rrset=[dict(id=5), archived_sets[1]],
        exp_rrset=archived_sets,
        rrset_exp_rel=links,
    )
    with counting_shuffled_rows(spark) as shuffle_counts:
        changes = collect_by_key(
            snapshot_row_diff(spark, store).filter("table_name = 'rrset'"),
            "id",
            "change",
            "exp_set_id",
        )
    assert changes == {5: ("LOST", None), N_ROWS - 1: ("ARCHIVED", N_ROWS - 1)}
    assert 0 < max(shuffle_counts) < 10


def test_backfill_copies_open_links_of_live_sets_without_shuffle(spark, frame):
    columns = {
        "seen": F.col("id"),
        "set_id": F.col("id"),
        "exp_set_id": F.lit(None).cast("long"),
    }
    actions_df = frame(
        "set_id long, action string, filling long",
        [(id_, "FILLED", 7) for id_ in range(0, N_ROWS, 200)],
    )
    backfilled_df, _ = apply_backfill_actions(
        spark.range(N_ROWS).withColumns(columns), actions_df
    )
    assert (
        sum_plan_metric(backfilled_df, "Exchange", "shuffleRecordsWritten")
        < N_ROWS / 20
    )
    assert collect_row_multiset(backfilled_df, "exp_set_id") == {
        (7,): 100,
        (None,): N_ROWS - 100,
    }


def test_sampling_shuffles_only_payload_of_sampled_sets(spark, tmp_path):
    sets = [dict(id=id_, rr_type=2) for id_ in range(N_ROWS)]
    store = write_store(
        tmp_path,
        rrset=sets,
        payload=[dict(table_name="rr", set_id=id_) for id_ in range(3 * N_ROWS)],
    )
    with counting_shuffled_rows(spark) as shuffle_counts:
        assert_rows(
            sampled_failure_rate(spark, store, one_in=100),
            ("rrset", "rr", N_ROWS, N_ROWS // 100, 0, 0.0),
        )
    assert 0 < max(shuffle_counts) < N_ROWS


def test_id_filter_is_exact_above_in_list_and_broadcast_limits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_FILTER_WORDS", 1)
    ids, requested_ids = range(200), range(0, 200, 4)
    store = write_store(
        tmp_path,
        exp_rrset=[dict(id=id_, rr_type=2) for id_ in ids],
        exp_payload=[dict(table_name="exp_rr", set_id=id_) for id_ in ids],
        rrset_exp_rel=make_link_rows(*((id_, 0, id_, id_) for id_ in ids)),
    )
    for job in (archive_link_join, set_payload_join):
        assert collect_row_multiset(job(spark, store, requested_ids), "set_id") == {
            (id_,): 1 for id_ in requested_ids
        }
    probe_df = set_probe(spark, store, requested_ids).filter("table_name = 'exp_rrset'")
    assert collect_by_key(probe_df, "id", "n_payload", "n_links") == dict.fromkeys(
        requested_ids, (1, 1)
    )
