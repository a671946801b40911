import random

import pytest
from pyspark.sql import functions as F

from tableaudit.operators import keys, skew
from tableaudit.operators.filters import lookup_keys
from tableaudit.operators.keys import KeySet, sparse_lookup_join
from tableaudit.sources.workspace import materialize
from tests.support.comparing import (
    assert_rows,
    collect_by_key,
    sum_plan_metric,
    get_physical_plan,
    collect_row_multiset,
)

N_SETS = 50_000
LOOKUP_IDS = [*range(0, N_SETS, 97), -(2**63), 2**63 - 1]


@pytest.fixture(params=["listed", "broadcast", "filtered"])
def means(request, as_if_large, monkeypatch):
    """Parametrize over the key prefiltering strategies, with automatic broadcast joins disabled."""
    monkeypatch.setattr(
        keys, "MAX_LISTED_KEYS", 1_000 if request.param == "listed" else 0
    )
    monkeypatch.setattr(
        skew, "MAX_BROADCAST_ROWS", 0 if request.param == "filtered" else 1_000
    )
    return request.param


@pytest.fixture
def too_many_to_broadcast(monkeypatch):
    """Lower the broadcast row limit so the IDs exceed it. Spark can still auto-broadcast tables with small files."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1_000)


@pytest.fixture(scope="module")
def sets(spark):
    return materialize(
        spark.range(N_SETS).withColumn("rr_type", F.col("id") % 7), "sets"
    )


def test_lookup_shuffles_only_matching_sets_and_few_false_positives(frame, sets, means):
    result_df = lookup_keys(
        sets, frame("set_id long", [(id_,) for id_ in (*LOOKUP_IDS, *LOOKUP_IDS, None)])
    )
    n_shuffled_sets = sum_plan_metric(
        result_df, "Exchange hashpartitioning(id#", "shuffleRecordsWritten"
    ) - len(LOOKUP_IDS)
    assert (
        0
        <= n_shuffled_sets - (len(LOOKUP_IDS) - 2)
        <= (N_SETS // 100 if means == "filtered" else 0)
    )
    expected = {
        id_: (True, id_ % 7) if 0 <= id_ < N_SETS else (False, None)
        for id_ in LOOKUP_IDS
    }
    assert collect_by_key(result_df, "id", "found", "rr_type") == expected


def test_select_is_exact_and_preserves_duplicates_with_saturated_filter(
    spark, frame, means, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_FILTER_WORDS", 1)
    rows = [("x", id_) for id_ in (*range(200), *[6] * 100, None)]
    key_set = KeySet.of(spark, frame("id int", [(id_,) for id_ in range(0, 300, 3)]))
    selected_df = key_set.select(frame("key string, set_id long", rows), "set_id")
    assert collect_row_multiset(selected_df) == {
        ("x", id_): 101 if id_ == 6 else 1 for id_ in range(0, 200, 3)
    }


@pytest.mark.parametrize("step", [2, 2_000])
def test_large_key_set_broadcasts_under_eight_bytes_per_id(
    spark, too_many_to_broadcast, step
):
    n_ids = 400_000
    n_hot_key_rows = 3 * skew.ROWS_PER_SLICE
    hot_key_df = spark.range(n_hot_key_rows).select(F.lit(step).alias("id"))
    df = spark.range(0, n_ids * step, step // 2).union(hot_key_df)
    selected_df = KeySet.of(spark, spark.range(0, n_ids * step, step)).select(df, "id")
    totals_df = selected_df.agg(F.count("*"), F.sum("id"))
    assert sum_plan_metric(totals_df, "BroadcastExchange", "dataSize") < 8 * n_ids
    assert_rows(
        totals_df, (n_ids + n_hot_key_rows, step * (sum(range(n_ids)) + n_hot_key_rows))
    )


def test_large_dense_key_set_selects_exact_rows_without_shuffle(
    spark, frame, as_if_large
):
    dense_ids = [
        id_
        for start in (-(2**63), -4_500, 2**63 - 9_000)
        for id_ in range(start, start + 9_000)
    ]
    ids = {
        *random.Random(0).sample(dense_ids, 9_000),
        dense_ids[0],
        dense_ids[-1],
        -1,
        0,
    }
    df = frame(
        "set_id long, block long", [(id_, 7) for id_ in (*dense_ids, 0, 2**40, None)]
    )
    key_set = KeySet.of(spark, ids)
    selected_df = key_set.select(df, "set_id")
    assert (
        sum_plan_metric(
            selected_df, "Exchange hashpartitioning(set_id#", "shuffleRecordsWritten"
        )
        == 0
    )
    assert collect_row_multiset(selected_df) == {
        (id_, 7): 2 if id_ == 0 else 1 for id_ in ids
    }
    assert collect_row_multiset(selected_df) + collect_row_multiset(
        key_set.rest(df, "set_id")
    ) == collect_row_multiset(df)


def test_id_range_predicates_are_pushed_down_to_scan(spark, frame, sets, means):
    key_set = KeySet.of(spark, frame("id long", [(5,), (6,), (40_000,), (40_001,)]))
    plan = get_physical_plan(key_set.narrow(sets, "id"))
    assert "LessThanOrEqual(id,6)" in plan and "GreaterThanOrEqual(id,40000)" in plan


def test_lookup_with_empty_or_null_keys_returns_no_rows(frame, sets):
    assert (
        lookup_keys(sets, []).isEmpty()
        and lookup_keys(sets, frame("id long", [(None,)])).isEmpty()
    )


@pytest.mark.parametrize("ids", [[], [*range(0, 150, 9), 199]])
def test_narrow_and_rest_are_complementary(spark, frame, means, monkeypatch, ids):
    monkeypatch.setattr(keys, "MAX_FILTER_WORDS", 1)
    df = frame(
        "word long, set_id long", [(0, id_) for id_ in (*range(-50, 250), 9, 10, None)]
    )
    ranged_key_set = KeySet.of(spark, frame("id long", [(id_,) for id_ in ids]))
    for key_set in (ranged_key_set, ranged_key_set.unranged()):
        candidates, excluded = collect_row_multiset(
            key_set.narrow(df, "set_id")
        ), collect_row_multiset(key_set.rest(df, "set_id"))
        assert candidates + excluded == collect_row_multiset(df) and not {
            id_ for _, id_ in excluded
        } & set(ids)


def test_large_in_list_is_not_pushed_down_to_scan(spark, sets):
    ids = range(0, N_SETS, 7)
    selected_df = KeySet.of(spark, ids).select(sets, "id")
    assert "In(id" not in get_physical_plan(selected_df) and collect_row_multiset(
        selected_df, "id"
    ) == {(id_,): 1 for id_ in ids}


def test_unmatched_rows_bypass_shuffle_join(frame, sets, as_if_large):
    lookup_df = frame("id long, note long", [(id_, id_) for id_ in LOOKUP_IDS])
    joined_df = sparse_lookup_join(sets, lookup_df, "id")
    assert (
        sum_plan_metric(
            joined_df, "Exchange hashpartitioning(id#", "shuffleRecordsWritten"
        )
        < N_SETS / 20
    )
    assert collect_row_multiset(joined_df) == collect_row_multiset(
        sets.join(lookup_df, "id", "left")
    )


def test_sparse_ids_read_at_most_one_parquet_page_each_in_sorted_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keys, "KEYS_PER_SCAN", 64)
    n_rows = 200_000
    rows_per_page = 100
    path = str(tmp_path / "sorted")
    monkeypatch.setattr(keys, "SCATTER", rows_per_page)
    spark.range(n_rows).write.option(
        "parquet.page.row.count.limit", rows_per_page
    ).parquet(path)
    ids = random.Random(0).sample(range(n_rows), 150)
    df = spark.read.parquet(path)
    range_scan_df, point_lookup_df = (
        KeySet.of(spark, ids, is_sorted).select(df, "id") for is_sorted in (False, True)
    )
    assert (
        sum_plan_metric(point_lookup_df, "FileScan", "numOutputRows")
        <= len(ids) * rows_per_page
    )
    assert sum_plan_metric(range_scan_df, "FileScan", "numOutputRows") > n_rows / 2
    assert collect_row_multiset(point_lookup_df) == {(id_,): 1 for id_ in ids}


def test_dense_or_oversized_key_sets_do_not_use_point_lookups(spark):
    sparse_ids = range(0, 10**6 * (keys.MAX_SOUGHT_KEYS + 1), 10**6)
    assert KeySet.of(spark, sparse_ids[1:], for_sorted_rows=True).is_sought
    for ids in ([], range(0, 400_000, 400), sparse_ids):
        assert not KeySet.of(spark, ids, for_sorted_rows=True).is_sought
