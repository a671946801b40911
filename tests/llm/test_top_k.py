import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableaudit.llm import top_k
from tableaudit.llm.jobs import nearest_vectors
from tableaudit.llm.top_k import SortedLists, quantize, top_k_search
from tableaudit.plans.equivalent_sql import get_equivalent_sql
from tests.llm.corpus import with_conflicting_columns, write_table
from tests.support.comparing import (
    assert_matches_sql,
    collect_by_key,
    get_physical_plan,
    collect_row_multiset,
)

VECTOR_SCHEMA = "vec_id long, vector array<long>"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
EDGE_CASE_EMBEDDINGS = [
    (0, [0.5, -0.001]),
    (50, None),
    (2, [1.0, None]),
    (3, [float("nan"), 1.0]),
    (4, [-np.inf, 0.0]),
]


def brute_force_top_k(queries, candidates, k):
    results = Counter()
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id
        )
        results.update(
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scored[:k], 1)
        )
    return results


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-2, 2)] * 3), min_size=1, max_size=40),
    st.integers(1, 6),
    st.integers(1, 4),
)
def test_early_termination_preserves_results_and_ties(vectors, k, n_queries):
    ids = np.arange(len(vectors))
    rows = list(enumerate(vectors))
    expected = {
        (query, id_, score)
        for query, _, id_, score in brute_force_top_k(rows[:n_queries], rows, k)
    }
    for dtype in (float, object):
        matrix = np.array(vectors, dtype)
        result = SortedLists(ids, matrix).best(ids[:n_queries], matrix[:n_queries], k)
        assert set(zip(*result, strict=True)) == expected


def test_early_termination_skips_most_candidates():
    vectors = np.random.default_rng(0).normal(0, 100, (20_000, 3)).round()
    sorted_lists = SortedLists(np.arange(20_000), vectors)
    sorted_lists.best(np.array([-1]), np.array([[3.0, -2.0, 1.0]]), 5)
    assert sorted_lists.scored < 20_000 / 5


@pytest.mark.parametrize("cell_components", [200, 1_000_000])
def test_search_matches_brute_force_across_cell_sizes(frame, cell_components):
    rng = random.Random(0)
    rows = [
        (id_, [1, 2, 3] if id_ % 3 == 0 else rng.choices(range(-4, 5), k=id_ % 7))
        for id_ in range(-9, 300)
    ]
    rows += [rows[0], rows[1]]
    queries = [*rows[:200:4], (1_000, [1] * 9)]
    invalid_rows = [(None, [9, 9, 9]), (500, None), (501, [9, None, 9])]
    result_df = top_k_search(
        frame(VECTOR_SCHEMA, [*queries, queries[0], *invalid_rows]),
        with_conflicting_columns(
            frame(VECTOR_SCHEMA, rows + invalid_rows),
            "score",
            "rank",
            "shard",
            "query_id",
        ),
        k=5,
        cell_components=cell_components,
    )
    assert collect_row_multiset(result_df) == brute_force_top_k(queries, rows, 5)


def test_shard_size_is_bounded_with_skewed_candidate_ids(frame, monkeypatch):
    original_search = top_k._search

    def bounded_search(block, shard, width, k):
        if shard.num_rows > 200:
            raise MemoryError(f"a shard of {shard.num_rows} vectors")
        return original_search(block, shard, width, k)

    monkeypatch.setattr(top_k, "_search", bounded_search)
    rng = random.Random(0)
    rows = [(id_ * (id_ % 2), rng.choices(range(-50, 50), k=3)) for id_ in range(1_000)]
    result_df = top_k_search(
        frame(VECTOR_SCHEMA, rows[:2]),
        frame(VECTOR_SCHEMA, rows),
        k=5,
        cell_components=300,
    )
    assert "hashpartitioning(cell" not in get_physical_plan(result_df)
    assert collect_row_multiset(result_df) == brute_force_top_k(rows[:2], rows, 5)


def test_large_scores_are_exact_with_fewer_than_k_candidates(frame):
    rows = [(1, [2**31, 1]), (2, [2**31, 0]), (3, [2**31, 1]), (4, [-(2**63), 0])]
    result_df = top_k_search(
        frame(VECTOR_SCHEMA, rows[:1]), frame(VECTOR_SCHEMA, rows), k=5
    )
    assert collect_by_key(result_df, "rank", "vec_id", "score") == {
        1: (3, 2**62 + 1),
        2: (2, 2**62),
        3: (4, -(2**63)),
    }


def test_empty_queries_or_candidates_return_no_rows(frame):
    vectors_df = frame(VECTOR_SCHEMA, [(1, [1])])
    empty_df = frame(VECTOR_SCHEMA, [])
    assert (
        top_k_search(vectors_df, empty_df, 5).isEmpty()
        and top_k_search(empty_df, vectors_df, 5).isEmpty()
    )


def test_quantize_floors_components_and_returns_null_for_invalid_vectors(frame):
    vectors_df = frame(EMBEDDING_SCHEMA, EDGE_CASE_EMBEDDINGS).withColumn(
        "vector", quantize("embedding")
    )
    assert collect_by_key(vectors_df, "vec_id", "vector") == {
        0: [128, -1],
        50: None,
        2: None,
        3: None,
        4: None,
    }


def test_nearest_vectors_matches_equivalent_sql(spark, frame, sample_dir, tmp_path):
    edge_cases_df = frame(
        EMBEDDING_SCHEMA,
        [*EDGE_CASE_EMBEDDINGS, (-50, [0.0, 0.0]), (7, [0.25, 0.5]), (6, [0.25, 0.5])],
    )
    for data_dir in (sample_dir, write_table(edge_cases_df, tmp_path, "embeddings")):
        assert_matches_sql(
            nearest_vectors(spark, data_dir),
            data_dir,
            get_equivalent_sql(nearest_vectors),
        )
