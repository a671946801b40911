import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tableaudit.llm import simhash
from tableaudit.llm.jobs import near_duplicate_groups
from tests.llm.corpus import make_random_text, with_conflicting_columns, write_table
from tests.support.comparing import (
    collect_by_key,
    get_physical_plan,
    collect_row_multiset,
    sql_rows,
)

MASK = 2**64 - 1


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) & MASK).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


@given(st.text("aBÉé \t\n\x0b\x1c \U0001f511", max_size=30))
def test_fingerprint_matches_reference_simhash(text):
    assert simhash.fingerprint(text.encode()) & MASK == reference_simhash(text)


@given(st.integers(0, MASK), st.sets(st.integers(0, 63), max_size=4))
def test_fingerprints_within_max_distance_share_a_signature(fingerprint, flipped_bits):
    neighbor = fingerprint ^ sum(1 << bit for bit in flipped_bits)
    assert any(
        fingerprint & mask == neighbor & mask
        for mask in simhash.signature_masks(len(flipped_bits))
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_connected_components_match_brute_force_with_dense_clusters(
    frame, max_distance
):
    rng, fingerprints = random.Random(max_distance), set()
    for cluster_size in (300, 5, 5, 5, 5):
        center = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, 4)) for _ in range(cluster_size)
        )
        fingerprints |= {
            (center ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }

    edges = simhash.find_fingerprint_pairs(
        frame("fingerprint long", [(value,) for value in fingerprints]), max_distance
    ).collect()

    assert all(0 < distance(*edge) <= max_distance for edge in edges)
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)


def test_sample_corpus_near_duplicate_clusters_match_brute_force(
    spark, documents, sample_dir, tmp_path
):
    texts = dict(sql_rows(sample_dir, "SELECT doc_id, text FROM documents"))
    texts |= {-doc_id: f"{texts[doc_id]} appended" for doc_id in range(1, 100)}
    data_dir = write_table(documents(texts.items()), tmp_path, "documents")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, similar_pairs
        ).items()
    }
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    assert (
        collect_by_key(
            near_duplicate_groups(spark, data_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


@pytest.fixture
def odd_documents(documents):
    long_text = make_random_text("long", 200_000)
    short_text = make_random_text("short", 50)
    rows = [
        (9, long_text),
        (4, f"{long_text} end"),
        (7, None),
        (6, ""),
        (8, " \n"),
        (None, short_text),
        (None, "alone"),
    ]
    rows += [
        (4, "another text"),
        *[(20, short_text)] * 2,
        *((doc_id, short_text.upper()) for doc_id in range(21, 80)),
    ]
    return with_conflicting_columns(
        documents(rows), "document", "fingerprint", "component_id"
    )


def test_assigns_edge_case_rows_to_expected_clusters(odd_documents, as_if_large):
    expected = {
        (9, 4): 1,
        (4, 4): 2,
        (6, 6): 1,
        (7, 6): 1,
        (8, 6): 1,
        (None, 20): 1,
        (None, None): 1,
        (20, 20): 2,
    }
    expected |= {(doc_id, 20): 1 for doc_id in range(21, 80)}
    assert (
        collect_row_multiset(
            simhash.cluster_by_simhash(odd_documents), "doc_id", "component_id"
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(odd_documents):
    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert collect_row_multiset(deduplicated_df, "doc_id") == {
        (4,): 2,
        (6,): 1,
        (20,): 1,
        (None,): 1,
    }
    assert collect_row_multiset(deduplicated_df) <= collect_row_multiset(odd_documents)


def test_duplicate_rows_are_partially_aggregated_before_shuffle(
    odd_documents, as_if_large
):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_physical_plan(simhash.drop_near_duplicates(odd_documents)),
        re.MULTILINE,
    )
    assert operators[: operators.index("SortMergeJoin")].count("SortAggregate") == 2
    assert operators[operators.index("SortAggregate") + 1] == "Exchange"


def test_empty_input_returns_no_clusters(documents):
    assert simhash.cluster_by_simhash(documents([])).isEmpty()


def test_rejects_max_distance_requiring_too_many_signatures(frame):
    with pytest.raises(ValueError, match="from 0 to 4"):
        simhash.find_fingerprint_pairs(frame("fingerprint long", []), 5)
