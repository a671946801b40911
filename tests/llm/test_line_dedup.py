import random
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableaudit.llm import common_lines, line_dedup, patience
from tableaudit.llm.line_dedup import MIN_BLOCK_CHARS, remove_repeated_blocks
from tableaudit.llm.patience import align, common_blocks
from tests.llm.corpus import make_random_text, with_conflicting_columns
from tests.support.comparing import collect_by_key, collect_row_multiset

SEQUENCES = st.text("abcdefg", max_size=14)


@given(SEQUENCES, SEQUENCES)
def test_align_matches_equal_items_in_order(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert align(left, left) == [(i, i) for i in range(len(left))]


@given(SEQUENCES, SEQUENCES)
def test_common_blocks_are_contiguous_in_other_sequence(left, right):
    blocks = common_blocks(left, right)
    assert all(left[block.start : block.stop] in right for block in blocks)
    assert [i for block in blocks for i in block] == [
        i for i, item in enumerate(left) if item in right
    ]


def test_additional_passes_find_moved_and_repeated_blocks():
    assert align("abcxyz", "xyzabc") in (
        [(0, 3), (1, 4), (2, 5)],
        [(3, 0), (4, 1), (5, 2)],
    )
    assert common_blocks("abcxyz-abc", "xyzabc") == [
        range(3),
        range(3, 6),
        range(7, 10),
    ]
    assert len(common_blocks(range(20_000), range(20_000)[::-1])) == 20_000


def test_removes_only_aligned_lines(documents, monkeypatch):
    monkeypatch.setattr(
        patience, "align", lambda left, right: [(1, 1)] if len(left) == 3 else []
    )
    lines = [make_random_text(i, 30) for i in range(3)]
    result = remove_repeated_blocks(
        documents([(1, "\n".join(lines)), (2, "\n".join(lines))])
    )
    assert collect_by_key(result, "doc_id", "removed_lines") == {1: [], 2: [1]}


def test_align_anchors_on_unique_items_and_matches_duplicates_between_anchors():
    assert align("xxxa", "axxx") == [(3, 0)]
    assert align("pxaqxr", "xsatxu") == [(1, 0), (2, 2), (4, 4)]


def test_alignment_determines_block_start_among_duplicate_lines():
    assert common_blocks("xab", "xqxab") == [range(3)]


def test_removes_blocks_from_later_document_only_when_overlap_meets_threshold(
    documents,
):
    at_threshold = f"{'a' * 49}\n{'b' * 49}"
    below_threshold = f"{'c' * 49}\n{'d' * 48}"
    padded = f"  {'a' * 49}\r\n\n{'b' * 49}"
    first = f"one\n{at_threshold}\ntwo\n{below_threshold}"
    rows = [
        (2, f"{below_threshold}\nthree\n{padded}\n\nfour"),
        (1, first),
        (3, first),
        (4, f"{at_threshold} and more"),
    ]
    rows += [(5, f"five\n{below_threshold}"), (6, f"six\n{at_threshold}")]
    assert collect_by_key(
        remove_repeated_blocks(documents(rows)), "doc_id", "text", "removed_lines"
    ) == {
        1: (first, []),
        2: ("three\n\nfour", [0, 1, 3, 4, 5]),
        3: ("", [0, 1, 2, 3, 4, 5]),
        4: (f"{at_threshold} and more", []),
        5: (f"five\n{below_threshold}", []),
        6: ("six", [1, 2]),
    }


@pytest.mark.parametrize("rare_holders", [1, 8])
def test_removes_short_duplicates_and_scattered_lines_but_keeps_incidental_matches(
    documents, rare_holders
):
    a, b, c = "a" * 60, "b" * 60, "c" * 60
    unique = {
        doc_id: "\n".join(f"line {i} of {doc_id}" for i in range(200))
        for doc_id in (3, 4)
    }
    originals = {
        1: f"{a}\none",
        2: f"{b}\n{c}",
        3: f"{a}\n{unique[3]}\n{b}\nend",
        5: f"{a}\n{c}\n{a}",
        10: "short\nnote",
    }
    duplicates = (
        {4: f"end\n{b}\n{unique[4]}\n{a}"}
        | dict.fromkeys(range(11, 30), "short\nnote")
        | {30: "note"}
    )
    result = remove_repeated_blocks(
        documents((originals | duplicates).items()), rare_holders=rare_holders
    )
    assert collect_by_key(result, "doc_id", "text") == originals | dict.fromkeys(
        duplicates, ""
    ) | {4: unique[4]}


@pytest.mark.parametrize(
    ("rare_holders", "block_kinds"), [(1, 1_000), (1, 2), (8, 3), (1_000, 1_000)]
)
def test_removed_lines_match_brute_force_pairwise_alignment(
    documents, monkeypatch, rare_holders, block_kinds
):
    monkeypatch.setattr(common_lines, "BLOCK_KINDS", block_kinds)
    rng, texts = random.Random(0), []
    pool = [make_random_text(i, rng.choice([3, 6, 9, 20])) for i in range(60)]
    for _ in range(150):
        starts = (int(rng.random() ** 2 * len(pool)) for _ in range(3))
        texts.append(
            [
                line
                for start in starts
                for line in pool[start : start + rng.randint(1, rng.choice([1, 5]))]
            ]
        )

    def find_expected_blocks(doc_id, lines):
        min_overlap = min(MIN_BLOCK_CHARS, sum(len(line) + 1 for line in lines))
        for earlier_lines in texts[:doc_id]:
            if (
                sum(
                    len(line) + 1
                    for line in (Counter(lines) & Counter(earlier_lines)).elements()
                )
                >= min_overlap
            ):
                yield from common_blocks(lines, earlier_lines)

    result = remove_repeated_blocks(
        documents(enumerate(map("\n".join, texts))), rare_holders=rare_holders
    )
    expected = {
        doc_id: sorted(set().union(*find_expected_blocks(doc_id, lines)))
        for doc_id, lines in enumerate(texts)
    }
    assert collect_by_key(result, "doc_id", "removed_lines") == expected


def test_keeps_frequent_passage_only_in_first_document(documents, as_if_large):
    passage = make_random_text("passage", 60)
    result = remove_repeated_blocks(
        documents((i, f"opening {i}\n{passage}\nending {i}") for i in range(300))
    )
    expected = {i: f"opening {i}\nending {i}" for i in range(1, 300)} | {
        0: f"opening 0\n{passage}\nending 0"
    }
    assert collect_by_key(result, "doc_id", "text") == expected


def test_deduplicates_long_digest_against_many_earlier_and_later_documents(documents):
    notes = {
        doc_id: "\n".join(make_random_text((doc_id, line), 6) for line in range(10))
        for doc_id in range(0, 6_000, 2)
    }
    digest = "\n".join(f"entry {doc_id}\n{note}" for doc_id, note in notes.items())
    texts = collect_by_key(
        remove_repeated_blocks(documents([*notes.items(), (2_999, digest)])),
        "doc_id",
        "text",
    )
    assert texts.pop(2_999) == "\n".join(
        f"entry {i}" + f"\n{note}" * (i > 2_999) for i, note in notes.items()
    )
    assert texts == {doc_id: note * (doc_id < 2_999) for doc_id, note in notes.items()}


def test_aligns_only_with_overlapping_text_when_many_texts_share_an_id(
    spark, documents, monkeypatch
):
    n_alignments = spark.sparkContext.accumulator(0)

    def common_blocks_spy(left, right):
        n_alignments.add(1)
        return common_blocks(left, right)

    monkeypatch.setattr(line_dedup, "common_blocks", common_blocks_spy)
    originals = [(0, make_random_text(i, 40)) for i in range(1, 201)]
    quoting_docs = [(i, f"quoted\n{make_random_text(i, 40)}") for i in range(1, 201)]

    result = remove_repeated_blocks(documents(originals + quoting_docs))

    assert set(collect_row_multiset(result, "doc_id", "text")) == {
        *originals,
        *((i, "quoted") for i, _ in quoting_docs),
    }
    assert n_alignments.value == len(quoting_docs)


def test_handles_edge_case_rows(documents):
    passage = make_random_text("passage", 60)
    long_text = "\n".join(f"line {i % 40_000}" for i in range(50_000))
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (3, f"own\n{passage}"),
    ]
    rows += [
        (4, passage),
        (4, passage),
        (4, "other"),
        (5, long_text),
        (6, f"{long_text}\nnew"),
    ]
    input_df = with_conflicting_columns(
        documents(rows), "document", "removed", "removed_lines", "hash", "lines"
    )

    result = remove_repeated_blocks(input_df)

    assert result.columns == input_df.columns
    assert collect_row_multiset(result, "document", "removed") == {
        ("document", "removed"): len(rows)
    }
    unchanged = collect_row_multiset(
        input_df.filter("doc_id IS NULL OR doc_id IN (1, 2, 3, 5)"), "doc_id", "text"
    )
    assert collect_row_multiset(result, "doc_id", "text") == {
        **unchanged,
        (4, ""): 2,
        (4, "other"): 1,
        (6, "new"): 1,
    }


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_blocks(documents([])).isEmpty()
