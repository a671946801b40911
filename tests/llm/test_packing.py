import os
from collections import Counter, defaultdict
from functools import cache
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tableaudit.llm import tokens
from tableaudit.llm.bin_packing import (
    BinGroup,
    best_fit_decreasing,
    plan_packing,
    reduce_by_dominance,
)
from tableaudit.llm.jobs import packed_pieces
from tableaudit.llm.packing import pack_documents, assign_pieces_to_sequences
from tests.llm.corpus import make_random_text, with_conflicting_columns
from tests.support.comparing import assert_rows, collect_row_multiset

CAPACITY = 20
LENGTHS = st.integers(1, CAPACITY)


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def length_histogram(lengths, capacity=CAPACITY):
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def listed(counts):
    return np.repeat(np.arange(len(counts)), counts).tolist()


def brute_force_min_bins(lengths):
    """Return the minimum bin count by trying every assignment of items to bins."""

    @cache
    def search(n_placed, free_space):
        if n_placed == len(lengths):
            return len(free_space)
        candidates = (*free_space, CAPACITY)
        next_states = (
            (*free_space[:i], space - lengths[n_placed], *free_space[i + 1 :])
            for i, space in enumerate(candidates)
        )
        return min(
            search(n_placed + 1, tuple(sorted(free_space)))
            for free_space in next_states
            if min(free_space) >= 0
        )

    return search(0, ())


def validate_and_count_sequences(placements, capacity):
    """Assert that (sequence_id, offset, length) placements have no gaps or overflow, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths))) and all(
        size <= capacity for size in sequence_lengths.values()
    )
    return len(sequence_lengths)


def expected_chunks(rows, tokenizer_name, capacity):
    """Yield (doc_id, piece, start, ids) for each piece, tokenizing each full text in a single call."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            yield doc_id, start // capacity, start, np.array(
                ids[start : start + capacity], "<u4"
            ).tobytes()


@settings(max_examples=600, deadline=None)
@given(st.lists(LENGTHS, max_size=9) | st.lists(st.integers(4, 11), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_groups, remainder = reduce_by_dominance(length_histogram(lengths))
    assert sum(group.copies for group in fixed_groups) + brute_force_min_bins(
        listed(remainder)
    ) == brute_force_min_bins(lengths)


@pytest.mark.parametrize(
    ("lengths", "contents"),
    [
        ([19, 2, 2, 2], [19]),
        ([12, 8, 1, 1, 1], [12, 8]),
        ([12, 7, 5, 5], [12, 7]),
        ([11, 8, 4, 3, 3], [11, 8]),
        ([10, 6, 5, 4, 4], [10, 6, 4]),
    ],
)
def test_dominance_reduction_finds_each_kind_of_dominant_set(lengths, contents):
    assert reduce_by_dominance(length_histogram(lengths))[0][0] == BinGroup(
        tuple(Counter(contents).items()), 1
    )


def test_dominance_reduction_is_skipped_when_three_more_items_fit():
    assert reduce_by_dominance(length_histogram([10, 7, 3, 3, 2]))[0] == []


@given(st.lists(LENGTHS, max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    expected_space = []
    for length in sorted(lengths, reverse=True):
        expected_space += [CAPACITY] * all(space < length for space in expected_space)
        expected_space[
            expected_space.index(
                min(space for space in expected_space if space >= length)
            )
        ] -= length
    bin_groups = best_fit_decreasing(length_histogram(lengths))
    free_space = [
        CAPACITY - sum(size * count for size, count in contents)
        for contents, copies in bin_groups
        for _ in range(copies)
    ]
    assert sorted(free_space) == sorted(expected_space)


@given(st.lists(LENGTHS, max_size=60))
def test_packing_plan_places_every_item_without_overlap(lengths):
    ranks = [lengths[:i].count(length) for i, length in enumerate(lengths)]
    locations = plan_packing(length_histogram(lengths)).locate(
        np.array(lengths, int), np.array(ranks, int)
    )
    assert validate_and_count_sequences(
        zip(*locations, lengths, strict=True), CAPACITY
    ) <= len(lengths)


def test_packing_plan_for_trillions_of_pieces_is_compact_and_near_optimal():
    lengths = np.arange(4_097)
    counts = (10**10 * np.exp(-lengths / 900)).astype(np.int64) * (lengths > 0)
    plan = plan_packing(counts)
    last_bin = plan.locate(lengths[1:], counts[1:] - 1)[0].max()
    assert (
        len(plan.first_item) < 30_000 and last_bin < 1.001 * (counts @ lengths) / 4_096
    )


@pytest.fixture(scope="module")
def word_ids():
    return tokens.CachedWordEncoder(Tokenizer.from_file(get_tokenizer_path()))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text(f"{tokens.LATIN_LETTERS}{tokens.PUNCTUATION * 3}'1 \n\u0301")
        | st.text("aZÉ.!' ")
        | st.text()
    )
)
def test_cached_word_encoder_matches_tokenizer(word_ids, texts):
    expected = [
        word_ids.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        np.frombuffer(ids, "<u4").tolist()
        for ids in word_ids.encode(pa.array(texts, pa.string()))
    ] == expected


def test_word_cache_evicts_least_recently_used_and_normalizes_keys(
    word_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 4)
    for text in ("old kept", "Kept kept, KEPT", f"new {'z' * 41}"):
        word_ids.encode(pa.array([text]))
    assert set(word_ids.remembered["word"].to_pylist()) == {"new", "kept", ",", ""}


@pytest.mark.parametrize("rule", ["replacement", "phrase", "syllable"])
def test_token_ids_match_tokenizer_with_cross_word_or_subword_rules(
    documents, tmp_path, rule
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    text = "New York's unzqable, unzqable streets"
    if rule == "replacement":
        tokenizer.normalizer = normalizers.Sequence(
            [tokenizer.normalizer, normalizers.Replace("new york", "nyc")]
        )
    else:
        tokenizer.add_tokens(["new york" if rule == "phrase" else "zq"])
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    [piece] = tokens.token_pieces(documents([(1, text)]), path, 64, end_id=1).collect()
    assert np.frombuffer(piece.ids, "<u4").tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        1,
    ]


def test_word_cache_is_disabled_with_bpe_dropout():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokenizer.model.dropout = 0.001
    assert not tokens.supports_word_encoding(tokenizer)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_special_tokens_can_be_encoded_as_plain_text(documents, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    text = "Texts end with <|endoftext|> here."
    tokenizer.encode_special_tokens = True
    [sequence] = pack_documents(
        documents([(1, text)]), get_tokenizer_path(name), specials_as_text=True
    ).collect()
    ids = np.frombuffer(sequence.ids, "<u4").tolist()
    assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert tokenizer.token_to_id("<|endoftext|>") not in ids


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, sample_dir):
    rows = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    pieces = list(
        expected_chunks((row.values() for row in rows), "word_bpe_49k.json", 4_096)
    )
    result = packed_pieces(spark, sample_dir)
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [dtype for _, dtype in result.dtypes] == ["bigint", "int", *["bigint"] * 5]
    assert_rows(
        result.drop("sequence_id", "offset"),
        *((*piece, len(ids) // 4, crc32(ids)) for *piece, ids in pieces),
    )
    lower_bound = ceil(sum(len(piece[-1]) // 4 for piece in pieces) / 4_096)
    assert (
        validate_and_count_sequences(
            collect_row_multiset(result, "sequence_id", "offset", "length").elements(),
            4_096,
        )
        <= lower_bound + 1
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_through_packed_sequences(
    documents, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    assert (
        tokens.supports_word_encoding(Tokenizer.from_file(get_tokenizer_path(name)))
        == by_word
    )
    edge_case_chars = (
        "AaJΣİs't1.é\u0301\u030c \t\n\r\x0b\x0c\x00\x1c\x85\xa0\u2028\u3000한\U0001f600"
    )
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a " * 63),
        (5, "a " * 64),
        (6, make_random_text(6, 40_000)),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (8, "x<|endoftext|>y <|ENDOFTEXT|>"),
        (9, "z" * 5_000),
    ]
    rows += [
        (doc_id, make_random_text(doc_id, 20, edge_case_chars))
        for doc_id in range(10, 200)
    ]
    input_df = with_conflicting_columns(
        documents(rows), "ids", "piece", "length", "offset", "sequence_id"
    )

    sequences = pack_documents(
        input_df, get_tokenizer_path(name), capacity=64
    ).collect()

    spans = [(row, span) for row in sequences for span in row.spans]
    unpacked = Counter(
        (s.doc_id, s.start, bytes(row.ids[4 * s.offset :][: 4 * s.length]))
        for row, s in spans
    )
    assert unpacked == Counter(
        (doc_id, start, ids)
        for doc_id, _, start, ids in expected_chunks(rows, name, 64)
    )
    assert validate_and_count_sequences(
        ((row.sequence_id, span.offset, span.length) for row, span in spans), 64
    ) == len(sequences)


def test_assignment_handles_skewed_lengths_and_preserves_other_columns(
    frame, as_if_large
):
    rows = [(0, 0, 7)] * 900 + [
        (doc_id, 0, 1 + doc_id % CAPACITY) for doc_id in range(300)
    ]
    pieces_df = with_conflicting_columns(
        frame("doc_id long, piece int, length long", rows), "row", "count", "offset"
    )
    assigned_df = assign_pieces_to_sequences(pieces_df, CAPACITY)
    assert assigned_df.columns == [*pieces_df.columns, "sequence_id"]
    assert collect_row_multiset(
        assigned_df.drop("sequence_id", "offset")
    ) == collect_row_multiset(pieces_df.drop("offset"))
    fixed_groups, remainder = reduce_by_dominance(
        length_histogram([length for *_, length in rows])
    )
    expected_count = sum(
        group.copies for group in fixed_groups + best_fit_decreasing(remainder)
    )
    assert (
        validate_and_count_sequences(
            collect_row_multiset(
                assigned_df, "sequence_id", "offset", "length"
            ).elements(),
            CAPACITY,
        )
        == expected_count
    )


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        assign_pieces_to_sequences(
            frame("doc_id long, piece int, length long", [(1, 0, length)]), CAPACITY
        )


def test_empty_input_returns_no_sequences(documents):
    assert pack_documents(documents([]), get_tokenizer_path()).isEmpty()
