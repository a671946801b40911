import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tableaudit.llm import words
from tableaudit.llm.hashed_features import fit_vocabulary
from tableaudit.llm.jobs import importance_ranks
from tableaudit.llm.resampling import filter_sampled_documents, importance_sample
from tableaudit.operators import keys
from tests.llm.corpus import ascii_lower, make_random_text, with_conflicting_columns
from tests.support.comparing import (
    assert_rows,
    collect_by_key,
    sum_plan_metric,
    collect_row_multiset,
)


def hash_ngrams(text, max_words):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    ngrams = (
        tokens[start : start + size]
        for size in range(1, max_words + 1)
        for start in range(len(tokens) - size + 1)
    )
    return [crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_resample(rows, targets, max_words=1, percent=10):
    """Return (doc_id, n_features, weight, score, rank) for each (doc_id, text) row, ranked with a global sort."""
    source_counts = Counter(
        bucket for _, text in rows for bucket in hash_ngrams(text, max_words)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams(text, max_words)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * source_total
        / ((source_counts[bucket] + 1) * target_total)
        for bucket in source_counts
    }
    scored = []
    for doc_id, text in rows:
        log_ratios = [
            floor(1000 * log(ratios[bucket])) for bucket in hash_ngrams(text, max_words)
        ]
        weight = sum(log_ratios) // len(log_ratios) if log_ratios else 0
        uniform_value = (
            int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = (
            None if doc_id is None else weight + floor(-1000 * log(-log(uniform_value)))
        )
        scored.append(
            [
                doc_id,
                len(log_ratios),
                weight,
                score,
                None,
                doc_id is not None and len(hash_ngrams(text, 1)) >= 20,
            ]
        )
    eligible = sorted(
        (row for row in scored if row[-1]), key=lambda row: (-row[3], row[0])
    )
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[4] = rank
    return [tuple(row[:-1]) for row in scored]


@pytest.fixture(scope="module")
def target(frame):
    return lambda texts: frame("text string", [(text,) for text in texts])


def test_sample_corpus_ranks_match_python_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
    result = importance_ranks(spark, sample_dir)
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_rows(
        result,
        *reference_resample(
            rows, pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
        ),
    )


@pytest.mark.parametrize("head_size", [0, 20, 10_000])
def test_unigram_and_bigram_buckets_are_independent_of_head_size(
    documents, target, monkeypatch, head_size
):
    monkeypatch.setattr(words, "CHUNK_BYTES", 2_000)
    rows = [
        (doc_id, make_random_text(doc_id, doc_id % 50, "aAbé1 ,"))
        for doc_id in range(300)
    ]
    targets = [make_random_text(seed, 30, "ab1 ") for seed in range(20)]
    result = importance_sample(
        documents(rows), target(targets), percent=35, max_words=2, head_size=head_size
    )
    assert_rows(
        result.drop("n_words"),
        *reference_resample(rows, targets, max_words=2, percent=35),
    )


def test_frequent_features_use_vocabulary_lookup_and_rare_features_are_hashed(
    documents,
):
    vocabulary = fit_vocabulary(
        documents([(1, "of the " * 9 + "rare")]), 10_000, max_words=2
    )
    crc_states = dict(zip(vocabulary.words.to_pylist(), vocabulary.states, strict=True))
    assert crc_states == {"of": crc32(b"of"), "the": crc32(b"the")}
    assert set(vocabulary.pair_buckets) == {
        crc32(b"of the") % 10_000,
        crc32(b"the of") % 10_000,
    }

    sentinel_vocabulary = vocabulary._replace(
        states=vocabulary.states * 0 + 1, pair_buckets=vocabulary.pair_buckets * 0 + 2
    )
    rare_buckets = [crc32(b"rare") % 10_000, crc32(b"rare of") % 10_000]
    assert sentinel_vocabulary.features(pa.array(["rare of the"])).buckets.tolist() == [
        rare_buckets[0],
        1,
        1,
        rare_buckets[1],
        2,
    ]


def test_sampling_favors_documents_similar_to_target_and_preserves_rows(
    documents, target
):
    rows = [
        (doc_id, make_random_text(doc_id, 60, "ab " if doc_id % 5 == 0 else "xy "))
        for doc_id in range(500)
    ]
    input_df = with_conflicting_columns(documents(rows), "rank", "score").select(
        "rank", "text", "doc_id", "score"
    )
    sampled_df = filter_sampled_documents(
        input_df,
        importance_sample(
            input_df, target([make_random_text("target", 20_000, "ab ")])
        ),
    )
    texts = collect_by_key(sampled_df, "doc_id", "text")
    assert (
        sampled_df.columns == input_df.columns and texts.items() <= dict(rows).items()
    )
    assert len(texts) == 50 and sum(doc_id % 5 == 0 for doc_id in texts) >= 45


def test_large_sample_filters_most_unselected_rows_before_shuffle(
    frame, documents, as_if_large, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_LISTED_KEYS", 0)
    rows = [(doc_id, f"text {doc_id}") for doc_id in (*range(5_000), 10, None)]
    input_df = with_conflicting_columns(documents(rows), "key", "word", "bits", "rank")
    ranks_df = frame(
        "doc_id long, rank long",
        [(doc_id, None if doc_id % 10 else 1) for doc_id in range(5_000)],
    )
    sampled_df = filter_sampled_documents(input_df, ranks_df)
    assert (
        sum_plan_metric(
            sampled_df, "Exchange hashpartitioning(doc_id#", "shuffleRecordsWritten"
        )
        < 2 * 500 + 100
    )
    assert collect_row_multiset(sampled_df) == collect_row_multiset(
        input_df.filter("doc_id % 10 = 0")
    )


def test_handles_edge_case_rows(documents, target):
    rows = [
        (None, make_random_text(0, 40)),
        (-1, None),
        (-2, ""),
        (-3, "?!"),
        (-4, make_random_text(4, 19)),
        (2**62, make_random_text(5, 200_000)),
    ]
    rows += [(doc_id, make_random_text("copy", 20)) for doc_id in (*range(1_000), 7, 7)]
    targets = [None, "", make_random_text(5, 50), make_random_text(5, 50)]
    input_df = with_conflicting_columns(
        documents(rows), "weight", "score", "rank", "ahead", "measures"
    )
    result = importance_sample(input_df, target(targets), percent=99).drop("n_words")
    assert_rows(result, *reference_resample(rows, targets, percent=99))
    assert (
        max(
            collect_row_multiset(
                result.dropna().filter("doc_id != 7"), "score"
            ).values()
        )
        > 1
    )


def test_handles_empty_tables_and_too_few_documents(documents, target):
    assert importance_sample(documents([]), target(["a"]), max_words=2).isEmpty()
    rows = [(doc_id, make_random_text(doc_id, 30)) for doc_id in range(9)]
    assert_rows(
        importance_sample(documents(rows), target([])).drop("n_words"),
        *reference_resample(rows, []),
    )
