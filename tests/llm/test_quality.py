from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableaudit.llm import quality
from tableaudit.llm.jobs import train_quality_ranker, quality_scores
from tableaudit.llm.tables import read_table
from tableaudit.llm.text_features import text_features
from tests.llm.corpus import make_random_text, with_conflicting_columns
from tests.support.comparing import (
    collect_by_key,
    get_physical_plan,
    collect_row_multiset,
    sql_rows,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    words = make_random_text(seed, 80).split()
    return [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(sorted(words[:8] * 10)),
    ][seed % 3]


@pytest.fixture(scope="module")
def corpus(documents):
    return documents(
        (i, make_corrupted_text(i) if i % 5 == 0 else make_random_text(i, 20 + i))
        for i in range(200)
    )


@pytest.fixture(scope="module")
def ranker(frame, corpus):
    labels = [(i, int(i % 5 != 0)) for i in range(100)] + [
        (1, 1),
        (None, 0),
        (101, None),
        (102, 7),
        (999, 0),
    ]
    return quality.fit_ranker(
        corpus.union(corpus),
        quality.build_preference_pairs(frame(LABEL_SCHEMA, labels)),
    )


def test_drops_only_low_quality_documents_including_unlabeled_without_shuffle(
    corpus, ranker
):
    input_df = with_conflicting_columns(corpus, "score", "strength")
    filtered_df = quality.drop_low_quality(input_df, ranker)
    assert collect_row_multiset(filtered_df) == collect_row_multiset(
        input_df.filter("doc_id % 5 != 0")
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


@pytest.mark.parametrize(
    ("reject_share", "rejected"), [(0, 0), (0.25, 25), (0.6, 50), (0.8, 80), (1, 100)]
)
def test_cutoff_is_strength_quantile_and_keeps_ties(
    frame, ranker, reject_share, rejected
):
    values = [
        -quality.STRENGTH_LIMIT,
        *range(1, 50),
        *[50] * 30,
        *range(80, 99),
        quality.STRENGTH_LIMIT,
    ]
    cutoff = quality.compute_quantile_cutoff(
        frame("strength double", [(value,) for value in [*values, None]]),
        ranker,
        reject_share,
    )
    assert sum(value < cutoff for value in values) == rejected


def test_ranker_learns_order_from_preference_pairs_without_labels(frame, documents):
    words = make_random_text("graded", 100).split()
    corpus = documents(
        (noise_level, " ".join(words + ["#"] * 10 * noise_level))
        for noise_level in range(6)
    )
    ranker = quality.fit_ranker(
        corpus,
        frame(
            "winner long, loser long",
            [(noise_level, noise_level + 1) for noise_level in range(5)],
        ),
    )
    assert [
        row.doc_id for row in corpus.orderBy(ranker.strength("text").desc()).collect()
    ] == list(range(6))


def test_edge_case_rows_have_valid_scores(documents, corpus, ranker):
    text_with_corrupt_suffix = (
        f"{make_random_text('start', 300)} {' '.join([make_corrupted_text(1)] * 2_000)}"
    )
    edge_case_df = documents(
        [
            (-1, None),
            (-2, ""),
            (-3, " \n"),
            (-4, make_random_text("long", 100_000)),
            (-5, text_with_corrupt_suffix),
            (None, "Hi."),
        ]
    )
    scores = collect_by_key(
        quality.score_documents(edge_case_df.union(corpus), ranker), "doc_id", "score"
    )
    assert [scores[doc_id] for doc_id in (-1, -2, -3)] == [0, 0, 0]
    assert scores[-5] < quality.PASS_SCORE <= scores[-4]
    assert all(0 <= score <= 1 for score in scores.values())


def test_single_class_labels_keep_all_documents(frame, corpus):
    ranker = quality.fit_ranker(
        corpus, quality.build_preference_pairs(frame(LABEL_SCHEMA, [(1, 1)]))
    )
    assert quality.drop_low_quality(corpus, ranker).count() == 200


def test_empty_input_returns_no_rows(frame, documents):
    ranker = quality.fit_ranker(
        documents([]), quality.build_preference_pairs(frame(LABEL_SCHEMA, []))
    )
    assert quality.score_documents(documents([]), ranker).isEmpty()


def test_held_out_labels_are_predicted_without_leaking_into_training(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "labels")
    evaluation_df = scores_df.join(labels_df, "doc_id")
    assert (
        evaluation_df.filter("held_out")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .first()[0]
        >= 0.97
    )
    assert scores_df.filter("predicted != int(score >= 0.7)").isEmpty()

    documents = read_table(spark, sample_dir, "documents")
    flipped_df = evaluation_df.withColumn(
        "quality", F.expr("if(held_out, 1 - quality, quality)")
    )
    assert np.array_equal(
        train_quality_ranker(documents, flipped_df).weights,
        train_quality_ranker(documents, labels_df).weights,
    )


def test_features_are_computed_once_per_row_and_duplicates_get_equal_scores(
    spark, corpus, ranker, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)

    def text_features_spy(text):
        call_count.add(1)
        return text_features(text)

    monkeypatch.setattr(quality, "text_features", text_features_spy)
    score_counts = collect_row_multiset(
        quality.score_documents(corpus.union(corpus), ranker), "doc_id", "score"
    )
    assert (len(score_counts), set(score_counts.values()), call_count.value) == (
        200,
        {2},
        400,
    )


def test_job_weights_minimize_pairwise_loss_and_cutoff_minimizes_errors(
    spark, sample_dir
):
    features = {
        row[0]: text_features(row[1])
        for row in sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    }
    labels_df = read_table(spark, sample_dir, "labels")
    train_df = labels_df.filter(
        F.col("doc_id").isin(
            [doc_id for doc_id in features if crc32(b"%d" % doc_id) % 4 != 2]
        )
    )
    pairs = set(collect_row_multiset(quality.build_preference_pairs(train_df)))
    weights = train_quality_ranker(
        read_table(spark, sample_dir, "documents"), labels_df
    ).weights
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )

    def compute_loss(candidate_weights):
        return (
            np.logaddexp(0, -differences @ candidate_weights).mean()
            + quality.L2_PENALTY / 2 * candidate_weights @ candidate_weights
        )

    perturbations = np.random.default_rng(0).normal(0, 1e-3, (50, len(weights)))
    assert all(
        compute_loss(weights)
        < min(compute_loss(weights + delta), compute_loss(weights - delta))
        for delta in perturbations
    )

    strengths = {doc_id: values @ weights for doc_id, values in features.items()}
    scores = collect_by_key(quality_scores(spark, sample_dir), "doc_id", "score")
    mid_score_id = min(scores, key=lambda doc_id: abs(scores[doc_id] - 0.5))
    cutoff = strengths[mid_score_id] - np.log(
        scores[mid_score_id] / (1 - scores[mid_score_id]) / (0.7 / 0.3)
    )
    assert scores == pytest.approx(
        {
            i: 1 / (1 + np.exp(cutoff - value) * 0.3 / 0.7)
            for i, value in strengths.items()
        }
    )

    def count_errors(threshold):
        winners, losers = map(set, zip(*pairs, strict=True))
        return sum(strengths[i] < threshold for i in winners) + sum(
            strengths[i] >= threshold for i in losers
        )

    assert count_errors(cutoff) == min(map(count_errors, strengths.values()))
