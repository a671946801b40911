"""Score document quality with a Bradley-Terry model and filter the corpus at a quantile cutoff.

A document's *strength* is a weighted sum of its text features, and it is preferred to another with probability
``sigmoid(strength - other strength)``. The weights minimize the logistic loss on the feature differences of
preference pairs. Strengths are only relative, so the cutoff is a quantile of the strengths across the whole corpus.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.columns import apply_arrow_udf, sanitize_utf8
from tableaudit.llm.sampling import hash_sample
from tableaudit.llm.text_features import FEATURE_COUNT, text_features
from tableaudit.sources.frames import get_unused_column_name
from tableaudit.sources.workspace import materialize

MAX_LABELS = 10_000
PAIRS_PER_DOCUMENT = 4
MAX_PAIRS = 100_000
PASS_SCORE = 0.7
L2_PENALTY = 1e-4
NEWTON_STEPS = 50
# Strengths are clipped to this magnitude and bucketed in steps of 1 / 64, so the histogram has at most 65,537 rows.
STRENGTH_LIMIT = 512
STEPS_PER_UNIT = 64
QUANTILE_LEVELS = np.linspace(0, 1, 2001)


@dataclass(frozen=True)
class Ranker:
    """A fitted Bradley-Terry model: feature weights and the sorted strengths of the training winners and losers."""

    weights: np.ndarray
    winners: np.ndarray
    losers: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Compute the strength of the full text, or null if it is null or blank."""
        weights = self.weights

        def compute_strength(value: str) -> float | None:
            features = text_features(value)
            return (
                None
                if features is None
                else float(np.clip(features @ weights, -STRENGTH_LIMIT, STRENGTH_LIMIT))
            )

        return apply_arrow_udf(compute_strength, "double", sanitize_utf8(text))

    def disagreements(self, cutoffs: np.ndarray) -> np.ndarray:
        """Count the misclassifications at each cutoff: rejected winners plus accepted losers."""
        return (
            self.winners.searchsorted(cutoffs)
            + len(self.losers)
            - self.losers.searchsorted(cutoffs)
        )


def build_preference_pairs(
    labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Build (``winner``, ``loser``) id pairs from at most ``max_labels`` rows of ``doc_id`` and ``quality``.

    Each document is paired with at least ``PAIRS_PER_DOCUMENT`` samples from the other class. Rows with a null id or a
    label other than 0 or 1 are ignored, and duplicate rows count once. Returns no pairs if either class is missing.
    """
    valid_df = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    ).select("doc_id", "quality")
    sample = hash_sample(valid_df, max_labels).toArrow().sort_by("doc_id")
    ids = sample["doc_id"].to_numpy()
    is_positive = sample["quality"].to_numpy() == 1
    positive_ids = ids[is_positive]
    negative_ids = ids[~is_positive]
    num_pairs = (
        PAIRS_PER_DOCUMENT * max(len(positive_ids), len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    pairs = {
        "winner": np.resize(positive_ids, num_pairs),
        "loser": np.random.default_rng(0).permutation(
            np.resize(negative_ids, num_pairs)
        ),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` distinct (``winner``, ``loser``) id pairs.

    Only the features of these documents are collected to the driver. Pairs with a missing or blank document are
    ignored, and if an id has several texts, only one is used. With no pairs, all strengths are 0.
    """
    sample = hash_sample(
        preferences.select("winner", "loser").dropna(), max_pairs
    ).toArrow()
    pairs = np.column_stack([sample["winner"].to_numpy(), sample["loser"].to_numpy()])
    ids, features = _collect_features(documents, np.unique(pairs))
    winner_indices, loser_indices = ids.searchsorted(
        pairs[np.isin(pairs, ids).all(axis=1)]
    ).T
    weights = _fit_bradley_terry(features[winner_indices] - features[loser_indices])
    strengths = features @ weights
    return Ranker(
        weights,
        np.sort(strengths[np.unique(winner_indices)]),
        np.sort(strengths[np.unique(loser_indices)]),
    )


def compute_quantile_cutoff(
    strengths: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> float:
    """Compute the ``reject_share`` quantile of the non-null strengths in a single-column DataFrame.

    All values are counted in buckets of width 1 / 64, and ties at the cutoff are kept. If ``reject_share`` is None, use
    the level in ``QUANTILE_LEVELS`` that misclassifies the fewest training documents, choosing the lowest on a tie.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be from 0 to 1")
    limit = F.lit(STRENGTH_LIMIT)
    bucket = F.width_bucket(
        strengths[0], -limit, limit, 2 * STRENGTH_LIMIT * STEPS_PER_UNIT
    )
    histogram = sorted(
        tuple(row)
        for row in strengths.groupBy(bucket).count().collect()
        if row[0] is not None
    )
    if not histogram:
        return 0.0
    buckets, counts = np.array(histogram).T
    midpoints = (buckets - 0.5) / STEPS_PER_UNIT - STRENGTH_LIMIT
    boundaries = np.concatenate(
        [[midpoints[0] - 1], (midpoints[:-1] + midpoints[1:]) / 2, [midpoints[-1] + 1]]
    )
    levels = QUANTILE_LEVELS if reject_share is None else np.array([reject_share])
    cutoffs = boundaries[
        counts.cumsum().searchsorted(np.rint(levels * counts.sum()), "right")
    ]
    return float(cutoffs[ranker.disagreements(cutoffs).argmin()])


def quality_score(strength: Column, cutoff: float) -> Column:
    """Map ``strength`` to an increasing score from 0 to 1 that equals ``PASS_SCORE`` at ``cutoff``. Nulls score 0."""
    log_odds = strength - cutoff + log(PASS_SCORE / (1 - PASS_SCORE))
    return F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))


def score_documents(
    documents: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    output: str = "score",
) -> DataFrame:
    """Add the ``quality_score`` of each document's full text, using the cutoff from ``compute_quantile_cutoff``.

    The ``output`` column overwrites any with the same name. Only ``text`` is read, so duplicate rows get the same
    score. Null and blank texts score 0 and are excluded from the quantile. Empty input returns no rows. The cutoff
    depends on all strengths, so the rows are materialized with their strengths to avoid computing them twice.
    """
    with_strength_df = materialize(
        documents.withColumn(output, ranker.strength("text")), "rated-documents"
    )
    cutoff = compute_quantile_cutoff(
        with_strength_df.select(output), ranker, reject_share
    )
    return with_strength_df.withColumn(output, quality_score(F.col(output), cutoff))


def drop_low_quality(
    documents: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows that score at least ``PASS_SCORE`` in ``score_documents``, unchanged. No text is shuffled."""
    score_col = get_unused_column_name(documents, "score")
    return (
        score_documents(documents, ranker, reject_share, score_col)
        .filter(F.col(score_col) >= PASS_SCORE)
        .drop(score_col)
    )


def _collect_features(
    documents: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted subset of ``ids`` with non-blank text, and a feature matrix with one row per id."""
    ids_df = documents.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    texts_df = documents.select("doc_id", "text").join(
        F.broadcast(ids_df), "doc_id", "left_semi"
    )
    features_df = texts_df.select(
        "doc_id",
        apply_arrow_udf(text_features, "array<double>", sanitize_utf8("text")).alias(
            "features"
        ),
    )
    feature_table = (
        features_df.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .drop_null()
        .sort_by("doc_id")
    )
    return feature_table["doc_id"].to_numpy(), np.array(
        feature_table["features"].to_pylist()
    ).reshape(-1, FEATURE_COUNT)


def _fit_bradley_terry(feature_diffs: np.ndarray) -> np.ndarray:
    """Minimize the mean of ``log(1 + exp(-feature_diffs @ weights))`` plus an L2 penalty, using Newton's method."""
    weights = np.zeros(FEATURE_COUNT)
    penalty = L2_PENALTY * max(len(feature_diffs), 1)
    for _ in range(NEWTON_STEPS):
        error_probs = (1 - np.tanh(feature_diffs @ weights / 2)) / 2
        gradient = penalty * weights - feature_diffs.T @ error_probs
        hessian = (
            penalty * np.eye(FEATURE_COUNT)
            + (feature_diffs.T * (error_probs * (1 - error_probs))) @ feature_diffs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
