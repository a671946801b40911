"""Select the documents most similar to a target dataset by importance resampling (Xie et al., 2023).

The corpus and the target are each modeled as a distribution over hashed features. A bucket's *log ratio* is the log of
its target probability over its corpus probability, and a document's *weight* is the mean log ratio of its features.
Adding Gumbel noise and taking the top *scores* gives a weighted sample without replacement. All three values are
fixed-point integers scaled by 1,000.
"""

from collections.abc import Iterator
from itertools import accumulate
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.llm.columns import sanitize_utf8
from tableaudit.llm.hashed_features import HEAD_SIZE, Vocabulary, fit_vocabulary
from tableaudit.llm.words import iter_chunks
from tableaudit.operators.keys import KeySet
from tableaudit.sources.frames import create_literal_df
from tableaudit.sources.workspace import materialize

SAMPLE_PERCENT = 10
MIN_WORDS = 20
N_BUCKETS = 10_000
SEED = 2024
FIXED_POINT_SCALE = 1_000
METRIC_COLUMNS = ["n_words", "n_features", "weight"]


def importance_sample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    max_words: int = 1,
    n_buckets: int = N_BUCKETS,
    seed: int = SEED,
    head_size: int = HEAD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank``.

    Words are runs of ASCII letters (lowercased), digits and non-ASCII characters. Features are n-grams of up to
    ``max_words`` words (1 or 2) from the untruncated ``text`` of both tables, hashed into ``n_buckets`` buckets with
    add-one smoothing. The sample is ``percent`` percent, rounded down, of the documents with at least ``min_words``
    words. Rank 1 is the highest score, and ties go to the smaller id. The noise depends only on ``seed`` and the id.

    Null and empty texts have no features and weight 0. Rows with a null id have a null score and are excluded from
    sampling. Duplicate rows are counted separately and get consecutive ranks. No other column is read or returned. An
    empty target is treated as uniform, and empty input returns no rows. ``head_size`` does not affect the result.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    vocabulary = fit_vocabulary(documents, n_buckets, max_words, head_size)
    vocab_bc = documents.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    log_ratios = _compute_log_ratios(
        _count_features_by_bucket(documents, vocab_bc),
        _count_features_by_bucket(target, vocab_bc),
    )
    weighted = documents.select(
        "doc_id", _document_metrics(vocab_bc, log_ratios).alias("measures")
    ).select("doc_id", "measures.*")
    scored = materialize(
        weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed)),
        "importance-scores",
    )
    return _with_ranks(
        scored, (F.col("n_words") >= min_words) & F.col("score").isNotNull(), percent
    )


def filter_sampled_documents(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the rows of ``documents``, unchanged, whose id has a rank in the output of ``importance_sample``.

    Other rows are filtered out at the scan. The rest are shuffled only if the sample is too large to broadcast.
    """
    return KeySet.of(
        documents.sparkSession, sample.dropna(subset="rank").select("doc_id")
    ).select(documents, "doc_id")


def _count_features_by_bucket(texts: DataFrame, vocab_bc: Broadcast) -> list[int]:
    """Count the features in each hash bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*vocab_bc.value)
        counts = np.zeros(vocabulary.n_buckets, np.int64)
        for chunk in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_chunks(batch["text"])
        ):
            counts += np.bincount(
                vocabulary.features(chunk).buckets, minlength=len(counts)
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select(sanitize_utf8("text").alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = dict(partial_counts.groupBy("bucket").sum("count").collect())
    return [
        totals.get(bucket, 0) for bucket in range(Vocabulary(*vocab_bc.value).n_buckets)
    ]


def _compute_log_ratios(corpus: list[int], target: list[int]) -> np.ndarray:
    corpus_size = float(sum(corpus) + len(corpus))
    target_size = float(sum(target) + len(target))
    ratios = (
        (t + 1) * corpus_size / ((c + 1) * target_size)
        for c, t in zip(corpus, target, strict=True)
    )
    return np.array([floor(FIXED_POINT_SCALE * log(ratio)) for ratio in ratios])


def _document_metrics(vocab_bc: Broadcast, log_ratios: np.ndarray) -> Column:
    def compute_metrics(texts: pa.Array) -> np.ndarray:
        features = Vocabulary(*vocab_bc.value).features(texts)
        n_features = np.bincount(features.rows, minlength=len(texts))
        log_ratio_sums = np.zeros(len(texts), np.int64)
        np.add.at(log_ratio_sums, features.rows, log_ratios[features.buckets])
        return np.array(
            [features.n_words, n_features, log_ratio_sums // np.maximum(n_features, 1)]
        )

    @F.arrow_udf(", ".join(f"{name} long" for name in METRIC_COLUMNS))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(
                np.hstack([compute_metrics(texts[rows]) for rows in iter_chunks(texts)])
            ),
            METRIC_COLUMNS,
        )

    return metrics_udf(sanitize_utf8("text"))


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform_value = (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5
    ) / float(2**32)
    return F.floor(-FIXED_POINT_SCALE * F.log(-F.log(uniform_value)))


def _with_ranks(scored: DataFrame, is_eligible: Column, percent: int) -> DataFrame:
    """Add ``rank`` to sampled rows: the number of higher-scoring documents plus the row number within the score.

    The log ratios come from 64-bit counts, so any corpus has fewer than 210,000 distinct scores. The noise spreads
    even a group of duplicates over thousands of scores, and only documents at or above the cutoff score are shuffled.
    """
    histogram = sorted(
        scored.filter(is_eligible).groupBy("score").count().collect(), reverse=True
    )
    offsets = list(accumulate((count for _, count in histogram), initial=0))
    sample_size = offsets.pop() * percent // 100
    score_offsets = [
        (score, offset)
        for (score, _), offset in zip(histogram, offsets, strict=True)
        if offset < sample_size
    ]
    is_candidate = (
        is_eligible & (F.col("score") >= score_offsets[-1][0])
        if score_offsets
        else F.lit(False)
    )

    offsets_df = create_literal_df(
        scored.sparkSession, score_offsets, "score long, ahead long"
    )
    rank = F.col("ahead") + F.row_number().over(
        Window.partitionBy("score").orderBy("doc_id", "n_features")
    )
    ranked = (
        scored.filter(is_candidate)
        .join(F.broadcast(offsets_df), "score")
        .withColumn("rank", F.when(rank <= sample_size, rank))
    )
    return scored.filter(~is_candidate).unionByName(
        ranked.drop("ahead"), allowMissingColumns=True
    )
