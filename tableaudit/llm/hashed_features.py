"""CRC-32 feature hashing for unigrams and bigrams, with precomputed hashes for frequent features.

The vocabulary *head* is broadcast. It stores the CRC state of each frequent word and the bucket of each frequent
bigram of those words. All other features form the *tail* and are hashed on the fly, with bigrams resuming from the
CRC state of their first word. Both paths hash the same bytes, so the contents of the head never affect the result.
"""

import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.columns import sanitize_utf8
from tableaudit.llm.words import TokenizedTexts, iter_chunks, split_words, to_utf8_bytes

ALPHABET = string.digits + string.ascii_lowercase
# Together, these limits cap the words in the head at 2 MB.
HEAD_SIZE = 30_000
MAX_HEAD_BYTES = 64


class Features(NamedTuple):
    """Hashed features for a batch of texts: each feature's bucket and row index, and each text's word count."""

    buckets: np.ndarray
    rows: np.ndarray
    n_words: np.ndarray


class Vocabulary(NamedTuple):
    """Feature hasher for n-grams of up to ``max_words`` words. ``pairs`` holds sorted keys from ``_pair_keys``."""

    n_buckets: int
    max_words: int
    words: pa.StringArray
    states: np.ndarray
    pairs: np.ndarray
    pair_buckets: np.ndarray

    def features(self, texts: pa.Array) -> Features:
        """Extract all hashed features from an array of non-null texts."""
        words = split_words(texts, ALPHABET)
        head_indices = _lookup_head_indices(words.vocabulary, self.words)
        states = np.empty(len(head_indices), np.int64)
        is_tail = head_indices < 0
        states[~is_tail] = self.states[head_indices[~is_tail]]
        states[is_tail] = list(
            map(zlib.crc32, to_utf8_bytes(words.vocabulary.filter(is_tail)))
        )
        buckets = (states % self.n_buckets)[words.numbers]
        rows = words.rows
        if self.max_words == 2:
            first, second, bigram_ids, bigram_rows = _extract_bigrams(words)
            bigram_buckets = self._pair_buckets(
                words.vocabulary, head_indices, states, first, second
            )
            buckets = np.append(buckets, bigram_buckets[bigram_ids])
            rows = np.append(rows, bigram_rows)
        return Features(buckets, rows, np.bincount(words.rows, minlength=len(texts)))

    def _pair_buckets(
        self,
        words: pa.Array,
        head_indices: np.ndarray,
        states: np.ndarray,
        first: np.ndarray,
        second: np.ndarray,
    ) -> np.ndarray:
        keys = _pair_keys(head_indices[first], head_indices[second])
        buckets = np.empty(len(keys), np.int64)
        is_tail = ~np.isin(keys, self.pairs)
        buckets[~is_tail] = self.pair_buckets[self.pairs.searchsorted(keys[~is_tail])]
        suffixes = to_utf8_bytes(
            pc.binary_join_element_wise("", words.take(second[is_tail]), " ")
        )
        tail_hashes = np.fromiter(
            map(zlib.crc32, suffixes, states[first[is_tail]].tolist()), np.int64
        )
        buckets[is_tail] = tail_hashes % self.n_buckets
        return buckets


def fit_vocabulary(
    documents: DataFrame, n_buckets: int, max_words: int, head_size: int = HEAD_SIZE
) -> Vocabulary:
    """Fit a vocabulary whose head holds up to ``max_words * head_size`` frequent features of the ``text`` column.

    Each chunk of the corpus emits its most frequent features as candidates. Those with the highest totals are kept.
    """
    if max_words not in (1, 2):
        raise ValueError("features are runs of 1 or 2 words")

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_chunks(batch["text"])
        ):
            words = split_words(texts, ALPHABET)
            top_ids, counts = _most_frequent(words.numbers, head_size)
            yield pa.record_batch(
                {"feature": words.vocabulary.take(top_ids), "count": counts}
            )
            if max_words == 2:
                first, second, bigram_ids, _ = _extract_bigrams(words)
                top_ids, counts = _most_frequent(bigram_ids, head_size)
                bigram_words = (
                    words.vocabulary.take(word_ids[top_ids])
                    for word_ids in (first, second)
                )
                yield pa.record_batch(
                    {
                        "feature": pc.binary_join_element_wise(*bigram_words, " "),
                        "count": counts,
                    }
                )

    candidates = documents.select(sanitize_utf8("text").alias("text")).mapInArrow(
        emit_candidates, "feature string, count long"
    )
    totals = (
        candidates.filter(F.octet_length("feature") <= MAX_HEAD_BYTES)
        .groupBy("feature")
        .sum("count")
    )
    # A bigram is never more frequent than its words and ties favor shorter features, so its words are selected too.
    top_features = totals.orderBy(
        F.desc("sum(count)"), F.length("feature"), "feature"
    ).limit(max_words * head_size)
    head = top_features.select(
        F.split("feature", " ").alias("words"), F.crc32("feature").alias("state")
    ).toArrow()

    ngrams = head["words"].combine_chunks()
    states = head["state"].to_numpy()
    is_bigram = ngrams.value_lengths().to_numpy() == 2
    words = ngrams.filter(~is_bigram).flatten().cast(pa.string())
    keys = _pair_keys(
        *_lookup_head_indices(ngrams.filter(is_bigram).flatten(), words)
        .reshape(-1, 2)
        .T
    )
    order = np.argsort(keys)[np.count_nonzero(keys < 0) :]
    return Vocabulary(
        n_buckets,
        max_words,
        words,
        states[~is_bigram],
        keys[order],
        states[is_bigram][order] % n_buckets,
    )


def _lookup_head_indices(words: pa.Array, head: pa.Array) -> np.ndarray:
    """Return each word's index in the head, or -1 for tail words."""
    return pc.index_in(words, head).fill_null(-1).to_numpy().astype(np.int64)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack each pair of word indices into one key, which is negative if either index is negative."""
    return first << 32 | second


def _extract_bigrams(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the first and second word ids of each distinct bigram, then the bigram id and row of each occurrence."""
    starts = np.flatnonzero(words.rows[1:] == words.rows[:-1])
    keys, bigram_ids = np.unique(
        _pair_keys(words.numbers[starts], words.numbers[starts + 1]),
        return_inverse=True,
    )
    return *np.divmod(keys, 2**32), bigram_ids, words.rows[starts]


def _most_frequent(ids: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(ids)
    repeated_ids = np.flatnonzero(counts > 1)
    top_ids = repeated_ids[np.argsort(-counts[repeated_ids], kind="stable")[:limit]]
    return top_ids, counts[top_ids]
