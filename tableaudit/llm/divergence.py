"""Term distribution divergence between the sources of a language, and each source's most distinctive terms.

A *group* is a (lang, source) pair. Its *share* of a term is the smoothed relative frequency scaled to an integer, so
all sums are exact and order-independent. Groups are compared by the L1 distance between their shares. The group-term
matrix is sparse, so the distance starts from a baseline in which neither group uses any term, and only the existing
postings are applied as corrections.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.scalars import safe_int_divide
from tableaudit.llm.columns import sanitize_utf8, total
from tableaudit.llm.postings import BLOCK_BYTES, SHARD_BYTES, compute_term_frequencies
from tableaudit.llm.sizing import rows_per_task, get_shuffle_partitions
from tableaudit.operators.skew import lookup_join
from tableaudit.sources.workspace import materialize

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 10**9
TOP_TERMS = 50
# Vocabulary size grows roughly with the square root of corpus size (Heaps' law), so the shard count does too.
DOCUMENTS_PER_SQUARED_SHARD = 1_000
# Each language's postings are hash-partitioned by term into cells of at most roughly this size.
CELL_POSTINGS = 1_000_000


def compute_source_divergence(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    smoothing: int = SMOOTHING,
    top_terms: int = TOP_TERMS,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Compute pairwise distances and the most distinctive terms for each ``lang`` and ``source``.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its documents. A term's share in
    a group or a whole language is ``1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))``, where N is the
    total count of vocabulary terms in that group or language.

    Each output row has a ``part``, an ``item``, its ``value`` and its ``rank`` within the part. For ``pair``, the items
    are all other sources of the language and the value is the L1 distance. For ``term``, the items are the
    ``top_terms`` terms used by the group whose share most exceeds the language's, and the value is that excess. Ranks
    start at 1 in descending order of value, with ties broken by the item's UTF-8 bytes.

    Null texts, languages and sources are treated as empty strings. A group with no terms still gets ``pair`` rows, with
    distance 0 if V is 0. Texts are not truncated and rows are not deduplicated. No other column is read or returned,
    and empty input yields no rows. ``block_bytes`` and ``shard_bytes`` are the per-task memory budgets for postings
    during indexing and merging, respectively, and do not affect the result.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be at least 1")
    texts = documents.select(
        *(sanitize_utf8(name).alias(name) for name in ("lang", "source", "text"))
    )
    doc_counts = materialize(texts.groupBy("lang", "source").count(), "source-groups")
    n_documents = doc_counts.agg(F.sum("count")).first()[0] or 0
    n_shards = max(
        get_shuffle_partitions(documents.sparkSession),
        isqrt(n_documents // DOCUMENTS_PER_SQUARED_SHARD),
    )
    frequencies = compute_term_frequencies(
        texts, min_documents, n_shards, block_bytes, shard_bytes
    )
    groups = materialize(
        _compute_group_totals(doc_counts.drop("count"), frequencies), "group-totals"
    )

    def compute_share(count: Column, total_col: str) -> Column:
        scaled = (count + smoothing).cast("decimal(19, 0)") * SCALE
        return 1 + F.zeroifnull(
            safe_int_divide(scaled, F.col(total_col) + smoothing * F.col("terms"))
        )

    join_key = F.concat_ws(":", F.length("lang"), "lang", "source")
    postings = frequencies.withColumn("in_lang", total("postings.count")).select(
        "*", F.inline("postings")
    )
    totals = groups.withColumn("group", join_key).drop("lang", "source")
    shares = lookup_join(
        postings.drop("postings").withColumn("group", join_key), totals, "group"
    )
    shares = shares.withColumn("share", compute_share(F.col("count"), "group_total"))
    pairs = _compute_pairwise_distances(
        shares, groups.withColumn("share", compute_share(F.lit(0), "group_total"))
    )

    excess = F.col("share") - compute_share(F.col("in_lang"), "lang_total")
    terms = shares.select(
        "lang", "source", F.col("term").alias("item"), excess.alias("value")
    ).filter("value > 0")
    return _rank_items(pairs, "pair").unionByName(
        _rank_items(terms, "term").filter(F.col("rank") <= top_terms)
    )


def _compute_group_totals(groups: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add each group's ``group_total`` and its language's ``lang_total``, ``terms`` and ``cells`` counts."""
    n_postings = F.sum(F.size("postings"))
    cell_postings = rows_per_task(
        frequencies.sparkSession,
        frequencies.agg(n_postings).first()[0] or 0,
        CELL_POSTINGS,
    )
    lang_totals = frequencies.groupBy("lang").agg(
        F.sum(total("postings.count")).alias("lang_total"),
        F.count("*").alias("terms"),
        F.ceil(n_postings / cell_postings).alias("cells"),
    )
    by_group = frequencies.select("lang", F.inline("postings")).groupBy(
        "lang", "source"
    )
    group_totals = groups.join(
        by_group.agg(F.sum("count").alias("group_total")), ["lang", "source"], "left"
    )
    return group_totals.join(lang_totals, "lang", "left").fillna({"cells": 1}).fillna(0)


def _compute_pairwise_distances(
    shares: DataFrame, default_shares: DataFrame
) -> DataFrame:
    """Compute the L1 distance between every pair of groups in a language.

    ``shares`` covers the terms each group uses, and ``default_shares`` holds its share for any zero-count term.
    """
    postings = shares.select(
        "lang",
        F.pmod(F.xxhash64("term"), "cells").alias("cell"),
        "source",
        "share",
        "term",
    )
    cell_ids = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    replicated_defaults = default_shares.select(
        "lang", cell_ids.alias("cell"), "source", "share"
    )
    cells = postings.unionByName(replicated_defaults, allowMissingColumns=True).groupBy(
        "lang", "cell"
    )
    partial_sums = cells.applyInArrow(
        _compute_pair_corrections, "lang string, source string, item string, value long"
    )
    pair_key = F.array(F.least("source", "item"), F.greatest("source", "item")).alias(
        "pair"
    )
    distances = (
        partial_sums.filter("source != item")
        .groupBy("lang", pair_key)
        .agg(F.sum("value").alias("value"))
    )
    symmetric = distances.withColumn(
        "pair", F.explode(F.array("pair", F.reverse("pair")))
    )
    return symmetric.select(
        "lang",
        F.col("pair")[0].alias("source"),
        F.col("pair")[1].alias("item"),
        "value",
    )


def _compute_pair_corrections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a cell's partial distances one source at a time, to avoid holding all pairs in memory.

    A row with a null term holds the source's default share for zero-count terms.
    """
    cell = pa.Table.from_batches(batches)
    default_rows = cell.filter(cell["term"].is_null())
    postings = cell.drop_null().sort_by("term")
    sources = default_rows["source"].combine_chunks()
    defaults = default_rows["share"].to_numpy()
    source_ids = pc.index_in(postings["source"], sources).to_numpy()
    shares = postings["share"].to_numpy()
    term_ids = postings["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    postings_per_term = np.bincount(term_ids)
    offsets = postings_per_term.cumsum() - postings_per_term
    by_source = np.split(
        np.argsort(source_ids, kind="stable"),
        np.bincount(source_ids, minlength=len(sources)).cumsum()[:-1],
    )

    for i, rows in enumerate(by_source):
        baseline = np.abs(defaults[i] - defaults)
        one_sided = _sum_distances(shares[rows], defaults) - len(rows) * baseline

        n_matches = postings_per_term[term_ids[rows]]
        matches = np.repeat(
            offsets[term_ids[rows]] + n_matches - n_matches.cumsum(), n_matches
        ) + np.arange(n_matches.sum())
        p = np.repeat(shares[rows], n_matches)
        q = shares[matches]
        others = source_ids[matches]
        symmetric = len(postings_per_term) * baseline
        np.add.at(
            symmetric,
            others,
            abs(p - q)
            - abs(p - defaults[others])
            - abs(q - defaults[i])
            + baseline[others],
        )
        # Both sources in a pair compute the same symmetric component, so count it only once.
        value = one_sided + np.where(np.arange(len(sources)) > i, symmetric, 0)
        key_cols = {
            "lang": pa.repeat(cell["lang"][0], len(sources)),
            "source": pa.repeat(sources[i], len(sources)),
        }
        yield pa.record_batch({**key_cols, "item": sources, "value": value})


def _sum_distances(values: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the sum of absolute differences between each of ``points`` and all ``values``."""
    sorted_values = np.sort(values)
    prefix_sums = np.append(0, sorted_values.cumsum())
    n_below = sorted_values.searchsorted(points)
    return (
        points * (2 * n_below - len(values))
        + prefix_sums[-1]
        - 2 * prefix_sums[n_below]
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    )
    return items.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
