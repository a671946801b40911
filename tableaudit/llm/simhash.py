"""Near-duplicate detection with SimHash and deletion-variant signatures.

Fingerprints follow Charikar (2002). The index follows Zhang et al., "HmSearch" (2013): when split into ``d // 2 + 1``
segments, two fingerprints within Hamming distance ``d`` have a segment that differs in at most one bit, so they match
on that segment once the bit is masked out.

Texts are scanned once. All later steps use distinct fingerprints, so exact duplicates count as one row.
"""

from itertools import combinations, pairwise, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tableaudit.llm.bloom import BlockedBloomFilter
from tableaudit.llm.columns import apply_arrow_udf
from tableaudit.operators.components import connected_components
from tableaudit.operators.skew import skew_join
from tableaudit.sources.frames import get_unused_column_name
from tableaudit.sources.workspace import materialize

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SUPPORTED_DISTANCES = range(5)
# Larger buckets skip the self-join; ``_link_oversized_buckets`` connects their members instead.
MAX_PAIRWISE_BUCKET_SIZE = 16


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``documents``.

    Fingerprints within Hamming distance ``max_distance`` (0 to 4) are linked, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Null and blank texts have fingerprint 0 and are linked like any other.
    Duplicate rows are preserved. A row with a null id gets its cluster's id, which is null only if every id in the
    cluster is null. Texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_clusters(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    return members.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``cluster_by_simhash`` cluster, with all its columns.

    Null ids sort last, ties are broken by a hash of the text, and one copy of duplicate rows is kept. A Bloom filter
    of the clustered documents keeps singletons' texts out of the shuffle.
    """
    key = get_unused_column_name(documents, "document")
    members = _assign_clusters(
        _compute_fingerprints(documents, shingle_words), max_distance, with_loners=False
    )
    members = materialize(
        members.select(F.col("document").alias(key), "leader"), "simhash-groups"
    )
    keyed = documents.withColumn(key, _document_key())
    member_filter = BlockedBloomFilter.of(members, key)
    duplicates = members.filter(F.col(key) != F.col("leader"))
    # Deduplicate map-side first, or all copies of a row would land in one join task.
    representatives = (
        member_filter.possible_hits(keyed, key)
        .dropDuplicates([key])
        .join(duplicates, key, "left_anti")
    )
    return (
        member_filter.certain_misses(keyed, key).unionByName(representatives).drop(key)
    )


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text shorter than ``shingle_words`` is one shingle.
    """
    words = (text or b"").lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Find pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Any two values within that distance are either paired directly or both paired with a third value.
    """
    if max_distance not in SUPPORTED_DISTANCES:
        raise ValueError(f"max_distance must be from 0 to {SUPPORTED_DISTANCES[-1]}")
    variants = fingerprints.select(
        "fingerprint",
        _explode_bit_patterns(signature_masks(max_distance)).alias("mask"),
    )
    signature = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    signatures = variants.select(signature.alias("signature"), "fingerprint")
    buckets = (
        signatures.groupBy("signature")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    members = materialize(
        signatures.join(materialize(buckets, "simhash-buckets"), "signature"),
        "simhash-members",
    )

    small_buckets = members.filter(F.col("members") <= MAX_PAIRWISE_BUCKET_SIZE).select(
        "signature", "fingerprint"
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("partner")))
    verified = small_buckets.join(
        small_buckets.toDF("signature", "partner"), "signature"
    ).filter((F.col("partner") < F.col("fingerprint")) & (distance <= max_distance))
    oversized_members = (
        members.filter(F.col("members") > MAX_PAIRWISE_BUCKET_SIZE)
        .select("fingerprint")
        .distinct()
    )
    return verified.select("fingerprint", "partner").union(
        _link_oversized_buckets(oversized_members, max_distance)
    )


def signature_masks(max_distance: int) -> list[int]:
    """Return the bit mask for each signature: one segment with one wildcard bit cleared.

    For an even distance the last segment needs no wildcard: if all others differ in two bits, it must match exactly.
    """
    n_segments = max_distance // 2 + 1
    masks = []
    for low, high in pairwise(
        FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)
    ):
        segment = (1 << high) - (1 << low)
        is_exact = high == FINGERPRINT_BITS and max_distance % 2 == 0
        masks += (
            [segment]
            if is_exact
            else [segment - (1 << bit) for bit in range(low, high)]
        )
    return masks


def _link_oversized_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect the members of oversized buckets exactly, at a cost linear in the number of members.

    Two fingerprints are within the distance if and only if some value lies within half the distance of both. Every
    fingerprint near such a midpoint is linked to the smallest fingerprint near it.
    """

    def generate_midpoints(radius: int) -> DataFrame:
        flip_masks = [
            sum(1 << bit for bit in bits)
            for n in range(radius + 1)
            for bits in combinations(range(FINGERPRINT_BITS), n)
        ]
        variants = fingerprints.select(
            "fingerprint", _explode_bit_patterns(flip_masks).alias("flip")
        )
        return variants.select(
            "fingerprint",
            F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint"),
        )

    min_by_midpoint = (
        generate_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("partner"))
    )
    edges = generate_midpoints(max_distance - max_distance // 2).join(
        min_by_midpoint, "midpoint"
    )
    return edges.select("fingerprint", "partner").filter(
        F.col("fingerprint") != F.col("partner")
    )


def _explode_bit_patterns(bit_patterns: list[int]) -> Column:
    return F.explode(F.lit(np.array(bit_patterns, np.uint64).view(np.int64)))


def _document_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids and sorts the preferred document first."""
    return F.struct(
        F.col("doc_id").isNull().alias("is_anonymous"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    simhash = apply_arrow_udf(
        lambda text: fingerprint(text, shingle_words),
        "long",
        F.col("text").cast("binary"),
    )
    return materialize(
        documents.select(
            _document_key().alias("document"), simhash.alias("fingerprint")
        ),
        "simhashes",
    )


def _assign_clusters(
    fingerprints: DataFrame, max_distance: int, with_loners: bool = True
) -> DataFrame:
    """Return each ``document`` with its ``fingerprint`` and ``leader``, the smallest document key in its cluster."""
    classes = fingerprints.groupBy("fingerprint").agg(
        F.min("document").alias("first"), F.count("*").alias("copies")
    )
    classes = materialize(classes, "simhash-classes")
    components = connected_components(
        find_fingerprint_pairs(classes, max_distance)
    ).toDF("fingerprint", "component")
    labeled = materialize(
        classes.join(components, "fingerprint", "left"), "simhash-components"
    )
    linked = labeled.filter(F.col("component").isNotNull())
    representatives = materialize(
        linked.groupBy("component").agg(F.min("first").alias("leader")),
        "simhash-leaders",
    )
    unlinked = labeled.filter(
        F.col("component").isNull() & (F.lit(with_loners) | (F.col("copies") > 1))
    )
    assignments = skew_join(linked, representatives, "component").unionByName(
        unlinked.withColumn("leader", F.col("first"))
    )
    return skew_join(
        fingerprints, assignments.select("fingerprint", "leader"), "fingerprint"
    )
