"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity, so no single MinHash length suits all pairs. As
in Zhu et al., "LSH Ensemble" (2016), shingle sets are partitioned by size, and the bounds of each pair of partitions
determine the signature length needed for the containment threshold. Signatures are one-permutation MinHashes (Li
et al., 2012), which keep the minimum hash per bin and cost the same for any length. An item that matches a document
in any bin is a candidate, and its exact containment is then computed on the full shingle sets.

The index is broadcast, so the documents are never shuffled. A benchmark too large for one broadcast is split
into blocks, and each block requires one scan of the documents.
"""

import logging
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tableaudit.llm.columns import apply_arrow_udf, sanitize_utf8
from tableaudit.sources.frames import union_all
from tableaudit.sources.workspace import materialize

log = logging.getLogger(__name__)

WARN_SHARE = 0.05
MAX_LOGGED_ITEMS = 20
WORD_PATTERN = re.compile(r"\w+")
# The odd multiplier of Fibonacci hashing, 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MATCHES_SCHEMA = (
    "array<struct<item_id: long, shared_shingles: int, containment: double>>"
)


@dataclass(frozen=True)
class ContainmentSearchConfig:
    """Match thresholds and sizing parameters for the containment search."""

    shingle_words: int = 5
    min_containment: float = 0.8
    #: Maximum false negative rate of candidate generation for an item at the threshold.
    miss_rate: float = 1e-9
    #: Number of shingles per broadcast block of the benchmark, at 28 bytes each.
    block_shingles: int = 4_000_000

    def __post_init__(self) -> None:
        if not 0 < self.min_containment <= 1:
            raise ValueError("min_containment must be above 0 and at most 1")

    def bin_bits(self, item_partition: int, document_partition: int) -> int:
        """Return the base-2 logarithm of the signature length for sets from these two size partitions.

        A shared shingle is masked if a lower hash falls in its bin, which has probability below
        ``union_size / (2 * bins)``. An item is missed only if all its shared shingles are masked.
        """
        min_shared = ceil(self.min_containment * 2 ** (item_partition - 1))
        union_size = 2**document_partition + 2**item_partition - min_shared
        return min(
            64, max(1, ceil(log2(union_size / 2) - log2(self.miss_rate) / min_shared))
        )


DEFAULT_SEARCH_CONFIG = ContainmentSearchConfig()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``shared_shingles`` and ``containment`` for each item found in a document.

    Containment is the fraction of the item's distinct word shingles that occur anywhere in the document, ignoring
    case and punctuation. An item shorter than a shingle matches if all its words appear consecutively. Texts that
    are null or have no words never match. Ids are passed through and may be null. Duplicate documents produce
    duplicate rows, while items are deduplicated. Other columns are ignored, and empty input gives an empty result.
    """
    block_results = []
    for matches in _iter_block_match_exprs(benchmark, config):
        # Materialize the previous block's result first, so that no job broadcasts more than one block.
        block_results[-1:] = [
            materialize(leaks, "leaks") for leaks in block_results[-1:]
        ]
        block_results.append(documents.select("doc_id", F.inline(matches)))
    return union_all(block_results)


def count_leaks_by_item(
    leaks: DataFrame, n_documents: int, warn_share: float = WARN_SHARE
) -> DataFrame:
    """Aggregate ``find_leaks`` output by ``item_id`` into ``n_documents`` and their ``share`` of the corpus.

    Items of one or two words can match much of a corpus, so a warning is logged for items above ``warn_share``.
    """
    counts = leaks.groupBy("item_id").agg(F.count("*").alias("n_documents"))
    report = materialize(
        counts.withColumn("share", F.try_divide("n_documents", F.lit(n_documents))),
        "item-leaks",
    )
    for item in (
        report.filter(F.col("share") > warn_share)
        .orderBy(F.desc("share"), "item_id")
        .take(MAX_LOGGED_ITEMS)
    ):
        log.warning(
            "benchmark item %s is in %.0f%% of all documents; is it too short?",
            item.item_id,
            100 * item.share,
        )
    return report


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Drop the documents that ``find_leaks`` would match, and return the rest unchanged.

    Items shorter than a shingle first go through ``count_leaks_by_item``, which warns if any removes a large share.
    """
    short_items = benchmark.filter(
        F.regexp_count("text", F.lit(r"(?U)\w+")).between(1, config.shingle_words - 1)
    )
    if not short_items.isEmpty():
        count_leaks_by_item(
            find_leaks(documents, short_items, config), documents.count()
        )
    for block_idx, matches in enumerate(_iter_block_match_exprs(benchmark, config)):
        # Materialize between blocks, so that no task holds more than one block in memory.
        remaining = materialize(documents, "decontaminated") if block_idx else documents
        documents = remaining.filter(F.size(matches) == 0)
    return documents


def hash_words(text: str) -> np.ndarray:
    """Return the 64-bit hash of each word in ``text``, in order."""
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, WORD_PATTERN.findall(text.casefold()))),
        np.uint64,
    )


def hash_shingles(words: np.ndarray, widths: set[int]) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the n-grams of ``words``, for each n in ``widths``."""
    ngram_hashes = np.zeros(len(words), np.uint64)
    shingles = [words[:0]]
    for offset in range(min(max(widths), len(words))):
        ngram_hashes = (
            ngram_hashes[: len(words) - offset] + words[offset:]
        ) * HASH_MULTIPLIER
        if offset + 1 in widths:
            shingles.append(ngram_hashes)
    hashes = np.concatenate(shingles)
    hashes.sort()
    return minhash(hashes, 64)


def minhash(shingles: np.ndarray, bin_bits: int) -> np.ndarray:
    """Return the minimum hash in each non-empty bin, binning by leading bits. ``shingles`` must be sorted."""
    bins = shingles >> np.uint64(64 - bin_bits)
    is_min = np.ones(len(bins), bool)
    np.not_equal(bins[1:], bins[:-1], out=is_min[1:])
    return shingles[is_min]


def size_partition(n_shingles: int) -> int:
    """Return the size partition ``p`` such that ``2 ** (p - 1) <= n_shingles < 2 ** p``."""
    return n_shingles.bit_length()


class ItemIndex:
    """An index over one block of benchmark items, with a sorted table of MinHash values per size partition.

    One table supports every signature length. Each value is stored with its XOR against the next lower value of the
    same item. The value is the minimum of its bin if that XOR has any bin bit set.
    """

    def __init__(
        self,
        item_ids: list[int | None],
        sizes: np.ndarray,
        shingles: np.ndarray,
        config: ContainmentSearchConfig,
        widths: Iterable[int] = (),
    ):
        """Build the index from the items' concatenated ``shingles`` and the ``sizes`` of their shingle sets.

        Documents are also shingled at ``widths``, the word counts of the items that are shorter than a shingle.
        """
        self.item_ids = item_ids
        self.shingles = shingles
        self.search = config
        self.widths = {config.shingle_words, *widths}
        self.starts = np.concatenate([[0], sizes.cumsum()])
        items = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        xor_deltas = shingles ^ np.roll(shingles, 1)
        xor_deltas[self.starts[:-1]] = 2**63
        partitions = np.array(
            [size_partition(size) for size in sizes.tolist()], np.int8
        )[items]
        order = shingles.argsort()
        self.tables = {}
        for partition in np.unique(partitions).tolist():
            indices = order[partitions[order] == partition]
            self.tables[partition] = (
                shingles[indices],
                xor_deltas[indices],
                items[indices],
            )

    def matches(self, text: str) -> list[tuple[int | None, int, float]]:
        """Return the id, shared shingle count and containment of each candidate that meets the threshold."""
        doc_hashes = hash_shingles(hash_words(text), self.widths)
        results = []
        for item in sorted(self.candidates(doc_hashes)):
            hashes = self.shingles[self.starts[item] : self.starts[item + 1]]
            n_shared = int(
                np.count_nonzero(
                    doc_hashes.take(doc_hashes.searchsorted(hashes), mode="clip")
                    == hashes
                )
            )
            if n_shared / len(hashes) >= self.search.min_containment:
                results.append((self.item_ids[item], n_shared, n_shared / len(hashes)))
        return results

    def candidates(self, doc_hashes: np.ndarray) -> set[int]:
        """Return the indices of the items whose signature matches the document's in at least one bin."""
        candidate_items = set()
        for partition, (values, xor_deltas, items) in self.tables.items():
            if len(doc_hashes) < self.search.min_containment * 2 ** (partition - 1):
                continue
            bin_bits = self.search.bin_bits(partition, size_partition(len(doc_hashes)))
            signature = minhash(doc_hashes, bin_bits)
            starts = values.searchsorted(signature)
            for hit in np.flatnonzero(values.take(starts, mode="clip") == signature):
                hit_range = slice(
                    starts[hit], values.searchsorted(signature[hit], "right")
                )
                candidate_items.update(
                    items[hit_range][
                        xor_deltas[hit_range] >> np.uint64(64 - bin_bits) > 0
                    ].tolist()
                )
        return candidate_items


def _iter_block_match_exprs(
    benchmark: DataFrame, config: ContainmentSearchConfig
) -> Iterator[Column]:
    """Yield one expression per benchmark block, which evaluates to that block's items found in ``text``."""

    def shingle_item(text: str) -> tuple[int, np.ndarray]:
        words = hash_words(text)
        width = min(config.shingle_words, len(words))
        return width, hash_shingles(words, {width}).view(np.int64)

    item = apply_arrow_udf(
        shingle_item, "struct<width: int, shingles: array<long>>", sanitize_utf8("text")
    )
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", item.alias("item"))
    )
    items = (
        materialize(items, "benchmark-shingles")
        .select("item_id", "item.*")
        .filter(F.size("shingles") > 0)
    )
    total_shingles = items.agg(F.sum(F.size("shingles"))).first()[0] or 1
    n_blocks = ceil(total_shingles / config.block_shingles)
    for i in range(n_blocks):
        yield _build_match_expr(
            items.filter(
                F.pmod(F.xxhash64("item_id", "shingles"), F.lit(n_blocks)) == i
            ),
            config,
        )


def _build_match_expr(block: DataFrame, config: ContainmentSearchConfig) -> Column:
    items = block.toArrow()
    sizes = pc.list_value_length(items["shingles"])
    shingles = pc.list_flatten(items["shingles"])
    item_ids = items["item_id"].to_pylist()
    widths = items["width"].unique().to_pylist()
    index = ItemIndex(
        item_ids, sizes.to_numpy(), shingles.to_numpy().view(np.uint64), config, widths
    )
    return apply_arrow_udf(index.matches, MATCHES_SCHEMA, sanitize_utf8("text"))
