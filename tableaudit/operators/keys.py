"""Semi-join reduction: filter a large table to a set of ids at scan time, before any shuffle.

The strategy depends on the number of ids. Small sets are pushed down as an IN list, so Parquet can skip data using its
statistics, dictionaries and Bloom filters. Larger sets are broadcast. Above the broadcast threshold, a bounded-size
filter is broadcast instead: a Bloom filter, or an exact bitmap if the ids are dense enough that it is no larger.
In every case, range predicates covering the ids are also pushed down.

Range predicates prune little when the ids are sparse. If the table is sorted by id, *point lookups* are used instead:
each id is pushed down individually, so the scan reads only the pages that can contain it.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from math import ceil
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.operators import skew
from tableaudit.sources.frames import create_literal_df, union_all
from tableaudit.sources.workspace import materialize

MAX_LISTED_KEYS = 1_000
MAX_RANGES = 8
# Spark pushes IN values to Parquet individually only up to this list length. Longer lists prune mostly by min and max.
KEYS_PER_PREDICATE = 10
# A scan's predicates must fit in one codegen method, so more ids require more scans.
KEYS_PER_SCAN, MAX_SOUGHT_KEYS = 1_000, 10_000
# Ids are sparse if their average gap exceeds the row count of a page. A plain scan is faster for denser ids.
SCATTER = 2_000
# The id span is split into about 2**STRIDE_BITS buckets, and the largest gaps are found between those buckets.
STRIDE_BITS = 12
# Each id sets this many bits in one 64-bit filter word. At four ids per word, the false positive rate is about 0.5%.
FILTER_BITS, KEYS_PER_WORD = 6, 4
# Caps the filter's bit array at 64 MiB. Beyond about 33 million ids, the false positive rate rises.
MAX_FILTER_WORDS = 2**23
# 2**6 bits per word and 2**6 words per block. Each broadcast row holds a block to amortize its several words of overhead.
WORD_SHIFT, BLOCK_SHIFT = 6, 6


@dataclass(frozen=True)
class KeySet:
    """A set of distinct ids, stored as the single column of ``keys``, with metadata for choosing a filter strategy.

    Attributes:
        ranges: Inclusive bounds of a few ranges that cover all ids, or None to disable range pushdown.
        listed: The ids as a local list, if the set is small enough.
        is_sought: Whether each of the ``listed`` ids is pushed down as a point lookup.
    """

    keys: DataFrame
    size: int
    ranges: Sequence[tuple[int, int]] | None
    listed: Sequence[int] | None = None
    is_sought: bool = False

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        ids: DataFrame | Collection[int],
        for_sorted_rows: bool = False,
    ) -> Self:
        """Build a set from the non-null ids of a collection or a single-column DataFrame, which is evaluated once.

        Point lookup predicates are slow to evaluate, so they require ``for_sorted_rows``, where few rows are read.
        """
        if not isinstance(ids, DataFrame):
            sorted_ids = sorted(set(ids) - {None})
            keys = create_literal_df(spark, [(id_,) for id_ in sorted_ids], "key long")
            size = len(sorted_ids)
            ranges = _merge_ranges([(id_, id_) for id_ in sorted_ids])
            is_sparse = (
                sum(max_id - min_id for min_id, max_id in ranges) > SCATTER * size
            )
            use_point_lookups = (
                for_sorted_rows and is_sparse and size <= MAX_SOUGHT_KEYS
            )
            return cls(
                keys,
                size,
                ranges,
                sorted_ids if use_point_lookups or size <= MAX_LISTED_KEYS else None,
                use_point_lookups,
            )

        keys = materialize(
            ids.select(ids[0].cast("long").alias("key")).dropna().distinct(),
            "wanted-keys",
        )
        collect_limit = MAX_SOUGHT_KEYS if for_sorted_rows else MAX_LISTED_KEYS
        if len(head_rows := keys.coalesce(1).take(collect_limit + 1)) <= collect_limit:
            return cls.of(spark, [row.key for row in head_rows], for_sorted_rows)
        size, min_id, max_id = keys.agg(
            F.count("*"), F.min("key"), F.max("key")
        ).first()
        bucket = F.shiftright(
            "key", max(0, (max_id - min_id).bit_length() - STRIDE_BITS)
        )
        bucket_bounds = keys.groupBy(bucket).agg(F.min("key"), F.max("key")).collect()
        return cls(keys, size, _merge_ranges(sorted(row[1:] for row in bucket_bounds)))

    def unranged(self) -> Self:
        """Return a copy without ranges, for computed keys such as hashes, where range predicates cannot skip data."""
        return replace(self, ranges=None)

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is in the set, without shuffling them. Large sets may yield false positives."""
        if self.is_sought:
            return union_all(
                df.filter(_is_in_ids_with_pushdown(key, ids))
                for ids in _split_into_batches(self.listed, KEYS_PER_SCAN)
            )
        in_range_df = df.filter(self._is_in_ranges(df[key]))
        if self.listed is not None:
            return in_range_df.filter(is_in_ids(key, self.listed))
        return in_range_df.join(*self._screen(in_range_df[key]), "left_semi")

    def rest(self, df: DataFrame, key: str) -> DataFrame:
        """Return exactly the rows that ``narrow`` excludes, including null keys, without shuffling them."""
        if self.listed is not None:
            return df.filter(df[key].isNull() | ~is_in_ids(key, self.listed))
        filter_df, join_condition = self._screen(df[key])
        return df.join(
            filter_df, join_condition & self._is_in_ranges(df[key]), "left_anti"
        )

    def select(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is in the set, with no false positives."""
        candidates = self.narrow(df, key)
        if self._is_few() or self._is_dense():
            return candidates
        # Without the hint, Spark broadcasts the ids based on their file size, but the broadcast is about 20x larger.
        return skew.skew_join(candidates, self.keys.toDF(key).hint("merge"), key).to(
            df.schema
        )

    def _is_few(self) -> bool:
        return self.listed is not None or self.size <= skew.MAX_BROADCAST_ROWS

    def _is_dense(self) -> bool:
        """Return whether an exact bitmap over the ranges is no larger than the Bloom filter."""
        shift = WORD_SHIFT + BLOCK_SHIFT
        n_blocks = sum(
            (max_id >> shift) - (min_id >> shift) + 1
            for min_id, max_id in self.ranges or ()
        )
        return 0 < n_blocks * 2**BLOCK_SHIFT <= self._bloom_words()

    def _is_in_ranges(self, key: Column) -> Column:
        return reduce(
            or_,
            (key.between(*bounds) for bounds in self.ranges or ()),
            F.lit(self.ranges is None),
        )

    def _screen(self, key: Column) -> tuple[DataFrame, Column]:
        """Return the broadcast DataFrame (ids, bitmap or Bloom filter) and the join condition for ``key``."""
        if self._is_few():
            return F.broadcast(self.keys), key == self.keys["key"]
        blocks = _pack_bloom_blocks(
            self.keys.select(*self._word_and_bits("key")).toDF("word", "bits")
        )
        word_index, mask = self._word_and_bits(key)
        block_index, word_offset = _divmod_pow2(word_index, BLOCK_SHIFT)
        return F.broadcast(blocks), (block_index == blocks["block"]) & (
            blocks["words"][word_offset].bitwiseAND(mask) == mask
        )

    def _word_and_bits(self, key: Column | str) -> tuple[Column, Column]:
        """Return an id's word index in the filter and its bit mask within that word."""
        if self._is_dense():
            word_index, bit_offset = _divmod_pow2(_as_long(key), WORD_SHIFT)
            return word_index, _bit_mask(bit_offset)
        return F.pmod(F.hash(_as_long(key)), F.lit(self._bloom_words())), _bloom_mask(
            key
        )

    def _bloom_words(self) -> int:
        return min(MAX_FILTER_WORDS, ceil(self.size / KEYS_PER_WORD))


def sparse_lookup_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join like ``skew.lookup_join``, optimized for mostly unmatched rows, which bypass any shuffle join."""
    if lookup.count() <= skew.MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), key, "left")
    lookup_keys = KeySet.of(df.sparkSession, lookup.select(key))
    joined = skew.skew_join(lookup_keys.narrow(df, key), lookup, key, "left")
    return joined.unionByName(lookup_keys.rest(df, key), allowMissingColumns=True)


def is_in_ids(key: str, ids: Collection[int]) -> Column:
    """Build the predicate ``key IN ids``. Uses SQL text so that a long list needs only one JVM call."""
    return F.expr(_build_in_clause(key, ids)) if ids else F.lit(False)


def _is_in_ids_with_pushdown(key: str, ids: Sequence[int]) -> Column:
    """Combine ``is_in_ids``, which is fast per row, with equivalent short IN lists that enable page skipping."""
    return is_in_ids(key, ids) & F.expr(
        " OR ".join(
            _build_in_clause(key, batch)
            for batch in _split_into_batches(ids, KEYS_PER_PREDICATE)
        )
    )


def _build_in_clause(key: str, ids: Collection[int]) -> str:
    return f"`{key}` IN ({', '.join(f'{id_:d}L' for id_ in ids)})"


def _split_into_batches(ids: Sequence[int], size: int) -> list[Sequence[int]]:
    return [ids[start : start + size] for start in range(0, len(ids), size)]


def _pack_bloom_blocks(word_masks: DataFrame) -> DataFrame:
    """Combine each ``word``'s ``bits`` with bitwise OR and pack the results into one ``words`` array per ``block``."""
    words = word_masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    block_index, word_offset = _divmod_pow2(F.col("word"), BLOCK_SHIFT)
    words_by_offset = F.map_from_entries(
        F.collect_list(F.struct(word_offset, "bits"))
    ).alias("filled")
    offsets = F.sequence(F.lit(0), F.lit(2**BLOCK_SHIFT - 1))
    dense_words = F.transform(
        offsets, lambda offset: F.coalesce(F.try_element_at("filled", offset), F.lit(0))
    )
    return (
        words.groupBy(block_index.alias("block"))
        .agg(words_by_offset)
        .select("block", dense_words.alias("words"))
    )


def _divmod_pow2(value: Column, shift: int) -> tuple[Column, Column]:
    """Return the floor quotient and remainder of ``value`` divided by ``2**shift``."""
    return F.shiftright(value, shift), value.bitwiseAND(2**shift - 1).cast("int")


def _bloom_mask(key: Column | str) -> Column:
    digest = F.xxhash64(_as_long(key))
    bit_offsets = (
        F.shiftrightunsigned(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(FILTER_BITS)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, bit_offsets))


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _as_long(key: Column | str) -> Column:
    return (F.col(key) if isinstance(key, str) else key).cast("long")


def _merge_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``MAX_RANGES`` covering ranges, splitting at the largest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda place: ranges[place - 1][1] - ranges[place][0]
    )
    split_points = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise(split_points)
    ]
