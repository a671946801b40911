"""Compute term frequencies per source with single-pass in-memory indexing (SPIMI; Heinz and Zobel, 2003).

Each task builds an inverted index *block* until it reaches its memory budget. It then spills the block to the shuffle
as one compressed, term-sorted *run* per hash shard, and starts a new block. Each shard's runs are combined with a
k-way heap merge. Terms are hash-partitioned, so a large source or language is spread across all shards. A shard that
exceeds a task's memory budget is spilled again into smaller subshards, which are merged in another pass.

Blocks and runs are tables of *entries* with three columns: ``key``, the term and language separated by a space;
``holders``, the term's document frequency; and ``postings``, the ``count`` for each ``source``.
"""

import heapq
import string
import zlib
from collections.abc import Iterator, Sequence
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tableaudit.llm.words import iter_chunks, split_words, to_utf8_bytes
from tableaudit.sources.frames import union_all
from tableaudit.sources.workspace import materialize

BLOCK_BYTES = 32 * 2**20
SHARD_BYTES = 128 * 2**20
# An oversized shard is split into FAN_OUT subshards, as long as the shard count stays within the hash space.
FAN_OUT, HASH_VALUES = 16, 2**32
# Buffered runs are merged once their entry count exceeds both this threshold and the number already merged.
MAX_PENDING_ENTRIES = 500_000
RUN_SCHEMA = "shard long, run binary"
POSTINGS_TYPE = pa.list_(pa.struct({"source": pa.string(), "count": pa.int64()}))
MERGED_SCHEMA = pa.schema(
    dict(
        key=pa.string(),
        holders=pa.int64(),
        postings=POSTINGS_TYPE,
        shard=pa.int64(),
        run=pa.binary(),
    )
)


def compute_term_frequencies(
    texts: DataFrame,
    min_doc_freq: int,
    num_shards: int,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return materialized ``postings`` for each ``lang`` and ``term`` found in at least ``min_doc_freq`` documents.

    ``texts`` must have non-null ``lang``, ``source`` and ``text`` columns. A term is a sequence of ASCII letters, which
    are lowercased, and non-ASCII characters. Regardless of vocabulary size, a task holds about ``block_bytes`` of
    entries while indexing and ``shard_bytes`` while merging. These limits and ``num_shards`` do not affect the result.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, buffered_bytes = [], 0
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                block.append(_build_inverted_index(batch[chunk]))
                buffered_bytes += block[-1].nbytes
                if buffered_bytes >= block_bytes:
                    yield _spill_block(block, num_shards)
                    block, buffered_bytes = [], 0
        if block:
            yield _spill_block(block, num_shards)

    runs_df = texts.select("lang", "source", "text").mapInArrow(
        index_partition, RUN_SCHEMA
    )
    completed_dfs = []
    for level in count(1):
        merged_df = materialize(
            _merge_spills(
                runs_df, min_doc_freq, shard_bytes, num_shards * FAN_OUT**level
            ),
            "term-frequencies",
        )
        completed_dfs.append(merged_df.dropna(subset="key"))
        if (
            runs_df := merged_df.dropna(subset="shard").select("shard", "run")
        ).isEmpty():
            break
    key_parts = F.split("key", " ", 2)
    return union_all(completed_dfs).select(
        key_parts[1].alias("lang"), key_parts[0].alias("term"), "postings"
    )


def _merge_spills(
    spills: DataFrame, min_doc_freq: int, shard_bytes: int, num_subshards: int
) -> DataFrame:
    """Merge each shard's runs and filter by document frequency. Oversized shards are spilled again into subshards."""

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = []
        pending_entries = 0
        buffered_bytes = 0
        has_spilled = False
        for run in (run for batch in batches for run in batch["run"]):
            runs.append(
                pa.ipc.open_stream(pa.input_stream(run.as_buffer(), "zstd")).read_all()
            )
            pending_entries = pending_entries + len(runs[-1])
            buffered_bytes = buffered_bytes + runs[-1].nbytes
            if (
                pending_entries > max(MAX_PENDING_ENTRIES, len(runs[0]))
                or buffered_bytes > shard_bytes
            ):
                runs = [merge_runs(runs)]
                pending_entries = 0
                buffered_bytes = runs[0].nbytes
                if (
                    buffered_bytes > shard_bytes // 2
                    and len(runs[0]) > 1
                    and num_subshards <= HASH_VALUES
                ):
                    yield from _to_merged_batches(_spill_block(runs, num_subshards))
                    runs, buffered_bytes, has_spilled = [], 0, True
        if not has_spilled:
            merged = merge_runs(runs)
            yield from _to_merged_batches(
                merged.filter(pc.greater_equal(merged["holders"], min_doc_freq))
            )
        elif runs:
            yield from _to_merged_batches(_spill_block(runs, num_subshards))

    return spills.groupBy("shard").applyInArrow(
        merge_shard, from_arrow_schema(MERGED_SCHEMA)
    )


def _to_merged_batches(rows: pa.Table | pa.RecordBatch) -> list[pa.RecordBatch]:
    """Convert entries or runs to ``MERGED_SCHEMA`` batches, filling missing columns with nulls."""
    return pa.concat_tables(
        [MERGED_SCHEMA.empty_table(), pa.table(rows)], promote_options="default"
    ).to_batches()


def merge_runs(runs: Sequence[pa.Table]) -> pa.Table:
    """Combine sorted runs into one with a k-way heap merge, summing the counts of duplicate keys."""
    offsets = accumulate(map(len, runs), initial=0)
    cursors = [
        zip(to_utf8_bytes(run["key"]), count(offset), strict=False)
        for run, offset in zip(runs, offsets, strict=False)
    ]
    sort_indices = np.fromiter(
        (row_idx for _, row_idx in heapq.merge(*cursors)), np.int64
    )
    return _merge_duplicate_keys(pa.concat_tables(runs).take(sort_indices))


def _build_inverted_index(texts: pa.RecordBatch) -> pa.Table:
    """Build unsorted inverted index entries for a batch of texts."""
    words = split_words(texts["text"], string.ascii_lowercase)
    langs = texts["lang"].dictionary_encode()
    sources = texts["source"].dictionary_encode()
    term_doc_keys, counts = np.unique(
        words.numbers * len(texts) + words.rows, return_counts=True
    )
    term_ids, row_indices = np.divmod(term_doc_keys, len(texts))
    term_lang_keys = (
        term_ids * len(langs.dictionary) + langs.indices.to_numpy()[row_indices]
    )
    unique_keys, entry_indices, doc_freqs = np.unique(
        term_lang_keys, return_inverse=True, return_counts=True
    )
    entry_term_ids, entry_lang_ids = np.divmod(unique_keys, len(langs.dictionary))
    key_parts = words.vocabulary.take(entry_term_ids), langs.dictionary.cast(
        pa.string()
    ).take(entry_lang_ids)
    return _build_entry_table(
        pc.binary_join_element_wise(*key_parts, " "),
        doc_freqs,
        entry_indices,
        sources.take(row_indices),
        counts,
    )


def _spill_block(block: Sequence[pa.Table], num_shards: int) -> pa.RecordBatch:
    """Hash-partition a block by key into one compressed ``run`` per non-empty ``shard``."""
    entries = _merge_duplicate_keys(pa.concat_tables(block).sort_by("key"))
    shard_ids = (
        np.fromiter(map(zlib.crc32, to_utf8_bytes(entries["key"])), np.int64)
        % num_shards
    )
    sorted_by_shard = entries.take(np.argsort(shard_ids, kind="stable"))
    unique_shard_ids, sizes = np.unique(shard_ids, return_counts=True)
    runs = [
        _compress_run(sorted_by_shard[stop - size : stop])
        for size, stop in zip(sizes, sizes.cumsum(), strict=True)
    ]
    return pa.record_batch(
        {"shard": unique_shard_ids, "run": pa.array(runs, pa.binary())}
    )


def _compress_run(run: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, run.schema) as writer:
        writer.write_table(run)
    return pa.compress(sink.getvalue(), "zstd", asbytes=True)


def _merge_duplicate_keys(entries: pa.Table) -> pa.Table:
    """Aggregate adjacent entries with the same key. ``entries`` must be sorted by key."""
    keys = entries["key"].combine_chunks()
    postings = entries["postings"].combine_chunks()
    is_first = np.ones(len(keys), bool)
    is_first[1:] = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    doc_freqs = np.add.reduceat(entries["holders"].to_numpy(), np.flatnonzero(is_first))
    entry_indices = (is_first.cumsum() - 1)[pc.list_parent_indices(postings).to_numpy()]
    sources, counts = postings.flatten().flatten()
    return _build_entry_table(
        keys.filter(is_first),
        doc_freqs,
        entry_indices,
        sources.dictionary_encode(),
        counts.to_numpy(),
    )


def _build_entry_table(
    keys: pa.Array,
    doc_freqs: np.ndarray,
    entry_indices: np.ndarray,
    sources: pa.DictionaryArray,
    counts: np.ndarray,
) -> pa.Table:
    """Build a table of entries, summing ``counts`` by entry index and source to form the postings."""
    source_names = sources.dictionary.cast(pa.string())
    posting_keys, posting_indices = np.unique(
        entry_indices * len(source_names) + sources.indices.to_numpy(),
        return_inverse=True,
    )
    totals = np.zeros(len(posting_keys), np.int64)
    np.add.at(totals, posting_indices, counts)
    parent_indices, source_ids = np.divmod(posting_keys, len(source_names))
    postings = pa.StructArray.from_arrays(
        [source_names.take(source_ids), totals], ["source", "count"]
    )
    offsets = parent_indices.searchsorted(np.arange(len(keys) + 1))
    return pa.table(
        {
            "key": keys,
            "holders": doc_freqs,
            "postings": pa.ListArray.from_arrays(offsets, postings),
        }
    )
