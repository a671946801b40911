"""Deduplicate blocks of lines across documents by pairwise alignment of overlapping documents.

Each text is reduced to an *outline* (a sequence of line hashes), then filtered to lines shared with other documents.
Documents that share a rare line form a candidate pair. If they overlap, their outlines are aligned with patience diff
and every aligned block is removed from the later document. A Bloom filter of the affected documents lets the other
texts bypass the final join, so they are not shuffled.

A high-frequency line would pair all documents containing it, so ``common_lines`` pairs each with only one of them.
This removes the same lines as aligning all pairs, while keeping the pair count linear in the number of lines.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tableaudit.llm.bloom import BlockedBloomFilter
from tableaudit.llm.columns import apply_arrow_udf, let, sanitize_utf8, total
from tableaudit.llm.common_lines import find_common_line_pairs
from tableaudit.llm.patience import common_blocks
from tableaudit.llm.sizing import hot_keys_from_counts
from tableaudit.operators.skew import skew_join, get_slice_count
from tableaudit.sources.frames import get_unused_column_name
from tableaudit.sources.workspace import materialize

MIN_BLOCK_CHARS = 100
MAX_RARE_DOC_FREQ = 8
OUTLINE_SCHEMA = "array<struct<number: int, hash: long, size: int>>"
ALIGNMENT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("digest", pa.int64()), ("places", pa.list_(pa.int64()))]
)
# ``place`` is a packed position: the line number in this many low bits, and the index among non-blank lines above.
LINE_NUMBER_BITS = 31


def remove_repeated_blocks(
    documents: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_holders: int = MAX_RARE_DOC_FREQ,
    output: str = "removed_lines",
) -> DataFrame:
    """Remove blocks of lines that also appear in a document with a smaller ``doc_id``, keeping every row.

    Lines are stripped before comparison. Two documents overlap if their shared lines, in any position, total at least
    ``min_block_chars`` characters or cover the whole later document. Each line counts its length plus one for the
    newline, once per occurrence common to both. Every aligned block, however short, is then removed from the later
    document, along with blank lines between removed lines. A line is rare if it appears in at most ``rare_holders``
    documents; this threshold only affects how candidate pairs are generated.

    ``text`` is overwritten, and the ``output`` column lists the zero-based numbers of the removed lines, replacing any
    column of that name. Other columns are preserved. A full duplicate ends up with empty text. Null and empty texts
    are unchanged, and rows with a null id are never compared. Rows with the same id are not compared with each other,
    so duplicate rows get the same result. Texts are never truncated for comparison, and empty input returns no rows.
    """
    key_col = get_unused_column_name(documents, "document")
    removed_col = get_unused_column_name(documents, "removed")
    outlines = _find_shared_lines(_build_outlines(documents))
    removals = _find_lines_to_remove(
        outlines,
        _find_candidate_pairs(outlines, rare_holders, min_block_chars),
        min_block_chars,
    ).toDF(key_col, removed_col)
    keyed = documents.withColumn(key_col, _document_key())
    bloom_filter = BlockedBloomFilter.of(removals, key_col)
    joined = bloom_filter.possible_hits(keyed, key_col).join(
        removals.hint("merge"), key_col, "left"
    )
    joined = joined.unionByName(
        bloom_filter.certain_misses(keyed, key_col), allowMissingColumns=True
    )
    return joined.withColumns(
        {
            "text": F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
                _remove_lines("text", removed_col)
            ),
            output: F.coalesce(removed_col, F.array()),
        }
    ).drop(key_col, removed_col)


def outline(text: str) -> list[tuple[int, int, int]]:
    """Return the line number, hash and size of each non-blank line."""
    lines = (
        (line_number, line)
        for line_number, raw in enumerate(text.split("\n"))
        if (line := raw.strip())
    )
    return [
        (line_number, _hash(line.encode()), len(line) + 1)
        for line_number, line in lines
    ]


def _hash(data: bytes) -> int:
    return xxh3_64_intdigest(data) - 2**63


def _document_key() -> Column:
    """Build a composite key: ``doc_id`` for ordering, and a digest to distinguish texts that share an id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("doc_id", "text").alias("digest"),
    )


def _build_outlines(documents: DataFrame) -> DataFrame:
    lines = apply_arrow_udf(outline, OUTLINE_SCHEMA, sanitize_utf8("text"))
    outlines = documents.dropna(subset=["doc_id"]).select(
        _document_key().alias("document"), lines.alias("lines")
    )
    return materialize(
        outlines.select("document.*", total("lines.size").alias("chars"), "lines"),
        "line-outlines",
    )


def _find_shared_lines(outlines: DataFrame) -> DataFrame:
    """Return each document's shared ``lines`` in order, with document frequency (``holders``) and ``first`` document."""
    doc_cols = ["doc_id", "digest", "chars"]
    first_doc = F.struct(*(F.min_by(name, "doc_id").alias(name) for name in doc_cols))
    by_hash = outlines.withColumn(
        "hash", F.explode(F.array_distinct("lines.hash"))
    ).groupBy("hash")
    shared = by_hash.agg(
        F.count("*").alias("holders"), first_doc.alias("first")
    ).filter("holders > 1")
    shared = materialize(shared, "shared-lines")

    packed_position = F.shiftleft(
        F.col("position").cast("long"), LINE_NUMBER_BITS
    ) + F.col("line.number")
    lines = outlines.select(*doc_cols, F.posexplode("lines").alias("position", "line"))
    lines = lines.select(
        *doc_cols, packed_position.alias("place"), "line.hash", "line.size"
    )
    # Shared lines and their derived tables grow with the corpus, so use sort-merge joins and never broadcast them.
    joined = skew_join(
        lines,
        shared.hint("merge"),
        "hash",
        left_hot=hot_keys_from_counts(shared, "hash", "holders"),
    )
    sorted_lines = F.sort_array(
        F.collect_set(F.struct("place", "hash", "size", "holders", "first"))
    )
    by_document = joined.groupBy(F.struct(doc_cols).alias("document")).agg(
        sorted_lines.alias("lines")
    )
    return materialize(by_document, "shared-outlines")


def _find_candidate_pairs(
    outlines: DataFrame, rare_holders: int, min_block_chars: int
) -> DataFrame:
    """Return the distinct (``later``, ``earlier``) document pairs to compare."""
    rare_lines = F.filter("lines", lambda line: line["holders"] <= rare_holders)
    by_hash = outlines.withColumn(
        "hash", F.explode(F.array_distinct(rare_lines["hash"]))
    ).groupBy("hash")
    postings = by_hash.agg(F.collect_list("document").alias("holders")).withColumn(
        "later", F.explode("holders")
    )
    rare_line_pairs = postings.select("later", F.explode("holders").alias("earlier"))

    common_lines = F.filter("lines", lambda line: line["holders"] > rare_holders)
    common_outlines = outlines.select(
        "document",
        _min_overlap_chars("document", min_block_chars),
        common_lines.alias("lines"),
    )
    pairs = rare_line_pairs.unionByName(find_common_line_pairs(common_outlines)).filter(
        "earlier.doc_id < later.doc_id"
    )
    return materialize(pairs.distinct(), "document-pairs")


def _min_overlap_chars(later_col: str, min_block_chars: int) -> Column:
    """Return the number of characters an earlier document must share with ``later_col`` to count as overlapping."""
    return F.least(F.col(later_col)["chars"], F.lit(min_block_chars)).alias("needed")


def _find_lines_to_remove(
    outlines: DataFrame, pairs: DataFrame, min_block_chars: int
) -> DataFrame:
    """Return the sorted line numbers to remove from each affected document.

    The shorter document of each pair (``guest``, the probe side) is co-partitioned with the longer (``host``, the build
    side). A long document that overlaps thousands of short ones is thus read once per salt bucket, not once per pair.
    """
    guest_is_later = F.col("later.chars") <= F.col("earlier.chars")
    digests = F.when(guest_is_later, F.array("later.digest", "earlier.digest"))
    digests = digests.otherwise(F.array("earlier.digest", "later.digest"))
    keyed_pairs = pairs.select(
        digests[0].alias("guest"),
        digests[1].alias("host"),
        guest_is_later.alias("is_later"),
        "later",
    )
    sequences = outlines.select(
        F.col("document.digest"), "lines.hash", "lines.size", "lines.place"
    )
    hot_guest_keys, hot_host_keys = (
        hot_keys_from_counts(keyed_pairs.groupBy(side).count(), side, "count")
        for side in ("guest", "host")
    )

    guest_lines = sequences.withColumnRenamed("digest", "guest").hint("merge")
    guest_rows = skew_join(keyed_pairs, guest_lines, "guest", left_hot=hot_guest_keys)
    n_salts = get_slice_count("host", hot_host_keys)
    guest_rows = guest_rows.select(
        "*",
        F.pmod("guest", n_salts).alias("slice"),
        _min_overlap_chars("later", min_block_chars),
    ).drop("guest")
    host_rows = sequences.withColumnRenamed("digest", "host").drop("size")
    host_rows = host_rows.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    partitioned = guest_rows.unionByName(
        host_rows, allowMissingColumns=True
    ).repartition("host", "slice")
    sorted_rows = partitioned.sortWithinPartitions("host", F.asc_nulls_first("needed"))
    aligned = sorted_rows.mapInArrow(
        _align_document_pairs, "doc_id long, digest long, places array<long>"
    )

    by_document = aligned.withColumn("place", F.explode("places")).groupBy(
        F.struct("doc_id", "digest").alias("key")
    )
    removals = by_document.agg(F.sort_array(F.collect_set("place")).alias("places"))
    return materialize(
        removals.select("key", _line_numbers(F.col("places")).alias("numbers")),
        "removed-lines",
    )


def _align_document_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each pair's later document and aligned line positions. A ``host`` row must precede its ``guest`` rows."""
    for batch in batches:
        alignments = []
        pairs = batch.select(["later", "is_later", "needed"]).to_pylist()
        for pair, hashes, sizes, positions in zip(
            pairs, batch["hash"], batch["size"], batch["place"], strict=True
        ):
            lines = list(
                zip(
                    hashes.values.to_numpy().tolist(),
                    positions.values.to_numpy().tolist(),
                    strict=True,
                )
            )
            if pair["later"] is None:
                host_index = defaultdict(list)
                for line_hash, position in lines:
                    host_index[line_hash].append(position)
            elif aligned := _find_aligned_positions(
                lines,
                sizes.values.to_numpy(),
                host_index,
                pair["is_later"],
                pair["needed"],
            ):
                alignments.append({**pair["later"], "places": aligned})
        yield pa.RecordBatch.from_pylist(alignments, ALIGNMENT_SCHEMA)


def _find_aligned_positions(
    guest_lines: list[tuple[int, int]],
    sizes: Sequence[int],
    host: dict[int, list[int]],
    guest_is_later: bool,
    min_overlap: int,
) -> list[int]:
    """Return the packed positions of the later document's aligned lines, or an empty list if overlap is too small."""
    counts = Counter(
        (line, int(size))
        for (line, _), size in zip(guest_lines, sizes, strict=True)
        if line in host
    )
    if (
        sum(
            size * min(count, len(host[line])) for (line, size), count in counts.items()
        )
        < min_overlap
    ):
        return []
    candidates = (
        (line, host[line][:count] if guest_is_later else host[line])
        for (line, _), count in counts.items()
    )
    host_lines = sorted(
        ((line, position) for line, positions in candidates for position in positions),
        key=itemgetter(1),
    )
    later, earlier = (
        (guest_lines, host_lines) if guest_is_later else (host_lines, guest_lines)
    )
    blocks = common_blocks([line for line, _ in later], [line for line, _ in earlier])
    return [later[index][1] for block in blocks for index in block]


def _line_numbers(places: Column) -> Column:
    """Convert sorted packed positions to line numbers, including blank lines between consecutive non-blank lines."""

    def expand_line_range(position: Column, index: Column) -> Column:
        next_position = F.get(places, index + 1)
        line_number_mask = 2**LINE_NUMBER_BITS - 1
        is_consecutive = (
            F.shiftright(next_position, LINE_NUMBER_BITS)
            == F.shiftright(position, LINE_NUMBER_BITS) + 1
        )
        end_position = F.when(is_consecutive, next_position - 1).otherwise(position)
        return F.sequence(
            position.bitwiseAND(line_number_mask),
            end_position.bitwiseAND(line_number_mask),
        )

    return F.flatten(F.transform(places, expand_line_range)).cast("array<int>")


def _remove_lines(text: str, line_numbers_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers_col
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
