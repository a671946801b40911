"""Match documents on lines that are too frequent for an all-pairs comparison.

For each such line, a document needs only one earlier, overlapping document that contains it. Documents with the same
common lines form a *group* (the ``kind`` column), whose first document is the match for all later members. For that
first document, a line is resolved by the earliest document containing it, if that document is also the earliest for
enough of the group's lines. Only the remaining *unresolved* lines (the ``open`` column) require a search.

The search compares each *query* group with the *candidate* groups that contain one of its *probes*. The probes are the
unresolved lines or, if cheaper, the rarest lines, one of which any overlapping document must contain (prefix
filtering). Each probe's candidates and queries are split into blocks (``holder_block`` and ``seeker_block``), so no
task processes more than two blocks at a time. Candidate blocks are searched in rounds of increasing size, and a query
is dropped once all its lines are resolved.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tableaudit.llm.columns import apply_arrow_udf, total
from tableaudit.llm.sizing import hot_keys_from_counts, rows_per_task
from tableaudit.operators.skew import lookup_join, skew_join
from tableaudit.sources.frames import union_all
from tableaudit.sources.workspace import materialize

# The block size is the number of groups per task, clamped to this range.
MIN_BLOCK_KINDS, BLOCK_KINDS = 50, 1_000
ROUND_GROWTH = 16
CELL_KEYS = ["probe", "holder_block", "seeker_block"]
DOCUMENT_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("doc_id", "digest", "chars")]
)
MATCH_SCHEMA = pa.schema(
    [("kind", pa.int64()), ("line", pa.int64()), ("earlier", DOCUMENT_TYPE)]
)


def find_common_line_pairs(doc_summaries: DataFrame) -> DataFrame:
    """Return (``later``, ``earlier``) pairs covering each common line with a match that overlaps on common lines alone.

    Each row of ``doc_summaries`` has a ``document``, its minimum overlap in characters (``needed``) and its common
    ``lines``. Each line has a ``hash``, a ``size``, a document frequency (``holders``) and a ``first`` document.
    """
    rarest_first = F.sort_array(
        F.arrays_zip("lines.holders", "lines.hash", "lines.size", "lines.first")
    )
    profiles = doc_summaries.where(F.size("lines") > 0).withColumn(
        "lines", rarest_first
    )
    profiles = profiles.withColumn("kind", F.xxhash64("needed", "lines.hash"))
    groups = profiles.groupBy("kind", "needed").agg(
        F.min("document").alias("document"),
        F.first("lines").alias("lines"),
        F.count("*").alias("members"),
    )
    plan_type = f"partners array<{from_arrow_type(DOCUMENT_TYPE).simpleString()}>, open array<long>, probes array<long>"
    planned = groups.withColumn(
        "plan",
        apply_arrow_udf(_plan_search, plan_type, "document.doc_id", "needed", "lines"),
    )
    groups = materialize(
        planned.select("*", "lines.hash", "lines.size", "plan.*").drop("lines", "plan"),
        "kinds",
    )

    matches = union_all(
        [
            groups.select("kind", F.explode("partners").alias("earlier")),
            *_search_rounds(groups),
        ]
    )
    representatives = groups.where(total("size") >= F.col("needed")).select(
        "kind", "document"
    )
    lookup = matches.unionByName(representatives, allowMissingColumns=True).groupBy(
        "kind"
    )
    lookup = lookup.agg(
        F.min("document").alias("leader"), F.collect_set("earlier").alias("partners")
    )
    members = profiles.select("kind", F.col("document").alias("later"))
    joined = skew_join(
        members,
        lookup.hint("merge"),
        "kind",
        left_hot=hot_keys_from_counts(groups, "kind", "members"),
    )
    earlier_docs = F.when(
        F.expr("leader.doc_id < later.doc_id"), F.array("leader")
    ).otherwise(F.col("partners"))
    return joined.select("later", F.explode(earlier_docs).alias("earlier"))


def _plan_search(
    doc_id: int, needed: int, lines: list[dict]
) -> tuple[list[tuple], list[int], list[int]]:
    """Return a group's overlapping ``first`` documents, unresolved lines and probes. ``lines`` must be rarest first."""
    repeated = [line for line in lines if line["first"]["doc_id"] < doc_id]
    by_first_doc = defaultdict(dict)
    for line in repeated:
        by_first_doc[tuple(line["first"].values())][line["hash"]] = line["size"]
    matches = [
        first_doc
        for first_doc, sizes in by_first_doc.items()
        if sum(sizes.values()) >= needed
    ]
    resolved = {line for first_doc in matches for line in by_first_doc[first_doc]}
    unresolved = {
        line["hash"]: line["holders"]
        for line in repeated
        if line["hash"] not in resolved
    }

    prefix_length = sum(
        chars >= needed
        for chars in accumulate(line["size"] for line in reversed(repeated))
    )
    prefix = {line["hash"]: line["holders"] for line in repeated[:prefix_length]}
    return (
        matches,
        list(unresolved),
        list(min(unresolved, prefix, key=lambda probes: sum(probes.values()))),
    )


def _search_rounds(groups: DataFrame) -> Iterator[DataFrame]:
    """Yield each round's matches: a ``kind`` and an overlapping ``earlier`` document containing an unresolved line."""
    queries = groups.where(F.size("probes") > 0).drop("partners", "members")
    postings = groups.select("kind", F.explode(F.array_distinct("hash")).alias("probe"))
    probe_rows = postings.unionByName(
        queries.select(F.explode("probes").alias("probe")), allowMissingColumns=True
    )
    block_size = rows_per_task(
        groups.sparkSession, groups.count(), BLOCK_KINDS, MIN_BLOCK_KINDS
    )
    n_blocks = (
        F.ceil(F.count_if(side) / block_size)
        for side in (F.col("kind").isNotNull(), F.col("kind").isNull())
    )
    grids = (
        probe_rows.groupBy("probe")
        .agg(*n_blocks)
        .toDF("probe", "holder_blocks", "seeker_blocks")
    )
    grids = materialize(grids.where("seeker_blocks > 0"), "probe-grids")
    max_blocks = grids.agg(F.max("holder_blocks")).first()[0] or 0
    candidates = lookup_join(postings, grids, "probe").withColumn(
        "holder_block", F.pmod("kind", "holder_blocks")
    )

    start, stop = 0, 1
    while start < max_blocks:
        build = candidates.where(F.col("holder_block").between(start, stop - 1))
        build = build.join(
            groups.select("kind", "document", "hash").hint("merge"), "kind"
        )
        build = build.withColumn(
            "seeker_block", _explode_block_range(0, F.col("seeker_blocks"))
        )
        probes = lookup_join(
            queries.withColumn("probe", F.explode("probes")).drop("probes"),
            grids,
            "probe",
        )
        probes = probes.where(F.col("holder_blocks") > start)
        probes = probes.withColumn("seeker_block", F.pmod("kind", "seeker_blocks"))
        probes = probes.withColumn(
            "holder_block",
            _explode_block_range(start, F.least("holder_blocks", F.lit(stop))),
        )
        cells = build.unionByName(probes, allowMissingColumns=True).drop(
            "holder_blocks", "seeker_blocks"
        )
        sorted_cells = cells.repartition(*CELL_KEYS).sortWithinPartitions(CELL_KEYS)
        matches = materialize(
            sorted_cells.mapInArrow(_search_cells, from_arrow_schema(MATCH_SCHEMA)),
            "partners",
        )
        yield matches.drop("line")

        start, stop = stop, stop * ROUND_GROWTH
        if start < max_blocks:
            resolved = (
                matches.groupBy("kind")
                .agg(F.collect_set("line").alias("served"))
                .hint("merge")
            )
            unresolved = F.coalesce(F.array_except("open", "served"), "open")
            queries = (
                queries.join(resolved, "kind", "left")
                .withColumn("open", unresolved)
                .drop("served")
            )
            queries = materialize(queries.where(F.size("open") > 0), "open-kinds")


def _explode_block_range(start: int, stop: Column) -> Column:
    return F.explode(F.sequence(F.lit(start).cast("long"), stop - 1))


def _search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matches = []
    for _, cell in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(*CELL_KEYS)
    ):
        matches += _search_cell(list(cell))
        if len(matches) >= BLOCK_KINDS:
            yield pa.RecordBatch.from_pylist(matches, MATCH_SCHEMA)
            matches = []
    if matches:
        yield pa.RecordBatch.from_pylist(matches, MATCH_SCHEMA)


def _search_cell(cell: list[dict]) -> Iterator[dict]:
    """For each unresolved line of each query, yield at most one earlier, overlapping candidate that contains it."""
    candidates = [group for group in cell if group["open"] is None]
    inverted_index = defaultdict(list)
    for row_idx, candidate in enumerate(candidates):
        for occurrence in _number_occurrences(candidate["hash"]):
            inverted_index[occurrence].append(row_idx)
    get_postings = cache(
        lambda occurrence: np.array(inverted_index[occurrence], np.intp)
    )
    doc_ids = np.array(
        [candidate["document"]["doc_id"] for candidate in candidates], np.int64
    )

    for query in (group for group in cell if group["open"] is not None):
        shared_chars = np.zeros(len(candidates), np.int64)
        for occurrence, size in zip(
            _number_occurrences(query["hash"]), query["size"], strict=True
        ):
            shared_chars[get_postings(occurrence)] += size
        is_match = (shared_chars >= query["needed"]) & (
            doc_ids < query["document"]["doc_id"]
        )
        for line in query["open"]:
            for row_idx in get_postings((line, 1))[is_match[get_postings((line, 1))]][
                :1
            ]:
                yield {
                    "kind": query["kind"],
                    "line": line,
                    "earlier": candidates[row_idx]["document"],
                }


def _number_occurrences(lines: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Yield each line with its occurrence number, so that overlap between groups is a multiset intersection."""
    counts = Counter()
    for line in lines:
        counts[line] += 1
        yield line, counts[line]
