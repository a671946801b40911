"""Exact top-k inner-product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Candidates are partitioned into shards and queries into blocks, both of bounded size, and each task searches one shard
for one block. It sorts the shard along every dimension and scans the sorted lists, scoring each vector the first time
it is seen. The values at the current depth give an upper bound on the score of any unseen vector, and a query stops
once that bound falls below its kth result. The per-shard results are then merged.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

SCALE = 256
# Vector components per shard or block, at 8 bytes each.
CELL_COMPONENTS = 4_000_000
# Number of queries that share one scan of the sorted lists, and number of vectors scored at a time.
QUERY_BATCH, SCORING_BATCH = 256, 4096
HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(embedding: Column | str, scale: int = SCALE) -> Column:
    """Map each component to ``floor(scale * x)``; null if the vector is null or has a null or non-finite component."""
    is_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    cell_components: int = CELL_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Both tables have ``vec_id`` and an integer array ``vector``; other columns are ignored. Candidates with the query's
    own id are skipped, ties go to the smaller ``vec_id``, and all candidates are returned if there are fewer than
    ``k``. Rows with a null id, vector or component are excluded. Shorter vectors are zero-padded. Duplicate candidate
    rows count separately; a duplicate query id is searched once, using its smallest vector. Scores are clipped to the
    int64 range. If either table is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = _filter_valid_vectors(candidates)
    n_candidates, width = candidates.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    n_blocks = max(1, ceil(queries.count() * width / cell_components))
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        ceil(n_candidates * width / cell_components), ceil(parallelism / n_blocks)
    )

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_search(block, shard, width, k), HITS_SCHEMA)

    def group_by_cell(df: DataFrame, block: Column, shard: Column) -> GroupedData:
        assigned = df.withColumn("block", block).withColumn("shard", shard)
        keyed = assigned.select(
            "vec_id",
            "vector",
            (F.col("block") * n_shards + F.col("shard")).alias("cell"),
        )
        # Cells are compute-heavy relative to their size in bytes, so give each its own partition.
        return keyed.repartitionById(n_blocks * n_shards, "cell").groupBy("cell")

    # Hashing the vector spreads out candidates that share an id, and the partition id spreads out exact duplicates.
    block_id = _hash_partition_id(n_blocks, "vec_id")
    shard_id = _hash_partition_id(n_shards, "vec_id", "vector", F.spark_partition_id())
    cogrouped = group_by_cell(
        queries, block_id, _explode_partition_ids(n_shards)
    ).cogroup(group_by_cell(candidates, _explode_partition_ids(n_blocks), shard_id))
    hits = cogrouped.applyInArrow(search_cell, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """A shard's vectors in id order, with a sorted index for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rising = np.argsort(vectors, axis=0).astype(np.int32)
        #: Number of (query, vector) pairs scored so far.
        self.scored = 0

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, vector ids and scores for each query's top ``k``, using one shared scan of the lists."""
        n_vectors, width = self.vectors.shape
        dimensions = np.arange(width)
        descending = self.rising[::-1]
        # Encode each result as score * n_vectors - row, so a single comparison also breaks ties.
        results = np.full((len(queries), k), -np.inf, self.vectors.dtype)
        unseen = np.ones(n_vectors, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and unseen.any():
            stop = min(n_vectors, depth + 1 + depth // 2)
            positive = np.maximum(queries[active], 0)
            negative = np.minimum(queries[active], 0)
            scanned = np.union1d(
                descending[depth:stop, (positive != 0).any(0)],
                self.rising[depth:stop, (negative != 0).any(0)],
            )
            # All-zero queries scan no list and tie on every vector.
            new_rows = (
                scanned[unseen[scanned]] if len(scanned) else np.flatnonzero(unseen)
            )
            unseen[new_rows] = False
            for start in range(0, len(new_rows), SCORING_BATCH):
                batch_results = self._score(
                    query_ids[active],
                    queries[active],
                    new_rows[start : start + SCORING_BATCH],
                )
                results[active] = np.partition(
                    np.hstack([results[active], batch_results]), -k, axis=1
                )[:, -k:]
            upper, lower = (
                self.vectors[order[stop - 1], dimensions]
                for order in (descending, self.rising)
            )
            threshold = positive @ upper + negative @ lower
            active = active[threshold * n_vectors > results[active].min(axis=1)]
            depth = stop
        query_rows, slots = np.nonzero(results != -np.inf)
        encoded = results[query_rows, slots]
        rows = -encoded % n_vectors
        return (
            query_ids[query_rows],
            self.ids[rows.astype(np.int64)],
            (encoded + rows) // n_vectors,
        )

    def _score(
        self, query_ids: np.ndarray, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        self.scored += len(queries) * len(rows)
        results = queries @ self.vectors[rows].T * len(self.ids) - rows
        results[query_ids[:, None] == self.ids[rows]] = -np.inf
        return results


def _hash_partition_id(n_partitions: int, *cols: Column | str) -> Column:
    return F.pmod(F.hash(*cols), F.lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))


def _search(
    block: pa.Table, shard: pa.Table, width: int, k: int
) -> Iterator[pa.RecordBatch]:
    if not block.num_rows or not shard.num_rows:
        return
    shard = shard.sort_by("vec_id")
    queries = _to_padded_matrix(block["vector"], width)
    vectors = _to_padded_matrix(shard["vector"], width)
    # Doubles are fast, and exact below 2**53. Fall back to Python integers for larger values.
    max_magnitude = (
        np.abs(queries, dtype=float).max() * np.abs(vectors, dtype=float).max() * width
        + 1
    ) * len(vectors)
    dtype = float if max_magnitude < 2**53 else object
    index = SortedLists(shard["vec_id"].to_numpy(), vectors.astype(dtype))
    query_ids = block["vec_id"].to_numpy()
    for start in range(0, len(queries), QUERY_BATCH):
        batch = slice(start, start + QUERY_BATCH)
        *ids, scores = index.best(query_ids[batch], queries[batch].astype(dtype), k)
        yield pa.record_batch(
            [*ids, scores.clip(-(2**63), 2**63 - 1).astype(np.int64)], HITS_SCHEMA
        )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return one zero-padded row per vector. Components past ``width`` would only multiply zeros and are dropped."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]
