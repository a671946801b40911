"""Partition sizing helpers that spread work across the cluster without overloading any task."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.operators import skew

# Below this size, replicating the other side of the join costs more than splitting a hot key saves.
MIN_SLICE_ROWS = 500


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(
    spark: SparkSession, n_rows: int, max_rows: int, min_rows: int = 1
) -> int:
    """Divide ``n_rows`` evenly across the shuffle partitions and clamp the result to ``[min_rows, max_rows]``."""
    return min(max_rows, max(min_rows, ceil(n_rows / get_shuffle_partitions(spark))))


def hot_keys_from_counts(counts: DataFrame, key: str, count_col: str) -> skew.HotKeys:
    """Compute a join's hot keys from exact per-key row counts. The largest keys are spread across all tasks."""
    largest_keys = counts.filter(
        F.col(count_col) > min(MIN_SLICE_ROWS, skew.ROWS_PER_SLICE)
    ).orderBy(F.desc(count_col))
    sizes = dict(largest_keys.select(key, count_col).take(skew.MAX_HOT_KEYS))
    slice_size = rows_per_task(
        counts.sparkSession, sum(sizes.values()), skew.ROWS_PER_SLICE, MIN_SLICE_ROWS
    )
    return {
        value: min(ceil(size / slice_size), skew.MAX_SLICES)
        for value, size in sizes.items()
        if size > slice_size
    }
