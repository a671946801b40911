"""Key frequency and set lifetime distributions."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.epochs import has_valid_lifetime
from tableaudit.operators.ordered import BLOCK_BITS
from tableaudit.sources.workspace import materialize

# Each scan task builds one sketch and a single task merges them all, so the sketch count must be bounded.
MAX_SKETCHES = 10_000


def find_heavy_hitters(df: DataFrame, key: str, min_support: float = 0.01) -> DataFrame:
    """Find the values of ``key`` that account for at least a ``min_support`` fraction of rows with a non-null key.

    The first scan sketches at most ``2 / min_support`` candidates, which include every heavy hitter. The second
    counts only those candidates, so the full key column is never shuffled.
    """
    values_df = df.select(F.col(key).alias("key_value")).dropna()
    sketch_df = (
        values_df.coalesce(MAX_SKETCHES)
        .stat.freqItems(["key_value"], min_support / 2)
        .toDF("candidates")
    )
    candidates_df = sketch_df.select(F.explode("candidates").alias("candidate"))
    joined_df = values_df.join(
        F.broadcast(candidates_df), F.col("key_value") == F.col("candidate"), "left"
    )
    count_struct = F.struct(
        F.col("candidate").alias("key_value"), F.col("count").alias("est_rows")
    )
    return (
        joined_df.groupBy("candidate")
        .count()
        .agg(
            F.collect_list(count_struct).alias("counted"),
            F.sum("count").alias("n_total"),
        )
        .select(F.inline("counted"), "n_total")
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("est_rows") / F.col("n_total") >= min_support)
        )
    )


def compute_lifetime_percentiles(
    archive_df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    group_col: str = "rr_type",
) -> DataFrame:
    """Compute exact per-group statistics of set lifetime, in seconds from ``first_seen`` to ``last_seen``.

    Percentiles use the nearest-rank method, without interpolation. The first scan counts sets in blocks of
    2^16 seconds to locate the block containing each percentile. The second counts individual lifetime values
    within those blocks only. Individual sets are never shuffled or sorted.
    """
    lifetime = F.col("lifetime")
    lifetimes_df = (
        archive_df.filter(has_valid_lifetime())
        .withColumn("lifetime", F.col("last_seen") - F.col("first_seen"))
        .withColumn("block", F.shiftright(lifetime, BLOCK_BITS))
    )
    blocks_df = _find_percentile_blocks(lifetimes_df, percentiles, group_col)
    # Epoch seconds have 31 bits, so there are at most 2^15 block numbers to broadcast.
    candidates_df = lifetimes_df.join(
        F.broadcast(blocks_df.select("block").distinct()), "block", "left_semi"
    )
    histogram_df = (
        candidates_df.groupBy(group_col, "block", "lifetime")
        .count()
        .withColumn(group_col, F.struct(group_col))
    )
    cumulative_count = F.col("n_before") + F.sum("count").over(
        Window.partitionBy(group_col, "block").orderBy(lifetime)
    )
    percentile_exprs = (
        F.min(F.when(_reaches_percentile("reached", percentile), lifetime)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    )
    return (
        histogram_df.join(blocks_df, [group_col, "block"])
        .withColumn("reached", cumulative_count)
        .groupBy(
            F.col(group_col)[group_col].alias(group_col),
            "n_sets",
            "n_unchanged",
            "mean_seconds",
        )
        .agg(*percentile_exprs, F.max("max_seconds").alias("max_seconds"))
    )


def _find_percentile_blocks(
    lifetimes_df: DataFrame, percentiles: Sequence[int], group_col: str
) -> DataFrame:
    """Return the blocks containing a percentile, with the count of preceding sets and group-level statistics."""
    blocks_df = lifetimes_df.groupBy(group_col, "block").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("lifetime") == 0).alias("zeros"),
        F.sum(F.col("lifetime").cast("double")).alias("seconds"),
        F.max("lifetime").alias("longest"),
    )
    group_window = Window.partitionBy(group_col)
    n_sets = F.sum("size").over(group_window)
    cumulative_count = F.sum("size").over(group_window.orderBy("block"))
    cumulative_df = blocks_df.select(
        F.struct(group_col).alias(
            group_col
        ),  # Wrap in a struct to make the join key null-safe.
        "block",
        (cumulative_count - F.col("size")).alias("n_before"),
        cumulative_count.alias("n_through"),
        n_sets.alias("n_sets"),
        F.sum("zeros").over(group_window).alias("n_unchanged"),
        (F.sum("seconds").over(group_window) / n_sets).alias("mean_seconds"),
        F.max("longest").over(group_window).alias("max_seconds"),
    )
    contains_percentile = (
        _reaches_percentile("n_through", percentile)
        & ~_reaches_percentile("n_before", percentile)
        for percentile in percentiles
    )
    return materialize(
        cumulative_df.filter(reduce(or_, contains_percentile)), "lifetime-blocks"
    )


def _reaches_percentile(count_col: str, percentile: int) -> Column:
    """Return whether ``count_col`` is at least ``percentile`` percent of the group's set count."""
    return F.col(count_col) * 100 >= F.col("n_sets") * percentile
