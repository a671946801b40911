"""Count events in possibly overlapping time intervals without a range join."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.operators.ordered import EPOCH_BITS, aggregate_preceding_rows
from tableaudit.sources.frames import union_all

# Epoch seconds fit in 31 bits, so there are at most 2^21 buckets regardless of table size.
BUCKET_BITS = 10


def count_in_intervals(
    intervals: DataFrame, after: Column, until: Column, events: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one column per event type that counts each interval's events with ``after < time <= until``.

    Each count is the difference of two running totals, so the cost is independent of interval length
    and overlap. Intervals with null or reversed bounds get a count of zero.

    Args:
        intervals: One row per interval. Rows must be distinct.
        events: Single-column DataFrames of epoch seconds, keyed by output column name.
    """
    is_valid = after <= until
    bounds = (
        F.struct(
            F.when(is_valid, bound).otherwise(0).alias("_time"),
            F.lit(sign).alias("_sign"),
        )
        for bound, sign in ((after, -1), (until, 1))
    )
    endpoints = intervals.select("*", F.inline(F.array(*bounds)))
    running_totals = _compute_running_totals(endpoints.select("_time"), events)
    interval_counts = (
        F.sum(F.col("_sign") * F.col(name)).alias(name) for name in events
    )
    return (
        endpoints.join(running_totals, "_time")
        .groupBy(*intervals.columns)
        .agg(*interval_counts)
    )


def _compute_running_totals(
    endpoints: DataFrame, events: Mapping[str, DataFrame]
) -> DataFrame:
    """Return cumulative counts per event type up to and including ``_time``, exact at every time in ``endpoints``."""
    bucket = F.shiftright("_time", BUCKET_BITS)
    all_events = union_all(
        event_df.toDF("_time")
        .dropna()
        .withColumns({"_kind": F.lit(kind), "_bucket": bucket})
        for kind, event_df in enumerate(events.values())
    )
    # Buckets without an interval endpoint do not need per-second resolution, so each collapses to one time slot.
    endpoint_buckets = endpoints.select(
        bucket.alias("_bucket"), F.lit(True).alias("_is_cut")
    ).distinct()
    time_slot = F.when(F.col("_is_cut"), F.col("_time")).otherwise(
        F.shiftleft("_bucket", BUCKET_BITS)
    )
    binned_events = all_events.join(
        F.broadcast(endpoint_buckets), "_bucket", "left"
    ).select(time_slot.alias("_time"), "_kind")

    counts = (
        F.count_if(F.col("_kind") == kind).alias(name)
        for kind, name in enumerate(events)
    )
    per_slot = (
        binned_events.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("_time")
        .agg(*counts)
    )
    preceding_cols = {f"_earlier_{name}": name for name in events}
    with_preceding = aggregate_preceding_rows(
        per_slot, "_time", F.sum, preceding_cols, bits=EPOCH_BITS
    )
    totals = (
        (F.zeroifnull(preceding_col) + F.col(name)).alias(name)
        for preceding_col, name in preceding_cols.items()
    )
    return with_preceding.select("_time", *totals)
