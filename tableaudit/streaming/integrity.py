"""Referential integrity checks for record sets whose child or link rows may arrive out of order or arbitrarily late."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.operators.integrity import UNLINKED, route_by_type
from tableaudit.operators.skew import skew_join
from tableaudit.sources.schemas import LONG, TEXT, table_schema
from tableaudit.sources.stores import IdRange, KeyedTable, id_block
from tableaudit.spec import Side
from tableaudit.streaming.monitor import (
    Monitor,
    build_upsert_monitor,
    get_large_state_config,
)

LINK_STATUS = table_schema(
    id=LONG, first_seen=LONG, last_seen=LONG, n_links=LONG, n_outside=LONG, status=TEXT
)
PENDING_LINKS = table_schema(id=LONG, seen=LONG, n_links=LONG)
# Allow coalescing cached plans, so a small batch is cached and written in few partitions.
CACHE_COALESCING_CONFIG = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def monitor_missing_payloads(
    sets: DataFrame, payload: DataFrame, side: Side, path: str
) -> Monitor:
    """Track routed record sets with no payload rows yet. A set's first payload row resolves its finding.

    The two streams are unioned and aggregated by set and table. Unlike a stream-stream join, this keeps one
    small state row per set, regardless of how many payload rows it has.
    """
    expected = route_by_type(sets, side).select(
        "id", "route", "zone_id", F.lit(True).alias("is_set")
    )
    received = payload.select(
        F.col("set_id").alias("id"),
        F.col("table_name").alias("route"),
        F.lit(False).alias("is_set"),
    )
    findings = (
        expected.unionByName(received, allowMissingColumns=True)
        .dropna(subset=["id", "route"])
        .groupBy("id", "route")
        .agg(
            F.max("zone_id").alias("zone_id"),
            F.bool_or("is_set").alias("has_set"),
            F.bool_and("is_set").alias("is_open"),
        )
        .filter("has_set")
        .select("id", "zone_id", "route", "is_open")
    )
    return build_upsert_monitor(
        findings,
        path,
        ["id"],
        get_large_state_config(sets.sparkSession),
        keep_if="is_open",
    )


def monitor_link_matches(archive: DataFrame, links: DataFrame, path: str) -> Monitor:
    """Count each archived record set's link rows, and how many of them were seen outside its lifetime.

    A stream-stream join would keep every link row in state indefinitely and send all of a set's rows to one task.
    Instead, a link row is buffered only until its set arrives, and is then aggregated into the two counts.
    """
    matcher = LinkMatcher(archive.sparkSession, path)
    sets = archive.select("id", "first_seen", "last_seen", F.lit(True).alias("is_set"))
    link_events = links.select(
        F.col("exp_set_id").alias("id"), "seen", F.lit(False).alias("is_set")
    )
    events = sets.unionByName(
        link_events.filter(F.col("id").isNotNull()), allowMissingColumns=True
    )
    writer = events.writeStream.foreachBatch(matcher.apply)
    return Monitor(
        archive.sparkSession, writer, path, matcher.read, CACHE_COALESCING_CONFIG
    )


class LinkMatcher:
    """State tables for ``monitor_link_matches``: per-set counts, and pending link rows whose set has not arrived.

    Both are partitioned by id block. A batch reads only the blocks it references and writes only the rows it changes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.statuses = KeyedTable(
            spark, f"{path}/statuses", LINK_STATUS, ["id"], blocked_by="id"
        )
        self.waiting = KeyedTable(
            spark,
            f"{path}/waiting",
            PENDING_LINKS,
            ["id", "seen"],
            counter="n_links",
            blocked_by="id",
        )

    def read(self) -> DataFrame:
        """Return each archived set's counts and ``status``: UNLINKED, OUT_OF_RANGE or OK."""
        return self.statuses.read().drop("first_seen", "last_seen")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Upserts are idempotent per batch, so a replay applies only the unfinished writes.

        Counts are written before link rows are removed from the pending table, so a failure between the two
        writes cannot lose any rows.
        """
        # Cache the batch, or every action would re-read the source files of both streams.
        with _cached(batch_df):
            id_stats = batch_df.groupBy("is_set").agg(
                F.collect_set(id_block("id")), F.min("id"), F.max("id")
            )
            id_ranges = defaultdict(
                IdRange,
                {is_set: IdRange(*stats) for is_set, *stats in id_stats.collect()},
            )
            new_sets = batch_df.filter("is_set").select("id", "first_seen", "last_seen")
            new_links = batch_df.filter(~F.col("is_set")).select(
                "id", "seen", F.lit(1).cast("long").alias("n_links")
            )
            with (
                _cached(
                    self.waiting.read(new_sets.select("id"), id_ranges[True])
                ) as resolved_links,
                _cached(
                    self.statuses.read(
                        new_links.select("id").distinct(), id_ranges[False]
                    )
                ) as existing_sets,
            ):
                # Materialize the cache so the planner has size statistics and can broadcast the sets if small.
                existing_sets.count()
                sets = new_sets.unionByName(existing_sets, allowMissingColumns=True)
                with _cached(
                    _join_lifetimes(new_links.unionByName(resolved_links), sets)
                ) as joined:
                    self.statuses.upsert(
                        _add_sightings(sets, joined.filter("has_set")), str(batch_id)
                    )
                    self.waiting.upsert(
                        _compute_pending_deltas(joined, resolved_links), str(batch_id)
                    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily cache ``rows`` for the duration of the ``with`` block, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _join_lifetimes(links: DataFrame, sets: DataFrame) -> DataFrame:
    lifetimes = sets.select(
        "id", "first_seen", "last_seen", F.lit(True).alias("has_set")
    )
    return skew_join(links, lifetimes, "id", "left")


def _add_sightings(sets: DataFrame, matched_links: DataFrame) -> DataFrame:
    is_out_of_range = (F.col("seen") < F.col("first_seen")) | (
        F.col("seen") > F.col("last_seen")
    )
    increments = matched_links.withColumn(
        "n_outside", F.when(is_out_of_range, F.col("n_links"))
    )
    n_links = F.zeroifnull(F.sum("n_links"))
    n_outside = F.zeroifnull(F.sum("n_outside"))
    status = (
        F.when(n_links == 0, UNLINKED)
        .when(n_outside > 0, "OUT_OF_RANGE")
        .otherwise("OK")
    )
    return (
        sets.unionByName(increments, allowMissingColumns=True)
        .groupBy("id", "first_seen", "last_seen")
        .agg(
            n_links.alias("n_links"),
            n_outside.alias("n_outside"),
            status.alias("status"),
        )
    )


def _compute_pending_deltas(joined: DataFrame, resolved_links: DataFrame) -> DataFrame:
    """Return count deltas for the pending table: positive for unmatched link rows, negative for resolved ones."""
    unmatched = (
        joined.filter(F.col("has_set").isNull())
        .groupBy("id", "seen")
        .agg(F.sum("n_links").alias("n_links"))
    )
    return unmatched.unionByName(
        resolved_links.withColumn("n_links", -F.col("n_links"))
    )
