"""Running insert counts per table, so audits can avoid rescanning the tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.sources.frames import create_literal_df
from tableaudit.sources.schemas import LONG, TEXT, table_schema
from tableaudit.sources.stores import SnapshotTable
from tableaudit.sources.tables import Tables
from tableaudit.streaming.monitor import SMALL_STATE_CONFIG, Monitor

INSERT_COUNTERS = table_schema(table_name=TEXT, start_count=LONG, n_rows=LONG)
TABLE_COUNTERS = table_schema(table_name=TEXT, n_inserts=LONG, n_ids=LONG, max_id=LONG)


def get_latest_counts(ledger: DataFrame) -> DataFrame:
    """Return each table's most recently written count, as the ``start_count`` for ``monitor_insert_counts``."""
    return ledger.groupBy("table_name").agg(
        F.max_by("n_rows", "id").alias("start_count")
    )


def monitor_insert_counts(
    inserts: DataFrame, initial_counts: DataFrame, path: str
) -> Monitor:
    """Increment a persisted counter for each row in the ``inserts`` stream, like a database trigger.

    Counters are keyed by ``table_name``; rows with no matching counter are ignored. ``initial_counts`` defines
    the counters and their ``start_count``, and is read only when the table is first created.
    """
    table = SnapshotTable(inserts.sparkSession, path, INSERT_COUNTERS)

    def merge_counts(stored: DataFrame, totals: DataFrame) -> DataFrame:
        start_count = F.max("start_count")
        return (
            stored.unionByName(totals, allowMissingColumns=True)
            .groupBy("table_name")
            .agg(
                start_count.alias("start_count"),
                (start_count + F.zeroifnull(F.max("count"))).alias("n_rows"),
            )
            .filter(F.col("start_count").isNotNull())
        )

    table.replace(
        initial_counts.withColumn("n_rows", F.col("start_count")), batch="start"
    )
    return _build_counter_monitor(
        inserts.groupBy("table_name").count(), table, merge_counts
    )


def monitor_table_counts(streams: Tables, path: str) -> Monitor:
    """Track each monitored table's insert count, non-null id count and max id. Counts start at 0."""
    table = SnapshotTable(streams.spark, path, TABLE_COUNTERS)
    totals = (
        streams.stacked(streams.spec.tables, "id")
        .groupBy("table_name")
        .agg(
            F.count("*").alias("n_inserts"),
            F.count("id").alias("n_ids"),
            F.max("id").alias("max_id"),
        )
    )

    def merge_counts(stored: DataFrame, totals: DataFrame) -> DataFrame:
        max_exprs = (
            F.max(name).alias(name) for name in ("n_inserts", "n_ids", "max_id")
        )
        return stored.unionByName(totals).groupBy("table_name").agg(*max_exprs)

    initial_rows = [(name, 0, 0, None) for name in streams.spec.tables]
    table.replace(
        create_literal_df(streams.spark, initial_rows, TABLE_COUNTERS).coalesce(1),
        batch="start",
    )
    return _build_counter_monitor(totals, table, merge_counts)


def _build_counter_monitor(
    totals: DataFrame,
    table: SnapshotTable,
    merge_counts: Callable[[DataFrame, DataFrame], DataFrame],
) -> Monitor:
    """Build a monitor that merges the stream's running totals into ``table`` with ``merge_counts`` after each batch."""

    def write_batch(running_totals: DataFrame, _batch_id: int) -> None:
        table.replace(merge_counts(table.read(), running_totals))

    writer = totals.writeStream.outputMode("complete").foreachBatch(write_batch)
    return Monitor(table.spark, writer, table.path, table.read, SMALL_STATE_CONFIG)
