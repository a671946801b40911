"""Streaming monitors for an inbox directory. Each stores its output table and checkpoints in ``out_dir``.

New rows for a source arrive as Parquet files under ``inbox/<source>``, which must already exist.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from tableaudit.functions.epochs import UTC_ZONE
from tableaudit.sources.schemas import COUNT_LEDGER
from tableaudit.sources.stores import read_parquet
from tableaudit.sources.tables import stream_tables
from tableaudit.streaming import activity, alerts, counters, integrity
from tableaudit.streaming.monitor import Monitor


def watch_archive_inserts(
    spark: SparkSession, inbox: str, out_dir: str, ledger_path: str
) -> Monitor:
    """Maintain a running count of inserts into the set archive, starting from the ledger's latest counts."""
    streams = stream_tables(spark, inbox)
    initial_counts = counters.get_latest_counts(
        read_parquet(spark, COUNT_LEDGER, ledger_path)
    )
    return counters.monitor_insert_counts(
        streams.stacked([streams.spec.archive.sets]), initial_counts, out_dir
    )


def watch_table_counts(spark: SparkSession, inbox: str, out_dir: str) -> Monitor:
    """Maintain running insert counts for all monitored tables, so that audits do not have to rescan them."""
    return counters.monitor_table_counts(stream_tables(spark, inbox), out_dir)


def watch_daily_links(
    spark: SparkSession, inbox: str, out_dir: str, time_zone: str = UTC_ZONE
) -> Monitor:
    """Count sightings per day, including late arrivals, and flag days on which none has an archive id."""
    return activity.monitor_daily_link_counts(
        stream_tables(spark, inbox).links, out_dir, time_zone
    )


def watch_zone_activity(spark: SparkSession, inbox: str, out_dir: str) -> Monitor:
    """Maintain running counts of live, updated and archived sets per zone."""
    streams = stream_tables(spark, inbox)
    return activity.monitor_zone_activity(streams.live, streams.archive, out_dir)


def watch_payloads(spark: SparkSession, inbox: str, out_dir: str) -> Monitor:
    """Open a finding for each live set with no payload records, and close it when they arrive."""
    streams = stream_tables(spark, inbox)
    side = streams.spec.live
    return integrity.monitor_missing_payloads(
        streams.live, streams.stacked(side.payloads), side, out_dir
    )


def watch_archive_links(spark: SparkSession, inbox: str, out_dir: str) -> Monitor:
    """Report archived sets without link rows, and sightings outside a set's lifetime."""
    streams = stream_tables(spark, inbox)
    return integrity.monitor_link_matches(streams.archive, streams.links, out_dir)


def watch_stats_silences(
    spark: SparkSession, inbox: str, out_dir: str, until: datetime | None = None
) -> Monitor:
    """Report gaps of more than a day in each stats table, up to ``until`` or the current time."""
    return activity.monitor_stats_gaps(
        stream_tables(spark, inbox).stats, out_dir, until
    )


def watch_ledger_losses(spark: SparkSession, inbox: str, out_dir: str) -> Monitor:
    """Emit one alert each time the ledger shows a drop in the row count of an append-only table."""
    return alerts.monitor_row_loss(stream_tables(spark, inbox).ledger, out_dir)


def watch_zone_lists(spark: SparkSession, inbox: str, out_dir: str) -> Monitor:
    """Ingest and deduplicate zone names from text files that arrive anywhere under ``inbox``."""
    return activity.monitor_name_ingestion(spark, inbox, out_dir)
