"""Streaming activity monitors: daily link counts, record sets per zone, name ingestion and stats table gaps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE, epoch_to_date, was_updated
from tableaudit.functions.names import first_field
from tableaudit.functions.status import check_status
from tableaudit.operators.intake import SUBMITTED
from tableaudit.periods import SECONDS_PER_DAY, to_epoch_seconds, get_time_zone
from tableaudit.sources.schemas import FLAG, LONG, TEXT, table_schema
from tableaudit.sources.stores import KeyedTable, SnapshotTable
from tableaudit.sources.text import read_lines, validate_no_hidden_files, stream_paths
from tableaudit.streaming.monitor import (
    SMALL_STATE_CONFIG,
    Monitor,
    pin_state_option,
    build_upsert_monitor,
    get_large_state_config,
)

NAME_COUNTS = table_schema(name=TEXT, n_lines=LONG)
ACTIVITY_GAPS = table_schema(
    table_name=TEXT,
    silent_from=LONG,
    silent_until=LONG,
    silent_seconds=LONG,
    ongoing=FLAG,
)


def monitor_daily_link_counts(
    links: DataFrame, path: str, time_zone: str = UTC_ZONE
) -> Monitor:
    """Count link rows by event date, including late data. A day with no archive ids gets status FAIL.

    Dates are computed in ``time_zone``. Restarting with another time zone is rejected, as it would mix day boundaries.
    """
    pin_state_option(
        links.sparkSession, path, "time_zone", get_time_zone(time_zone).key, UTC_ZONE
    )
    n_linked = F.count("exp_set_id")
    totals = links.groupBy(epoch_to_date("seen", time_zone).alias("day")).agg(
        F.count("*").alias("n_rows"),
        n_linked.alias("n_linked"),
        check_status(n_linked == 0).alias("status"),
    )
    return build_upsert_monitor(totals, path, ["day"], SMALL_STATE_CONFIG)


def monitor_zone_activity(live: DataFrame, archive: DataFrame, path: str) -> Monitor:
    """Track each zone's live, updated and archived record set counts, and its first and last seen times."""
    is_live = F.col("is_live")
    sets = live.withColumn("is_live", F.lit(True)).unionByName(
        archive.withColumn("is_live", F.lit(False))
    )
    totals = sets.groupBy("zone_id").agg(
        F.count_if(is_live).alias("n_live"),
        F.count_if(is_live & was_updated()).alias("n_updated"),
        F.count_if(~is_live).alias("n_archived"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return build_upsert_monitor(
        totals, path, ["zone_id"], get_large_state_config(totals.sparkSession)
    )


def monitor_name_ingestion(spark: SparkSession, input_dir: str, path: str) -> Monitor:
    """Ingest the name lists under ``input_dir``, storing each distinct name verbatim with its line count.

    The stream yields up to ``FILES_PER_BATCH`` new file paths per batch. Each batch's counts are added exactly once.
    """
    table = KeyedTable(spark, path, NAME_COUNTS, ["name"], counter="n_lines")

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        validate_no_hidden_files(spark, input_dir)
        if paths := [file.path for file in files.collect()]:
            names = (
                read_lines(spark, paths)
                .select(first_field("line").alias("name"))
                .filter(F.col("name") != "")
            )
            table.upsert(
                names.groupBy("name").agg(F.count("*").alias("n_lines")), str(batch_id)
            )

    def read() -> DataFrame:
        return table.read().select(
            "name", F.lit(SUBMITTED).alias("mon_reason"), "n_lines"
        )

    validate_no_hidden_files(spark, input_dir)
    return Monitor(
        spark,
        stream_paths(spark, input_dir).writeStream.foreachBatch(ingest_batch),
        path,
        read,
    )


def monitor_stats_gaps(
    stats: DataFrame,
    path: str,
    as_of: datetime | None = None,
    threshold_seconds: int = SECONDS_PER_DAY,
) -> Monitor:
    """Track gaps longer than ``threshold_seconds`` during which a stats table received no rows.

    Such a gap cannot fit inside a time bucket of that length, so the state holds only each bucket's min and max
    timestamps. Late rows update these bounds, and therefore the gaps. Rows dated after ``as_of`` are ignored.

    Each table's last gap extends to ``as_of`` (default: now). It is stored regardless of length and recomputed
    on read, because no batch is triggered when all tables stop receiving rows.
    """
    now = F.unix_timestamp() if as_of is None else F.lit(to_epoch_seconds(as_of))
    buckets = (
        stats.filter(F.col("seen") <= now)
        .groupBy("table_name", F.floor(F.col("seen") / threshold_seconds).alias("slot"))
        .agg(F.min("seen").alias("first_row"), F.max("seen").alias("last_row"))
    )
    table = SnapshotTable(stats.sparkSession, path, ACTIVITY_GAPS)
    gap_end = F.when(F.col("ongoing"), now).otherwise(F.col("silent_until"))
    gap_columns = {
        "silent_until": gap_end,
        "silent_seconds": gap_end - F.col("silent_from"),
    }
    exceeds_threshold = F.col("silent_seconds") > threshold_seconds

    def write_batch(all_buckets: DataFrame, _batch_id: int) -> None:
        next_seen = F.lead("first_row").over(
            Window.partitionBy("table_name").orderBy("slot")
        )
        gaps = all_buckets.select(
            "table_name",
            F.col("last_row").alias("silent_from"),
            next_seen.alias("silent_until"),
            next_seen.isNull().alias("ongoing"),
        )
        table.replace(
            gaps.withColumns(gap_columns).filter(exceeds_threshold | F.col("ongoing"))
        )

    def read() -> DataFrame:
        return table.read().withColumns(gap_columns).filter(exceeds_threshold)

    writer = buckets.writeStream.outputMode("complete").foreachBatch(write_batch)
    return Monitor(stats.sparkSession, writer, path, read, SMALL_STATE_CONFIG)
