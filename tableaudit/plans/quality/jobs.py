"""Named data quality jobs for rows, columns and id sequences."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE
from tableaudit.operators import quality
from tableaudit.operators.profiles import profile_columns
from tableaudit.operators.sequences import find_id_gaps, find_late_rows
from tableaudit.periods import SECONDS_PER_DAY, to_epoch_seconds
from tableaudit.plans.defaults import AUDIT_TIME
from tableaudit.sources.frames import union_all
from tableaudit.sources.stores import read_parquet
from tableaudit.sources.tables import load_tables
from tableaudit.sources.versions import VersionedDirectory
from tableaudit.sources.workspace import new_scratch_path


def set_validation_quarantine(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AUDIT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Split the live and archived sets into clean and quarantine tables, and return the quarantined sets.

    The tables are the ``part=clean`` and ``part=quarantine`` partitions of a new version in ``out_dir``.
    A single write produces both, so every set ends up in exactly one of them.
    """
    tables = load_tables(spark, data_dir)
    partition_expr = F.when(F.col("faults").isNull(), "clean").otherwise("quarantine")
    validated_df = quality.validate_sets(tables.sets, tables.zones, as_of).withColumn(
        "part", partition_expr
    )
    with VersionedDirectory(
        spark, out_dir or new_scratch_path(spark, "validated-sets")
    ).publishing() as version:
        validated_df.write.partitionBy("part").parquet(version.path)
    stored_df = read_parquet(spark, validated_df.schema, version.path)
    return stored_df.filter(F.col("part") == "quarantine").select(
        "table_name", "id", "faults"
    )


def repeated_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records and signatures within a set, which inflate the audit's counts."""
    tables = load_tables(spark, data_dir)
    return quality.find_duplicate_rows(
        tables.stacked(tables.spec.live.children + tables.spec.archive.children)
    )


def repeated_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets duplicated under a new id, which are double-counted in all growth and volume metrics."""
    return quality.find_duplicate_sets(load_tables(spark, data_dir).sets)


def repeated_sightings(
    spark: SparkSession, data_dir: str, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Measure how much of the link table's monthly growth comes from duplicate sightings."""
    sighting_counts_df = load_tables(spark, data_dir).per_share(
        lambda shard: quality.count_sightings(shard.links)
    )
    return quality.count_duplicate_sightings(sighting_counts_df, time_zone)


def id_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the id sequences of the set and link tables, which indicate lost rows."""
    tables = load_tables(spark, data_dir)
    return find_id_gaps(
        tables.stacked([*tables.spec.set_tables, tables.spec.link], "id")
    )


def late_arrivals(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AUDIT_TIME,
    tolerance: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Find live sets and sightings inserted more than ``tolerance`` seconds late (high id, old event time).

    Event times after ``as_of`` are excluded as clock errors, since they would make every subsequent row look late.
    """
    tables = load_tables(spark, data_dir)
    time_columns = {tables.spec.live.sets: "first_seen", tables.spec.link: "seen"}
    events_df = union_all(
        tables.stacked([table], "id", time_col).withColumnRenamed(
            time_col, "event_time"
        )
        for table, time_col in time_columns.items()
    )
    return find_late_rows(
        events_df.filter(F.col("event_time") <= to_epoch_seconds(as_of)), tolerance
    )


def table_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the large sources to detect unpopulated columns and duplicate keys."""
    tables = load_tables(spark, data_dir)
    return profile_columns(
        {source: tables[source] for source in tables.by_source(tables.spec.checked)}
    )
