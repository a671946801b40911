"""Per-zone set counts, exported as CSV or maintained incrementally in a stored table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.epochs import UTC_ZONE
from tableaudit.operators.zones import count_by_key, merge_counts
from tableaudit.periods import Period
from tableaudit.sources.schemas import LONG, TEXT, table_schema
from tableaudit.sources.stores import SnapshotTable
from tableaudit.sources.tables import load_tables
from tableaudit.sources.text import export_csv, read_exported_lines
from tableaudit.sources.workspace import new_scratch_path

ZONE_COUNTS_SCHEMA = table_schema(zone_id=LONG, n_sets=LONG)
MERGED_ZONE_COUNTS_SCHEMA = table_schema(
    zone_id=LONG, n_before=LONG, n_sets=LONG, action=TEXT
)


def zone_counts_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the live set count per zone as quoted CSV, and return the exported contents."""
    return _export_counts(load_tables(spark, data_dir).live, out_dir)


def month_zone_counts_export(
    spark: SparkSession,
    data_dir: str,
    month: date = date(2017, 6, 1),
    out_dir: str | None = None,
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Export one month's count of new live sets per zone as quoted CSV, and return the exported contents."""
    tables = load_tables(spark, data_dir)
    return _export_counts(
        tables.during(
            tables.spec.live.sets, "first_seen", Period.month(month, time_zone)
        ),
        out_dir,
    )


def _export_counts(sets: DataFrame, out_dir: str | None) -> DataFrame:
    spark = sets.sparkSession
    export_dir = export_csv(
        count_by_key(sets), out_dir or new_scratch_path(spark, "zone-counts")
    )
    return read_exported_lines(spark, export_dir, ZONE_COUNTS_SCHEMA)


def merge_zone_counts(new_sets: DataFrame, batch: str, path: str) -> DataFrame:
    """Merge a batch of sets into the per-zone counts stored at ``path``, and return the updated table.

    Earlier sets are not recounted. The merge is idempotent per ``batch`` name, and an interrupted merge
    leaves the existing table intact. The first batch creates the table.
    """
    if not batch:
        raise ValueError(
            "a batch needs a name, by which a second delivery is recognised"
        )
    table = SnapshotTable(new_sets.sparkSession, path, MERGED_ZONE_COUNTS_SCHEMA)
    table.replace(merge_counts(table.read(), new_sets), batch)
    return table.read()
