"""Load the intake ("hopper") table, which queues zone names for monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.operators.intake import (
    NEW,
    SUBMITTED,
    find_invalid_lines,
    classify_zone_names,
)
from tableaudit.sources.schemas import INTAKE, LONG, TEXT, table_schema
from tableaudit.sources.stores import AppendTable
from tableaudit.sources.tables import SUBMITTED_LINES, load_tables
from tableaudit.sources.text import load_lines
from tableaudit.sources.workspace import new_scratch_path, materialize

REJECTED_LINES_SCHEMA = table_schema(file_name=TEXT, line=TEXT, n_lines=LONG)


def load_zone_lists(spark: SparkSession, lists_dir: str, intake_path: str) -> DataFrame:
    """Append each line of the files under ``lists_dir`` verbatim as a zone name, and return the intake table."""
    intake = AppendTable(spark, intake_path, INTAKE)
    intake.append(load_lines(spark, lists_dir, "name", {"mon_reason": SUBMITTED}))
    return intake.read()


def merge_new_zones(lines: DataFrame, zones: DataFrame, out_dir: str) -> DataFrame:
    """Append the valid, unmonitored names in ``lines`` to ``out_dir/intake``, and return each name's classification.

    Invalid lines are written to ``out_dir/quarantine`` with their file name. The merge is idempotent for
    both tables.
    """
    spark = lines.sparkSession
    classified_df = materialize(classify_zone_names(lines, zones), "submitted-names")
    new_names_df = classified_df.filter(F.col("status") == NEW).select(
        "name", F.lit(SUBMITTED).alias("mon_reason")
    )
    AppendTable(spark, f"{out_dir}/intake", INTAKE).append_missing(
        new_names_df, ["name"]
    )
    quarantine = AppendTable(spark, f"{out_dir}/quarantine", REJECTED_LINES_SCHEMA)
    quarantine.append_missing(find_invalid_lines(lines), ["file_name", "line"])
    return classified_df


def hopper_new_zone_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize the store's submitted zone names, quarantine invalid ones, and ingest those not yet monitored."""
    tables = load_tables(spark, data_dir)
    return merge_new_zones(
        tables[SUBMITTED_LINES],
        tables.zones,
        out_dir or new_scratch_path(spark, "zone-intake"),
    )
