"""Append-only log of crawler runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableaudit.periods import to_epoch_seconds
from tableaudit.sources.frames import create_literal_df
from tableaudit.sources.schemas import RUN_LOG
from tableaudit.sources.stores import AppendTable, enforce_schema


def run_record(
    spark: SparkSession, run_id: int, started_at: datetime, ended_at: datetime | None
) -> DataFrame:
    """Build the log record for one crawler run. ``ended_at`` is ``None`` for an unfinished run."""
    return create_literal_df(
        spark,
        [
            (
                run_id,
                to_epoch_seconds(started_at),
                ended_at and to_epoch_seconds(ended_at),
            )
        ],
        RUN_LOG,
    )


def append_run_log(runs: DataFrame, path: str) -> DataFrame:
    """Deduplicate ``runs`` by id, append those not yet in the log at ``path``, and return the full log.

    Records that do not match the log's schema are rejected. Existing records are never rewritten.
    """
    run_log = AppendTable(runs.sparkSession, path, RUN_LOG)
    run_log.append_missing(enforce_schema(runs, RUN_LOG).dropDuplicates(["id"]), ["id"])
    return run_log.read()
