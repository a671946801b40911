"""Scheduled jobs that run against an operational store. Unlike the reports, they modify stored data."""

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.epochs import UTC_ZONE
from tableaudit.operators.volume import TOLERANCE
from tableaudit.periods import to_local_date
from tableaudit.plans.audits.daily import (
    AuditOptions,
    run_daily_audit,
    run_daily_audit_in_database,
)
from tableaudit.plans.audits.monthly import run_monthly_audit_in_database
from tableaudit.plans.audits.records import AuditRecords
from tableaudit.plans.integrity.follow_up import get_fault_states
from tableaudit.plans.layouts.arranging import write_layout
from tableaudit.plans.transfers.copies import diff_stores, validate_and_publish
from tableaudit.plans.transfers.database_import import (
    describe_tables,
    import_tables,
    staged_tables,
)
from tableaudit.plans.transfers.exports import merge_zone_counts
from tableaudit.plans.transfers.ledgers import record_run_in_database
from tableaudit.plans.transfers.run_log import append_run_log, run_record
from tableaudit.sources.database import Database
from tableaudit.sources.filesystem import exists
from tableaudit.sources.schemas import SETS_SCHEMA
from tableaudit.sources.stores import read_parquet
from tableaudit.sources.tables import LEDGER, load_tables
from tableaudit.sources.versions import Version

PASSWORD_ENV_VAR = "TABLEAUDIT_DATABASE_PASSWORD"


def audit(
    spark: SparkSession,
    store_dir: str,
    *,
    as_of: datetime,
    database_file: str | None = None,
    match_year: bool = False,
    all_sets: bool = False,
    sample_size: int | None = None,
    seed: int = 0,
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Run the daily audit, append its counts, findings and broken sets to the store, and return the findings.

    With ``database_file``, row counts are pushed down to that database and only recent sets are fetched from it.
    """
    tables = (
        _load_database(database_file).tables(spark)
        if database_file
        else load_tables(spark, store_dir)
    )
    options = AuditOptions(match_year, all_sets, sample_size, seed, time_zone)
    return run_daily_audit(
        tables, AuditRecords(spark, store_dir), as_of, options
    ).findings


def recheck_broken_sets(
    spark: SparkSession, store_dir: str, database_file: str | None = None
) -> DataFrame:
    """Recheck every set that an audit flagged as broken, and report its fault as OPEN, REPAIRED or GONE.

    Audit records are read from ``store_dir``, as are the tables unless ``database_file`` is given.
    """
    tables = (
        _load_database(database_file).tables(spark)
        if database_file
        else load_tables(spark, store_dir)
    )
    return get_fault_states(
        tables, AuditRecords(spark, store_dir).current_broken_sets()
    )


def audit_database(
    spark: SparkSession,
    database_file: str,
    records_dir: str,
    *,
    as_of: datetime,
    match_year: bool = False,
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Run the daily audit against a SQL database and its ledger, and return each table's counts and status.

    The counts are appended to that ledger. The findings and broken set ids are written to ``records_dir``.
    """
    options = AuditOptions(match_year, time_zone=time_zone)
    return run_daily_audit_in_database(
        spark, _load_database(database_file), records_dir, as_of, options
    ).report


def audit_database_volume(
    spark: SparkSession,
    database_file: str,
    *,
    as_of: datetime,
    tolerance: int = TOLERANCE,
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Run the monthly audit against a SQL database and its ledger, without importing or modifying any data."""
    today = to_local_date(as_of, time_zone)
    return run_monthly_audit_in_database(
        spark, _load_database(database_file), today, tolerance, time_zone=time_zone
    )


def count_in_database(
    spark: SparkSession, database_file: str, *, as_of: datetime
) -> DataFrame:
    """Compute table row counts inside a SQL database, and append them to its ledger as a new run."""
    return record_run_in_database(spark, _load_database(database_file), as_of)


def import_database(
    spark: SparkSession, database_file: str, store_dir: str, layout: str | None = None
) -> DataFrame:
    """Import the monitored tables from a SQL database into the store, and reconcile the row counts.

    With ``layout``, the imported tables are then rewritten by ``arrange_store``.
    """
    import_report_df = import_tables(spark, _load_database(database_file), store_dir)
    return (
        arrange_store(spark, store_dir, layout, store_dir)
        if layout
        else import_report_df
    )


def import_ledger(spark: SparkSession, database_file: str, store_dir: str) -> DataFrame:
    """Import historical audit counts from the database. Run this before the store's first audit."""
    records = AuditRecords(spark, store_dir)
    records.adopt_ledger(_load_database(database_file).tables(spark).ledger)
    return records.ledger.read()


def copy_store(spark: SparkSession, store_dir: str, copy_dir: str) -> DataFrame:
    """Copy the monitored tables, and publish the copy only if it matches the source row for row."""
    tables = load_tables(spark, store_dir)
    return validate_and_publish(tables, tables, copy_dir)


def compare_stores(
    spark: SparkSession, store_dir: str, copy_dir: str, attempt: int | None = None
) -> DataFrame:
    """Return the missing and extra rows in a copy of the monitored tables, regardless of either store's layout.

    By default, the published copy in ``copy_dir`` is compared. To inspect a rejected import or copy, pass the
    number of its version directory as ``attempt``.
    """
    copy_tables = (
        load_tables(spark, copy_dir)
        if attempt is None
        else staged_tables(spark, Version(copy_dir, attempt, ""))
    )
    return diff_stores(load_tables(spark, store_dir), copy_tables)


def arrange_store(
    spark: SparkSession, store_dir: str, layout: str, copy_dir: str
) -> DataFrame:
    """Write the monitored tables in the ``by-month``, ``by-set`` or ``by-id`` layout, and summarize the copy.

    Any job can use the copy as its data directory. ``copy_dir`` may be the imported store itself, in which case the
    next import replaces the rewritten tables. For any other directory, the store's ledger is copied as well.
    """
    tables = load_tables(spark, store_dir)
    rewritten_tables = write_layout(tables, layout, copy_dir)
    if copy_dir != store_dir and exists(spark, f"{store_dir}/{LEDGER}.parquet"):
        AuditRecords(spark, copy_dir).adopt_ledger(tables.ledger)
    return describe_tables(rewritten_tables)


def log_crawl(
    spark: SparkSession,
    log_path: str,
    crawl_id: int,
    started: datetime,
    ended: datetime | None = None,
) -> DataFrame:
    """Append a crawler run to the run log, unless its id is already logged."""
    return append_run_log(run_record(spark, crawl_id, started, ended), log_path)


def add_zone_counts(
    spark: SparkSession, sets_path: str, batch: str, counts_path: str
) -> DataFrame:
    """Merge a named batch of new sets into the stored per-zone counts, unless it has already been merged."""
    return merge_zone_counts(
        read_parquet(spark, SETS_SCHEMA, sets_path), batch, counts_path
    )


def _load_database(config_file: str) -> Database:
    return Database.from_file(config_file, os.environ.get(PASSWORD_ENV_VAR))
