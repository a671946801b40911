"""Named jobs that run audits on a data directory."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE
from tableaudit.operators.calendar_checks import run_calendar_checks
from tableaudit.operators.checks import HISTORY as HISTORY_CHECK
from tableaudit.operators.checks import build_content_rules, build_findings_report
from tableaudit.operators.ledger import get_month_end_counts, get_next_run_id
from tableaudit.operators.volume import (
    TOLERANCE,
    baseline_volume,
    check_volume,
    months_needed,
    proportional_volume,
)
from tableaudit.periods import Period, to_local_date
from tableaudit.plans.audits.counting import Census, preview_run
from tableaudit.plans.audits.daily import AuditOptions, health_findings, run_daily_audit
from tableaudit.plans.audits.monthly import judge_volumes, run_monthly_audit
from tableaudit.plans.audits.records import AuditRecords
from tableaudit.plans.defaults import AUDIT_TIME, HISTORY_PERIOD
from tableaudit.sources.tables import load_tables
from tableaudit.sources.workspace import new_scratch_path

# One time zone behind UTC, and one ahead of it with a half-hour offset and southern-hemisphere DST.
SAMPLE_TIME_ZONES = ("America/New_York", "Australia/Adelaide")


def daily_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AUDIT_TIME,
    out_dir: str | None = None,
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Run the full daily audit and return each table's row counts, verdict and number of invalid sets.

    The store's ledger is copied to ``out_dir``, where the new counts, findings and invalid set ids are written.
    A new run is appended unless an audit in ``out_dir`` already used the same ``as_of``.
    """
    tables = load_tables(spark, data_dir)
    records = AuditRecords(spark, out_dir or new_scratch_path(spark, "daily-audit"))
    records.adopt_ledger(tables.ledger)
    options = AuditOptions(time_zone=time_zone)
    return run_daily_audit(
        tables, records, as_of, options, get_next_run_id(tables.ledger)
    ).report.drop("status")


def daily_audit_first_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AUDIT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Initialize a ledger in ``out_dir``, then record and return the first row counts.

    The run's ``status`` is SKIPPED because there is no previous run to compare against.
    """
    records = AuditRecords(spark, out_dir or new_scratch_path(spark, "first-audit"))
    findings = run_daily_audit(load_tables(spark, data_dir), records, as_of).findings
    statuses = findings.filter(F.col("check_name") == HISTORY_CHECK).select(
        "run_id", "status"
    )
    ledger = records.ledger.read()
    return ledger.join(statuses, "run_id").select(*ledger.columns, "status")


def daily_audit_findings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AUDIT_TIME,
    out_dir: str | None = None,
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Write and return the results of all growth, freshness and link checks, without recording row counts."""
    tables = load_tables(spark, data_dir)
    records = AuditRecords(spark, out_dir or new_scratch_path(spark, "audit-findings"))
    table_stats = Census(
        tables, build_content_rules(as_of, tables.spec, time_zone=time_zone)
    )
    run, summary = preview_run(table_stats, tables.spec.checked, as_of)
    records.store(
        run, build_findings_report(run.run_id, health_findings(table_stats, summary))
    )
    findings = records.current_findings().join(summary, ["run_id", "table_name"])
    return findings.select("check_name", "table_name", "inserted", "status")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored table's row count and max id, using file footers for tables with their own files."""
    table_stats = Census(load_tables(spark, data_dir))
    table_stats.take_or_fail(table_stats.tables.spec.tables)
    return table_stats.counts()


def local_time_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AUDIT_TIME,
    time_zones: Sequence[str] = SAMPLE_TIME_ZONES,
    since: date = HISTORY_PERIOD.first_day,
) -> DataFrame:
    """Run the daily audit's freshness and link checks for every day up to ``as_of`` in each time zone.

    The checks depend on the current day and month, so an evening audit can give different results locally and in UTC.
    """
    tables = load_tables(spark, data_dir)
    periods = [
        Period(since, to_local_date(as_of, time_zone), time_zone)
        for time_zone in dict.fromkeys(time_zones)
    ]
    return run_calendar_checks(tables, build_content_rules(as_of, tables.spec), periods)


def monthly_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AUDIT_TIME,
    tolerance: int = TOLERANCE,
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Check the month's new set count against the range predicted from the previous three months."""
    tables = load_tables(spark, data_dir)
    audit_date = to_local_date(as_of, time_zone)
    recent_sets = tables.during(
        tables.spec.live.sets,
        "first_seen",
        months_needed(Period.day(audit_date, time_zone)),
    )
    return run_monthly_audit(
        recent_sets, tables.ledger, audit_date, tolerance, time_zone=time_zone
    ).drop("reason")


def monthly_audit_backtest(
    spark: SparkSession,
    data_dir: str,
    period: Period = HISTORY_PERIOD,
    tolerance: int = TOLERANCE,
) -> DataFrame:
    """Backtest the monthly audit on every audit date in ``period`` to assess its reliability."""
    tables = load_tables(spark, data_dir).around(months_needed(period))
    results = judge_volumes(tables.live, tables.ledger, period, tolerance)
    return results.select(
        "audit_date",
        "avg_rows",
        "avg_zones",
        "zones_now",
        "expected",
        "actual",
        "status",
    )


def calendar_volume_check(
    spark: SparkSession,
    data_dir: str,
    period: Period = HISTORY_PERIOD,
    tolerance: int = TOLERANCE,
) -> DataFrame:
    """Check each month's ingestion volume without the monthly audit's biases.

    The check uses a calendar-month lookback, includes sets that have since been archived, and truncates only once.
    """
    tables = load_tables(spark, data_dir).around(months_needed(period.whole_months()))
    baseline = baseline_volume(
        tables.sets,
        get_month_end_counts(tables.ledger),
        period.whole_months(),
        calendar=True,
    )
    monthly_baseline = baseline.filter(
        F.dayofmonth("audit_date") == 1
    ).withColumnRenamed("audit_date", "month")
    results = check_volume(proportional_volume(monthly_baseline), tolerance)
    return results.select(
        "month",
        "actual",
        "past_rows",
        "expected",
        "expected_lo",
        "expected_hi",
        "status",
    )
