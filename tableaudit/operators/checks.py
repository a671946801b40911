"""Audit checks. Each check returns one finding per applicable table, including tables that pass.

A finding has ``check_name``, ``table_name``, ``status``, the ``observed`` value and, unless it passed, a
human-readable ``reason``. The growth checks take ``build_run_summary`` output for any number of runs and preserve
``run_id``, so the same rules evaluate both the current run and historical runs.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE, was_updated
from tableaudit.functions.scalars import map_lookup
from tableaudit.functions.status import FAIL, PASS, SKIPPED, WARN, check_status
from tableaudit.operators.integrity import MISSING_PAYLOAD, UNMAPPED_TYPE
from tableaudit.periods import MonthOfYear, Period, to_local_date
from tableaudit.sources.frames import create_literal_df, tag_with_table_name, union_all
from tableaudit.sources.schemas import FINDINGS
from tableaudit.sources.tables import RowFilter
from tableaudit.spec import DNS_STORE, AuditSpec

HISTORY = "history"
READABLE = "readable"
ROW_LOSS = "row_loss"
ROOT_GROWTH = "root_growth"
ROOT_IDLE = "root_idle"
CHILD_GROWTH = "child_growth"
STATS_GROWTH = "stats_growth"
UPDATED_TODAY = "updated_today"
ARCHIVE_CHANGED = "archive_changed"
LINK_POPULATED = "link_populated"
PAYLOAD_INTEGRITY = "payload_integrity"
LINK_INTEGRITY = "link_integrity"
ROUTED_TYPES = "routed_types"

VERDICT_CHECKS = (ROW_LOSS, ROOT_GROWTH, ROOT_IDLE, CHILD_GROWTH, LINK_POPULATED)


def judge(
    metrics_df: DataFrame,
    check_name: str,
    observed: Column,
    is_violated: Column,
    reason: str,
    severity: Column | str = FAIL,
    skip_reason: str = "a count that this check needs is missing",
) -> DataFrame:
    """Return one finding per input row. In ``reason``, ``%s`` is the table name and ``%d`` the observed value."""
    violation_reason = F.when(
        is_violated, F.format_string(reason, "table_name", observed)
    )
    return metrics_df.select(
        *(["run_id"] if "run_id" in metrics_df.columns else []),
        F.lit(check_name).alias("check_name"),
        "table_name",
        check_status(is_violated, severity).alias("status"),
        observed.alias("observed"),
        violation_reason.when(is_violated.isNull(), skip_reason).alias("reason"),
    )


def _evaluate_growth_rule(
    summary: DataFrame,
    check_name: str,
    tables: Sequence[str],
    is_violated: Column,
    reason: str,
    severity: Column | str,
) -> DataFrame:
    filtered_df = summary.filter(F.col("table_name").isin(*tables))
    return judge(
        filtered_df, check_name, F.col("inserted"), is_violated, reason, severity
    )


def check_history(summary: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Check that a previous run exists to measure growth against. Without one, the audit is SKIPPED."""
    root_df = summary.filter(F.col("table_name") == spec.live.sets)
    previous_run_id = F.col("previous_run_id")
    reason = "there is no earlier run to compare %s with; run the audit again"
    return judge(
        root_df, HISTORY, previous_run_id, previous_run_id.isNull(), reason, SKIPPED
    )


def check_row_loss(summary: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Check that no table lost rows except by archiving. Losses in the set archive and stats tables only warn."""
    severity = F.when(
        F.col("table_name").isin(spec.archive.sets, *spec.stats), WARN
    ).otherwise(FAIL)
    reason = "%s lost rows: its net inserts are %d"
    return _evaluate_growth_rule(
        summary, ROW_LOSS, spec.checked, F.col("inserted") < 0, reason, severity
    )


def check_parent_growth(summary: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Check that at least one live child table grew if the root table grew."""
    is_violated = (F.col("inserted") > 0) & ~F.col("children_grew")
    reason = "%s gained %d rows, but none of its child tables grew"
    return _evaluate_growth_rule(
        summary, ROOT_GROWTH, [spec.live.sets], is_violated, reason, FAIL
    )


def check_parent_idle(summary: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Check that no live child table changed if the root table had zero net inserts."""
    is_violated = (F.col("inserted") == 0) & F.col("children_moved")
    reason = "%s gained no rows, but one of its child tables changed"
    return _evaluate_growth_rule(
        summary, ROOT_IDLE, [spec.live.sets], is_violated, reason, FAIL
    )


def check_child_growth(summary: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Check that the live child tables and the link table grew only if the root table grew."""
    is_violated = (F.col("inserted") > 0) & (F.col("root_inserted") <= 0)
    reason = "%s gained %d rows although no new sets arrived"
    return _evaluate_growth_rule(
        summary,
        CHILD_GROWTH,
        [*spec.live.children, spec.link],
        is_violated,
        reason,
        FAIL,
    )


def is_stats_stalled() -> Column:
    """Return a predicate on a stats table's summary row: zero net inserts while the root table grew."""
    return (F.col("inserted") == 0) & (F.col("root_inserted") > 0)


def check_stats_growth(summary: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Warn if a stats table had zero net inserts while the root table grew."""
    reason = "%s gained no rows although new sets arrived"
    return _evaluate_growth_rule(
        summary, STATS_GROWTH, spec.stats, is_stats_stalled(), reason, WARN
    )


def run_growth_checks(summary: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Run all checks that only need row counts and return their findings."""
    rules = (
        check_row_loss,
        check_parent_growth,
        check_parent_idle,
        check_child_growth,
        check_stats_growth,
    )
    return union_all(rule(summary, spec) for rule in rules)


@dataclass(frozen=True)
class ContentRule:
    """A check on the number of rows in one table that match ``selection``.

    Attributes:
        wants_matches: If True, at least one row must match. If False, no row may match.
    """

    check: str
    table: str
    selection: RowFilter
    wants_matches: bool
    reason: str
    severity: str

    def apply(self, df: DataFrame) -> DataFrame:
        """Count the matching rows in ``df`` and return the finding."""
        return self.judge(self.selection.of(df).agg(F.count("*")))

    def is_violated(self, n_matching: Column) -> Column:
        """Return whether the given number of matching rows violates the rule."""
        return n_matching == 0 if self.wants_matches else n_matching > 0

    def judge(self, count_df: DataFrame) -> DataFrame:
        """Return the finding for a matching row count, given as a single-value DataFrame."""
        metrics_df = tag_with_table_name(count_df.toDF("n_matching"), self.table)
        observed = F.col("n_matching")
        return judge(
            metrics_df,
            self.check,
            observed,
            self.is_violated(observed),
            self.reason,
            self.severity,
        )


def build_content_rules(
    as_of: datetime,
    spec: AuditSpec = DNS_STORE,
    match_year: bool = False,
    time_zone: str = UTC_ZONE,
) -> dict[str, ContentRule]:
    """Build the freshness and link rules for an audit at ``as_of``, keyed by the table each one reads."""
    today = to_local_date(as_of, time_zone)
    day = Period.day(today, time_zone)
    month = Period.month(today, time_zone)
    link_month = month if match_year else MonthOfYear(today.month, time_zone)
    never_updated = ~was_updated().eqNullSafe(True)
    rules = (
        ContentRule(
            UPDATED_TODAY,
            spec.live.sets,
            RowFilter("last_seen", day, was_updated(), "{first_seen} <> {last_seen}"),
            wants_matches=True,
            reason="no set in %s was seen again today",
            severity=WARN,
        ),
        ContentRule(
            ARCHIVE_CHANGED,
            spec.archive.sets,
            RowFilter(
                "last_seen",
                month,
                never_updated,
                "{first_seen} = {last_seen} OR {first_seen} IS NULL",
            ),
            wants_matches=False,
            reason="%s has %d sets last seen this month that were never updated",
            severity=WARN,
        ),
        ContentRule(
            LINK_POPULATED,
            spec.link,
            RowFilter(
                "seen",
                link_month,
                F.col("exp_set_id").isNotNull(),
                "{exp_set_id} IS NOT NULL",
            ),
            wants_matches=True,
            reason="no row of %s for this month has an archive id",
            severity=FAIL,
        ),
    )
    return {rule.table: rule for rule in rules}


def check_updated_today(
    live_df: DataFrame,
    as_of: datetime,
    spec: AuditSpec = DNS_STORE,
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Warn if no existing live set was seen again on the audit date."""
    return build_content_rules(as_of, spec, time_zone=time_zone)[spec.live.sets].apply(
        live_df
    )


def check_archive_changed(
    archive_df: DataFrame,
    as_of: datetime,
    spec: AuditSpec = DNS_STORE,
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Warn if any archived set last seen in the audit month was never updated."""
    return build_content_rules(as_of, spec, time_zone=time_zone)[
        spec.archive.sets
    ].apply(archive_df)


def check_link_populated(
    links_df: DataFrame,
    as_of: datetime,
    spec: AuditSpec = DNS_STORE,
    match_year: bool = False,
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Check that at least one link row seen in the audit month has an archive id.

    The same calendar month of any year matches, unless ``match_year`` is set.
    """
    return build_content_rules(as_of, spec, match_year, time_zone)[spec.link].apply(
        links_df
    )


def get_integrity_insert_counts(
    summary: DataFrame, spec: AuditSpec = DNS_STORE
) -> dict[str, int] | None:
    """Return both set tables' inserts for one run, or None if either is negative or unknown (no "recent" rows)."""
    set_tables_df = summary.filter(
        F.col("table_name").isin(*spec.set_tables) & (F.col("inserted") >= 0)
    )
    insert_counts = dict(set_tables_df.select("table_name", "inserted").collect())
    return insert_counts if len(insert_counts) == len(spec.set_tables) else None


def check_payload_integrity(
    outcomes: DataFrame, spec: AuditSpec = DNS_STORE
) -> DataFrame:
    """Check that every tested set has rows in the payload table for its type. A signature is optional."""
    is_invalid = F.col("outcome") == MISSING_PAYLOAD
    reason = "%s has %d sets without their payload"
    return _evaluate_integrity_rule(
        outcomes, PAYLOAD_INTEGRITY, spec.set_tables, is_invalid, reason, FAIL
    )


def check_routed_types(outcomes: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Warn about sets that cannot be tested because their type is not mapped to a payload table."""
    is_invalid = F.col("outcome") == UNMAPPED_TYPE
    reason = "%s has %d sets of a type without a payload table"
    return _evaluate_integrity_rule(
        outcomes, ROUTED_TYPES, spec.set_tables, is_invalid, reason, WARN
    )


def check_link_integrity(outcomes: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Check that every tested archived set appears in the link table."""
    archive_df = outcomes.filter(F.col("table_name") == spec.archive.sets).withColumn(
        "table_name", F.lit(spec.link)
    )
    reason = "%s has no row for %d archived sets"
    return _evaluate_integrity_rule(
        archive_df, LINK_INTEGRITY, [spec.link], ~F.col("linked"), reason, FAIL
    )


def run_integrity_checks(outcomes: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Run all integrity checks on the tested sets and return their findings."""
    rules = (check_payload_integrity, check_routed_types, check_link_integrity)
    return union_all(rule(outcomes, spec) for rule in rules)


def _evaluate_integrity_rule(
    outcomes: DataFrame,
    check_name: str,
    tables: Sequence[str],
    is_invalid: Column,
    reason: str,
    severity: str,
) -> DataFrame:
    """Return one finding per table with its count of invalid sets; SKIPPED if none of its sets were tested."""
    table_metrics = (
        F.struct(
            F.lit(table).alias("table_name"),
            F.count_if((F.col("table_name") == table) & is_invalid).alias("n_faulty"),
            F.bool_or(F.when(F.col("table_name") == table, is_invalid)).alias(
                "has_faults"
            ),
        )
        for table in tables
    )
    metrics_df = outcomes.agg(F.array(*table_metrics).alias("tallies")).select(
        F.inline("tallies")
    )
    return judge(
        metrics_df,
        check_name,
        F.col("n_faulty"),
        F.col("has_faults"),
        reason,
        severity,
        "there are no sets to test",
    )


def build_not_run_findings(
    spark: SparkSession, status: str, checks: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build findings for checks that could not run, from ``(check_name, table, reason)`` tuples."""
    rows = [
        (check_name, table, status, None, reason)
        for check_name, table, reason in checks
    ]
    return create_literal_df(spark, rows, FINDINGS[1:])


def build_findings_report(run_id: int, *findings_dfs: DataFrame) -> DataFrame:
    """Union the findings of several checks and tag them with ``run_id``."""
    combined_df = union_all(df.drop("run_id") for df in findings_dfs)
    return combined_df.select(F.lit(run_id).cast("long").alias("run_id"), "*")


def compute_table_verdicts(
    findings_df: DataFrame, spec: AuditSpec = DNS_STORE
) -> DataFrame:
    """Return one ``verdict`` per run and table in ``spec.judged``, with the first matching failure code as ``reason``.

    Findings for an archive table roll up to its live table. Warnings do not affect the verdict. A table with no
    failures that could not be fully checked is SKIPPED.
    """
    check_name = F.col("check_name")
    is_failed = F.col("status") == FAIL
    live_table = map_lookup(
        "table_name", {archive: live for live, archive in spec.twins.items()}
    )
    conditions = {
        "ROW_LOSS": (check_name == ROW_LOSS) & live_table.isNull(),
        "ARCHIVE_LOSS": check_name == ROW_LOSS,
        "GREW_ALONE": check_name.isin(ROOT_GROWTH, CHILD_GROWTH),
        "CHILDREN_MOVED": check_name == ROOT_IDLE,
        "LINKS_NOT_FILLED": check_name == LINK_POPULATED,
    }
    reason = F.coalesce(
        *(
            F.when(F.bool_or(is_failed & condition), code)
            for code, condition in conditions.items()
        )
    )
    verdict = F.when(F.bool_or(is_failed), FAIL).when(
        F.bool_or(F.col("status") == SKIPPED), SKIPPED
    )
    return (
        findings_df.filter(check_name.isin(*VERDICT_CHECKS))
        .groupBy("run_id", F.coalesce(live_table, "table_name").alias("judged_table"))
        .agg(verdict.otherwise(PASS).alias("verdict"), reason.alias("reason"))
        .filter(F.col("judged_table").isin(*spec.judged))
        .withColumnRenamed("judged_table", "table_name")
    )
