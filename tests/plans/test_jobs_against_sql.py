"""Tests that each report with an equivalent SQL query exactly matches that query's result in DuckDB."""

import inspect

import pytest

from tableaudit.plans.catalog import discover_jobs
from tableaudit.plans.equivalent_sql import get_equivalent_sql
from tests.support.comparing import assert_matches_sql, get_physical_plan
from tests.support.stores import write_store

REPORTS = {
    name: job
    for name, job in discover_jobs().items()
    if "data_dir" in inspect.signature(job).parameters
}
JOBS_WITH_SQL = [name for name, job in REPORTS.items() if get_equivalent_sql(job)]
SLICED_JOBS = [
    "archive_link_join",
    "archive_move_reconciliation",
    "link_tangles",
    "repeated_child_rows",
    "set_payload_join",
    "set_validation_quarantine",
    "signed_payload_join",
    "zone_subtree_counts",
    "zone_volume_check",
]
GATED_JOBS = [
    "daily_audit",
    "daily_audit_findings",
    "recent_integrity_check",
    "sampled_integrity_check",
]
# Reports that return one row per table, check, day or month regardless of the input data.
EMPTY_INPUT_ROW_COUNTS = {
    **dict.fromkeys(
        ["daily_activity", "monthly_audit_backtest", "approx_polled_zones"], 853
    ),
    **dict.fromkeys(
        ["archive_change_check", "calendar_volume_check", "link_population_check"], 28
    ),
    **dict.fromkeys(
        ["daily_audit", "daily_audit_first_run", "table_counts", "zone_extract"], 19
    ),
    "active_set_counts": 3,
    "daily_audit_findings": 32,
    "daily_intake_forecast": 4 * 31,
    "full_integrity_findings": 5,
    "local_time_audit": 853 + 854,
    "monthly_audit": 1,
    "period_activity": 3,
    "set_probe": 2,
    "table_column_profile": 34,
    "zone_average_band_check": 28,
}
SQL_REQUIRES_NONEMPTY_TABLES = ("full_integrity_findings", "table_column_profile")
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_report_matches_sql_without_cross_joins_or_row_wise_python_udfs(
    spark, data_dir, name
):
    result = REPORTS[name](spark, data_dir)
    assert_matches_sql(result, data_dir, get_equivalent_sql(REPORTS[name]))
    plan = get_physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_expected_rows_for_empty_input(spark, tmp_path, name):
    store = write_store(tmp_path)
    result = REPORTS[name](spark, store)
    if name in JOBS_WITH_SQL and name not in SQL_REQUIRES_NONEMPTY_TABLES:
        assert_matches_sql(result, store, get_equivalent_sql(REPORTS[name]))
    assert result.count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
