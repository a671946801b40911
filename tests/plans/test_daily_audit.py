from dataclasses import replace
from pathlib import Path

import pytest

from tableaudit import DNS_STORE
from tableaudit.plans.audits.jobs import daily_audit, daily_audit_findings
from tests.support.comparing import counting_jobs, collect_by_key
from tests.support.stores import NOW, at, make_ledger_rows, write_store

# Since the last run, one set was added and one was archived. Live sets 1 and 9 and archived set 2 have no payload,
# and archived set 2 also has no link row. Of these, live set 1 is outside the range of the recent integrity check.
STORE = dict(
    rrset=[dict(id=id_, rr_type=2, first_seen=1, last_seen=NOW) for id_ in (1, 8, 9)],
    exp_rrset=[dict(id=id_, rr_type=43, first_seen=1, last_seen=NOW) for id_ in (1, 2)],
    payload=[dict(id=1, table_name="rr", set_id=8)],
    exp_payload=[dict(id=1, table_name="exp_ds", set_id=1)],
    rrset_exp_rel=[dict(id=1, seen=NOW, exp_set_id=1)],
    count_ledger=make_ledger_rows(
        {**dict.fromkeys(DNS_STORE.tables, 0), "rrset": 3, "exp_rrset": 1}
    ),
)
RECENT_FAULTS = {
    ("rrset", 9, "MISSING_PAYLOAD"),
    ("exp_rrset", 2, "MISSING_PAYLOAD"),
    ("exp_rrset", 2, "UNLINKED"),
}


@pytest.fixture
def store(tmp_path):
    return write_store(tmp_path / "store", **STORE)


def statuses(result, check_name):
    return collect_by_key(
        result.findings.filter(result.findings.check_name == check_name),
        "table_name",
        "status",
    )


def test_retry_after_data_change_keeps_one_finding_per_check(spark, store, tmp_path):
    out_dir = str(tmp_path / "audits")
    no_payload_store = write_store(
        tmp_path / "childless", **{**STORE, "payload": [], "exp_payload": []}
    )
    for data_dir, expected_status in ((no_payload_store, "FAIL"), (store, "PASS")):
        findings = daily_audit_findings(spark, data_dir, out_dir=out_dir).collect()
        assert len(findings) == 32
        assert [row.status for row in findings if row.check_name == "root_growth"] == [
            expected_status
        ]


def test_daily_audit_stays_within_spark_job_limit(spark, sample_dir):
    with counting_jobs(spark) as jobs:
        daily_audit(spark, sample_dir).collect()
    assert len(jobs) <= 28
