"""Query plan properties that the jobs need in order to scale to large tables."""

import re
from dataclasses import replace

import pytest

from tableaudit import load_tables
from tableaudit.operators import keys
from tableaudit.operators.integrity import mark_missing_payload
from tableaudit.operators.ledger import compute_snapshot_counts
from tableaudit.plans.catalog import discover_jobs
from tests.support.comparing import (
    collect_by_key,
    get_physical_plan,
    collect_row_multiset,
)
from tests.support.stores import at

JOBS = discover_jobs()


@pytest.mark.parametrize(
    ("name", "column", "start"),
    [
        ("updated_sets_listing", "last_seen", "2019-07-01"),
        ("linked_rows_listing", "seen", "2019-08-01"),
        ("period_activity", "first_seen", "2018-10-01"),
        ("set_lookup", "seen", "2019-07-16"),
        ("daily_intake_forecast", "first_seen", "2019-05-01"),
    ],
)
def test_period_filter_is_pushed_down(
    spark, sample_dir, name, column, start, monkeypatch
):
    # Disable materialization and IN lists so that the filter selecting a lookup's ids appears in its plan.
    monkeypatch.setattr(keys, "materialize", lambda df, purpose: df)
    monkeypatch.setattr(keys, "MAX_LISTED_KEYS", 0)
    assert f"GreaterThanOrEqual({column},{at(start)})" in get_physical_plan(
        JOBS[name](spark, sample_dir)
    )


def test_recent_window_is_pushed_down_to_child_and_link_scans(spark, sample_dir):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)",
        get_physical_plan(JOBS["recent_integrity_check"](spark, sample_dir)),
    )
    assert len(pushed_filters) == 7
    assert all(
        re.search(r"GreaterThanOrEqual\((id|set_id|exp_set_id),", filters)
        for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "name",
    [
        "payload_integrity_full",
        "signed_payload_join",
        "orphan_child_rows",
        "type_route_census",
    ],
)
def test_unused_rdata_column_is_pruned(spark, sample_dir, name):
    assert "rdata" not in get_physical_plan(JOBS[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "n_tables"),
    [
        ("newest_sets", 1),
        ("daily_activity", 1),
        ("monthly_activity", 2),
        ("top_zones_per_month", 2),
        ("id_gap_ranges", 3),
    ],
)
def test_each_table_is_scanned_once(spark, sample_dir, name, n_tables):
    result_df = JOBS[name](spark, sample_dir)
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == n_tables


@pytest.mark.parametrize(
    "name",
    [
        "set_payload_join",
        "signed_payload_join",
        "archive_link_join",
        "set_lookup",
        "set_probe",
    ],
)
def test_set_id_filter_is_pushed_down_to_every_scan(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir, set_ids=[7, 11]))
    pushed_filters = re.findall(
        r"PushedFilters: .*In\((?:id|set_id|exp_set_id), \[(?:7,11|11,7)\]\)", plan
    )
    assert len(pushed_filters) == plan.count("Location: ") > 0


def test_encrypted_tokens_are_read_back_without_recomputing_or_caching(
    spark, sample_dir
):
    plan = get_physical_plan(JOBS["encrypt_column"](spark, sample_dir))
    assert "aesEncrypt" not in plan and "InMemoryRelation" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 100, Partial" in get_physical_plan(
        JOBS["newest_sets"](spark, sample_dir)
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        JOBS["top_zones_per_month"](spark, sample_dir)
    )


def test_counts_support_parquet_aggregate_pushdown(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    counts_df = compute_snapshot_counts(
        load_tables(session, sample_dir).stacked(["rrsig"], "id"), ["rrsig"]
    )
    assert "PushedAggregation: [COUNT(id)]" in get_physical_plan(counts_df)
    expected_count = load_tables(spark, sample_dir)["rrsig"].dropna(subset="id").count()
    assert collect_by_key(counts_df, "table_name", "n_rows") == {
        "rrsig": expected_count
    }


def test_payload_check_on_co_bucketed_tables_avoids_shuffle(
    spark, sample_dir, tmp_path, as_if_large
):
    file_tables = load_tables(spark, sample_dir)
    for name, key in (("rrset", "id"), ("payload", "set_id")):
        file_tables.open(name).write.bucketBy(4, key).saveAsTable(
            f"bucketed_{name}", path=str(tmp_path / name)
        )

    def check_payload(tables):
        return mark_missing_payload(
            tables.live, tables.stacked(tables.spec.live.payloads), tables.spec.live
        )

    bucketed_df = check_payload(
        replace(file_tables, open=lambda name: spark.table(f"bucketed_{name}"))
    )
    assert "Exchange" not in get_physical_plan(bucketed_df)
    assert collect_row_multiset(bucketed_df) == collect_row_multiset(
        check_payload(file_tables)
    )
