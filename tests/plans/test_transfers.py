import traceback
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tableaudit import load_tables
from tableaudit.plans.audits.jobs import daily_audit_findings
from tableaudit.plans.quality.jobs import set_validation_quarantine
from tableaudit.plans.transfers.exports import merge_zone_counts
from tableaudit.plans.transfers.intake import load_zone_lists, merge_new_zones
from tableaudit.plans.transfers.run_log import append_run_log, run_record
from tableaudit.sources.schemas import CHILD_ROWS_SCHEMA
from tableaudit.sources.versions import get_latest_path
from tests.support.comparing import collect_by_key, collect_row_multiset
from tests.support.stores import EdgeCaseStore, at


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return EdgeCaseStore(7).write(tmp_path_factory.mktemp("store"))


def test_zone_lists_are_appended_to_existing_intake(spark, tmp_path):
    (tmp_path / "list.txt").write_text("a.test.\n")
    for _ in range(2):
        intake_df = load_zone_lists(
            spark, str(tmp_path / "list.txt"), str(tmp_path / "intake")
        )
    assert collect_row_multiset(intake_df) == {("a.test.", 1): 2}


def test_zone_merge_inserts_only_new_valid_names_and_is_idempotent(
    spark, frame, tmp_path
):
    input_rows = [
        ("one", " New.test\r"),
        ("two", "new.test.\tx"),
        ("one", "KNOWN.test"),
        *[("two", "bad name")] * 2,
    ]
    lines_df = frame("file_name string, line string", input_rows)
    zones_df = frame("id long, name string", [(4, "known.test")])
    for _ in range(2):
        names_df = merge_new_zones(lines_df, zones_df, str(tmp_path))
        assert collect_by_key(names_df, "name", "status") == {
            "new.test.": "NEW",
            "known.test.": "KNOWN",
            "bad name.": "INVALID",
        }
        assert collect_row_multiset(spark.read.parquet(f"{tmp_path}/intake")) == {
            ("new.test.", 1): 1
        }
        assert collect_row_multiset(spark.read.parquet(f"{tmp_path}/quarantine")) == {
            ("two", "bad name", 2): 1
        }


def test_run_log_deduplicates_runs_and_is_append_only(spark, tmp_path):
    path = str(tmp_path / "log")
    started_at = datetime(2019, 8, 1)
    append_run_log(run_record(spark, 1, started_at, None), path)
    files_before = set(Path(path).glob("*.parquet"))

    second_run_df = run_record(spark, 2, started_at, started_at)
    log_df = append_run_log(
        run_record(spark, 1, started_at, started_at)
        .union(second_run_df)
        .union(second_run_df),
        path,
    )
    assert collect_by_key(log_df, "id", "ended") == {1: None, 2: at("2019-08-01")}
    assert files_before < set(Path(path).glob("*.parquet"))


def test_zone_count_merge_is_idempotent_per_batch(frame, tmp_path):
    merge_zone_counts(
        frame("zone_id long", [(1,), (2,), (None,)]), "july", str(tmp_path)
    )
    for _ in range(2):
        merged_df = merge_zone_counts(
            frame("zone_id long", [(2,), (3,), (None,), (None,)]),
            "august",
            str(tmp_path),
        )
    assert collect_by_key(merged_df, "zone_id", "n_before", "n_sets", "action") == {
        1: (1, 1, "UNCHANGED"),
        2: (1, 2, "UPDATED"),
        3: (None, 1, "INSERTED"),
        None: (1, 3, "UPDATED"),
    }


def test_every_set_is_written_unchanged_to_clean_or_quarantine_partition(
    spark, store, tmp_path
):
    set_validation_quarantine(spark, store, out_dir=str(tmp_path))
    latest_path = get_latest_path(spark, str(tmp_path))
    sets_df = load_tables(spark, store).sets
    clean_df, quarantine_df = (
        spark.read.parquet(f"{latest_path}/part={part}")
        for part in ("clean", "quarantine")
    )
    assert collect_row_multiset(clean_df, *sets_df.columns) + collect_row_multiset(
        quarantine_df, *sets_df.columns
    ) == collect_row_multiset(sets_df)
    assert set(collect_row_multiset(clean_df, "faults")) == {(None,)} and (
        None,
    ) not in collect_row_multiset(quarantine_df, "faults")
