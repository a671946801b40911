from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tableaudit import DNS_STORE
from tableaudit.plans.audits.jobs import table_counts
from tableaudit.sources import footers
from tableaudit.sources.layouts import get_standard_bundles
from tests.support.comparing import collect_by_key, recording_plans, sql_rows
from tests.support.stores import write_source, write_store


def counts(spark, data_dir):
    return collect_by_key(
        table_counts(spark, data_dir), "table_name", "n_rows", "max_id"
    )


def test_unbundled_tables_are_counted_from_footers(spark, data_dir):
    original_v1_sources = spark.conf.get(footers.V1_SOURCE_LIST_KEY)
    with recording_plans(type(spark.range(0))) as plans:
        actual = counts(spark, data_dir)
    bundled_sources = {
        table: f"{source} WHERE table_name = '{table}'"
        for table, source in get_standard_bundles(DNS_STORE).items()
    }
    for table in DNS_STORE.tables:
        assert [actual[table]] == sql_rows(
            data_dir,
            f"SELECT count(id), max(id) FROM {bundled_sources.get(table, table)}",
        )
    assert sum(
        "PushedAggregation: [COUNT(id), MAX(id)]" in plan for plan in plans
    ) == len(actual) - len(bundled_sources)
    assert spark.conf.get(footers.V1_SOURCE_LIST_KEY) == original_v1_sources


def test_counts_do_not_read_data_pages(spark, tmp_path):
    store = write_store(
        tmp_path, rrsig=[dict(id=id_ or None, set_id=id_) for id_ in range(5_000)]
    )
    path = Path(store, "rrsig.parquet")
    # Deliberately corrupt the data pages, leaving the footer intact.
    path.write_bytes(b"PAR1" + bytes(1_000) + path.read_bytes()[1_004:])
    assert counts(spark, store)["rrsig"] == (4_999, 4_999)


@pytest.mark.parametrize("inspected_files", [1, 1_000])
def test_falls_back_to_scan_when_footer_statistics_are_missing_or_unreliable(
    spark, tmp_path, monkeypatch, inspected_files
):
    monkeypatch.setattr(footers, "MAX_INSPECTED_FILES", inspected_files)
    store = write_store(
        tmp_path, rrsig=[dict(set_id=1)] * 3, exp_rrsig=None, zones=None
    )
    write_source(tmp_path / "exp_rrsig.parquet/a.parquet", "exp_rrsig", [dict(id=1)])
    pq.write_table(
        pa.table({"set_id": [900, None], "id": [2, 3]}),
        tmp_path / "exp_rrsig.parquet/b.parquet",
    )
    zones = {
        "id": [4, 5],
        "name": ["a", "b"],
        "parent_id": [1, 1],
        "contact_token": ["", ""],
    }
    pq.write_table(pa.table(zones), tmp_path / "zones.parquet", write_statistics=False)
    actual = counts(spark, store)
    assert [actual[name] for name in ("rrsig", "exp_rrsig", "zones", "rrset")] == [
        (0, None),
        (3, 3),
        (2, 5),
        (0, None),
    ]


def test_reads_only_null_and_highest_ids_above_file_inspection_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(footers, "MAX_INSPECTED_FILES", 2)
    store = write_store(tmp_path, rrsig=None)
    table_dir = tmp_path / "rrsig.parquet"
    write_source(
        old_path := table_dir / "old.parquet",
        "rrsig",
        [dict(id=id_) for id_ in range(5_000)],
    )
    write_source(
        table_dir / "nulls.parquet", "rrsig", [dict(id=None), dict(id=None), dict(id=7)]
    )
    write_source(table_dir / "new.parquet", "rrsig", [dict(id=6_000), dict(id=5_999)])
    # Deliberately corrupt the data pages, leaving the footer intact.
    old_path.write_bytes(b"PAR1" + bytes(1_000) + old_path.read_bytes()[1_004:])
    assert counts(spark, store)["rrsig"] == (5_003, 6_000)


@pytest.mark.parametrize(
    ("columns", "expected"),
    [
        ({"set_id": [1, 2, 3], "id": [70, None, 3]}, (4, 70)),
        ({"set_id": [900, 901]}, (2, 50)),
        ({"rdata": ["a"], "id": [60]}, (3, 60)),
        ({"id": pa.array([None], pa.int64())}, (2, 50)),
    ],
)
def test_counts_are_correct_when_footers_are_not_inspected(
    spark, tmp_path, monkeypatch, columns, expected
):
    monkeypatch.setattr(footers, "MAX_INSPECTED_FILES", 0)
    store = write_store(tmp_path, rrsig=None)
    write_source(
        tmp_path / "rrsig.parquet/a.parquet", "rrsig", [dict(id=1), dict(id=50)]
    )
    pq.write_table(pa.table(columns), tmp_path / "rrsig.parquet/b.parquet")
    actual = counts(spark, store)
    assert (actual["rrsig"], actual["rrset"]) == (expected, (0, None))
