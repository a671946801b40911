"""Tests that each storage layout preserves all rows, returns the same results, and reduces scans or shuffles."""

import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pytest

from tableaudit import DNS_STORE, Period, load_tables
from tableaudit.operators import keys, skew
from tableaudit.periods import MonthOfYear
from tableaudit.plans.catalog import discover_jobs
from tableaudit.plans.equivalent_sql import get_equivalent_sql
from tableaudit.plans.layouts import arranging
from tableaudit.plans.layouts.arranging import write_layout
from tableaudit.plans.routine import arrange_store
from tableaudit.session import session_settings
from tableaudit.sources import layouts
from tableaudit.sources.errors import IncompleteCopyError
from tableaudit.sources.layouts import BY_ID, BY_MONTH, BY_SET
from tableaudit.sources.versions import get_latest_path
from tests.support import comparing
from tests.support.comparing import (
    assert_matches_sql,
    assert_rows,
    sum_plan_metric,
    collect_row_multiset,
    collect_plan_metrics,
    sql_rows,
)
from tests.support.stores import (
    EdgeCaseStore,
    at,
    make_link_rows,
    write_source,
    write_store,
)

JOBS = discover_jobs()
SIDES = (("live", "", "set_id"), ("archive", "exp_", "exp_set_id"))
JOIN_JOBS = [
    "payload_integrity_full",
    "unlinked_archived_sets",
    "set_payload_join",
    "signed_payload_join",
]
JOIN_JOBS += ["archive_link_join"]
PER_SET_JOBS = [
    "orphan_child_rows",
    "type_route_census",
    "integrity_trend",
    "missed_updates",
    "zone_health_scorecard",
]
SIGHTING_JOBS = [
    "repeated_sightings",
    "approx_sighting_gap_quantiles",
    "archive_move_reconciliation",
]
SIGHTING_JOBS += ["link_archive_id_backfill"]


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return EdgeCaseStore(5).write(tmp_path_factory.mktemp("store"))


@pytest.fixture(scope="module")
def often_sighted(tmp_path_factory):
    """Write a store of 20 sets with 500 sightings each, using one link table file per 50 days."""
    store_dir = tmp_path_factory.mktemp("often-sighted")
    links = make_link_rows(
        *(
            (id_, id_ // 20 * 86_400, id_ % 20, id_ % 20 or None)
            for id_ in range(10_000)
        )
    )
    for start in range(0, len(links), 1_000):
        write_source(
            store_dir / f"rrset_exp_rel.parquet/{start}.parquet",
            DNS_STORE.link,
            links[start : start + 1_000],
        )
    return write_store(
        store_dir, exp_rrset=[dict(id=id_) for id_ in range(20)], rrset_exp_rel=None
    )


@pytest.fixture(scope="module")
def arranged(spark, tmp_path_factory):
    """Return a memoized factory that copies a data directory into a layout and returns the copy's path.

    ``skew_threshold`` is the row count at which a set is treated as skewed.
    """
    layout_dirs = {}

    def get_or_create_layout(data_dir, layout, skew_threshold=skew.ROWS_PER_SLICE):
        if (key := (data_dir, layout, skew_threshold)) not in layout_dirs:
            layout_dirs[key] = str(tmp_path_factory.mktemp("it's arranged"))
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(skew, "ROWS_PER_SLICE", skew_threshold)
                write_layout(
                    load_tables(spark, data_dir),
                    layout,
                    layout_dirs[key],
                    buckets=8,
                    group_rows=200,
                )
            Path(layout_dirs[key], "count_ledger.parquet").write_bytes(
                Path(data_dir, "count_ledger.parquet").read_bytes()
            )
        return layout_dirs[key]

    return get_or_create_layout


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def expected_monthly_rows(data_dir):
    for source, time_column in layouts.get_time_columns(DNS_STORE).items():
        is_link = source == DNS_STORE.link
        rows_by_month = defaultdict(list)
        for seen, *row in sql_rows(
            data_dir,
            f"SELECT {time_column}, id, {'exp_set_id' if is_link else 'NULL'} FROM {source}",
        ):
            rows_by_month[
                (
                    None
                    if seen is None
                    else datetime.fromtimestamp(seen, UTC).date().replace(day=1)
                )
            ].append(row)
        for month, rows in rows_by_month.items():
            ids, archive_ids = (
                [value for value in column if value is not None]
                for column in zip(*rows, strict=True)
            )
            stats = len(rows), len(ids), min(ids, default=None), max(ids, default=None)
            selections = {
                "all": True,
                "july_2019": month == date(2019, 7, 1),
                "any_august": month and month.month == 8,
            }
            for selection in filter(selections.get, selections):
                yield selection, source, month, *stats, (
                    len(archive_ids) if is_link else None
                )


def group_rows_by_set(data_dir, prefix, link_column):
    """Group live or archive rows by set id. Each row holds its table name, row id and remaining column values."""
    queries = [
        f"SELECT id AS set_id, '{prefix}rrset' AS table_name, * FROM {prefix}rrset",
        f"SELECT '{prefix}rrsig' AS table_name, id, set_id, rdata FROM {prefix}rrsig",
        f"FROM {prefix}payload WHERE table_name IN {tuple(prefix + name for name in DNS_STORE.live.payloads)}",
        f"SELECT {link_column} AS set_id, 'rrset_exp_rel' AS table_name, id, seen FROM rrset_exp_rel",
    ]
    rows_by_set = defaultdict(list)
    for set_id, *row in sql_rows(data_dir, " UNION ALL BY NAME ".join(queries)):
        rows_by_set[set_id].append(row)
    return rows_by_set


def expected_accounting_rows(data_dir):
    for _, prefix, link_column in SIDES:
        groups = defaultdict(list)
        for rows in group_rows_by_set(data_dir, prefix, link_column).values():
            row_counts = Counter(row[0].removeprefix(prefix) for row in rows)
            payload_table = next(
                (
                    DNS_STORE.live.routes.get(row[3])
                    for row in rows
                    if row[0] == f"{prefix}rrset"
                ),
                None,
            )
            checks = {
                "NOT_FOUND": row_counts["rrset"],
                "UNMAPPED_TYPE": payload_table,
                "MISSING_PAYLOAD": row_counts[payload_table],
            }
            outcome = next(
                (name for name, passed in checks.items() if not passed),
                "SIGNED" if row_counts["rrsig"] else "UNSIGNED",
            )
            n_payload = sum(map(row_counts.__getitem__, DNS_STORE.live.payloads))
            n_links = row_counts[DNS_STORE.link]
            groups[f"{prefix}rrset", outcome, n_links > 0].append(
                (1, n_payload, row_counts["rrsig"], n_links)
            )
        yield from (
            (*key, *map(sum, zip(*members, strict=True)))
            for key, members in groups.items()
        )


@pytest.mark.parametrize("layout", [BY_MONTH, BY_SET, BY_ID])
def test_layout_preserves_all_rows(spark, store, arranged, layout):
    source_tables = load_tables(spark, store)
    layout_tables = load_tables(spark, arranged(store, layout, skew_threshold=20))
    for source in layouts.get_table_sources(DNS_STORE, DNS_STORE.tables):
        assert collect_row_multiset(layout_tables[source]) == collect_row_multiset(
            source_tables[source]
        ), source
    assert collect_row_multiset(
        layout_tables.links_of(DNS_STORE.archive)
    ) == collect_row_multiset(source_tables.links)


@pytest.mark.parametrize("layout", [BY_MONTH, BY_SET, BY_ID])
def test_daily_audit_results_match_across_layouts(spark, store, arranged, layout):
    result = JOBS["daily_audit"](spark, arranged(store, layout, skew_threshold=20))
    assert_matches_sql(result, store, get_equivalent_sql(JOBS["daily_audit"]))


def test_arrange_store_replaces_copy_on_rerun_and_rejects_unknown_layout(
    spark, store, tmp_path
):
    first_run_rows = collect_row_multiset(
        arrange_store(spark, store, BY_ID, str(tmp_path))
    )
    assert (
        collect_row_multiset(arrange_store(spark, str(tmp_path), BY_SET, str(tmp_path)))
        == first_run_rows
    )
    assert collect_row_multiset(
        load_tables(spark, str(tmp_path)).ledger
    ) == collect_row_multiset(load_tables(spark, store).ledger)
    with pytest.raises(ValueError, match="not 'by-zone'"):
        arrange_store(spark, store, "by-zone", str(tmp_path))


def test_copy_with_missing_duplicate_or_modified_rows_is_not_published(
    spark, store, tmp_path, monkeypatch
):
    original_write = arranging._write_by_month
    corruptions = {
        "rrset": lambda df: df.offset(1),
        "exp_rrset": lambda df: df.union(df.limit(1)),
        "stat_rows": lambda df: df.replace(8, 9, "reading"),
    }

    def write_corrupted(time_column, df, path):
        original_write(
            time_column, corruptions.get(Path(path).name, lambda x: x)(df), path
        )

    monkeypatch.setattr(arranging, "_write_by_month", write_corrupted)
    with pytest.raises(IncompleteCopyError, match="in rrset, exp_rrset, stat_rows$"):
        write_layout(
            load_tables(spark, store), BY_MONTH, str(tmp_path), with_other_tables=False
        )
    assert get_latest_path(spark, str(tmp_path)) is None


def test_validates_both_link_copies_with_nulls_and_duplicates_in_one_source_scan(
    spark, tmp_path
):
    links = (
        make_link_rows(
            (1, None, None, None), (1, 5, 7, None), (2, 5, None, 7), (3, 5, 7, 8)
        )
        * 250
    )
    source_tables = load_tables(
        spark, write_store(tmp_path / "store", rrset_exp_rel=links)
    )
    with comparing.counting_read_rows(spark) as read_counts:
        layout_tables = write_layout(
            source_tables, BY_ID, str(tmp_path / "copy"), with_other_tables=False
        )
    # Each copy needs three scans: one to compute range boundaries, one to write the rows and one to read them back.
    assert sum(read_counts) == (2 * 3 + 1) * len(links)
    assert all(
        collect_row_multiset(layout_tables.links_of(side))
        == collect_row_multiset(source_tables.links)
        for side in DNS_STORE.sides
    )


def test_detects_corruption_limited_to_second_link_table_copy(
    spark, often_sighted, tmp_path, monkeypatch
):
    original_write = arranging._write_by_id

    def write_corrupted(key, group_rows, df, path):
        original_write(
            key, group_rows, df.filter("id != 7") if key == "exp_set_id" else df, path
        )

    monkeypatch.setattr(arranging, "_write_by_id", write_corrupted)
    with pytest.raises(IncompleteCopyError, match="in rrset_exp_rel_by_archive_id$"):
        write_layout(
            load_tables(spark, often_sighted),
            BY_ID,
            str(tmp_path),
            with_other_tables=False,
        )


def test_monthly_stats_use_aggregate_pushdown_and_match_full_scan(
    spark, sample_dir, arranged
):
    layout_dir = arranged(sample_dir, BY_MONTH)
    with comparing.recording_plans(type(spark.range(0))) as plans:
        result = JOBS["month_partitioned_store"](spark, layout_dir)
    assert len(plans) == 4 and all(
        plan.count("PushedAggregation: [COUNT(*)") == 3 for plan in plans
    )
    assert_rows(result, *expected_monthly_rows(sample_dir))


def test_monthly_stats_fall_back_to_scan_when_footers_lack_id_range(spark, store):
    expected = list(expected_monthly_rows(store))
    assert any(n_ids == 0 for _, _, _, _, n_ids, *_ in expected)
    assert_rows(JOBS["month_partitioned_store"](spark, store), *expected)


@pytest.mark.parametrize(
    ("span", "folders"),
    [
        (Period.month(date(2019, 7, 1)), "2019-07"),
        (Period.day(date(2019, 7, 31), "America/New_York"), "2019-0[78]"),
        (MonthOfYear(8), "....-08"),
        (MonthOfYear(1, "Australia/Adelaide"), "....-(12|01|02)"),
    ],
)
def test_time_filter_prunes_month_partitions(
    spark, sample_dir, arranged, span, folders
):
    layout_dir = arranged(sample_dir, BY_MONTH)
    pruned_df, full_scan_df = (
        load_tables(spark, data_dir).during(DNS_STORE.link, "seen", span)
        for data_dir in (layout_dir, sample_dir)
    )
    files = Path(get_latest_path(spark, layout_dir), DNS_STORE.link).glob("*/*.parquet")
    n_expected_files = sum(
        bool(re.match(f"seen_month={folders}", path.parent.name)) for path in files
    )
    assert sum_plan_metric(pruned_df, "FileScan", "numFiles") == n_expected_files
    assert collect_row_multiset(pruned_df) == collect_row_multiset(full_scan_df) != {}


@pytest.mark.parametrize(
    ("name", "settings", "folders"),
    [
        (
            "zone_average_band_check",
            {"period": Period.parse("2019-07-09/2019-07-20@Asia/Tokyo")},
            "/rrset/.*19-0[67]",
        ),
        (
            "link_population_check",
            {"period": Period.parse("2019-07-09/2019-08-20")},
            "_rel/.*=....-0[78]",
        ),
        (
            "monthly_audit_backtest",
            {"period": Period.parse("2019-07-09/2019-07-20")},
            "/rrset/.*=2019-0[4-7]",
        ),
        (
            "calendar_volume_check",
            {"period": Period.parse("2019-08-09/2019-08-20")},
            "rrset/.*=2019-0[5-8]",
        ),
        (
            "daily_intake_forecast",
            {"time_zone": "America/New_York"},
            "rrset/.*=2019-0[5-9]",
        ),
    ],
)
def test_report_prunes_month_partitions(
    spark, sample_dir, arranged, name, settings, folders
):
    layout_dir = arranged(sample_dir, BY_MONTH)
    pruned_df, full_scan_df = (
        JOBS[name](spark, data_dir, **settings).drop("predicted", "rmse")
        for data_dir in (layout_dir, sample_dir)
    )
    files = Path(get_latest_path(spark, layout_dir)).glob("*/*/*.parquet")
    n_files_read = sum(
        metrics["numFiles"]
        for node, metrics in collect_plan_metrics(pruned_df)
        if re.match("FileScan.*_month#", node)
    )
    assert n_files_read == sum(
        bool(re.search(folders, str(path.parent))) for path in files
    )
    assert collect_row_multiset(pruned_df) == collect_row_multiset(full_scan_df) != {}


def test_set_keyed_store_accounts_for_all_rows_without_shuffling_by_id(spark, data_dir):
    result = JOBS["set_keyed_store"](spark, data_dir)
    assert_rows(result, *expected_accounting_rows(data_dir))
    assert not [
        node
        for node, _ in collect_plan_metrics(result)
        if re.search(r"Exchange.*id#", node)
    ]


def test_new_session_checks_skewed_store_without_writing(spark, store, arranged):
    layout_dir = arranged(store, BY_SET, skew_threshold=20)
    files_before = set(Path(layout_dir).rglob("*"))
    assert_rows(
        JOBS["set_keyed_store"](spark.newSession(), layout_dir),
        *expected_accounting_rows(store),
    )
    assert set(Path(layout_dir).rglob("*")) == files_before
    assert not spark.catalog.listTables(pattern="tableaudit_*")


def test_skewed_set_is_split_across_files_outside_regular_buckets(
    spark, store, arranged
):
    tables = load_tables(spark, arranged(store, BY_SET, skew_threshold=20))
    [((hot_key,), n_rows)] = collect_row_multiset(tables.links, "set_id").most_common(1)
    skewed_df = tables.shares[layouts.CROWDED](DNS_STORE.link).filter(
        f"set_id = {hot_key}"
    )
    counts_by_file = collect_row_multiset(skewed_df, "_metadata.file_name")
    assert counts_by_file.total() == n_rows and len(counts_by_file) > 1


@pytest.mark.parametrize("name", PER_SET_JOBS)
def test_bucketed_layout_avoids_shuffle_by_set_id(
    spark, sample_dir, arranged, no_broadcasts, name
):
    result = JOBS[name](spark, arranged(sample_dir, BY_SET))
    shuffle_metrics = (
        metrics
        for node, metrics in collect_plan_metrics(result)
        if re.search(r"^Exchange.*\b(id|set_id|owner)#", node)
    )
    # Only the partial counts for null set ids (one per child table and file) are unbucketed and need a shuffle.
    assert sum(metrics["shuffleRecordsWritten"] for metrics in shuffle_metrics) <= (
        20 if name == "orphan_child_rows" else 0
    )
    assert_matches_sql(result, sample_dir, get_equivalent_sql(JOBS[name]))


@pytest.mark.parametrize("name", SIGHTING_JOBS)
def test_bucketed_layout_aggregates_sightings_before_shuffle(
    spark, often_sighted, arranged, name
):
    layout_dir = arranged(often_sighted, BY_SET)
    with comparing.counting_shuffled_rows(spark) as shuffle_counts:
        n_rows = len(JOBS[name](spark, layout_dir).collect())
    # Pre-aggregation leaves two rows per set or, for monthly reports, one row per bucket and month.
    assert 0 < max(shuffle_counts) <= max(2 * 20, 8 * n_rows)


@pytest.mark.parametrize("name", SIGHTING_JOBS)
def test_sighting_reports_include_all_rows_of_skewed_sets(spark, store, arranged, name):
    bucketed_df, unbucketed_df = (
        JOBS[name](spark, data_dir)
        for data_dir in (arranged(store, BY_SET, skew_threshold=20), store)
    )
    assert (
        collect_row_multiset(bucketed_df) == collect_row_multiset(unbucketed_df) != {}
    )
    if sql := get_equivalent_sql(JOBS[name]):
        assert_matches_sql(bucketed_df, store, sql)


def test_set_rows_fetch_returns_rows_for_sets_first_seen_on_one_day(spark, data_dir):
    expected = []
    for side, prefix, link_column in SIDES:
        day_ids_sql = f"SELECT id FROM {prefix}rrset WHERE first_seen BETWEEN {at('2019-07-16')} AND {at('2019-07-17') - 1}"
        set_ids = {id_ for (id_,) in sql_rows(data_dir, day_ids_sql)} | (
            {59_753} if side == "live" else set()
        )
        rows_by_set = group_rows_by_set(data_dir, prefix, link_column)
        expected += [(side, id_, *row) for id_ in set_ids for row in rows_by_set[id_]]
    assert_rows(JOBS["set_rows_fetch"](spark, data_dir), *expected)


def test_set_rows_fetch_deduplicates_ids_and_returns_orphan_rows(
    spark, store, arranged
):
    rows_by_set = group_rows_by_set(store, "exp_", "exp_set_id")
    orphan_id = next(
        id_
        for id_, rows in rows_by_set.items()
        if id_ and all(row[0] != "exp_rrset" for row in rows)
    )
    result = JOBS["set_rows_fetch"](
        spark,
        arranged(store, BY_ID, skew_threshold=20),
        archive_ids=[orphan_id, orphan_id, -5],
    )
    assert_rows(
        result, *(("archive", orphan_id, *row) for row in rows_by_set[orphan_id])
    )


@pytest.mark.parametrize(
    ("name", "settings"),
    [
        (
            "set_rows_fetch",
            {"live_ids": [*range(7, 20), 5_000], "archive_ids": [1_234]},
        ),
        ("set_probe", {"set_ids": [7, 5_000]}),
        ("recent_integrity_check", {}),
    ],
)
def test_lookups_on_id_sorted_layout_use_data_skipping(
    spark, sample_dir, arranged, name, settings
):
    pruned_df, full_scan_df = (
        JOBS[name](spark, data_dir, **settings)
        for data_dir in (arranged(sample_dir, BY_ID), sample_dir)
    )
    rows_read, full_scan_rows_read = (
        sum_plan_metric(df, "FileScan", "numOutputRows")
        for df in (pruned_df, full_scan_df)
    )
    assert rows_read < full_scan_rows_read / 10
    assert collect_row_multiset(pruned_df) == collect_row_multiset(full_scan_df) != {}


def test_point_lookups_on_sparse_ids_read_fewer_rows_than_range_scans(
    spark, sample_dir, tmp_path, monkeypatch
):
    layout_dir = str(tmp_path)
    ids = range(11, 6_000, 200)
    write_layout(
        load_tables(spark, sample_dir),
        BY_ID,
        layout_dir,
        with_other_tables=False,
        group_rows=2_000,
    )
    monkeypatch.setattr(keys, "SCATTER", 2_000 // arranging.PAGES_PER_ROW_GROUP)
    args_by_job = {
        "set_rows_fetch": (ids, ids),
        "set_probe": (ids,),
        "archive_link_join": (ids,),
    }
    point_lookup_dfs = [
        JOBS[name](spark, layout_dir, *args) for name, args in args_by_job.items()
    ]
    monkeypatch.setattr(keys, "MAX_SOUGHT_KEYS", 0)
    range_scan_dfs = [
        JOBS[name](spark, layout_dir, *args) for name, args in args_by_job.items()
    ]
    for results in zip(point_lookup_dfs, range_scan_dfs, strict=True):
        rows_read, range_scan_rows_read = (
            sum_plan_metric(df, "FileScan", "numOutputRows") for df in results
        )
        assert rows_read < range_scan_rows_read / 5
        assert (
            collect_row_multiset(results[0]) == collect_row_multiset(results[1]) != {}
        )


def test_id_sorted_layout_has_bloom_filter_or_dictionary_in_every_row_group(
    spark, sample_dir, arranged
):
    file_glob = (
        f"{get_latest_path(spark, arranged(sample_dir, BY_ID))}/payload/*.parquet"
    )
    sql = "SELECT bloom_filter_length, encodings FROM parquet_metadata(?) WHERE path_in_schema = 'set_id'"
    row_groups = duckdb.execute(
        f"{sql} AND stats_null_count < num_values", [file_glob]
    ).fetchall()
    assert sum(bool(length) for length, _ in row_groups) > 20
    assert all(length or "DICTIONARY" in encodings for length, encodings in row_groups)
