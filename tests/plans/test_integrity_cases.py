"""Tests for the integrity and data quality reports, using datasets small enough to verify by hand."""

from collections import Counter
from datetime import date

from tableaudit.plans.integrity import jobs
from tableaudit.plans.quality import jobs as quality
from tableaudit.sources.versions import get_latest_path
from tests.support.comparing import assert_rows, collect_row_multiset, sql_rows
from tests.support.stores import DAY, NOW, make_link_rows, make_set_rows, write_store


def make_child_rows(*rows):
    return [
        dict(zip(("id", "table_name", "set_id", "rdata"), row, strict=False))
        for row in rows
    ]


def test_integrity_trend_compares_each_day_with_previous_30_days(spark, tmp_path):
    store = write_store(
        tmp_path,
        rrset=make_set_rows(
            (1, 1, 43, 0, 0),
            (2, 1, 43, DAY - 1, 0),
            (3, 1, 1, 0, 0),
            (4, 1, 43, None, 0),
        ),
        exp_rrset=make_set_rows((1, 1, 43, 30 * DAY, 0), (2, 1, 2, 31 * DAY, 0)),
        payload=make_child_rows((1, "ds", 1), (1, "ds", 1), (2, "rr", 2)),
        exp_payload=make_child_rows((None, "exp_rr", 2)),
    )
    assert_rows(
        jobs.integrity_trend(spark, store),
        (date(1970, 1, 1), 2, 1, 0.5, None),
        (date(1970, 1, 31), 1, 1, 1.0, 0.5),
        (date(1970, 2, 1), 1, 0, 0.0, 1.0),
    )


def test_archive_link_join_returns_all_links_with_matching_archived_set(
    spark, tmp_path
):
    store = write_store(
        tmp_path,
        exp_rrset=make_set_rows((2**62, None, 43, 0, 0), (2, 5, 2, 0, 0)),
        rrset_exp_rel=make_link_rows(
            (1, None, None, 2**62),
            (2, None, None, 2**62),
            (3, 9, 2, None),
            (4, 9, 2, 2**62 + 1),
        ),
    )
    joined_df = jobs.archive_link_join(spark, store)
    assert_rows(
        joined_df, (1, 2**62, None, None, None, 43), (2, 2**62, None, None, None, 43)
    )


def test_missed_updates_requires_strictly_later_sighting(spark, tmp_path):
    store = write_store(
        tmp_path,
        rrset=make_set_rows(
            (1, 5, 2, 0, 10),
            (2, 5, 2, 0, 10),
            (3, None, 2, 0, None),
            (4, 5, 2, 0, None),
        ),
        rrset_exp_rel=make_link_rows(
            (1, 10, 1, None),
            (2, 11, 2, None),
            (3, 4, 2, None),
            (4, 7, 3, 1),
            (5, None, 4, None),
        ),
    )
    assert_rows(
        jobs.missed_updates(spark, store), (2, 5, 10, 11, 1), (3, None, None, 7, None)
    )


def test_set_probe_counts_live_and_archive_rows_per_id(spark, tmp_path):
    store = write_store(
        tmp_path,
        rrset=make_set_rows(
            (1, 5, 43, 0, 0), (2, 5, 2, 0, 0), (3, 5, None, 0, 0), (4, 5, 2, 0, 0)
        ),
        exp_rrset=make_set_rows((1, 5, 6, 0, 0)),
        payload=make_child_rows(
            (None, "ds", 1),
            (None, "ds", 1),
            (1, "rr", 1),
            (2, "ds", 2),
            (3, "rr", 3),
            (4, "RR", 2),
        ),
        exp_payload=make_child_rows((1, "exp_rr", 1), (2, "exp_ds", 2)),
        rrsig=[dict(set_id=1), dict(set_id=2)],
        rrset_exp_rel=make_link_rows((1, 0, 1, 2), (2, 0, 1, None), (3, 0, None, 2)),
    )
    assert_rows(
        jobs.set_probe(spark, store, [1, 2, 3, 3]),
        ("rrset", 1, 43, 2, 1, 1, 2, "SIGNED"),
        ("rrset", 2, 2, 0, 1, 1, 0, "MISSING_PAYLOAD"),
        ("rrset", 3, None, 0, 1, 0, 0, "UNMAPPED_TYPE"),
        ("exp_rrset", 1, 6, 1, 0, 0, 0, "UNSIGNED"),
        ("exp_rrset", 2, None, 0, 1, 0, 2, "NOT_FOUND"),
        ("exp_rrset", 3, None, 0, 0, 0, 0, "NOT_FOUND"),
    )


def test_set_probe_defaults_to_lowest_and_highest_ids_of_both_set_tables(
    spark, tmp_path
):
    store = write_store(
        tmp_path, rrset=[dict(id=id_) for id_ in range(1, 201)], exp_rrset=[dict(id=50)]
    )
    assert collect_row_multiset(jobs.set_probe(spark, store), "id") == {
        (id_,): 2 for id_ in (1, 50, *range(101, 201), 59_753)
    }


def test_snapshot_diff_marks_removed_sets_archived_if_matched_and_lost_otherwise(
    spark, tmp_path
):
    unchanged_live_row = (1, None, 2, 10, None)
    unchanged_archive_row = (10, 7, 2, 10, 20)
    previous_dir = write_store(
        tmp_path / "earlier",
        rrset=make_set_rows(
            unchanged_live_row,
            *(
                (id_, zone, 2, 10, 20)
                for id_, zone in {2: 5, 3: 6, 4: 6, 5: 7, 6: None}.items()
            ),
        ),
        exp_rrset=make_set_rows(unchanged_archive_row, (3, 6, 2, 10, 20)),
    )
    current_dir = write_store(
        tmp_path / "later",
        rrset=make_set_rows(
            unchanged_live_row, (2, None, 2, 10, 30), (7, None, None, None, None)
        ),
        exp_rrset=make_set_rows(
            unchanged_archive_row, (11, 6, 2, 10, 25), (12, None, 2, 10, 20)
        ),
        rrset_exp_rel=make_link_rows(
            (1, 0, 3, 12), (2, 0, 3, 12), (3, 0, 5, 10), (4, 0, 1, 11), (5, 0, 6, None)
        ),
    )
    assert_rows(
        jobs.snapshot_row_diff(
            spark, current_dir, previous_dir, str(tmp_path / "lost")
        ),
        ("rrset", 2, "CHANGED", None, 5, 2, 10, 20, "zone_id,last_seen"),
        ("rrset", 3, "ARCHIVED", 12, 6, 2, 10, 20, None),
        ("rrset", 4, "ARCHIVED", 11, 6, 2, 10, 20, None),
        ("rrset", 5, "LOST", None, 7, 2, 10, 20, None),
        ("rrset", 6, "LOST", None, None, 2, 10, 20, None),
        ("rrset", 7, "ADDED", None, None, None, None, None, None),
        ("exp_rrset", 3, "LOST", None, 6, 2, 10, 20, None),
        ("exp_rrset", 11, "ADDED", None, 6, 2, 10, 25, None),
        ("exp_rrset", 12, "ADDED", None, None, 2, 10, 20, None),
    )
    assert_rows(
        spark.read.parquet(get_latest_path(spark, str(tmp_path / "lost"))),
        ("rrset", 5, 7, 2, 10, 20),
        ("rrset", 6, None, 2, 10, 20),
        ("exp_rrset", 3, 6, 2, 10, 20),
    )


def test_snapshot_diff_reconciles_with_row_count_delta(spark, sample_dir):
    net_change = Counter()
    for (table, change), count in collect_row_multiset(
        jobs.snapshot_row_diff(spark, sample_dir), "table_name", "change"
    ).items():
        net_change[table] += {"ADDED": count, "CHANGED": 0}.get(change, -count)
    for table in ("rrset", "exp_rrset"):
        current_count, previous_count = (
            len(sql_rows(sample_dir, f"FROM {prefix}{table}"))
            for prefix in ("", "prev_")
        )
        assert net_change[table] == current_count - previous_count


def test_column_profile_measures_length_in_code_points_and_distinguishes_empty_from_null(
    spark, tmp_path
):
    signatures = [
        dict(id=-1, rdata=""),
        dict(id=2**63 - 1, rdata="\U0001f511é"),
        dict(id=-1),
        dict(rdata=""),
    ]
    profile_df = quality.table_column_profile(
        spark, write_store(tmp_path, rrsig=signatures)
    )
    assert_rows(
        profile_df.filter(
            "table_name = 'rrsig' OR (table_name = 'rrset' AND column_name = 'id')"
        ),
        ("rrsig", "id", 4, 1, 2, -1, 2**63 - 1),
        ("rrsig", "set_id", 4, 4, 0, None, None),
        ("rrsig", "rdata", 4, 1, 2, 0, 2),
        ("rrset", "id", 0, 0, 0, None, None),
    )


def test_duplicate_child_rows_match_on_table_set_and_null_safe_rdata(spark, tmp_path):
    payload = make_child_rows(
        *((id_, "rr", 1, "a") for id_ in (5, 5, 4, None)),
        *(
            (6, table, 1, rdata)
            for table, rdata in (("rr", "A"), ("rr", "a "), ("ds", "a"), ("rr", ""))
        ),
        *[(None, "rr", 1, None), (7, "rr", None, "b")] * 2,
    )
    duplicates_df = quality.repeated_child_rows(
        spark, write_store(tmp_path, payload=payload)
    )
    assert_rows(duplicates_df, ("rr", 1, "a", 4, 2, 4), ("rr", 1, None, 2, 0, None))


def test_duplicate_sets_match_on_known_zone_type_and_first_seen_within_table(
    spark, tmp_path
):
    missing_key_rows = [
        (id_, zone, 2, first_seen, 9)
        for id_, (zone, first_seen) in enumerate([(None, 1), (5, 0)] * 2, 10)
    ]
    live_rows = make_set_rows(
        (2, 5, 2, 1, None), (1, 5, 2, 1, 8), (3, 5, 2, 2, 9), *missing_key_rows
    )
    store = write_store(
        tmp_path, rrset=live_rows, exp_rrset=make_set_rows((7, 5, 2, 1, 9))
    )
    assert_rows(quality.repeated_sets(spark, store), ("rrset", 5, 2, 1, 2, 1, 8))


def test_duplicate_sightings_match_on_set_and_timestamp(spark, tmp_path):
    month_end = 31 * DAY - 1
    sightings = [
        (month_end, 1),
        (month_end, 1),
        (month_end, 1),
        (month_end, 2),
        (month_end + 1, 1),
        *[(month_end, None), (None, 1)] * 2,
    ]
    links = make_link_rows(
        *((id_, seen, set_id, None) for id_, (seen, set_id) in enumerate(sightings))
    )
    monthly_df = quality.repeated_sightings(
        spark, write_store(tmp_path, rrset_exp_rel=links)
    )
    assert_rows(
        monthly_df, (date(1970, 1, 1), 4, 2, 0.5), (date(1970, 2, 1), 1, 0, 0.0)
    )


def test_quarantine_lists_all_validation_errors_in_order(spark, tmp_path):
    store = write_store(
        tmp_path,
        zones=[dict(id=5)],
        rrset=make_set_rows(
            (1, 5, 2, 1, NOW),
            (2, None, None, None, None),
            (3, 6, 1, NOW + 1, 0),
            (4, 5, 52, NOW, NOW),
        ),
        exp_rrset=make_set_rows((1, 5, 48, None, NOW + 1), (2, 5, 6, 2, 1)),
    )
    assert_rows(
        quality.set_validation_quarantine(spark, store),
        ("rrset", 2, "NO_ZONE,UNMAPPED_TYPE,NULL_TIME"),
        ("rrset", 3, "UNKNOWN_ZONE,UNMAPPED_TYPE,ZERO_TIME,FUTURE_TIME,REVERSED_TIMES"),
        ("exp_rrset", 1, "NULL_TIME,FUTURE_TIME"),
        ("exp_rrset", 2, "REVERSED_TIMES"),
    )
