"""Run each monitor incrementally, restarting it at every step. Some steps fail mid-batch and are replayed."""

import os
import time
from datetime import timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tableaudit import DNS_STORE
from tableaudit.plans import monitors
from tableaudit.plans.defaults import AUDIT_TIME
from tableaudit.sources import versions
from tableaudit.sources.errors import SourceError
from tableaudit.sources.stores import ID_BLOCK_BITS
from tableaudit.sources.text import BYTE_ORDER_MARK
from tests.support.comparing import collect_by_key, collect_row_multiset
from tests.support.stores import DAY, NOW, SOURCES, at, make_ledger_rows, write_source


class MonitorHarness:
    """Test harness that runs a single monitor against an input directory."""

    def __init__(self, spark, base_dir, monitor_factory):
        self.inbox = base_dir / "inbox"
        self.numbers = count()
        self.monitor = lambda: monitor_factory(
            spark, str(self.inbox), str(base_dir / "out")
        )
        for source in SOURCES:
            (self.inbox / source).mkdir(parents=True)

    def deliver(self, **sources):
        for source, rows in sources.items():
            write_source(
                self.inbox / source / f"{next(self.numbers)}.parquet", source, rows
            )

    def step(self, **sources):
        """Write input rows, process all available data with a new monitor, and return its output table."""
        self.deliver(**sources)
        return self.monitor().catch_up()

    def failing_step(self, **sources):
        """Like ``step``, but the first attempt fails right after its first write, before checkpointing."""
        self.deliver(**sources)
        monitor = self.monitor()
        create_marker = versions.create_marker

        def create_marker_then_fail(spark, path):
            create_marker(spark, path)
            raise OSError("lost after the write")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost after"
        ):
            patch.setattr(versions, "create_marker", create_marker_then_fail)
            monitor.catch_up()
        return self.step()


@pytest.fixture
def feed(spark, tmp_path):
    return partial(MonitorHarness, spark, tmp_path)


def test_archive_inserts_increment_initial_count_exactly_once(feed, tmp_path):
    ledger_path = tmp_path / "ledger.parquet"
    write_source(
        ledger_path,
        "count_ledger",
        make_ledger_rows({"exp_rrset": 90}, {"exp_rrset": 40, "rrset": 7}),
    )
    harness = feed(
        partial(monitors.watch_archive_inserts, ledger_path=str(ledger_path))
    )
    assert collect_row_multiset(harness.step()) == {
        ("exp_rrset", 40, 40): 1,
        ("rrset", 7, 7): 1,
    }

    harness.step(exp_rrset=[dict(id=1), dict(id=2)])
    write_source(ledger_path, "count_ledger", make_ledger_rows({"exp_rrset": 1_000}))
    assert collect_row_multiset(harness.failing_step(exp_rrset=[dict(id=3)])) == {
        ("exp_rrset", 40, 43): 1,
        ("rrset", 7, 7): 1,
    }


def test_inserts_do_not_create_missing_counter(feed, tmp_path):
    write_source(
        tmp_path / "ledger.parquet", "count_ledger", make_ledger_rows({"rrset": 7})
    )
    harness = feed(
        partial(
            monitors.watch_archive_inserts, ledger_path=str(tmp_path / "ledger.parquet")
        )
    )
    assert collect_row_multiset(harness.step(exp_rrset=[dict(id=1)])) == {
        ("rrset", 7, 7): 1
    }


def test_counters_cover_exactly_the_monitored_tables(feed):
    harness = feed(monitors.watch_table_counts)
    harness.step(payload=[dict(table_name="ds", id=9), dict(table_name="zones", id=1)])
    result_df = harness.failing_step(
        payload=[dict(table_name="ds", id=2), dict(table_name="ds")]
    )
    expected = {**dict.fromkeys(DNS_STORE.tables, (0, 0, None)), "ds": (3, 2, 9)}
    assert (
        collect_by_key(result_df, "table_name", "n_inserts", "n_ids", "max_id")
        == expected
    )


def test_link_arriving_years_late_updates_its_daily_aggregate(feed):
    harness = feed(monitors.watch_daily_links)
    initial_df = harness.step(
        rrset_exp_rel=[
            dict(id=1, seen=at("2017-05-01")),
            dict(id=2, seen=NOW),
            dict(id=3),
        ]
    )
    assert collect_row_multiset(initial_df, "status") == {("FAIL",): 3}

    result_df = harness.failing_step(
        rrset_exp_rel=[dict(id=4, seen=at("2017-05-01 23:59"), exp_set_id=1)]
    )
    assert {str(row.day): row[1:] for row in result_df.collect()} == {
        "2017-05-01": (2, 1, "PASS"),
        "2019-08-31": (1, 0, "FAIL"),
        "None": (1, 0, "FAIL"),
    }


def test_daily_counts_use_time_zone_set_at_first_start(spark, feed, tmp_path):
    harness = feed(partial(monitors.watch_daily_links, time_zone="America/New_York"))
    harness.step(rrset_exp_rel=[dict(id=1, seen=at("2019-03-10 05:00"))])
    result_df = harness.step(
        rrset_exp_rel=[
            dict(id=2, seen=at("2019-03-11 03:59")),
            dict(id=3, seen=at("2019-03-11 04:00")),
        ]
    )
    assert {str(row.day): row.n_rows for row in result_df.collect()} == {
        "2019-03-10": 2,
        "2019-03-11": 1,
    }
    with pytest.raises(ValueError, match="has time_zone America/New_York"):
        monitors.watch_daily_links(spark, str(harness.inbox), str(tmp_path / "out"))


def test_running_monitor_processes_new_files_and_preserves_session_config(spark, feed):
    harness = feed(monitors.watch_zone_activity)
    settings_before = spark.conf.getAll
    monitor = harness.monitor()
    query = monitor.start(every="100 milliseconds")
    try:
        for source, first_seen in (("rrset", 5), ("exp_rrset", 2)):
            harness.deliver(
                **{source: [dict(id=1, first_seen=first_seen, last_seen=9)]}
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_row_multiset(monitor.read()) == {(None, 1, 1, 1, 2, 9): 1}
    assert spark.conf.getAll == settings_before


def test_finding_opens_on_missing_payload_and_closes_on_matching_payload(feed):
    harness = feed(monitors.watch_payloads)
    assert harness.step(payload=[dict(table_name="ds", set_id=1)]).isEmpty()

    findings_df = harness.step(
        rrset=[dict(id=id_, zone_id=5, rr_type=43) for id_ in (1, 2, 3)]
        + [dict(id=4, rr_type=1)]
    )
    assert collect_row_multiset(findings_df) == {(2, 5, "ds"): 1, (3, 5, "ds"): 1}

    late_payload = [
        dict(table_name="ds", set_id=2),
        dict(table_name="rr", set_id=3),
        dict(table_name="ds"),
    ]
    assert collect_row_multiset(harness.failing_step(payload=late_payload)) == {
        (3, 5, "ds"): 1
    }


def count_stored_rows(directory):
    return sum(
        pq.read_metadata(path).num_rows for path in directory.rglob("part-*.parquet")
    )


def test_set_arriving_with_its_payload_is_not_stored(feed, tmp_path):
    sets = [dict(id=id_, rr_type=43) for id_ in range(50)]
    feed(monitors.watch_payloads).step(
        rrset=sets, payload=[dict(table_name="ds", set_id=id_) for id_ in range(1, 50)]
    )
    assert count_stored_rows(tmp_path / "out") == 1


def test_small_batch_does_not_read_or_rewrite_unrelated_partitions(feed, tmp_path):
    other_block_start = 5 << ID_BLOCK_BITS
    out_dir = tmp_path / "out"
    harness = feed(monitors.watch_archive_links)
    pending_links = [
        dict(id=0, exp_set_id=id_, seen=5)
        for id_ in (2, 2, 3, other_block_start + 1, other_block_start + 2)
    ]
    harness.step(
        exp_rrset=[dict(id=1), dict(id=other_block_start)], rrset_exp_rel=pending_links
    )
    n_rows_before = count_stored_rows(out_dir)

    # Deliberately corrupt these files so that any batch reading them fails.
    unrelated_files = {
        path: path.read_bytes() for path in out_dir.glob("*/v*/block=5/part-*")
    }
    assert len(unrelated_files) == 2
    for path in unrelated_files:
        path.write_bytes(b"not a Parquet file")
    for batch in (
        dict(exp_rrset=[dict(id=2)]),
        dict(rrset_exp_rel=[dict(id=0, exp_set_id=1)]),
    ):
        harness.deliver(**batch)
        harness.monitor().start().awaitTermination()
    for path, content in unrelated_files.items():
        path.write_bytes(content)

    assert count_stored_rows(out_dir) == n_rows_before + 3
    assert collect_by_key(harness.monitor().read(), "id", "n_links") == {
        1: 1,
        2: 2,
        other_block_start: 0,
    }


def test_links_are_counted_once_regardless_of_arrival_order(feed, as_if_large):
    def make_links(*timestamps):
        return [dict(id=0, exp_set_id=1, seen=seen) for seen in timestamps]

    harness = feed(monitors.watch_archive_links)
    assert harness.step(
        rrset_exp_rel=[
            *make_links(*[10] * 50, None),
            dict(id=0, exp_set_id=99),
            dict(id=0),
        ]
    ).isEmpty()

    sets = [dict(id=1, first_seen=10, last_seen=20), dict(id=2)]
    same_batch_df = harness.failing_step(exp_rrset=sets, rrset_exp_rel=make_links(20))
    assert collect_row_multiset(same_batch_df) == {
        (1, 52, 0, "OK"): 1,
        (2, 0, 0, "UNLINKED"): 1,
    }

    next_batch_df = harness.step(
        exp_rrset=[dict(id=99)], rrset_exp_rel=make_links(9, 21)
    )
    assert collect_row_multiset(next_batch_df) == {
        (1, 54, 2, "OUT_OF_RANGE"): 1,
        (2, 0, 0, "UNLINKED"): 1,
        (99, 1, 0, "OK"): 1,
    }


def test_batch_of_sets_and_links_is_read_once(feed):
    harness = feed(monitors.watch_archive_links)
    links = [dict(id=id_, exp_set_id=id_ % 5, seen=id_) for id_ in range(20)]
    harness.deliver(exp_rrset=[dict(id=1), dict(id=2)], rrset_exp_rel=links)
    query = harness.monitor().start()
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 22


def test_counts_and_pending_links_are_aggregated_separately_from_cached_join(
    feed, monkeypatch
):
    plans = []

    def record_plan(table, changes_df, batch):
        plans.append(changes_df._jdf.queryExecution().optimizedPlan().toString())

    monkeypatch.setattr("tableaudit.sources.stores.KeyedTable.upsert", record_plan)
    links = [dict(id=id_, exp_set_id=id_, seen=5) for id_ in (1, 2)]
    feed(monitors.watch_archive_links).step(exp_rrset=[dict(id=1)], rrset_exp_rel=links)
    uncached_plans = [plan.partition("InMemoryRelation")[0] for plan in plans]
    assert [
        ("Aggregate" in fragment, "Join" in fragment) for fragment in uncached_plans
    ] == [(True, False)] * 2


def test_duplicate_sets_null_links_and_empty_files_follow_join_semantics(
    feed, tmp_path
):
    def make_links(exp_set_id, *timestamps):
        return [dict(id=0, exp_set_id=exp_set_id, seen=seen) for seen in timestamps]

    harness = feed(monitors.watch_archive_links)
    assert harness.step(
        exp_rrset=[],
        rrset_exp_rel=[*make_links(1, 5, 5, None, None), *make_links(None, 5)],
    ).isEmpty()
    assert count_stored_rows(tmp_path / "out") == 2

    sets = [dict(id=1, first_seen=10, last_seen=20)] * 2 + [dict(id=2, last_seen=20)]
    result_df = harness.step(
        exp_rrset=sets,
        rrset_exp_rel=[
            *make_links(1, 15),
            *make_links(2, 5, 25, None),
            *make_links(None, 5),
        ],
    )
    assert collect_row_multiset(result_df) == {
        (1, 10, 4, "OUT_OF_RANGE"): 1,
        (2, 3, 1, "OUT_OF_RANGE"): 1,
    }


def test_late_rows_split_and_remove_gaps(feed):
    def make_stat_rows(*days_ago):
        return [
            dict(table_name="key_stats", seen=NOW - days * DAY) for days in days_ago
        ]

    def collect_gaps_as_days_ago(df):
        gaps = collect_row_multiset(df, "silent_from", "silent_until", "ongoing")
        return {
            ((NOW - start) // DAY, (NOW - end) // DAY, ongoing)
            for start, end, ongoing in gaps
        }

    harness = feed(partial(monitors.watch_stats_silences, until=AUDIT_TIME))
    assert collect_gaps_as_days_ago(
        harness.step(stat_rows=make_stat_rows(10, 4, 2, -1))
    ) == {(10, 4, False), (4, 2, False), (2, 0, True)}
    assert collect_gaps_as_days_ago(
        harness.failing_step(stat_rows=make_stat_rows(7, 3, 1))
    ) == {(10, 7, False), (7, 4, False)}


def test_gap_is_reported_without_new_batch(feed):
    audit_times = [AUDIT_TIME]
    harness = feed(
        lambda *args: monitors.watch_stats_silences(*args, until=audit_times[-1])
    )
    assert harness.step(stat_rows=[dict(table_name="key_stats", seen=NOW)]).isEmpty()

    audit_times.append(AUDIT_TIME + timedelta(days=2))
    assert collect_row_multiset(harness.step()) == {
        ("key_stats", NOW, NOW + 2 * DAY, 2 * DAY, True): 1
    }


def test_ongoing_gap_end_defaults_to_current_time(feed):
    [gap] = (
        feed(monitors.watch_stats_silences)
        .step(stat_rows=[dict(table_name="key_stats", seen=NOW)])
        .collect()
    )
    assert gap.ongoing and gap.silent_until == pytest.approx(time.time(), abs=600)


def test_last_count_persists_across_restarts(feed):
    ledger = make_ledger_rows(
        *({"exp_ds": 2**60 + n, "rrset": n} for n in (5, 9, 8, 8, 2))
    )
    harness = feed(monitors.watch_ledger_losses)
    assert harness.step(count_ledger=ledger[:4]).isEmpty()
    harness.step(count_ledger=ledger[:3:-1])
    assert collect_by_key(harness.step(), "run_id", "table_name", "n_lost") == {
        3: ("exp_ds", 1),
        5: ("exp_ds", 6),
    }


def test_names_are_deduplicated_across_files_and_restarts_including_old_files(feed):
    harness = feed(monitors.watch_zone_lists)
    (harness.inbox / "first.txt").write_bytes(b"a.test.\na.test.\tx\n\n\ty\n")
    harness.step()
    (harness.inbox / "second.txt").write_bytes(b"a.test.\nA.test.\na.test.\r\n")
    os.utime(harness.inbox / "second.txt", (NOW, NOW))
    assert collect_by_key(harness.failing_step(), "name", "n_lines") == {
        "a.test.": 3,
        "A.test.": 1,
        "a.test.\r": 1,
    }


def test_leading_byte_order_mark_is_preserved_on_every_line(feed):
    harness = feed(monitors.watch_zone_lists)
    name = f"{BYTE_ORDER_MARK}a.test."
    (harness.inbox / "first 100%.txt").write_text(f"{name}\n{name}\n", encoding="utf-8")
    harness.step()
    (harness.inbox / "second[1].txt").write_text(f"b.test.\n{name}\n", encoding="utf-8")
    assert collect_by_key(harness.step(), "name", "n_lines") == {name: 3, "b.test.": 1}


def test_hidden_zone_list_file_raises_instead_of_being_skipped(feed):
    harness = feed(monitors.watch_zone_lists)
    (harness.inbox / "_tcp.txt").write_text("a.test.\n")
    with pytest.raises(SourceError, match="_tcp.txt"):
        harness.step()
