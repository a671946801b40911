"""Named jobs that check referential integrity across sets, child rows and link rows."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE
from tableaudit.functions.status import SKIPPED
from tableaudit.operators import backfill, imports, integrity, joins
from tableaudit.operators.checks import (
    run_integrity_checks,
    get_integrity_insert_counts,
)
from tableaudit.operators.components import find_ambiguous_link_groups
from tableaudit.operators.filters import get_latest_rows, lookup_keys, filter_by_keys
from tableaudit.operators.sampling import draw_until
from tableaudit.operators.skew import find_hot_keys_per_input
from tableaudit.periods import Period
from tableaudit.plans.audits.counting import Census, preview_run
from tableaudit.plans.audits.scope import Scope, judge_chosen_sets, set_outcomes
from tableaudit.plans.defaults import (
    AUDIT_MONTH,
    AUDIT_TIME,
    SAMPLE_DAY,
    SAMPLE_SET_ID,
    SEED,
)
from tableaudit.sources.frames import create_literal_df, union_all
from tableaudit.sources.schemas import FLAG, LONG, SETS_SCHEMA, TEXT, table_schema
from tableaudit.sources.stores import publish
from tableaudit.sources.tables import PREVIOUS_PREFIX, Tables, load_tables
from tableaudit.sources.workspace import new_scratch_path, materialize
from tableaudit.spec import Side

OUTCOMES_SCHEMA = table_schema(table_name=TEXT, id=LONG, outcome=TEXT, linked=FLAG)
NUM_LATEST_SETS_TO_PROBE = 100


def payload_integrity_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every live and archived set by whether it has a signature and the records its type requires."""

    def classify_partition(tables: Tables) -> DataFrame:
        return tables.per_side(
            lambda side: integrity.classify_sets(
                tables[side.sets], tables.stacked(side.children, "set_id"), side
            )
        )

    return (
        load_tables(spark, data_dir)
        .per_share(classify_partition)
        .select("table_name", "id", "rr_type", "outcome")
    )


def full_integrity_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payload, type and link findings for all sets, not just the new ones checked by the daily audit."""
    outcomes = set_outcomes(
        load_tables(spark, data_dir), Scope(), with_signatures=False
    )
    return run_integrity_checks(materialize(outcomes.drop("id"), "set-outcomes")).drop(
        "reason"
    )


def recent_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the payload and links of sets added or archived since the last audit run.

    If a set table lost rows, recent sets cannot be identified, so one SKIPPED row is returned per table.
    """
    tables = load_tables(spark, data_dir)
    table_stats = Census(tables)
    _, summary = preview_run(table_stats, tables.spec.set_tables, AUDIT_TIME)
    if (insert_counts := get_integrity_insert_counts(summary, tables.spec)) is None:
        return create_literal_df(
            spark,
            [(table, None, SKIPPED, None) for table in tables.spec.set_tables],
            OUTCOMES_SCHEMA,
        )
    return set_outcomes(tables, Scope(table_stats.recent_windows(insert_counts)))


def period_integrity_check(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_MONTH,
    zone_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Check the payload and links of sets first seen in ``period``, optionally filtered by ``zone_ids``.

    This requires neither the ledger nor contiguous ids, so it covers what the daily audit misses: sets that fell
    outside its window because of id gaps, and days on which its integrity check was skipped.
    """
    tables = load_tables(spark, data_dir)

    def check_sets(side: Side) -> DataFrame:
        sets = filter_by_keys(
            tables.during(side.sets, "first_seen", period), "zone_id", zone_ids
        )
        return judge_chosen_sets(tables, side, sets.select("id", "zone_id", "rr_type"))

    return tables.per_side(check_sets)


def sampled_integrity_check(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample recent sets from each set table until one has an outcome other than UNSIGNED, and return the samples.

    Link status is reported for the last sampled archived set. The result is empty if a set table lost rows.
    """
    candidates = recent_integrity_check(spark, data_dir).filter(
        F.col("outcome") != SKIPPED
    )
    stop_condition = F.col("outcome") != integrity.UNSIGNED
    samples = draw_until(
        materialize(candidates, "recent-sets"), ["table_name"], seed, stop_condition
    )
    linked = F.when(F.col("is_last"), F.col("linked")).alias("linked")
    return samples.select(
        "table_name", F.col("draw").cast("int"), "id", "outcome", linked
    )


def flag_sets_missing_payload(tables: Tables) -> DataFrame:
    """Return the live and archived sets whose type maps to a payload table, with a ``missing`` payload flag."""

    def flag_partition(partition: Tables) -> DataFrame:
        return partition.per_side(
            lambda side: integrity.mark_missing_payload(
                partition[side.sets], partition.stacked(side.payloads), side
            )
        )

    return tables.per_share(flag_partition)


def integrity_trend(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 30,
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Compute the missing-payload rate by first-seen date, to identify when integrity failures occurred."""
    return integrity.compute_daily_missing_rate(
        flag_sets_missing_payload(load_tables(spark, data_dir)),
        baseline_days,
        time_zone,
    )


def unlinked_archived_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all archived sets that are not referenced by any link row."""
    tables = load_tables(spark, data_dir)
    return tables.per_share(
        lambda partition: integrity.find_unlinked_sets(
            partition.archive, partition.links_of(partition.spec.archive)
        )
    )


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records and signatures with no parent set on the same side (live or archive)."""

    def find_orphans(partition: Tables) -> DataFrame:
        return union_all(
            integrity.find_orphan_rows(
                partition[side.sets], partition.stacked(side.children)
            )
            for side in partition.spec.sides
        )

    orphans = load_tables(spark, data_dir).per_share(find_orphans, with_unkeyed=True)
    return orphans.select("table_name", "set_id", "n_rows", "min_id")


def type_route_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record type's payload table, set count, and counts of correctly routed and misplaced records."""

    def count_routes(partition: Tables) -> DataFrame:
        return partition.per_side(
            lambda side: integrity.summarize_routes(
                partition[side.sets], partition.stacked(side.payloads), side
            )
        )

    grouped_counts = (
        load_tables(spark, data_dir)
        .per_share(count_routes)
        .groupBy("table_name", "rr_type", "routed_table")
    )
    return grouped_counts.agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_sets", "n_routed_rows", "n_misplaced_rows")
        )
    )


def archive_move_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live ids that were lost, remained live after archiving, were archived repeatedly or have no sightings."""
    tables = load_tables(spark, data_dir)
    return tables.per_share(
        lambda partition: integrity.reconcile_moves(
            partition.live, tables.archive, partition.links
        )
    )


def missed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live sets that appear stale because ``last_seen`` was not updated after a later sighting."""
    return load_tables(spark, data_dir).per_share(
        lambda partition: integrity.find_stale_sets(partition.live, partition.links)
    )


def link_tangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of linked live and archive ids that violate the expected one-to-one mapping."""
    return find_ambiguous_link_groups(load_tables(spark, data_dir).links)


def set_payload_join(
    spark: SparkSession, data_dir: str, set_ids: Sequence[int] | None = None
) -> DataFrame:
    """Join live and archived sets to records in their type's payload table, optionally filtered by ``set_ids``."""

    def join_partition(tables: Tables) -> DataFrame:
        sides = tables.spec.sides
        payloads = [tables.stacked(side.payloads) for side in sides]
        return union_all(
            joins.join_payload(tables[side.sets], payload, side, hot_keys)
            for side, payload, hot_keys in zip(
                sides,
                payloads,
                find_hot_keys_per_input(payloads, "set_id"),
                strict=True,
            )
        )

    joined_df = load_tables(spark, data_dir).per_share(
        lambda partition: join_partition(filter_by_set_ids(partition, set_ids))
    )
    return joined_df.select(
        "table_name", "set_id", "zone_id", "rr_type", "payload_id", "rdata"
    )


def signed_payload_join(
    spark: SparkSession, data_dir: str, set_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return every combination of record and signature for each set, optionally filtered by ``set_ids``."""

    def join_partition(tables: Tables) -> DataFrame:
        sides = tables.spec.sides
        children = [
            (tables.stacked(side.payloads, "id", "set_id"), tables[side.signatures])
            for side in sides
        ]
        hot_keys = iter(
            joins.find_hot_set_keys([df for child_dfs in children for df in child_dfs])
        )
        return union_all(
            joins.join_payload_and_signatures(
                tables[side.sets].select("id", "rr_type"),
                *child_dfs,
                side,
                (next(hot_keys), next(hot_keys)),
            )
            for side, child_dfs in zip(sides, children, strict=True)
        )

    joined_df = load_tables(spark, data_dir).per_share(
        lambda partition: join_partition(filter_by_set_ids(partition, set_ids))
    )
    return joined_df.select(
        "table_name", "set_id", "rr_type", "payload_id", "signature_id"
    )


def archive_link_join(
    spark: SparkSession, data_dir: str, set_ids: Sequence[int] | None = None
) -> DataFrame:
    """Join archived sets to their link rows (former live ids and sightings), optionally filtered by ``set_ids``."""

    def join_partition(tables: Tables) -> DataFrame:
        archive = tables.archive
        links = tables.links_of(tables.spec.archive)
        if set_ids is not None:
            id_filter = tables.set_ids(set_ids)
            archive = id_filter.select(archive, "id")
            links = id_filter.select(links, "exp_set_id")
        return joins.join_links(archive, links)

    joined_df = load_tables(spark, data_dir).per_share(join_partition)
    return joined_df.select(
        "link_id", "exp_set_id", "set_id", "seen", "zone_id", "rr_type"
    )


def set_lookup(
    spark: SparkSession,
    data_dir: str,
    day: date = SAMPLE_DAY,
    set_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Look up the types of live and archived sets by ``set_ids``, defaulting to the ids in ``day``'s link rows."""
    tables = load_tables(spark, data_dir)

    def lookup_sets(side: Side) -> DataFrame:
        lookup_ids = set_ids
        if lookup_ids is None:
            lookup_ids = tables.during(
                tables.spec.link, "seen", Period.day(day)
            ).select(tables.spec.link_column(side))
        return lookup_keys(tables[side.sets], tables.set_ids(lookup_ids)).select(
            "id", "found", "rr_type"
        )

    return tables.per_side(lookup_sets)


def set_probe(
    spark: SparkSession, data_dir: str, set_ids: Sequence[int] | None = None
) -> DataFrame:
    """Report each set id's existence, records, signatures and link rows on both the live and archive sides.

    ``set_ids`` defaults to a sample id plus each set table's lowest id and 100 highest ids.
    """
    tables = load_tables(spark, data_dir)
    set_ids = _get_edge_case_ids(tables) if set_ids is None else set_ids
    id_filter = tables.set_ids(set_ids)
    filtered_tables = filter_by_set_ids(tables, set_ids)

    def probe_side(side: Side) -> DataFrame:
        sets = lookup_keys(tables[side.sets], id_filter)
        sightings = id_filter.select(
            tables.links_of(side).select(tables.spec.link_column(side)).toDF("id"), "id"
        )
        return integrity.probe_sets(
            sets, filtered_tables.stacked(side.children, "set_id"), sightings, side
        )

    return tables.per_side(probe_side)


def snapshot_row_diff(
    spark: SparkSession,
    data_dir: str,
    earlier_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Diff two snapshots of the set tables and return each set that was added, changed, archived or lost.

    The previous snapshot is read from ``earlier_dir`` if given, otherwise from the ``prev_`` tables in
    ``data_dir``. Lost rows are written in full to ``out_dir``.
    """
    tables = load_tables(spark, data_dir)
    previous_tables = load_tables(spark, earlier_dir or data_dir)
    prefix = "" if earlier_dir else PREVIOUS_PREFIX
    differences = tables.per_side(
        lambda side: imports.diff_snapshots(
            previous_tables[prefix + side.sets], tables[side.sets]
        )
    )
    changes = imports.add_archive_successors(
        materialize(differences, "import-differences"), tables.links, tables.spec
    )
    lost_sets = changes.filter(F.col("change") == imports.LOST).select(
        "table_name", *SETS_SCHEMA.names
    )
    publish(lost_sets, out_dir or new_scratch_path(spark, "lost-sets"))
    return changes.select(
        "table_name",
        "id",
        "change",
        "exp_set_id",
        *SETS_SCHEMA.names[1:],
        "changed_columns",
    )


def link_archive_id_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill archive ids that can be inferred from a set's other sightings, and return all rows that lacked one.

    The full repaired link table is written to ``out_dir``. The source store is not modified.
    """
    tables = load_tables(spark, data_dir)
    id_pairs = tables.per_share(
        lambda partition: backfill.get_distinct_id_pairs(partition.links)
    )
    actions = materialize(
        backfill.plan_archive_id_backfill(tables.live, tables.archive, id_pairs),
        "archive-id-actions",
    )
    repaired_links, report = backfill.apply_backfill_actions(tables.links, actions)
    publish(repaired_links, out_dir or new_scratch_path(spark, "repaired-links"))
    return report


def filter_by_set_ids(tables: Tables, set_ids: Sequence[int] | None) -> Tables:
    """Filter live and archived sets and their child rows by ``set_ids``. Return ``tables`` unchanged if it is None."""
    if set_ids is None:
        return tables
    spec = tables.spec
    id_filter = tables.set_ids(set_ids)
    key_columns = dict.fromkeys(tables.by_source(spec.set_tables), "id")
    key_columns |= dict.fromkeys(
        tables.by_source(spec.live.children + spec.archive.children), "set_id"
    )

    def read_source(source: str) -> DataFrame:
        return (
            id_filter.select(tables.open(source), key_columns[source])
            if source in key_columns
            else tables.open(source)
        )

    return replace(tables, open=read_source)


def _get_edge_case_ids(tables: Tables) -> list[int]:
    id_dfs = [tables[name].select("id") for name in tables.spec.set_tables]
    boundary_ids = union_all(
        boundary_df
        for df in id_dfs
        for boundary_df in (
            df.orderBy("id").limit(1),
            get_latest_rows(df, NUM_LATEST_SETS_TO_PROBE),
        )
    )
    return [SAMPLE_SET_ID, *(row.id for row in boundary_ids.collect())]
