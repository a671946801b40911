"""Row count ledger: snapshot table counts and compute growth between consecutive runs.

The ledger gains one row per table per run, so it scales with the number of audits, not the size of the
store. Runs are ordered by ``run_id``. Duplicate entries for a run and table resolve to the highest ``id``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE, epoch_to_month
from tableaudit.functions.scalars import explode_literals
from tableaudit.periods import to_epoch_seconds
from tableaudit.spec import DNS_STORE, AuditSpec

IdAggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Run:
    """Ledger metadata for an audit run.

    Attributes:
        previous_run_id: The run to compare against; None for the first run.
        last_earlier_id: The highest ledger id from earlier runs, used as the offset for this run's ids.
        recorded: Tables whose counts were already written by a previous attempt of this run.
    """

    run_id: int
    previous_run_id: int | None
    last_earlier_id: int
    as_of: datetime
    recorded: frozenset[str] = frozenset()


def compute_snapshot_counts(
    ids: DataFrame, table_names: Sequence[str], **extra_aggregates: IdAggregate
) -> DataFrame:
    """Count the non-null ``id`` values of each table in ``table_names`` as ``n_rows``; 0 for an empty table.

    Any ``extra_aggregates`` over each table's ids are computed in the same scan.
    """
    return _aggregate_per_table(ids, table_names, n_rows=F.count, **extra_aggregates)


def get_max_ids(ids: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Return the highest ``id`` of each table in ``table_names`` as ``max_id``; null for an empty table."""
    return _aggregate_per_table(ids, table_names, max_id=F.max)


def _aggregate_per_table(
    ids: DataFrame, table_names: Sequence[str], **aggregates: IdAggregate
) -> DataFrame:
    def build_metrics_struct(table_name: str) -> Column:
        table_ids = F.when(F.col("table_name") == table_name, F.col("id"))
        metrics = (
            agg_func(table_ids).alias(alias) for alias, agg_func in aggregates.items()
        )
        return F.struct(F.lit(table_name).alias("table_name"), *metrics)

    # Without a GROUP BY, empty tables still produce a row, and the source can answer from its statistics.
    return ids.agg(
        F.array(*map(build_metrics_struct, table_names)).alias("figures")
    ).select(F.inline("figures"))


def get_next_run_id(ledger: DataFrame, as_of: datetime | None = None) -> int:
    """Return the highest run id plus one, or 1 if the ledger is empty.

    Ledger rows are timestamped with their audit time. If one matches ``as_of``, the audit is a retry
    and reuses that run id.
    """
    return ledger.coalesce(1).agg(_run_id_expr(as_of)).collect()[0][0]


def _run_id_expr(as_of: datetime | None, first_own_run: int = 0) -> Column:
    candidates = [F.max("run_id") + 1, F.lit(1)]
    if as_of is not None:
        is_same_audit = (F.col("ts") == to_epoch_seconds(as_of)) & (
            F.col("run_id") >= first_own_run
        )
        candidates.insert(0, F.max(F.when(is_same_audit, F.col("run_id"))))
    return F.coalesce(*candidates)


def previous_run_id(run_id: int) -> Column:
    """Return an aggregate expression for the highest run id below ``run_id``, allowing for gaps."""
    return F.max(F.when(F.col("run_id") < run_id, F.col("run_id")))


def locate_run(ledger: DataFrame, as_of: datetime, first_own_run: int = 0) -> Run:
    """Return the existing run with audit time ``as_of``, or a new run if there is none.

    Runs below ``first_own_run`` were imported from another ledger and are never resumed.
    """
    ledger = ledger.coalesce(1)
    [(run_id, max_null_count)] = ledger.agg(
        _run_id_expr(as_of, first_own_run),
        F.count("*") - F.least(*map(F.count, ledger.columns)),
    ).collect()
    if max_null_count:
        raise ValueError(
            "the ledger has rows with null values; is this the right table?"
        )
    [(prev_run_id, last_earlier_id, recorded_tables)] = ledger.agg(
        previous_run_id(run_id),
        F.max(F.when(F.col("run_id") < run_id, F.col("id"))),
        F.collect_set(F.when(F.col("run_id") == run_id, F.col("table_name"))),
    ).collect()
    return Run(
        run_id, prev_run_id, last_earlier_id or 0, as_of, frozenset(recorded_tables)
    )


def build_ledger_entries(
    counts: DataFrame, run: Run, spec: AuditSpec = DNS_STORE
) -> DataFrame:
    """Build the ledger rows for ``counts``. Ids derive from the audit order, so they are stable across retries."""
    return counts.select(
        (_audit_order(spec) + run.last_earlier_id).alias("id"),
        F.lit(run.run_id).cast("long").alias("run_id"),
        "table_name",
        F.lit(to_epoch_seconds(run.as_of)).cast("long").alias("ts"),
        "n_rows",
    )


def _audit_order(spec: AuditSpec) -> Column:
    return F.array_position(F.lit(list(spec.tables)), F.col("table_name"))


def get_ledger_history(ledger: DataFrame) -> DataFrame:
    """Return all ledger rows with decoded timestamps, flagged ``superseded`` if the same run recounted the table."""
    latest_id = F.max("id").over(Window.partitionBy("run_id", "table_name"))
    counted_at = F.timestamp_seconds("ts").alias("counted_at")
    superseded = (F.col("id") < latest_id).alias("superseded")
    return ledger.select("id", "run_id", "table_name", counted_at, "n_rows", superseded)


def get_counts_with_previous(
    ledger: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Return each table's row count per run, alongside its count from the previous run.

    Every run gets a row for each of ``table_names``; ``current_rows`` is null if the run did not count the table.
    ``previous_rows`` is 0 if the previous run did not count it, even if an older run did.
    """
    expected_entries = ledger.select(
        "run_id", explode_literals(table_names).alias("table_name")
    )
    entries = (
        ledger.unionByName(expected_entries, allowMissingColumns=True)
        .groupBy("run_id", "table_name")
        .agg(
            F.max_by("n_rows", "id").alias("current_rows"),
            F.max_by("ts", "id").alias("ts"),
            F.count("id").alias("n_entries"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    table_window = Window.partitionBy("table_name").orderBy("run_id")
    lagged = entries.withColumns(
        {
            "lagged_run_id": F.lag("run_id").over(table_window),
            "lagged_rows": F.lag("current_rows").over(table_window),
            "is_latest": F.lead("run_id").over(table_window).isNull(),
        }
    )
    # A table outside ``table_names`` can skip runs, so its lagged row may predate the previous run.
    prev_run_id = F.max("lagged_run_id").over(Window.partitionBy("run_id"))
    previous_rows = F.zeroifnull(
        F.when(F.col("lagged_run_id") == prev_run_id, F.col("lagged_rows"))
    )
    with_previous = lagged.withColumns(
        {"previous_run_id": prev_run_id, "previous_rows": previous_rows}
    )
    return with_previous.drop("lagged_run_id", "lagged_rows")


def compute_run_deltas(ledger: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Return ``get_counts_with_previous`` with the net row count change added as ``delta``."""
    return get_counts_with_previous(ledger, table_names).withColumn(
        "delta", F.col("current_rows") - F.col("previous_rows")
    )


def add_net_inserts(deltas: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Add ``inserted``: the table's delta, plus the archive table's delta for a live table, so archiving cancels out.

    The value is null if a required count is missing. Otherwise, it is always 0 for the gauge table.
    """
    table_name = F.col("table_name")
    delta = F.col("delta")
    run_window = Window.partitionBy("run_id")
    inserted = F.when(delta.isNull(), None).when(table_name == spec.gauge, 0)
    for live, archive in spec.twins.items():
        inserted = inserted.when(
            table_name == live,
            delta + F.max(F.when(table_name == archive, delta)).over(run_window),
        )
    return deltas.withColumn("inserted", inserted.otherwise(delta))


def build_run_summary(ledger: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Build one row per run and table with the metrics used by the growth rules.

    Each row has the table's counts, ``delta`` and ``inserted``, plus run-level columns: ``root_inserted``,
    and whether any live child table grew (``children_grew``) or changed at all (``children_moved``). These
    are null when they cannot be determined because of missing counts.
    """
    table_name = F.col("table_name")
    inserted = F.col("inserted")
    run_window = Window.partitionBy("run_id")

    def any_live_child(condition: Column) -> Column:
        child_matches = F.when(table_name.isin(*spec.live.children), condition)
        all_known = F.count(child_matches).over(run_window) == len(spec.live.children)
        return F.when(F.bool_or(child_matches).over(run_window), True).when(
            all_known, False
        )

    return add_net_inserts(compute_run_deltas(ledger, spec.tables), spec).select(
        "run_id",
        "previous_run_id",
        "is_latest",
        "table_name",
        "current_rows",
        "previous_rows",
        "delta",
        "inserted",
        F.max(F.when(table_name == spec.live.sets, inserted))
        .over(run_window)
        .alias("root_inserted"),
        any_live_child(inserted > 0).alias("children_grew"),
        any_live_child(inserted != 0).alias("children_moved"),
    )


def build_run_index(ledger: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Build one row per run with its previous run, start and end times, duplicate entry count and missing tables."""
    missing_table = F.when(
        F.col("n_entries") == 0, F.struct(_audit_order(spec), "table_name")
    )
    runs = get_counts_with_previous(ledger, spec.tables).groupBy(
        "run_id", "previous_run_id"
    )
    return runs.agg(
        F.min("first_ts").alias("started"),
        F.max("last_ts").alias("finished"),
        F.sum("n_entries").alias("n_entries"),
        (F.sum("n_entries") - F.count("current_rows")).alias("n_repeats"),
        F.array_join(
            F.sort_array(F.collect_list(missing_table))["table_name"], ","
        ).alias("missing_tables"),
        F.when(F.bool_and("is_latest"), F.col("run_id") + 1).alias("next_run_id"),
    )


def get_month_end_counts(
    ledger: DataFrame, table: str = DNS_STORE.gauge, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Return the last count written for ``table`` in each month, with its month-over-month ``change``.

    Months without a count are omitted, not forward-filled.
    """
    by_month = ledger.filter(F.col("table_name") == table).groupBy(
        "table_name", epoch_to_month("ts", time_zone).alias("month")
    )
    monthly_counts = by_month.agg(
        F.max_by("run_id", "id").alias("run_id"),
        F.max_by("n_rows", "id").alias("n_rows"),
    )
    table_window = Window.partitionBy("table_name").orderBy("month")
    is_consecutive_month = F.lag("month").over(table_window) == F.add_months(
        "month", -1
    )
    change = F.when(
        is_consecutive_month, F.col("n_rows") - F.lag("n_rows").over(table_window)
    )
    return monthly_counts.select("month", "run_id", "n_rows", change.alias("change"))


def get_latest_run_counts(ledger: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Return each requested table's ``n_entries``, with the ``next_run_id`` and ``previous_rows`` for the next audit."""
    per_table = (
        get_counts_with_previous(ledger, table_names)
        .groupBy("table_name")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            (F.max("run_id") + 1).alias("next_run_id"),
            F.max_by("current_rows", "run_id").alias("previous_rows"),
        )
    )
    requested = ledger.sparkSession.range(1).select(
        explode_literals(table_names).alias("table_name")
    )
    return requested.join(per_table, "table_name", "left").fillna(
        {"n_entries": 0, "next_run_id": 1, "previous_rows": 0}
    )
