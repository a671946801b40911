"""Historical growth analysis across all runs in the ledger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.status import SKIPPED
from tableaudit.operators.checks import (
    check_row_loss,
    run_growth_checks,
    is_stats_stalled,
    compute_table_verdicts,
)
from tableaudit.operators.intervals import count_in_intervals
from tableaudit.operators.ledger import get_counts_with_previous, build_run_summary
from tableaudit.sources.workspace import materialize
from tableaudit.spec import DNS_STORE, AuditSpec


def _get_comparable_runs(ledger_df: DataFrame, spec: AuditSpec) -> DataFrame:
    """Return the summary of every run except the first."""
    return build_run_summary(ledger_df, spec).filter(
        F.col("previous_run_id").isNotNull()
    )


def find_row_losses(ledger_df: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Return each run and table that lost rows, and whether the loss caused the run to skip its integrity test."""
    losses_df = check_row_loss(_get_comparable_runs(ledger_df, spec), spec).filter(
        F.col("observed") < 0
    )
    blocks_integrity = (
        F.col("table_name").isin(*spec.set_tables).alias("blocks_integrity")
    )
    return losses_df.select(
        "run_id",
        "table_name",
        F.col("observed").alias("inserted"),
        "status",
        blocks_integrity,
    )


def replay_verdicts(ledger_df: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Recompute the growth check verdicts for every run except the first.

    A run missing a count for any table in ``spec.judged`` is an incomplete snapshot and is SKIPPED entirely.
    """
    summary_df = materialize(_get_comparable_runs(ledger_df, spec), "run-summary")
    verdicts_df = summary_df.join(
        compute_table_verdicts(run_growth_checks(summary_df, spec), spec),
        ["run_id", "table_name"],
    )
    is_complete = F.bool_and(F.col("inserted").isNotNull()).over(
        Window.partitionBy("run_id")
    )
    return verdicts_df.select(
        "run_id",
        "table_name",
        "inserted",
        F.when(is_complete, F.col("verdict")).otherwise(SKIPPED).alias("verdict"),
        F.when(is_complete, F.col("reason")).alias("reason"),
    )


def find_stall_episodes(ledger_df: DataFrame, spec: AuditSpec = DNS_STORE) -> DataFrame:
    """Find streaks of consecutive runs in which a stats table had zero net inserts while new sets arrived."""
    stats_df = _get_comparable_runs(ledger_df, spec).filter(
        F.col("table_name").isin(*spec.stats)
    )
    is_stalled = F.coalesce(is_stats_stalled(), F.lit(False))
    # Gaps and islands: runs in the same streak share the same running count of non-stalled runs.
    episode_id = F.count_if(~is_stalled).over(
        Window.partitionBy("table_name").orderBy("run_id")
    )
    return (
        stats_df.withColumn("episode", episode_id)
        .filter(is_stalled)
        .groupBy("table_name", "episode")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.count("*").alias("n_runs"),
            F.sum("root_inserted").alias("n_new_sets"),
            F.bool_or("is_latest").alias("ongoing"),
        )
        .drop("episode")
    )


def find_growth_outliers(
    ledger_df: DataFrame,
    spec: AuditSpec = DNS_STORE,
    history: int = 30,
    threshold: float = 6.0,
) -> DataFrame:
    """Find runs in which a table's row count delta is an outlier relative to its previous ``history`` deltas.

    The ``score`` is the deviation from their median divided by the median absolute deviation (floored at 1), so
    earlier outliers do not mask later ones. A delta is defined only when two consecutive runs both counted the table.
    """
    table_window = Window.partitionBy("table_name").orderBy("run_id")
    delta = (F.col("current_rows") - F.lag("current_rows").over(table_window)).alias(
        "delta"
    )
    is_consecutive = (
        F.lag("run_id").over(table_window) == F.col("previous_run_id")
    ).alias("successive")
    deltas_df = get_counts_with_previous(ledger_df, spec.tables).select(
        "run_id", "table_name", delta, is_consecutive
    )
    trailing_window = table_window.rowsBetween(-history, -1)
    deviations = F.transform(
        "earlier", lambda value: F.abs(value - F.col("median_delta"))
    )
    return (
        deltas_df.filter(F.col("successive") & F.col("delta").isNotNull())
        .withColumn("earlier", F.collect_list("delta").over(trailing_window))
        .withColumn("median_delta", F.percentile("delta", 0.5).over(trailing_window))
        .filter(F.size("earlier") == history)
        .withColumn("mad", _median(deviations, history))
        .withColumn(
            "score",
            (F.col("delta") - F.col("median_delta")) / F.greatest("mad", F.lit(1.0)),
        )
        .filter(F.abs("score") > threshold)
        .drop("earlier", "successive")
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    return (F.get(sorted_values, (size - 1) // 2) + F.get(sorted_values, size // 2)) / 2


def reconcile_inserts(
    ledger_df: DataFrame, sets_df: DataFrame, spec: AuditSpec = DNS_STORE
) -> DataFrame:
    """Compare each run's set inserts according to the ledger with the sets first seen since the previous run.

    Ledger counts are net, so a lost row and an insert cancel out; the sets' ``first_seen`` times expose this.
    Only runs that counted both set tables are included.
    """
    counts_df = get_counts_with_previous(
        ledger_df.filter(F.col("table_name").isin(*spec.set_tables)), spec.set_tables
    )
    run_window = Window.partitionBy("run_id")
    totals_df = counts_df.withColumns(
        {
            "total": F.sum("current_rows").over(run_window),
            "n_tables": F.count("current_rows").over(run_window),
        }
    )
    runs_df = totals_df.filter(
        (F.col("n_tables") == len(spec.set_tables))
        & (F.col("table_name") == spec.live.sets)
    )
    table_window = Window.partitionBy("table_name").orderBy("run_id")
    deltas_df = runs_df.select(
        "run_id",
        F.lag("ts").over(table_window).alias("from_ts"),
        F.col("ts").alias("to_ts"),
        (F.col("total") - F.lag("total").over(table_window)).alias("ledger_inserts"),
    )
    intervals_df = materialize(deltas_df.dropna(), "run-intervals")
    events = {"observed_inserts": sets_df.select("first_seen")}
    comparison_df = count_in_intervals(
        intervals_df, F.col("from_ts"), F.col("to_ts"), events
    )
    return comparison_df.withColumn(
        "difference", F.col("ledger_inserts") - F.col("observed_inserts")
    )
