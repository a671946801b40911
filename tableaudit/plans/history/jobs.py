"""Named jobs that report on the audit run history in the row count ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE
from tableaudit.operators import growth, ledger
from tableaudit.sources.tables import load_tables


def ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all recorded counts with readable timestamps, flagging those superseded within the same run."""
    return ledger.get_ledger_history(load_tables(spark, data_dir).ledger)


def ledger_run_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each audit run with its previous run and the tables it omitted or counted twice."""
    return ledger.build_run_index(load_tables(spark, data_dir).ledger)


def run_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and inserts per run and table, adjusting inserts for rows moved to the archive."""
    summary = ledger.build_run_summary(load_tables(spark, data_dir).ledger).filter(
        F.col("current_rows").isNotNull()
    )
    return summary.select(
        "run_id", "table_name", "current_rows", "previous_rows", "delta", "inserted"
    )


def row_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every run in which a table lost rows, and report whether the loss blocked the integrity check."""
    return growth.find_row_losses(load_tables(spark, data_dir).ledger)


def table_verdict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the growth rules over all runs to check that the root, child and link tables grew consistently."""
    return growth.replay_verdicts(load_tables(spark, data_dir).ledger)


def stats_stall_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive runs in which a stats table's row count was unchanged while new sets kept arriving."""
    return growth.find_stall_episodes(load_tables(spark, data_dir).ledger)


def run_growth_outliers(
    spark: SparkSession, data_dir: str, history: int = 30, threshold: float = 6.0
) -> DataFrame:
    """Flag runs with unusually high or low table growth, which rules that only check the delta's sign would miss."""
    return growth.find_growth_outliers(
        load_tables(spark, data_dir).ledger, history=history, threshold=threshold
    )


def monthly_zone_gauge(
    spark: SparkSession, data_dir: str, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Return each month's last recorded count of monitored zones and its month-over-month change."""
    month_end_counts = ledger.get_month_end_counts(
        load_tables(spark, data_dir).ledger, time_zone=time_zone
    )
    return month_end_counts.withColumnsRenamed(
        {"n_rows": "n_zones", "change": "zone_change"}
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's insert counts from the ledger with the sets first seen since the previous run."""
    tables = load_tables(spark, data_dir)
    return growth.reconcile_inserts(tables.ledger, tables.sets)
