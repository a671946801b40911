"""Streaming alerts on row counts appended to the ledger."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tableaudit.sources.schemas import LONG, TEXT, table_schema
from tableaudit.sources.stores import AppendTable
from tableaudit.spec import DNS_STORE, AuditSpec
from tableaudit.streaming.monitor import SMALL_STATE_CONFIG, Monitor

ALERTS = table_schema(
    id=LONG, run_id=LONG, table_name=TEXT, n_rows=LONG, previous_rows=LONG, n_lost=LONG
)
LAST_COUNT = table_schema(n_rows=LONG)


def monitor_row_loss(
    ledger: DataFrame, path: str, spec: AuditSpec = DNS_STORE
) -> Monitor:
    """Write an alert whenever an append-only table's row count drops below its previous count.

    Batches must arrive in ledger id order. The state holds each table's latest count, and a batch contains
    one row per table and audit run. Spark's file sink commits each alert exactly once.
    """

    def detect_row_loss(
        _key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        counts = pd.concat(chunks).sort_values("id", ignore_index=True)
        (previous_count,) = state.get if state.exists else (counts["n_rows"].iloc[0],)
        state.update((int(counts["n_rows"].iloc[-1]),))
        counts["previous_rows"] = counts["n_rows"].shift(fill_value=previous_count)
        counts["n_lost"] = counts["previous_rows"] - counts["n_rows"]
        yield counts[counts["n_lost"] > 0]

    alerts = (
        ledger.where(F.col("table_name").isin(*spec.grow_only))
        .drop("ts")
        .groupBy("table_name")
        .applyInPandasWithState(
            detect_row_loss, ALERTS, LAST_COUNT, "append", GroupStateTimeout.NoTimeout
        )
    )
    table = AppendTable(ledger.sparkSession, f"{path}/alerts", ALERTS)
    writer = alerts.writeStream.format("parquet").option("path", table.path)
    return Monitor(ledger.sparkSession, writer, path, table.read, SMALL_STATE_CONFIG)
