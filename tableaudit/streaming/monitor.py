"""Start, stop and resume streaming queries that persist their results to a table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tableaudit.session import session_settings
from tableaudit.sources.filesystem import create_marker, exists, list_names
from tableaudit.sources.stores import KeyedTable

CHECKPOINT_DIR = "_progress"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# For queries with one state row per table or day, whose input is equally small or pre-aggregated map-side.
SMALL_STATE_CONFIG = {SHUFFLE_PARTITIONS_KEY: "1"}
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_large_state_config(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for large state (one row per set, zone or name), omitting any the session already sets.

    This state would not fit in executor heap memory. Every batch must open and commit one state store per
    partition, so a fixed-size cluster gets one partition per core.
    """
    settings = dict(ROCKSDB_STATE_CONFIG)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        settings[SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


@dataclass(frozen=True)
class Monitor:
    """An unstarted streaming query and its output table.

    The checkpoint is stored inside the table directory so the two cannot be accidentally separated. Recreating
    the same monitor with the same ``path`` resumes from that checkpoint.

    Attributes:
        read: Returns the table's current rows.
        settings: Session settings that apply to this query only.
    """

    spark: SparkSession
    writer: DataStreamWriter
    path: str
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with session_settings(self.spark, self.settings):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=f"{self.path}/{CHECKPOINT_DIR}"
            )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.start().awaitTermination()
        return self.read()


def pin_state_option(
    spark: SparkSession, path: str, name: str, value: str, default: str
) -> None:
    """Persist an option that the monitor state at ``path`` depends on, and raise if it later changes.

    A monitor with a checkpoint but no stored value is assumed to have used ``default``.
    """
    option_dir = f"{path}/_options/{name}"
    stored_values = [unquote(marker) for marker in list_names(spark, option_dir)]
    if not stored_values and not exists(spark, f"{path}/{CHECKPOINT_DIR}"):
        create_marker(spark, f"{option_dir}/{quote(value, safe='')}")
    elif value != (pinned_value := stored_values[0] if stored_values else default):
        raise ValueError(
            f"the monitor in {path} has {name} {pinned_value}; give it a new folder to use {value}"
        )


def build_upsert_monitor(
    totals: DataFrame,
    path: str,
    keys: Sequence[str],
    settings: Mapping[str, str],
    keep_if: str | None = None,
) -> Monitor:
    """Build a monitor that upserts a streaming aggregate into a ``KeyedTable``, writing only the changed keys.

    The rows are totals rather than increments, so replaying a batch after a failure is idempotent.
    """
    table = KeyedTable(
        totals.sparkSession, path, totals.schema.toNullable(), keys, keep_if
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return Monitor(totals.sparkSession, writer, path, table.read, settings)
