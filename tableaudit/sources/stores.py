"""Parquet tables that persist job state between runs. Each table type supports idempotent writes."""

import re
import secrets
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tableaudit.sources.filesystem import exists, is_file, list_names
from tableaudit.sources.frames import create_literal_df
from tableaudit.sources.versions import Version, VersionedDirectory

ID_BLOCK_BITS = 22
ID_BLOCKS = 1024
BLOCK_DIR_PATTERN = re.compile(r"block=(\d+)")


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet with a declared schema, failing on corrupt or missing files regardless of session settings."""
    if not paths:
        return create_literal_df(spark, [], schema.toNullable())
    strict_reader = spark.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    return strict_reader.schema(schema).parquet(*paths)


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema`` and reorder its columns to match.

    Mismatched column names or types raise immediately. A null in a required column fails at execution time.
    """
    if dict(df.dtypes) != {
        field.name: field.dataType.simpleString() for field in schema
    }:
        raise ValueError(
            f"expected {schema.simpleString()}, got {df.schema.simpleString()}"
        )
    return df.select(*map(_require_not_null, schema))


def _require_not_null(field: StructField) -> Column:
    if field.nullable:
        return F.col(field.name)
    return F.coalesce(
        field.name, F.raise_error(f"{field.name} must not be null")
    ).alias(field.name)


class AppendTable:
    """An append-only table backed by a plain Parquet directory."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        if is_file(spark, path):
            raise ValueError(
                f"cannot append to the single file {path}; put it in a folder of that name"
            )
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows. A missing directory is treated as an empty table; an unreadable one is an error."""
        return read_parquet(
            self.spark, self.schema, *([self.path] if self.exists() else [])
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist."""
        # Output files are staged under the attempt id. With a fixed id, this write would also commit
        # files left behind by a killed job.
        write_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        enforce_schema(df, self.schema).write.options(**write_options).mode(
            "append"
        ).parquet(self.path)

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], stored_filter: Column | None = None
    ) -> None:
        """Append only the rows whose ``keys`` are not already stored, making retries idempotent.

        ``stored_filter`` restricts which stored rows can match, to avoid a full table scan.
        """
        stored_df = (
            self.read() if stored_filter is None else self.read().filter(stored_filter)
        )
        join_condition = [
            F.col(f"offered.{key}").eqNullSafe(F.col(f"stored.{key}")) for key in keys
        ]
        self.append(
            df.alias("offered").join(
                stored_df.alias("stored"), join_condition, "left_anti"
            )
        )


class SnapshotTable:
    """A table that is fully replaced on each write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.folder = VersionedDirectory(spark, path)

    def read(self) -> DataFrame:
        """Read the latest published snapshot, or return an empty DataFrame if there is none."""
        return read_parquet(
            self.spark,
            self.schema,
            *(version.path for version in self.folder.versions[-1:]),
        )

    def replace(self, df: DataFrame, batch: str = "") -> None:
        """Replace the table's contents with ``df``, unless ``batch`` has already been applied."""
        if batch and self.folder.has(batch):
            return
        with self.folder.publishing(batch) as version:
            enforce_schema(df, self.schema).write.parquet(version.path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new snapshot of the table at ``path`` and read it back."""
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


class IdRange(NamedTuple):
    """The ``id_block`` partitions and inclusive bounds that cover a set of ids."""

    blocks: Collection[int] = ()
    lowest: int = 0
    highest: int = 0


class KeyedTable:
    """A merge-on-read table with one row per key, whose write cost scales with the number of changed rows.

    Upserts write only the changed rows, and reads keep the latest row per key. The table is compacted after
    ``compact_every`` upserts to bound read cost.

    Args:
        keep_if: Optional boolean column. A key is deleted if this is false in its latest row (a tombstone).
        counter: If given, the only non-key column. Upserts add to it, and a key is deleted when it reaches 0.
        blocked_by: Optional id column among the keys. Rows are partitioned by its ``id_block`` and sorted by it, so
            reading an ``IdRange`` prunes partitions and skips pages within the remaining ones.
    """

    CHANGES, COMPACTED = "changes", "compacted"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        keep_if: str | None = None,
        compact_every: int = 32,
        counter: str | None = None,
        blocked_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.keep_if = keep_if
        self.compact_every = compact_every
        self.counter = counter
        self.blocked_by = blocked_by
        self.folder = VersionedDirectory(spark, path)

    def read(
        self, keys_df: DataFrame | None = None, id_range: IdRange | None = None
    ) -> DataFrame:
        """Read the current rows, optionally restricted to ``id_range`` and to the key values in ``keys_df``."""
        df = self._current_rows(keys_df, id_range)
        return df.drop(self.keep_if) if self.keep_if else df

    def upsert(self, changes_df: DataFrame, batch: str = "") -> None:
        """Upsert one row per key, unless ``batch`` has already been applied."""
        label = f"{self.CHANGES}-{batch}" if batch else self.CHANGES
        if not (batch and self.folder.has(label)):
            self._write(
                (
                    self._without_needless_removals(changes_df)
                    if self.keep_if
                    else changes_df
                ),
                label,
            )
        if len(self._current_versions()) > self.compact_every:
            self._write(self._current_rows(), self.COMPACTED)

    def _without_needless_removals(self, changes_df: DataFrame) -> DataFrame:
        stored_keys_df = self.read().select(F.struct(self.keys).alias("_stored_key"))
        joined_df = changes_df.join(
            stored_keys_df, F.struct(self.keys) == F.col("_stored_key"), "left"
        )
        return joined_df.filter(
            F.col(self.keep_if) | F.col("_stored_key").isNotNull()
        ).drop("_stored_key")

    def _current_rows(
        self, keys_df: DataFrame | None = None, id_range: IdRange | None = None
    ) -> DataFrame:
        stored_schema = StructType([*self.schema, StructField("_version", LongType())])
        versions = self._current_versions()
        paths = (
            path for version in versions for path in self._folders(version, id_range)
        )
        df = read_parquet(self.spark, stored_schema, *paths)
        if id_range is not None:
            df = df.filter(
                F.col(self.blocked_by).between(id_range.lowest, id_range.highest)
            )
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        if self.counter:
            df = (
                df.groupBy(self.keys)
                .agg(F.sum(self.counter).alias(self.counter))
                .filter(F.col(self.counter) != 0)
            )
        elif len(versions) > 1:
            version_window = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            df = df.withColumn("_age", F.row_number().over(version_window)).filter(
                F.col("_age") == 1
            )
        return (df.filter(self.keep_if) if self.keep_if else df).select(
            *self.schema.names
        )

    def _folders(self, version: Version, id_range: IdRange | None) -> list[str]:
        if not self.blocked_by:
            return [version.path]
        matches = filter(
            None, map(BLOCK_DIR_PATTERN.fullmatch, list_names(self.spark, version.path))
        )
        return [
            f"{version.path}/{match[0]}"
            for match in matches
            if id_range is None or int(match[1]) in id_range.blocks
        ]

    def _write(self, df: DataFrame, label: str) -> None:
        with self.folder.publishing(label) as version:
            versioned_df = enforce_schema(df, self.schema).withColumn(
                "_version", F.lit(version.number).cast("long")
            )
            if self.blocked_by:
                rebalanced_df = versioned_df.withColumn(
                    "block", id_block(self.blocked_by)
                ).hint("rebalance", "block")
                rebalanced_df.sortWithinPartitions(
                    "block", self.blocked_by
                ).write.partitionBy("block").parquet(version.path)
            else:
                versioned_df.write.parquet(version.path)

    def _current_versions(self) -> list[Version]:
        versions = self.folder.versions
        compacted_indices = [
            index
            for index, version in enumerate(versions)
            if version.label == self.COMPACTED
        ]
        return versions[max(compacted_indices, default=0) :]


def id_block(column: str) -> Column:
    """Map an id to one of ``ID_BLOCKS`` partitions. Nearby ids share one, so a batch of recent ids touches few."""
    return F.pmod(F.shiftright(column, ID_BLOCK_BITS), F.lit(ID_BLOCKS))
