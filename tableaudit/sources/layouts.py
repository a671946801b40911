"""Physical layouts for a store's sources. Each is plain Parquet optimized for a particular access pattern.

- ``by-month``: timestamped sources are partitioned by UTC month, so jobs read only the months they need.
- ``by-set``: sets, child rows and link rows are co-bucketed by set id, so they join without a shuffle.
- ``by-id``: the same sources are globally sorted by set id, so a lookup reads only a few pages of each.

The last two store the link table twice, keyed by each side's set id. A bucket is read by a single task, so ``by-set``
buckets only its *ordinary* ``share`` partition. Rows of *crowded* (skewed) sets, which would each fill a bucket, and
*unkeyed* rows, which have a null set id, go to separate unbucketed partitions that can be read in parallel.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableaudit.sources.filesystem import qualify_path, exists, list_names
from tableaudit.sources.stores import read_parquet
from tableaudit.spec import AuditSpec, Side

BY_MONTH = "by-month"
BY_SET = "by-set"
BY_ID = "by-id"
SHARE_COLUMN = "share"
ORDINARY = "ordinary"
CROWDED = "crowded"
UNKEYED = "unkeyed"
LAYOUT_LABEL_PATTERN = re.compile(rf"({BY_MONTH}|{BY_SET}|{BY_ID})(?:-(\d+))?")


class Layout(NamedTuple):
    """A layout name and optional bucket count, both encoded in a version's label."""

    name: str
    buckets: int | None = None

    @classmethod
    def of(cls, label: str) -> "Layout | None":
        """Parse a version label, returning None if it does not name a layout."""
        match = LAYOUT_LABEL_PATTERN.fullmatch(label)
        return match and cls(match[1], match[2] and int(match[2]))

    @property
    def label(self) -> str:
        """The label for a version in this layout."""
        return f"{self.name}-{self.buckets}" if self.buckets else self.name


def get_standard_bundles(spec: AuditSpec) -> dict[str, str]:
    """Map tables to their shared sources: one for each side's payload tables and one for the stats tables."""
    return {
        **dict.fromkeys(spec.live.payloads, "payload"),
        **dict.fromkeys(spec.archive.payloads, f"{spec.archive_prefix}payload"),
        **dict.fromkeys(spec.stats, "stat_rows"),
    }


def get_table_sources(spec: AuditSpec, tables: Sequence[str]) -> list[str]:
    """Return the distinct sources in a data directory that contain ``tables``."""
    return list(
        dict.fromkeys(get_standard_bundles(spec).get(table, table) for table in tables)
    )


def archive_links(spec: AuditSpec) -> str:
    """Return the name of the link table copy that is keyed by archive id."""
    return f"{spec.link}_by_archive_id"


def get_time_columns(spec: AuditSpec) -> dict[str, str]:
    """Map each ``by-month`` source to the time column that determines its month partition."""
    observation_sources = get_table_sources(spec, [spec.link, *spec.stats])
    return {
        **dict.fromkeys(spec.set_tables, "first_seen"),
        **dict.fromkeys(observation_sources, "seen"),
    }


def get_set_key_columns(spec: AuditSpec, *sides: Side) -> dict[str, str]:
    """Map each ``by-set`` or ``by-id`` source of the given sides to its set id column."""
    key_columns = {}
    for side in sides:
        key_columns |= {
            side.sets: "id",
            **dict.fromkeys(get_table_sources(spec, side.children), "set_id"),
        }
        key_columns[spec.link if side == spec.live else archive_links(spec)] = (
            spec.link_column(side)
        )
    return key_columns


def list_stored_shares(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """List the ``share`` partitions found under any of ``paths``, always including the ordinary one."""
    dir_names = {name for path in paths for name in list_names(spark, path)}
    return [
        ORDINARY,
        *(
            share
            for share in (CROWDED, UNKEYED)
            if f"{SHARE_COLUMN}={share}" in dir_names
        ),
    ]


def read_share(
    spark: SparkSession,
    schema: StructType,
    path: str,
    share: str,
    bucket_key: str,
    n_buckets: int,
) -> DataFrame:
    """Read one ``share`` partition of a ``by-set`` source. The ordinary one is read as bucketed by ``bucket_key``."""
    partition_path = f"{path}/{SHARE_COLUMN}={share}"
    if not exists(spark, partition_path):
        return read_parquet(spark, schema)
    if share != ORDINARY:
        return read_parquet(spark, schema, partition_path)
    location = re.sub(r"['\\]", r"\\\g<0>", qualify_path(spark, partition_path))
    with catalog_entry(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet"
            " OPTIONS (ignoreCorruptFiles false, ignoreMissingFiles false)"
            f" CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table)


@contextmanager
def catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files intact.

    Spark reads and writes bucketed data only through its catalog. Entries are temporary, so no metastore is needed.
    """
    name = f"tableaudit_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
