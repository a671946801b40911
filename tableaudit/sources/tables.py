"""Access a store's tables by name, independent of their location and physical layout."""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cache, partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tableaudit.functions.epochs import month_column
from tableaudit.operators.filters import filter_period
from tableaudit.operators.keys import KeySet
from tableaudit.periods import Span
from tableaudit.sources import layouts, schemas
from tableaudit.sources.footers import cache_per_reader, guard_aggregate_pushdown
from tableaudit.sources.frames import tag_with_table_name, union_all
from tableaudit.sources.inbox import FILES_PER_BATCH, create_inbox_reader
from tableaudit.sources.layouts import get_standard_bundles
from tableaudit.sources.stores import read_parquet
from tableaudit.sources.versions import Version, get_latest_version
from tableaudit.spec import DNS_STORE, AuditSpec, Side

LEDGER = "count_ledger"
SUBMITTED_LINES = "hopper_lines"
# Name prefix for the copy of a set table that a previous import left in the data directory.
PREVIOUS_PREFIX = "prev_"


class TableStats(NamedTuple):
    """A table's non-null id count, maximum id and, if a filter was given, matching row count."""

    n_rows: int
    max_id: int | None
    n_matching: int | None = None


@dataclass(frozen=True)
class RowFilter:
    """A filter for rows that satisfy a condition and whose time ``column`` falls within ``span``.

    Attributes:
        condition_sql: The condition as a SQL template for a database, with column names in braces.
    """

    column: str
    span: Span
    condition: Column
    condition_sql: str

    def of(self, df: DataFrame) -> DataFrame:
        """Apply the filter to ``df``."""
        return filter_period(df, self.column, self.span).filter(self.condition)


@dataclass(frozen=True)
class Tables:
    """The tables of one store, as batch or streaming DataFrames.

    Attributes:
        open: Returns a source's DataFrame by name, e.g. ``spark.table`` or a dictionary lookup.
        spec: The monitored tables.
        bundles: Maps tables to the source they share, in which ``table_name`` is the discriminator
            column. Every other table is its own source.
        measure: Returns stats for a table name and optional filter, if the store can compute them natively.
        months: Maps month-partitioned sources to the time column that determines the partition.
        archive_links: The source containing the link table keyed by archive id, if any.
        shares: A reader for each ``share`` partition, if any. All rows of a set are in the same partition.
        is_sorted_by_set: Whether the set, child and link tables are globally sorted by set id.
        foreign: Paths of unbundled monitored tables whose Parquet files were written externally.
    """

    spark: SparkSession
    open: Callable[[str], DataFrame]
    spec: AuditSpec = DNS_STORE
    bundles: Mapping[str, str] = field(default_factory=dict)
    measure: Callable[[str, RowFilter | None], TableStats] | None = None
    months: Mapping[str, str] = field(default_factory=dict)
    archive_links: str | None = None
    shares: Mapping[str, Callable[[str], DataFrame]] = field(default_factory=dict)
    is_sorted_by_set: bool = False
    foreign: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.stacked([name]).drop("table_name")
            if name in self.bundles
            else self._source(name)
        )

    @property
    def live(self) -> DataFrame:
        """The live sets."""
        return self[self.spec.live.sets]

    @property
    def archive(self) -> DataFrame:
        """The archived sets."""
        return self[self.spec.archive.sets]

    @property
    def sets(self) -> DataFrame:
        """The union of live and archived sets, tagged with ``table_name``."""
        return self.stacked(self.spec.set_tables)

    @property
    def links(self) -> DataFrame:
        """The link table."""
        return self[self.spec.link]

    @property
    def stats(self) -> DataFrame:
        """The union of the stats tables, tagged with ``table_name``."""
        return self.stacked(self.spec.stats)

    @property
    def zones(self) -> DataFrame:
        """The monitored zones."""
        return self[self.spec.gauge]

    @property
    def ledger(self) -> DataFrame:
        """The row counts recorded by previous audits."""
        return self[LEDGER]

    def links_of(self, side: Side) -> DataFrame:
        """Return the copy of the link table best suited to joining with the sets of ``side``."""
        return (
            self[self.archive_links]
            if self.archive_links and side != self.spec.live
            else self.links
        )

    def set_ids(self, ids: DataFrame | Collection[int]) -> KeySet:
        """Build a layout-aware ``KeySet`` for filtering by set id, from a collection or single-column DataFrame."""
        return KeySet.of(self.spark, ids, self.is_sorted_by_set)

    def during(self, source: str, column: str, span: Span) -> DataFrame:
        """Return the rows of ``source`` whose time ``column`` is in ``span``, pruning month partitions if possible."""
        return filter_period(self.open(source), column, span).drop(
            *map(month_column, self.months.values())
        )

    def around(self, *spans: Span) -> "Tables":
        """Return a view of the store pruned to the month partitions that overlap any of ``spans``.

        Callers must still filter the rows. Sets are partitioned by ``first_seen``. Other layouts are unaffected.
        """

        def open_source(source: str) -> DataFrame:
            if source not in self.months:
                return self.open(source)
            partition_column = month_column(self.months[source])
            return self.open(source).filter(
                reduce(or_, (span.touches(partition_column) for span in spans))
            )

        return replace(self, open=open_source)

    def whole(self, source: str) -> DataFrame:
        """Return all rows of a data directory source, unioning its tables if this store keeps them separately."""
        table_names = [
            table
            for table, bundle in get_standard_bundles(self.spec).items()
            if bundle == source
        ]
        return (
            self[source]
            if self.bundles.keys() >= set(table_names)
            else self.stacked(table_names)
        )

    def by_source(self, names: Iterable[str]) -> dict[str, list[str]]:
        """Group table names by the source that contains them."""
        tables_by_source: dict[str, list[str]] = {}
        for name in names:
            tables_by_source.setdefault(self.bundles.get(name, name), []).append(name)
        return tables_by_source

    def stacked(self, names: Iterable[str], *columns: str) -> DataFrame:
        """Union tables, selecting ``table_name`` and ``columns`` (all by default) and scanning each source once."""
        dfs = []
        for source, table_names in self.by_source(names).items():
            df = self._source(source)
            if table_names == [source]:
                df = tag_with_table_name(df, source)
            else:
                df = df.filter(F.col("table_name").isin(table_names))
            dfs.append(df.select("table_name", *columns) if columns else df)
        return union_all(dfs)

    def per_side(self, build_df: Callable[[Side], DataFrame]) -> DataFrame:
        """Call ``build_df`` for each side and union the results, tagged with that side's set table name."""
        return union_all(
            tag_with_table_name(build_df(side), side.sets) for side in self.spec.sides
        )

    def share(self, name: str) -> "Tables":
        """Return a view of the store restricted to one ``share`` partition."""
        return replace(self, open=self.shares[name], shares={})

    def per_share(
        self, build_df: Callable[["Tables"], DataFrame], with_unkeyed: bool = False
    ) -> DataFrame:
        """Union the results of ``build_df`` for each ``share`` partition. It must process each set independently.

        If rows with a null set id have their own partition, it is excluded unless ``with_unkeyed`` is true.
        """
        partitions = [
            self.share(name)
            for name in self.shares
            if with_unkeyed or name != layouts.UNKEYED
        ]
        return union_all(map(build_df, partitions or [self]))

    def _source(self, name: str) -> DataFrame:
        return (
            self.open(name).drop(month_column(self.months[name]))
            if name in self.months
            else self.open(name)
        )


def declared_schemas(spec: AuditSpec = DNS_STORE) -> dict[str, StructType]:
    """Return the schema of every table and shared source in a store."""
    schema_by_name = {
        **dict.fromkeys(spec.set_tables, schemas.SETS_SCHEMA),
        **{PREVIOUS_PREFIX + table: schemas.SETS_SCHEMA for table in spec.set_tables},
        **dict.fromkeys(
            spec.live.children + spec.archive.children, schemas.CHILD_ROWS_SCHEMA
        ),
        **dict.fromkeys(spec.tracked, schemas.RUN_LOG),
        **dict.fromkeys(spec.stats, schemas.STATS_SCHEMA),
        **dict.fromkeys((spec.link, layouts.archive_links(spec)), schemas.LINKS_SCHEMA),
        spec.gauge: schemas.ZONES_SCHEMA,
        LEDGER: schemas.COUNT_LEDGER,
        SUBMITTED_LINES: schemas.SUBMITTED_LINES,
    }
    for table, source in get_standard_bundles(spec).items():
        schema_by_name[source] = StructType(
            [StructField("table_name", schemas.TEXT, False), *schema_by_name[table]]
        )
    return schema_by_name


def load_tables(
    spark: SparkSession,
    data_dir: str,
    spec: AuditSpec = DNS_STORE,
    locations: Mapping[str, str] | None = None,
    version: Version | None = None,
) -> Tables:
    """Lazily load the Parquet tables under ``data_dir`` with their declared schemas.

    The directory contains either ``<source>.parquet`` with the standard bundles, or versions, in which case the latest
    published one is used. Imports and verified copies have one directory per monitored table, while reorganized
    copies use one of the ``layouts``. ``locations`` overrides the paths of individual tables, and
    ``version`` selects a specific version, which may be unpublished.
    """
    locations = locations or {}
    schema_by_name = declared_schemas(spec)
    version = version or get_latest_version(spark, data_dir)
    layout = layouts.Layout.of(version.label) if version else None
    bundles = {} if version and not layout else get_standard_bundles(spec)
    versioned_names = (
        {*spec.tables, *bundles.values(), layouts.archive_links(spec)}
        if version
        else ()
    )
    time_columns = (
        layouts.get_time_columns(spec)
        if layout and layout.name == layouts.BY_MONTH
        else {}
    )
    external_paths = {
        **{
            name: f"{data_dir}/{name}.parquet"
            for name in schema_by_name
            if name not in versioned_names
        },
        **locations,
    }

    def open_source(name: str) -> DataFrame:
        if name in external_paths:
            return guard_aggregate_pushdown(
                read_parquet(spark, schema_by_name[name], external_paths[name])
            )
        partition_fields = (
            [StructField(month_column(time_columns[name]), DateType())]
            if name in time_columns
            else []
        )
        return read_parquet(
            spark,
            StructType([*schema_by_name[name], *partition_fields]),
            f"{version.path}/{name}",
        ).drop(layouts.SHARE_COLUMN)

    active_bundles = {name: bundles[name] for name in bundles.keys() - locations}
    external_tables = {
        name: external_paths[name]
        for name in spec.tables
        if name in external_paths and name not in active_bundles
    }
    tables = Tables(
        spark,
        cache_per_reader(spark, open_source),
        spec,
        active_bundles,
        months=time_columns,
        foreign=external_tables,
    )
    return (
        _with_set_layout(tables, version, layout)
        if layout and not time_columns
        else tables
    )


def _with_set_layout(
    tables: Tables, version: Version, layout: layouts.Layout
) -> Tables:
    """Return ``tables`` configured with the archive link table and, if bucketed, the ``share`` partition readers."""
    spark, spec = tables.spark, tables.spec
    tables = replace(
        tables,
        archive_links=layouts.archive_links(spec),
        is_sorted_by_set=layout.name == layouts.BY_ID,
    )
    if layout.name != layouts.BY_SET:
        return tables
    schema_by_name = declared_schemas(spec)
    key_columns = layouts.get_set_key_columns(spec, *spec.sides)

    @cache
    def open_share(share: str, name: str) -> DataFrame:
        return layouts.read_share(
            spark,
            schema_by_name[name],
            f"{version.path}/{name}",
            share,
            key_columns[name],
            layout.buckets,
        )

    stored_shares = layouts.list_stored_shares(
        spark, [f"{version.path}/{name}" for name in key_columns]
    )
    return replace(
        tables, shares={share: partial(open_share, share) for share in stored_shares}
    )


def stream_tables(
    spark: SparkSession,
    inbox: str,
    spec: AuditSpec = DNS_STORE,
    files_per_batch: int = FILES_PER_BATCH,
) -> Tables:
    """Return the tables as streams of the Parquet files arriving under ``inbox/<source>``."""
    schema_by_name = declared_schemas(spec)

    def open_source(name: str) -> DataFrame:
        return (
            create_inbox_reader(spark, files_per_batch)
            .schema(schema_by_name[name])
            .parquet(f"{inbox}/{name}")
        )

    return Tables(spark, open_source, spec, get_standard_bundles(spec))
