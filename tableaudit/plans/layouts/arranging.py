"""Write a copy of a store in one of the layouts defined in ``sources.layouts``.

Each source is shuffled once. The copy is written as a new version of its directory and replaces the previous version
only after it is complete and validated against its source, so reruns do not create duplicate rows.
"""

from collections.abc import Callable, Collection, Mapping
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.concurrency import run_concurrently
from tableaudit.functions.epochs import month_column, epoch_to_month
from tableaudit.operators import skew
from tableaudit.operators.comparison import compute_table_digests
from tableaudit.operators.keys import is_in_ids
from tableaudit.sources import layouts
from tableaudit.sources.errors import IncompleteCopyError
from tableaudit.sources.filesystem import qualify_path
from tableaudit.sources.layouts import BY_ID, BY_MONTH, BY_SET, SHARE_COLUMN, Layout
from tableaudit.sources.tables import Tables, load_tables
from tableaudit.sources.versions import VersionedDirectory

ROWS_PER_BUCKET = 8_000_000
# Matches Spark's default bucket limit.
MAX_BUCKETS = 100_000
# A lookup reads at least one page of a row group, plus the row group's Bloom filter.
ROWS_PER_ROW_GROUP = 200_000
PAGES_PER_ROW_GROUP = 100

Writer = Callable[[DataFrame, str], None]


def write_layout(
    tables: Tables,
    layout: str,
    out_dir: str,
    with_other_tables: bool = True,
    buckets: int | None = None,
    group_rows: int = ROWS_PER_ROW_GROUP,
) -> Tables:
    """Write all rows of ``tables`` to ``out_dir`` in the given layout, then load and return the copy.

    Args:
        with_other_tables: Also copy monitored tables that the layout does not cover, so that any job can run.
        buckets: Number of buckets for ``by-set``. The default is based on the link table size and core count.
        group_rows: Number of rows per Parquet row group for ``by-id``.

    Raises:
        IncompleteCopyError: The rows read back from the copy differ from the source. Readers keep the previous version.
    """
    spec, sort_keys = tables.spec, {}
    if layout == BY_MONTH:
        writers = {
            source: partial(_write_by_month, time_column)
            for source, time_column in layouts.get_time_columns(spec).items()
        }
    elif layout == BY_ID:
        sort_keys = layouts.get_set_key_columns(spec, *spec.sides)
        writers = {
            source: partial(_write_by_id, key, group_rows)
            for source, key in sort_keys.items()
        }
    elif layout == BY_SET:
        buckets, writers = _build_bucket_writers(tables, buckets)
    else:
        raise ValueError(
            f"the layout must be {BY_MONTH}, {BY_SET} or {BY_ID}, not {layout!r}"
        )
    if with_other_tables:
        writers = (
            dict.fromkeys(
                layouts.get_table_sources(spec, spec.tables), _write_unpartitioned
            )
            | writers
        )

    label = Layout(layout, buckets if layout == BY_SET else None).label
    with VersionedDirectory(tables.spark, out_dir).publishing(label) as version:

        def write_source(source: str) -> None:
            writers[source](_rows(tables, source), f"{version.path}/{source}")

        # Parquet writers in one JVM share dictionary settings, so only those with matching settings can run concurrently.
        for key in dict.fromkeys(map(sort_keys.get, writers)):
            run_concurrently(
                tables.spark,
                write_source,
                [source for source in writers if sort_keys.get(source) == key],
            )
        copied_tables = load_tables(tables.spark, out_dir, spec, version=version)
        _validate_copy(tables, copied_tables, writers)
    return copied_tables


def _validate_copy(
    tables: Tables, copied_tables: Tables, sources: Collection[str]
) -> None:
    """Raise ``IncompleteCopyError`` if any copied table's digest differs from its source's.

    The source is rescanned because metrics observed before a shuffle would double-count retried tasks.
    """
    # Scan the link table once to validate both of its copies.
    archive_links = layouts.archive_links(tables.spec)
    origins = {
        source: tables.spec.link if source == archive_links else source
        for source in sources
    }
    expected_digests = compute_table_digests(
        {origin: _rows(tables, origin) for origin in origins.values()}
    )
    actual_digests = compute_table_digests(
        {source: copied_tables[source] for source in sources}
    )
    if mismatched_sources := [
        source
        for source in sources
        if expected_digests.get(origins[source]) != actual_digests.get(source)
    ]:
        raise IncompleteCopyError(
            f"the arranged copy differs from its source in {', '.join(mismatched_sources)}"
        )


def _rows(tables: Tables, source: str) -> DataFrame:
    return (
        tables.links
        if source == layouts.archive_links(tables.spec)
        else tables.whole(source)
    )


def _write_unpartitioned(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _write_by_month(time: str, rows: DataFrame, path: str) -> None:
    """Write rows partitioned by month and sorted by time.

    Rebalancing splits large months across tasks. Sorting enables data skipping for jobs that read only a few days.
    """
    month = month_column(time)
    rebalanced_df = rows.withColumn(month, epoch_to_month(time)).hint(
        "rebalance", month
    )
    rebalanced_df.sortWithinPartitions(month, time).write.partitionBy(month).parquet(
        path
    )


def _write_by_id(key: str, group_rows: int, rows: DataFrame, path: str) -> None:
    """Write rows sorted by ``key``, range-partitioning on the key and a salt to spread hot keys across files."""
    salted_df = (
        rows.withColumn("_salt", _deterministic_salt())
        .repartitionByRange(key, "_salt")
        .drop("_salt")
    )
    options = {
        "parquet.block.row.count.limit": group_rows,
        "parquet.page.row.count.limit": ceil(group_rows / PAGES_PER_ROW_GROUP),
        # Parquet omits the Bloom filter if all keys are dictionary-encoded, and the dictionary is far larger to read.
        f"parquet.enable.dictionary#{key}": False,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": group_rows,
    }
    salted_df.sortWithinPartitions(key).write.options(**options).parquet(path)


def _build_bucket_writers(
    tables: Tables, buckets: int | None
) -> tuple[int, Mapping[str, Writer]]:
    """Return the bucket count and a writer for each source.

    A set id that is a hot key in one source is treated as hot in all sources on the same side.
    """
    n_links = tables.links.count()
    cores = tables.spark.sparkContext.defaultParallelism
    buckets = buckets or min(MAX_BUCKETS, max(cores, ceil(n_links / ROWS_PER_BUCKET)))
    writers = {}
    for side in tables.spec.sides:
        key_columns = layouts.get_set_key_columns(tables.spec, side)
        id_dfs = [
            _rows(tables, source).select(key).toDF("id")
            for source, key in key_columns.items()
            if source != side.sets
        ]
        hot_keys_per_source = skew.find_hot_keys_per_input(
            id_dfs, "id", max(skew.ROWS_PER_SLICE, n_links // buckets)
        )
        hot_keys = {
            id_: max(slice_counts.get(id_, 1) for slice_counts in hot_keys_per_source)
            for source_hot_keys in hot_keys_per_source
            for id_ in source_hot_keys
        }
        writers |= {
            source: partial(_write_by_set, key, buckets, hot_keys)
            for source, key in key_columns.items()
        }
    return buckets, writers


def _write_by_set(
    key: str, buckets: int, hot: skew.HotKeys, rows: DataFrame, path: str
) -> None:
    """Write rows bucketed by ``key``.

    Non-skewed rows go to their bucket's task, producing one file per bucket. Hot keys are salted across adjacent tasks.
    """
    key_category = F.when(F.col(key).isNull(), layouts.UNKEYED).when(
        is_in_ids(key, hot.keys() - {None}), layouts.CROWDED
    )
    partition_id = F.pmod(F.hash(key), F.lit(buckets)) + F.pmod(
        _deterministic_salt(), skew.get_slice_count(key, hot)
    )
    tagged_df = rows.withColumns(
        {
            SHARE_COLUMN: key_category.otherwise(layouts.ORDINARY),
            "_task": partition_id % buckets,
        }
    )
    repartitioned_df = tagged_df.repartitionById(buckets, "_task")
    writer = (
        repartitioned_df.drop("_task")
        .write.partitionBy(SHARE_COLUMN)
        .bucketBy(buckets, key)
        .sortBy(key)
    )
    with layouts.catalog_entry(rows.sparkSession) as table:
        writer.saveAsTable(table, "parquet", path=qualify_path(rows.sparkSession, path))


def _deterministic_salt() -> Column:
    """Return a salt that varies across the rows of a set and is stable across task retries."""
    return F.hash("id", F.spark_partition_id())
