"""Copy the monitored tables using write-audit-publish, so that readers only see validated copies."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.concurrency import run_concurrently
from tableaudit.operators.comparison import (
    compute_bucket_digests,
    count_unmatched_rows,
    find_unmatched_rows,
)
from tableaudit.plans.transfers.database_import import staged_tables
from tableaudit.session import SMALL_DATA_CONF, session_settings
from tableaudit.sources.filesystem import list_names, rename
from tableaudit.sources.footers import aggregate_from_footers
from tableaudit.sources.frames import create_literal_df, tag_with_table_name, union_all
from tableaudit.sources.schemas import FLAG, LONG, TEXT, table_schema
from tableaudit.sources.tables import Tables, load_tables
from tableaudit.sources.versions import VersionedDirectory, get_latest_version
from tableaudit.spec import AuditSpec

log = logging.getLogger(__name__)

REPORT_SCHEMA = table_schema(
    table_name=TEXT,
    source_rows=LONG,
    copy_rows=LONG,
    n_missing=LONG,
    n_extra=LONG,
    published=FLAG,
    served_rows=LONG,
)


def validate_and_publish(
    candidate: Tables, source: Tables, out_dir: str, digests: DataFrame | None = None
) -> DataFrame:
    """Stage ``candidate`` under ``out_dir``, read it back, and publish it only if every table matches ``source``.

    A rejected or interrupted attempt leaves the published copy unchanged, and its files are kept for debugging.
    For each monitored table, the report has the ``count_unmatched_rows`` result, whether the attempt was ``published``,
    and ``served_rows``, the row count now visible in ``out_dir`` (null if nothing has ever been published).
    Attempts on an unchanged source can reuse ``digests`` from ``compute_source_digests`` to save one scan each.
    """
    spark, spec = source.spark, source.spec
    versioned_dir = VersionedDirectory(spark, out_dir)
    version = versioned_dir.start()
    # Allow one concurrent writer per table, so tasks writing a shared source do not have to sort by table.
    with session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(spec.tables))}
    ):
        run_concurrently(
            spark,
            partial(_stage_tables, candidate, version.path),
            candidate.by_source(spec.tables).values(),
        )

    staged = staged_tables(spark, version, spec)
    comparison_rows = count_unmatched_rows(
        _union_monitored_tables(source),
        _union_monitored_tables(staged),
        digests=digests,
    ).collect()
    if mismatched_tables := sorted(
        row.table_name for row in comparison_rows if row.n_missing or row.n_extra
    ):
        log.warning(
            "%s is not published, as it differs from its source in %s",
            version.path,
            ", ".join(mismatched_tables),
        )
    else:
        versioned_dir.publish(version)

    counts_by_table = {name: counts for name, *counts in comparison_rows}
    published_counts = (
        _count_published_rows(spark, out_dir, spec)
        if get_latest_version(spark, out_dir)
        else {}
    )
    report_rows = [
        (
            name,
            *counts_by_table.get(name, [0] * 4),
            not mismatched_tables,
            published_counts.get(name),
        )
        for name in spec.tables
    ]
    return create_literal_df(spark, report_rows, REPORT_SCHEMA)


def compute_source_digests(source: Tables) -> DataFrame:
    """Compute the bucket digests of all monitored tables."""
    return compute_bucket_digests(_union_monitored_tables(source))


def diff_stores(source: Tables, target: Tables) -> DataFrame:
    """Return the unmatched rows of all monitored tables, with nulls in columns that a row's table does not have.

    The stores may have different layouts. A changed row appears twice: the old version as missing, the new as extra.
    """
    return find_unmatched_rows(
        _union_monitored_tables(source), _union_monitored_tables(target)
    )


def _stage_tables(tables: Tables, path: str, names: Sequence[str]) -> None:
    """Write each table of one source to its own directory under ``path``, scanning the source once."""
    if len(names) == 1:
        tables[names[0]].write.parquet(f"{path}/{names[0]}")
        return
    partitioned_path = f"{path}/_{tables.bundles[names[0]]}"
    tables.stacked(names).write.partitionBy("table_name").parquet(partitioned_path)
    partition_dirs = {
        unquote(dir_name.partition("=")[2]): dir_name
        for dir_name in list_names(tables.spark, partitioned_path)
    }
    for name in names:
        if name in partition_dirs:
            rename(
                tables.spark,
                f"{partitioned_path}/{partition_dirs[name]}",
                f"{path}/{name}",
            )
        else:
            tables[name].limit(0).write.parquet(f"{path}/{name}")


def _count_published_rows(
    spark: SparkSession, out_dir: str, spec: AuditSpec
) -> dict[str, int]:
    """Return the row count of each published table in ``out_dir``, read from its Parquet footers."""

    def count_rows() -> DataFrame:
        published_tables = load_tables(spark, out_dir, spec)
        # Footer aggregation returns a null count for an empty table, so the column must be nullable.
        n_rows = F.nullif(F.count("*"), F.lit(0)).alias("n_rows")
        return union_all(
            tag_with_table_name(published_tables[name].agg(n_rows), name)
            for name in spec.tables
        )

    with session_settings(spark, SMALL_DATA_CONF):
        return {
            name: n_rows or 0
            for name, n_rows in aggregate_from_footers(spark, count_rows).collect()
        }


def _union_monitored_tables(tables: Tables) -> DataFrame:
    """Union the monitored tables, scanning each source once and filling missing columns with nulls."""
    source_dfs = map(tables.stacked, tables.by_source(tables.spec.tables).values())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
