"""Compute counts, minima and maxima from Parquet footers without scanning rows.

Spark's V2 Parquet reader pushes these aggregates down to file statistics when the query filters and groups only by
partition columns. Tables opened inside ``enable_aggregate_pushdown`` use that reader; other queries on them run as
regular scans. The query fails if a footer is missing a statistic, as happens for an all-null column.
"""

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.session import session_settings
from tableaudit.sources.errors import READ_ERRORS, get_error_summary
from tableaudit.sources.filesystem import read_parquet_schemas
from tableaudit.sources.frames import create_literal_df
from tableaudit.sources.schemas import LONG, table_schema
from tableaudit.sources.stores import read_parquet

log = logging.getLogger(__name__)

V1_SOURCE_LIST_KEY = "spark.sql.sources.useV1SourceList"
MAX_INSPECTED_FILES = 1_000
MAX_TASKS = 10_000_000


def enable_aggregate_pushdown(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables aggregate pushdown for Parquet tables opened inside it."""
    v1_sources = (
        name
        for name in spark.conf.get(V1_SOURCE_LIST_KEY).split(",")
        if name.strip().lower() != "parquet"
    )
    return session_settings(
        spark,
        {
            V1_SOURCE_LIST_KEY: ",".join(v1_sources),
            "spark.sql.parquet.aggregatePushdown": "true",
        },
    )


def aggregate_from_footers(
    spark: SparkSession, figures: Callable[[], DataFrame]
) -> DataFrame:
    """Evaluate ``figures`` with aggregate pushdown, falling back to a scan on a read error.

    ``figures`` must open its own tables and return a result small enough to collect.
    """

    def evaluate() -> DataFrame:
        result_df = figures()
        return create_literal_df(spark, result_df.collect(), result_df.schema)

    try:
        with enable_aggregate_pushdown(spark):
            return evaluate()
    except READ_ERRORS as error:
        log.info("scanning, as the footers do not serve: %s", get_error_summary(error))
        return evaluate()


def guard_aggregate_pushdown(df: DataFrame) -> DataFrame:
    """Block aggregate pushdown on a plain scan of externally written files unless all match the declared schema.

    Spark looks up column statistics by position rather than by name, so a file whose columns differ from the declared
    schema would silently give wrong results. Pushdown is also blocked for tables with too many files to inspect;
    use ``get_verified_id_stats`` to count those.
    """
    spark = df.sparkSession
    if "parquet" in spark.conf.get(V1_SOURCE_LIST_KEY).lower():
        return df
    files = [unquote(uri) for uri in df.inputFiles()]
    if len(files) <= MAX_INSPECTED_FILES and set(
        read_parquet_schemas(spark, files)
    ) <= {df.schema.simpleString()}:
        return df
    return block_aggregate_pushdown(df)


def has_too_many_files(df: DataFrame) -> bool:
    """Return whether ``df`` has too many input files for ``guard_aggregate_pushdown`` to inspect."""
    return len(df.inputFiles()) > MAX_INSPECTED_FILES


def get_verified_id_stats(spark: SparkSession, path: str) -> tuple[int, int | None]:
    """Return the non-null id count and the maximum id, regardless of file count or per-file column order.

    Inside ``enable_aggregate_pushdown``, the footers provide the row count, which is column-independent, and a
    candidate maximum. A filter, which resolves columns by name, then selects ids that are null or at least the
    candidate. Executors skip row groups with neither, and a full id scan is needed only if the candidate was too high.
    """
    ids_df = read_parquet(spark, table_schema(id=LONG), path)
    id_col = F.col("id")
    n_rows, candidate_max = ids_df.agg(F.count("*"), F.max(id_col)).first()
    n_null, max_id = (
        ids_df.filter(id_col.isNull() | (id_col >= candidate_max))
        .agg(F.count_if(id_col.isNull()), F.max(id_col))
        .first()
    )
    if max_id is None and n_null < n_rows:
        [max_id] = block_aggregate_pushdown(ids_df).agg(F.max(id_col)).first()
    return n_rows - n_null, max_id


def block_aggregate_pushdown(df: DataFrame) -> DataFrame:
    """Add a plan node that blocks aggregate pushdown but still allows predicate pushdown and column pruning."""
    return df.coalesce(MAX_TASKS)


def cache_per_reader(
    spark: SparkSession, open_source: Callable[[str], DataFrame]
) -> Callable[[str], DataFrame]:
    """Memoize ``open_source`` to list a source's files once inside ``enable_aggregate_pushdown`` and once outside."""
    cached_open = cache(lambda name, _v1_sources: open_source(name))
    return lambda name: cached_open(name, spark.conf.get(V1_SOURCE_LIST_KEY))
