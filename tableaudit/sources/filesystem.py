"""File system operations that the DataFrame API lacks, for any storage the session is configured to use."""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

MAX_CONCURRENT_FILES = 16


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``. The catalog would resolve a relative path against its warehouse."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Storage errors are raised, not treated as a missing path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the entries directly under ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that readers treat it literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def list_hidden_paths(spark: SparkSession, path: str) -> list[str]:
    """Recursively list non-empty files and directories at ``path`` whose names start with ``_`` or ``.``."""
    fs, _ = resolve_hadoop_path(spark, path)

    def glob_statuses(pattern: str) -> list:
        return fs.globStatus(resolve_hadoop_path(spark, pattern)[1]) or []

    hidden_statuses, level_glob = [], escape_glob(path.rstrip("/"))
    if is_file(spark, path):
        hidden_statuses += (
            glob_statuses(level_glob)
            if path.rpartition("/")[2].startswith(("_", "."))
            else []
        )
    while len(glob_statuses(f"{level_glob}/*")):
        hidden_statuses += glob_statuses(f"{level_glob}/[_.]*")
        level_glob += "/*"
    hidden_paths = (
        status.getPath()
        for status in hidden_statuses
        if not status.getPath().getName().endswith(".crc")
    )
    return sorted(
        hadoop_path.toString()
        for hadoop_path in hidden_paths
        if fs.getContentSummary(hadoop_path).getLength()
    )


def read_first_bytes(
    spark: SparkSession, paths: Sequence[str], max_bytes: int
) -> list[bytes]:
    """Read up to ``max_bytes`` bytes from the start of each file, decompressing as Spark's readers would."""
    sc = spark.sparkContext
    hadoop_conf = sc._jsc.hadoopConfiguration()
    to_path = sc._jvm.org.apache.hadoop.fs.Path
    open_stream = (
        sc._jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )

    def read_prefix(path: str) -> bytes:
        with closing(open_stream(hadoop_conf, to_path(path))) as stream:
            return bytes(stream.readNBytes(max_bytes))

    with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
        return list(pool.map(read_prefix, paths))


def read_parquet_schemas(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return each Parquet file's schema as a ``struct<id:bigint,...>`` string, preserving column order."""
    sc = spark.sparkContext
    apache = sc._jvm.org.apache
    hadoop_conf = sc._jsc.hadoopConfiguration()
    to_path = apache.hadoop.fs.Path
    read_footer = apache.parquet.hadoop.ParquetFileReader.readFooter
    skip_row_groups = (
        apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    )
    parquet = apache.spark.sql.execution.datasources.parquet
    converter = parquet.ParquetToSparkSchemaConverter(
        spark._jsparkSession.sessionState().conf()
    )

    def read_schema(path: str) -> str:
        footer = read_footer(hadoop_conf, to_path(path), skip_row_groups)
        return converter.convert(footer.getFileMetaData().getSchema()).catalogString()

    with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
        return list(pool.map(read_schema, paths))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory to ``new_path``, which must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    overwrite = False
    fs.create(hadoop_path, overwrite).close()
