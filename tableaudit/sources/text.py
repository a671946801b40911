"""Text file I/O: read name lists and export quoted CSV."""

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tableaudit.functions.names import first_field
from tableaudit.sources.errors import SourceError
from tableaudit.sources.filesystem import (
    read_first_bytes,
    list_hidden_paths,
    escape_glob,
)
from tableaudit.sources.inbox import create_inbox_reader
from tableaudit.sources.versions import VersionedDirectory

# Split on line feeds only; carriage returns are preserved as data.
LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"
CSV_NULL = r"\N"


def load_lines(
    spark: SparkSession, path: str, column: str, constants: Mapping[str, object]
) -> DataFrame:
    """Load the first field of each line under ``path`` as ``column``, adding ``constants`` as literal columns.

    Values are not trimmed or unescaped. Hidden files, which Spark would skip, raise an error.
    """
    validate_no_hidden_files(spark, path)
    literal_columns = (F.lit(value).alias(name) for name, value in constants.items())
    return read_lines(spark, [path]).select(
        first_field("line").alias(column), *literal_columns
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each ``line`` under ``paths`` verbatim in a single pass, keeping large uncompressed files splittable.

    Spark's text reader strips a leading byte order mark (BOM, U+FEFF), whether or not the file is compressed. The first
    three bytes of each file are therefore checked at planning time, and any BOM found is restored during the scan.
    """

    def scan(files: Sequence[str]) -> DataFrame:
        return spark.read.options(**LINE_OPTIONS).text(
            [escape_glob(path) for path in files]
        )

    raw_df = scan(paths)
    bom = BYTE_ORDER_MARK.encode()
    files = [unquote(uri) for uri in raw_df.inputFiles()]
    prefixes = read_first_bytes(spark, files, len(bom))
    bom_files = {
        path for path, prefix in zip(files, prefixes, strict=True) if prefix == bom
    }
    if not bom_files:
        return raw_df.toDF("line")
    restored_df = _restore_bom(scan(sorted(bom_files)))
    non_bom_files = sorted(set(files) - bom_files)
    return restored_df.union(scan(non_bom_files)) if non_bom_files else restored_df


def _restore_bom(df: DataFrame) -> DataFrame:
    """Prepend a BOM to the first line of each scanned file. Relies on tasks reading a file's lines in order."""
    bom = BYTE_ORDER_MARK.encode()

    def prepend_bom(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_file = None
        for batch in batches:
            lines = batch["line"].cast(pa.binary())
            files = batch["opened_file"]
            lagged_files = pa.concat_arrays(
                [pa.array([last_file], files.type), files[:-1]]
            ).fill_null("")
            is_first = pc.not_equal(files, lagged_files).fill_null(False)
            last_file = files[-1].as_py()
            yield pa.record_batch(
                {
                    "line": pc.binary_join_element_wise(
                        pc.if_else(is_first, bom, b""), lines, b""
                    )
                }
            )

    first_split_path = F.when(
        F.col("_metadata.file_block_start") == 0, F.col("_metadata.file_path")
    )
    lines_df = df.select(
        F.col("value").cast("binary").alias("line"),
        first_split_path.alias("opened_file"),
    )
    return lines_df.mapInArrow(prepend_bom, "line binary").select(
        F.col("line").cast("string")
    )


def validate_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains non-empty hidden files or directories, which Spark would silently skip."""
    if hidden_paths := list_hidden_paths(spark, path):
        raise SourceError(
            f"names that start with _ or . cannot be loaded; rename or move {', '.join(hidden_paths)}"
        )


def stream_paths(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the ``path`` of each file arriving under ``inbox`` without reading its contents."""
    return (
        create_inbox_reader(spark)
        .format("binaryFile")
        .schema(BINARY_FILES)
        .load(inbox)
        .select("path")
    )


def export_csv(df: DataFrame, path: str) -> str:
    """Publish ``df`` as CSV in a new version under ``path`` and return the output directory.

    There is no header, values are double-quoted and nulls are written as an unquoted ``\\N``. Lines are formatted
    manually because Spark's CSV writer would quote the nulls too.
    """
    lines_df = df.select(F.concat_ws(",", *map(_format_csv_field, df.schema)))
    with VersionedDirectory(df.sparkSession, path).publishing() as version:
        lines_df.write.text(version.path, lineSep="\n")
    return version.path


def _format_csv_field(field: StructField) -> Column:
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, StringType):
        text = F.regexp_replace(text, r'["\\]', r"\\$0")
    return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit(CSV_NULL))


def read_exported_lines(
    spark: SparkSession, export_dir: str, schema: StructType
) -> DataFrame:
    """Read a CSV export of single-line records, returning the parsed columns and the raw ``line``."""
    lines_df = spark.read.options(**LINE_OPTIONS).text(export_dir).toDF("line")
    values = F.from_csv(
        "line", schema.toDDL(), {"nullValue": CSV_NULL, "mode": "FAILFAST"}
    )
    return lines_df.select(values.alias("values"), "line").select("values.*", "line")
