"""Streaming ingestion of files from an inbox directory."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Limit the files per source in each micro-batch, so a failure during a backlog causes little reprocessing.
FILES_PER_BATCH = 10_000
# By default Spark skips files over a week older than the newest one, but late-arriving files must be processed too.
MAX_FILE_AGE = "36500d"


def create_inbox_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that ingests every file under a directory exactly once, regardless of depth or age."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=MAX_FILE_AGE,
        ignoreCorruptFiles=False,
    )
