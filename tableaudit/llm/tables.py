"""Corpus tables, each stored as ``<name>.parquet`` in a single data directory.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``quality`` (0 or 1), for a subset of the documents
- ``benchmark``: ``item_id``, ``text``
- ``pages``: ``page_id``, ``url``, ``html``
- ``embeddings``: ``vec_id``, ``embedding``
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
