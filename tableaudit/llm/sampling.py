"""Deterministic, bounded-size samples for fitting small models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.scalars import map_lookup
from tableaudit.llm.columns import uniform
from tableaudit.sources.workspace import materialize

# Oversample so that sampling variance or a large group of duplicates does not leave the sample undersized.
OVERSAMPLE_FACTOR = 3


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` distinct rows with the lowest hashes. Most other rows are filtered out at the scan.

    Duplicates share a hash, so a table with many may yield too few rows. The rate is then raised until there are enough.
    """
    population = df.count()
    oversample_size = OVERSAMPLE_FACTOR * size
    while True:
        sampled = materialize(_oversample(df, size, F.lit(population)), "drawn-rows")
        if population <= oversample_size or (n_sampled := sampled.count()) >= size:
            return sampled.orderBy(uniform(*df.columns)).limit(size)
        population = population * max(n_sampled, 1) // oversample_size


def stratified_sample(
    df: DataFrame, stratum_col: str, counts: Mapping[str, int], size: int
) -> DataFrame:
    """Return up to ``size`` distinct rows with the lowest hashes for each value of ``stratum_col``.

    ``counts`` holds the row count of each stratum. Duplicates share a hash, so a stratum with many may yield too few
    rows. Its sampling rate is then raised until there are enough or all of its rows are included.
    """
    populations, oversample_size = dict(counts), OVERSAMPLE_FACTOR * size
    while True:
        sampled = materialize(
            _oversample(df, size, map_lookup(stratum_col, populations)), "drawn-rows"
        )
        sample_counts = dict(sampled.groupBy(stratum_col).count().collect())
        undersized = [
            value
            for value in populations
            if sample_counts.get(value, 0) < size
            and populations[value] > oversample_size
        ]
        if not undersized:
            break
        populations |= {
            value: populations[value] * sample_counts.get(value, 1) // oversample_size
            for value in undersized
        }
    row_number = F.row_number().over(
        Window.partitionBy(stratum_col).orderBy(uniform(*df.columns))
    )
    ranked = sampled.select(F.struct("*").alias("row"), row_number.alias("place"))
    return ranked.filter(F.col("place") <= size).select("row.*")


def _oversample(df: DataFrame, size: int, population: Column) -> DataFrame:
    return df.filter(
        uniform(*df.columns) * population < OVERSAMPLE_FACTOR * size
    ).distinct()
