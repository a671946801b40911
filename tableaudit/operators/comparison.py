"""Row-level comparison of tables with their copies, where rows have no key and may be duplicated.

Matching all rows would require a full shuffle of both sides. Instead, each row is hashed and the hashes are summed
per bucket on the map side. A bucket matches if its count and sums are equal on both sides; a changed row goes
undetected with probability 1 in 2**64. Only rows in mismatched buckets are re-read and compared by value, so an
identical copy costs one scan of each side.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.sources.frames import tag_with_table_name, union_all
from tableaudit.sources.workspace import materialize

NUM_BUCKETS = 4_096
# Table digests sum the row hashes in parts of this many bits, which cannot overflow below 2**47 rows.
DIGEST_PART_BITS = 16
# Columns summed per bucket: the row count and the high and low halves of the row hash.
DIGEST_COLUMNS = ("_rows", "_high", "_low")


def compute_table_digests(
    tables: Mapping[str, DataFrame],
) -> dict[str, tuple[int, ...]]:
    """Return each non-empty table's row count followed by its hash sums, computed in one scan.

    Intended for a small number of tables. The digest is independent of row and column order.
    """
    hash_dfs = (
        tag_with_table_name(
            df.select(_row_hash(sorted(df.columns)).alias("hash")), name
        )
        for name, df in tables.items()
    )
    shifted = (F.shiftright("hash", shift) for shift in range(0, 64, DIGEST_PART_BITS))
    sums = (F.sum(part.bitwiseAND(2**DIGEST_PART_BITS - 1)) for part in shifted)
    return {
        row[0]: row[1:]
        for row in union_all(hash_dfs)
        .groupBy("table_name")
        .agg(F.count("*"), *sums)
        .collect()
    }


def compute_bucket_digests(
    source_df: DataFrame, group_col: str = "table_name"
) -> DataFrame:
    """Materialize the source's bucket digests, so that comparing several copies takes only one source scan."""
    sums = (F.try_sum(name).alias(name) for name in DIGEST_COLUMNS)
    return materialize(
        _add_digest_columns(source_df, source_df.columns)
        .groupBy(group_col, "_bucket")
        .agg(*sums),
        "source-digests",
    )


def count_unmatched_rows(
    source_df: DataFrame,
    copy_df: DataFrame,
    group_col: str = "table_name",
    digests: DataFrame | None = None,
) -> DataFrame:
    """Return ``source_rows``, ``copy_rows``, ``n_missing`` and ``n_extra`` for each value of ``group_col``.

    ``group_col`` must be non-null and low-cardinality. Rows are matched one-to-one using null-safe equality on all
    columns. Unmatched source rows are missing, and unmatched copy rows are extra. If ``digests`` from
    ``compute_bucket_digests`` are provided, the source is read only where the copy differs.
    """
    buckets_df, unmatched_df = _diff_by_bucket(source_df, copy_df, group_col, digests)
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("source_rows", "copy_rows", "n_missing", "n_extra")
    )
    return (
        buckets_df.unionByName(unmatched_df, allowMissingColumns=True)
        .groupBy(group_col)
        .agg(*totals)
    )


def find_unmatched_rows(
    source_df: DataFrame, copy_df: DataFrame, group_col: str = "table_name"
) -> DataFrame:
    """Return the distinct unmatched rows with their missing and extra counts. See ``count_unmatched_rows``."""
    _, unmatched_df = _diff_by_bucket(source_df, copy_df, group_col)
    return unmatched_df


def _diff_by_bucket(
    source_df: DataFrame,
    copy_df: DataFrame,
    group_col: str,
    digests: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the per-bucket row counts for both sides, and the unmatched rows."""
    columns, side = source_df.columns, F.col("_side")
    signed_df = source_df.withColumn("_side", F.lit(1)).unionByName(
        copy_df.withColumn("_side", F.lit(-1))
    )
    digest_input_df = hashed_df = _add_digest_columns(signed_df, columns)
    # Hashes depend on the data type, so precomputed digests cannot be reused if the copy has wider types.
    if digests is not None and hashed_df.select(columns).dtypes == source_df.dtypes:
        digest_input_df = digests.withColumn("_side", F.lit(1)).unionByName(
            hashed_df.filter(side < 0).select(*digests.columns, side)
        )
    # A bucket whose sum overflows is treated as mismatched.
    is_equal = reduce(
        and_, (F.try_sum(F.col(name) * side).eqNullSafe(0) for name in DIGEST_COLUMNS)
    )
    side_filters = {"source_rows": side > 0, "copy_rows": side < 0}
    row_counts = (
        F.sum(F.when(condition, F.col("_rows"))).alias(name)
        for name, condition in side_filters.items()
    )
    buckets_df = materialize(
        digest_input_df.groupBy(group_col, "_bucket").agg(
            *row_counts, is_equal.alias("is_equal")
        ),
        "row-digests",
    )

    mismatched_buckets_df = buckets_df.filter(~F.col("is_equal"))
    affected_df = hashed_df.filter(
        F.col(group_col).isin(
            mismatched_buckets_df.agg(F.collect_set(group_col)).first()[0]
        )
    )
    # Safe to broadcast: there are at most ``NUM_BUCKETS`` mismatched buckets per group.
    candidates_df = affected_df.join(
        F.broadcast(mismatched_buckets_df), [group_col, "_bucket"], "left_semi"
    )
    count_diff = F.sum(side)
    diff_df = candidates_df.groupBy(columns).agg(
        F.greatest(count_diff, F.lit(0)).alias("n_missing"),
        F.greatest(-count_diff, F.lit(0)).alias("n_extra"),
    )
    return buckets_df, diff_df.filter(F.col("n_missing") != F.col("n_extra"))


def _add_digest_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash ``columns`` and add each row's ``_bucket`` and ``DIGEST_COLUMNS``."""
    digest_exprs = (
        F.lit(1),
        F.shiftrightunsigned("_hash", 32),
        F.col("_hash").bitwiseAND(2**32 - 1),
    )
    hashed_df = df.withColumn("_hash", _row_hash(columns))
    return hashed_df.withColumns(
        {
            "_bucket": F.pmod("_hash", F.lit(NUM_BUCKETS)),
            **dict(zip(DIGEST_COLUMNS, digest_exprs, strict=True)),
        }
    )


def _row_hash(columns: Sequence[str]) -> Column:
    # Spark's hash skips nulls, so without the null flags (x, NULL) and (NULL, x) would collide.
    return F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))
