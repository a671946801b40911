"""Salted joins that preserve parallelism when join keys are skewed.

Most jobs avoid skew by aggregating before the join. These helpers cover cases where every row of a hot key
must appear in the output. Adaptive query execution (AQE) alone is not enough: it skips skew handling when
one side is an aggregate or when the next operator reuses the join's partitioning.
"""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegralType, StructType

from tableaudit.functions.scalars import map_lookup
from tableaudit.sources.frames import get_unused_column_name, union_all

ROWS_PER_SLICE = 50_000
SAMPLES_PER_SLICE = 50
MAX_HOT_KEYS = 1_000
MAX_SLICES = 65_536
MAX_BROADCAST_ROWS = 1_000_000

HotKeys = Mapping[int | str | None, int]


def find_hot_keys(
    df: DataFrame, key: str, rows_per_slice: int | None = None
) -> HotKeys:
    """Map each key (including null) that is too large for one task to the number of slices (salt buckets) it needs.

    Sizes are estimated, and only the top ``MAX_HOT_KEYS`` are returned; any other key has under 0.1% of
    the rows. The estimates only affect how work is distributed, never the results.
    """
    return find_hot_keys_per_input([df], key, rows_per_slice)[0]


def find_hot_keys_per_input(
    dfs: Sequence[DataFrame], key: str, rows_per_slice: int | None = None
) -> list[HotKeys]:
    """Find the hot keys of several DataFrames in a single query. See ``find_hot_keys``."""
    keys = union_all(
        df.select(F.lit(index), key).toDF("input", "key")
        for index, df in enumerate(dfs)
    )
    slice_estimates = find_skewed_values(keys, rows_per_slice)
    hot_keys = [{} for _ in dfs]
    for index, value, n_slices in slice_estimates.orderBy(F.desc("slices")).take(
        MAX_HOT_KEYS * len(dfs)
    ):
        hot_keys[index][value] = min(ceil(n_slices), MAX_SLICES)
    return hot_keys


def find_skewed_values(keys: DataFrame, rows_per_slice: int | None = None) -> DataFrame:
    """Return the distinct rows of ``keys`` that are too frequent for one task, with the estimated ``slices`` needed."""
    rows_per_slice = rows_per_slice or ROWS_PER_SLICE
    fraction = min(1.0, SAMPLES_PER_SLICE / rows_per_slice)
    n_slices = (F.count("*") / (fraction * rows_per_slice)).alias("slices")
    return (
        keys.sample(fraction, seed=0)
        .groupBy(keys.columns)
        .agg(n_slices)
        .filter("slices > 1")
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
) -> DataFrame:
    """Return the same rows as ``left.join(right, key, how)``, salting hot keys to spread them across tasks.

    Rows with a hot key are split into slices, and matching rows on the other side are replicated to every
    slice. Hot keys in ``left`` are detected unless ``left_hot`` is provided. Inner joins also accept
    ``right_hot``; a key that is hot on both sides is joined on every combination of left and right salts.
    """
    if how not in ("inner", "left") or (right_hot and how != "inner"):
        raise ValueError(f"cannot slice these sides of a join of type {how!r}")
    left_hot = find_hot_keys(left, key) if left_hot is None else left_hot
    salt_cols = []
    if left_hot:
        salt_cols.append(get_unused_column_name(left, "_left_slice"))
        left, right = _salt_join_sides(
            left, right, get_slice_count(key, left_hot), salt_cols[-1]
        )
    if right_hot:
        salt_cols.append(get_unused_column_name(left, "_right_slice"))
        right, left = _salt_join_sides(
            right, left, get_slice_count(key, right_hot), salt_cols[-1]
        )
    return left.join(right, [key, *salt_cols], how).drop(*salt_cols)


def lookup_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a narrow stored table with unique keys: broadcast it if its row count is small, else use a salted join."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), key, "left")
    return skew_join(df, lookup, key, "left")


def _salt_join_sides(
    skewed: DataFrame, replicated: DataFrame, n_slices: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    # Hashing the partition id spreads identical rows. Unlike a random salt, it is stable across task retries.
    # Only integer and boolean fields are hashed with it, to avoid reading wide columns just for the salt.
    narrow_cols = [
        field.name.replace("`", "``")
        for field in skewed.schema
        if _is_narrow_type(field.dataType)
    ]
    row_hash = F.hash(F.spark_partition_id(), *(f"`{name}`" for name in narrow_cols))
    row_salt = F.when(n_slices > 1, F.pmod(row_hash, n_slices)).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), n_slices - 1))
    return skewed.withColumn(salt_col, row_salt), replicated.withColumn(
        salt_col, all_salts
    )


def _is_narrow_type(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_narrow_type(field.dataType) for field in kind)
    return isinstance(kind, IntegralType | BooleanType)


def get_slice_count(key: str, hot_keys: HotKeys) -> Column:
    """Return an expression for the number of slices that each row's key needs, defaulting to 1."""
    n_slices = F.when(F.col(key).isNull(), hot_keys.get(None, 1))
    if slices_by_key := {
        value: count for value, count in hot_keys.items() if value is not None
    }:
        n_slices = n_slices.when(
            F.col(key).isin(list(slices_by_key)), map_lookup(key, slices_by_key)
        )
    return n_slices.otherwise(1)
