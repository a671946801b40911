"""Row filters. Time bounds are applied to the raw epoch column to allow predicate pushdown and data skipping."""

from collections.abc import Collection, Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE, month_column, was_updated
from tableaudit.functions.scalars import map_lookup, explode_literals
from tableaudit.operators.keys import KeySet, is_in_ids
from tableaudit.periods import (
    MonthOfYear,
    Period,
    Span,
    epoch_seconds_days_before,
    to_epoch_seconds,
)


def decode_epochs(
    df: DataFrame, columns: Iterable[str] = ("first_seen", "last_seen")
) -> DataFrame:
    """Convert columns of epoch seconds to timestamps."""
    return df.withColumns({column: F.timestamp_seconds(column) for column in columns})


def filter_time_range(
    df: DataFrame,
    column: str,
    after: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Return the rows strictly between ``after`` and ``before``. Both bounds are optional."""
    return df.filter(is_between(column, after, before))


def is_between(
    column: str, after: datetime | None = None, before: datetime | None = None
) -> Column:
    """Return the predicate used by ``filter_time_range``."""
    is_after = F.lit(True) if after is None else F.col(column) > to_epoch_seconds(after)
    return (
        is_after
        if before is None
        else is_after & (F.col(column) < to_epoch_seconds(before))
    )


def filter_trailing_days(
    df: DataFrame, column: str, days: int, as_of: datetime
) -> DataFrame:
    """Return the rows strictly after ``as_of`` minus ``days``. There is no upper bound."""
    return df.filter(is_in_trailing_days(column, days, as_of))


def is_in_trailing_days(column: str, days: int, as_of: datetime) -> Column:
    """Return the predicate used by ``filter_trailing_days``."""
    return F.col(column) > epoch_seconds_days_before(as_of, days)


def filter_period(df: DataFrame, column: str, period: Span) -> DataFrame:
    """Return the rows within ``period``, pruning month partitions if the matching ``month_column`` is present."""
    if month_column(column) in df.columns:
        df = df.filter(period.touches(month_column(column)))
    return df.filter(period.contains(column))


def filter_month_of_year(
    df: DataFrame, column: str, month: int, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Return the rows in the given calendar ``month`` of any year."""
    return filter_period(df, column, MonthOfYear(month, time_zone))


def filter_changed_rows(
    df: DataFrame, first_col: str = "first_seen", last_col: str = "last_seen"
) -> DataFrame:
    """Return the rows whose first-seen and last-seen times are both non-null and differ."""
    return df.filter(was_updated(first_col, last_col))


def filter_linked_rows(links_df: DataFrame, period: Period) -> DataFrame:
    """Return the link rows seen in ``period`` that have an archive id."""
    return filter_period(links_df, "seen", period).filter(
        F.col("exp_set_id").isNotNull()
    )


def get_latest_rows(df: DataFrame, n: int, key: str = "id") -> DataFrame:
    """Return the ``n`` rows with the highest key. Each task keeps only its local top ``n``."""
    return df.orderBy(F.desc(key)).limit(n)


def get_latest_rows_by_listing(
    df: DataFrame, listings: Mapping[str, tuple[Column, int]], key: str = "id"
) -> DataFrame:
    """Return the top ``n`` rows by key for each named ``(condition, n)``, with ``listing`` and rank (``place``).

    Uses a single scan. Each task keeps only its local top rows for each combination of matched conditions.
    """

    def rank_within(partition_col: str) -> Column:
        return F.row_number().over(
            Window.partitionBy(partition_col).orderBy(F.desc(key))
        )

    flags = {name: 1 << i for i, name in enumerate(listings)}
    limits = {name: n for name, (_, n) in listings.items()}
    match_bitmask = sum(
        F.when(condition, flags[name]).otherwise(0)
        for name, (condition, _) in listings.items()
    )
    candidates_df = df.withColumn("_met", match_bitmask).withColumn(
        "place", rank_within("_met")
    )
    ranked_df = (
        candidates_df.filter(F.col("place") <= max(limits.values()))
        .withColumn("listing", explode_literals(listings))
        .filter(F.col("_met").bitwiseAND(map_lookup("listing", flags)) > 0)
        .withColumn("place", rank_within("listing"))
    )
    return ranked_df.filter(F.col("place") <= map_lookup("listing", limits)).drop(
        "_met"
    )


def filter_by_keys(df: DataFrame, key: str, ids: Collection[int] | None) -> DataFrame:
    """Filter to a small set of ``ids`` with a predicate that allows data skipping. Return all rows for None."""
    return df if ids is None else df.filter(is_in_ids(key, ids))


def filter_recent_ids(
    df: DataFrame, key: str, highest: int, inserted: int
) -> DataFrame:
    """Return the rows with ``key >= highest - inserted``: the new rows, assuming ids increase in insertion order."""
    return df.filter(F.col(key) >= highest - inserted)


def lookup_keys(
    df: DataFrame, keys: KeySet | DataFrame | Collection[int], key: str = "id"
) -> DataFrame:
    """Look up each distinct non-null id in ``keys`` (a list or single column), returning its row and a ``found`` flag.

    The ids are the preserved side of the outer join, which Spark cannot broadcast. ``df`` is therefore pre-filtered
    to those ids on the map side, so only the remaining rows are shuffled.
    """
    key_set = keys if isinstance(keys, KeySet) else KeySet.of(df.sparkSession, keys)
    candidates_df = key_set.narrow(df, key).withColumn("found", F.lit(True))
    return (
        key_set.keys.toDF(key).join(candidates_df, key, "left").fillna({"found": False})
    )
