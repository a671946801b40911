"""Per-zone set counts and their expected ranges."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE, epoch_to_month
from tableaudit.functions.status import FAIL, PASS
from tableaudit.operators.activity import fill_calendar
from tableaudit.operators.filters import filter_period
from tableaudit.periods import Period

# Lower and upper bounds on the expected number of new sets per zone per month.
EXPECTED_BAND = (6, 10)


def count_by_key(sets: DataFrame, by: str = "zone_id") -> DataFrame:
    """Count sets per key as ``n_sets``. Null keys form their own group."""
    return sets.groupBy(by).agg(F.count("*").alias("n_sets"))


def count_by_key_and_month(
    sets: DataFrame,
    period: Period | None = None,
    by: str = "zone_id",
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Return the set count (``n_sets``) and minimum ``first_seen`` (``earliest``) per key and month.

    If given, ``period`` filters the rows and its time zone overrides ``time_zone``.
    """
    filtered = (
        filter_period(sets, "first_seen", period)
        if period
        else sets.where(F.col("first_seen").isNotNull())
    )
    grouped = filtered.groupBy(
        epoch_to_month("first_seen", period.time_zone if period else time_zone).alias(
            "month"
        ),
        by,
    )
    return grouped.agg(
        F.count("*").alias("n_sets"), F.min("first_seen").alias("earliest")
    )


def compute_avg_count_per_key(
    sets: DataFrame, period: Period, by: str = "zone_id"
) -> DataFrame:
    """Compute the average number of new sets per key for each month of ``period``, ignoring keys with none.

    Decimal division ensures exact half-up rounding to four decimal places. Empty months have a null average.
    """
    per_key = count_by_key_and_month(sets, period.whole_months(), by)
    totals = per_key.groupBy("month").agg(
        F.sum("n_sets").alias("n_sets"), F.count("*").alias("n_zones")
    )
    average = F.try_divide(F.col("n_sets").cast("decimal(19, 0)"), "n_zones")
    months = fill_calendar(period.months(sets.sparkSession), totals)
    return months.withColumn("avg_sets", F.round(average, 4).cast("double"))


def check_avg_band(
    sets: DataFrame,
    period: Period,
    band: tuple[float, float] = EXPECTED_BAND,
    by: str = "zone_id",
) -> DataFrame:
    """Add ``status`` to ``compute_avg_count_per_key``: PASS within ``band`` (inclusive), FAIL if outside it or null."""
    status = F.when(F.col("avg_sets").between(*band), PASS).otherwise(FAIL)
    return compute_avg_count_per_key(sets, period, by).withColumn("status", status)


def merge_counts(
    stored_counts: DataFrame, new_sets: DataFrame, by: str = "zone_id"
) -> DataFrame:
    """Add the counts of ``new_sets`` to ``stored_counts``, recording each key's previous count and merge action."""
    existing = stored_counts.select(by, F.col("n_sets").alias("n_before"))
    increments = new_sets.select(by, F.lit(1).alias("added"))
    n_before = F.sum("n_before")
    n_added = F.count("added")
    action = (
        F.when(n_before.isNull(), "INSERTED")
        .when(n_added > 0, "UPDATED")
        .otherwise("UNCHANGED")
    )
    return (
        existing.unionByName(increments, allowMissingColumns=True)
        .groupBy(by)
        .agg(
            n_before.alias("n_before"),
            (F.zeroifnull(n_before) + n_added).alias("n_sets"),
            action.alias("action"),
        )
    )


def get_top_zones(sets: DataFrame, k: int = 10, time_zone: str = UTC_ZONE) -> DataFrame:
    """Return each month's top ``k`` zones by new sets, with their share of the total and previous month's count.

    Spark applies the top ``k`` limit before the shuffle, so no task receives a whole month.
    """
    counts = count_by_key_and_month(sets, time_zone=time_zone)
    # Filter null months here, or the join below would add that filter to only one branch and prevent scan reuse.
    counts = counts.where(F.col("zone_id").isNotNull() & F.col("month").isNotNull())
    zone_window = Window.partitionBy("zone_id").orderBy("month")
    is_consecutive_month = F.lag("month").over(zone_window) == F.add_months("month", -1)
    previous_sets = F.when(
        is_consecutive_month, F.lag("n_sets").over(zone_window)
    ).otherwise(0)
    rank = F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc("n_sets"), "zone_id")
    )
    ranked = counts.withColumn("previous_sets", previous_sets).withColumn("place", rank)
    monthly_totals = counts.groupBy("month").agg(F.sum("n_sets").alias("total"))
    share = (F.col("n_sets") / F.col("total")).alias("share")
    return (
        ranked.where(F.col("place") <= k)
        .join(F.broadcast(monthly_totals), "month")
        .select("month", "place", "zone_id", "n_sets", share, "previous_sets")
    )


def calibrate_band(
    sets: DataFrame, n_sigma: int = 3, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Estimate each month's typical number of new sets per zone, removing outliers by iterative sigma clipping.

    Spark aggregates each month into a histogram of zones by set count. Counts that sum to N have at most
    sqrt(2N) distinct values, so the histogram is small and clipping needs no further pass over the data.
    """

    def sigma_clip(histogram: pd.DataFrame) -> pd.DataFrame:
        # Python integers keep the comparison exact for counts that fall right on the threshold.
        sets_per_zone, frequencies = (
            histogram[name].astype(object) for name in ("n_sets", "n_zones")
        )
        n_zones, n_rounds = frequencies.sum(), 0
        while True:
            n_kept = frequencies.sum()
            total = (frequencies * sets_per_zone).sum()
            scaled_variance = n_kept * (frequencies * sets_per_zone**2).sum() - total**2
            is_inlier = (
                n_kept * sets_per_zone - total
            ) ** 2 <= n_sigma**2 * scaled_variance
            if is_inlier.all():
                break
            sets_per_zone = sets_per_zone[is_inlier]
            frequencies = frequencies[is_inlier]
            n_rounds = n_rounds + 1
        mean = total / n_kept
        stddev = scaled_variance**0.5 / n_kept
        month = histogram["month"].iloc[0]
        return pd.DataFrame(
            [(month, n_zones, n_kept, n_rounds, mean, stddev, sets_per_zone.max())]
        )

    counts = count_by_key_and_month(
        sets.where(F.col("zone_id").isNotNull()), time_zone=time_zone
    )
    histograms = counts.groupBy("month", "n_sets").agg(F.count("*").alias("n_zones"))
    return histograms.groupBy("month").applyInPandas(
        sigma_clip,
        "month date, n_zones long, n_kept long, n_rounds int, mean_sets double, sd_sets double, max_kept long",
    )
