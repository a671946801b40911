"""Counts of added, updated and removed sets, for a whole period or by day and month."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.epochs import (
    UTC_ZONE,
    epoch_to_date,
    epoch_to_month,
    was_updated,
)
from tableaudit.functions.status import WARN, check_status
from tableaudit.operators.filters import (
    filter_changed_rows,
    filter_month_of_year,
    filter_period,
)
from tableaudit.periods import (
    Period,
    epoch_seconds_days_before,
    to_epoch_seconds,
    month_start,
)


def count_added_sets(live: DataFrame, period: Period) -> DataFrame:
    """Count the live sets first seen in ``period`` as ``n_added``."""
    return filter_period(live, "first_seen", period).agg(F.count("*").alias("n_added"))


def count_updated_sets(live: DataFrame, period: Period) -> DataFrame:
    """Count the live sets last seen in ``period`` that had been seen before, as ``n_updated``."""
    return filter_changed_rows(filter_period(live, "last_seen", period)).agg(
        F.count("*").alias("n_updated")
    )


def count_removed_sets(
    archive: DataFrame, period: Period, time_col: str = "first_seen"
) -> DataFrame:
    """Count the archived sets in ``period`` as ``n_removed``. The archive does not record when a set was moved."""
    return filter_period(archive, time_col, period).agg(F.count("*").alias("n_removed"))


def count_changed_and_total_sets(
    archive: DataFrame, period: Period, group_cols: Sequence[Column] = ()
) -> DataFrame:
    """Count the archived sets last seen in ``period`` (``n_sets``), and those ever updated (``n_changed``)."""
    grouped = filter_period(archive, "last_seen", period).groupBy(*group_cols)
    return grouped.agg(
        F.count("*").alias("n_sets"), F.count_if(was_updated()).alias("n_changed")
    )


def count_linked_rows(
    links: DataFrame, month: int, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Count the link rows with an archive id that were seen in ``month`` of any year, as ``n_linked``."""
    return filter_month_of_year(links, "seen", month, time_zone).agg(
        F.count("exp_set_id").alias("n_linked")
    )


def count_active_sets(
    live: DataFrame, lookbacks: Sequence[tuple[datetime, int]]
) -> DataFrame:
    """For each ``(as_of, days)`` lookback, count the live sets last seen after ``as_of`` minus ``days``.

    All lookbacks are counted in one scan.
    """
    cutoffs = [epoch_seconds_days_before(as_of, days) for as_of, days in lookbacks]
    metrics = [
        F.struct(
            F.timestamp_seconds(F.lit(to_epoch_seconds(as_of))).alias("as_of"),
            F.lit(days).alias("days"),
            F.lit(cutoff).cast("long").alias("cutoff"),
            F.count_if(F.col("last_seen") > cutoff).alias("n_active"),
        )
        for (as_of, days), cutoff in zip(lookbacks, cutoffs, strict=True)
    ]
    recent = live.filter(F.col("last_seen") > min(cutoffs))
    return recent.agg(F.array(*metrics).alias("figures")).select(F.inline("figures"))


def fill_calendar(calendar: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join ``counts`` onto ``calendar`` and fill missing counts with 0.

    ``counts`` must already be filtered to the calendar's date range, which bounds the broadcast size.
    """
    return calendar.join(F.broadcast(counts), calendar.columns, "left").fillna(0)


def compute_daily_activity(live: DataFrame, period: Period) -> DataFrame:
    """Count the live sets added and updated on each day of ``period``; a day without updates is a WARN."""
    events = _explode_events(live, _live_event_times()).filter(period.contains("time"))
    counts = _count_events(
        events,
        ["n_added", "n_updated"],
        epoch_to_date("time", period.time_zone).alias("day"),
    )
    daily_counts = fill_calendar(period.days(live.sparkSession), counts)
    return daily_counts.withColumn(
        "status", check_status(F.col("n_updated") == 0, WARN)
    )


def compute_monthly_activity(
    live: DataFrame, archive: DataFrame, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Count the sets added, updated, removed and ended in each month with any activity.

    An archived set counts as removed in its ``first_seen`` month and as ended in its ``last_seen`` month.
    """
    live_times = _live_event_times()
    archive_times = {"n_removed": F.col("first_seen"), "n_ended": F.col("last_seen")}
    events = _explode_events(live, live_times).unionByName(
        _explode_events(archive, archive_times)
    )
    return _count_events(
        events.dropna(),
        [*live_times, *archive_times],
        epoch_to_month("time", time_zone).alias("month"),
    )


def _live_event_times() -> dict[str, Column]:
    return {
        "n_added": F.col("first_seen"),
        "n_updated": F.when(was_updated(), F.col("last_seen")),
    }


def _explode_events(df: DataFrame, event_times: Mapping[str, Column]) -> DataFrame:
    """Unpivot to one row per input row and event type, so that all types are counted in a single scan."""
    return df.select(
        *(time.alias(event_type) for event_type, time in event_times.items())
    ).unpivot([], None, "kind", "time")


def _count_events(
    events: DataFrame, event_types: Sequence[str], time_bucket: Column
) -> DataFrame:
    counts = (
        F.count_if(F.col("kind") == event_type).alias(event_type)
        for event_type in event_types
    )
    return events.groupBy(time_bucket).agg(*counts)


def check_monthly_archive_changes(archive: DataFrame, period: Period) -> DataFrame:
    """For every month of ``period``, WARN if a set last seen in it was archived without ever being updated."""
    counts = count_changed_and_total_sets(
        archive,
        period.whole_months(),
        [epoch_to_month("last_seen", period.time_zone).alias("month")],
    )
    monthly_counts = fill_calendar(period.months(archive.sparkSession), counts)
    return monthly_counts.withColumn(
        "status", check_status(F.col("n_sets") != F.col("n_changed"), WARN)
    )


def check_monthly_link_population(links: DataFrame, period: Period) -> DataFrame:
    """Check that each month of ``period`` has link rows with a populated archive id.

    ``status`` accepts rows from the same month of earlier years, as the daily audit does by default, so
    last year's rows can mask an outage. ``strict_status`` considers only the month itself.
    """
    links_before_end = links.filter(F.col("seen") < period.whole_months().end)
    counts = links_before_end.groupBy(
        epoch_to_month("seen", period.time_zone).alias("month")
    ).agg(F.count("*").alias("n_rows"), F.count("exp_set_id").alias("n_linked"))
    month_of_year_window = Window.partitionBy(F.month("month")).orderBy("month")
    return (
        counts.join(period.months(links.sparkSession), "month", "full")
        .fillna(0)
        .withColumn("n_linked_any_year", F.sum("n_linked").over(month_of_year_window))
        .filter(F.col("month") >= month_start(period.first_day))
        .withColumn("status", check_status(F.col("n_linked_any_year") == 0))
        .withColumn("strict_status", check_status(F.col("n_linked") == 0))
    )


def count_observed_sets_by_day(
    sets: DataFrame, period: Period, group_col: str = "rr_type"
) -> DataFrame:
    """Count the sets whose lifetime overlaps each day of ``period``, per group, omitting zero counts.

    A running sum avoids exploding each set into its days. A set adds one on its first day and subtracts one
    after its last; only the gaps between change dates are forward-filled afterwards.
    """
    overlapping = sets.filter(
        (F.col("first_seen") <= F.col("last_seen"))
        & (F.col("first_seen") < period.end)
        & (F.col("last_seen") >= period.start)
    )
    events = overlapping.unpivot(group_col, ["first_seen", "last_seen"], "kind", "time")
    is_start = F.col("kind") == "first_seen"
    changes = (
        events.filter(F.col("time") < period.end)
        .groupBy(
            group_col,
            F.greatest(
                epoch_to_date("time", period.time_zone), F.lit(period.first_day)
            ).alias("changed_on"),
        )
        .agg(
            F.count_if(is_start).alias("entered"),
            F.count_if(is_start & (F.col("time") >= period.start)).alias("started"),
            F.count_if(~is_start).alias("ended"),
        )
    )
    change_window = Window.partitionBy(group_col).orderBy("changed_on")
    interval_end = F.coalesce(
        F.date_sub(F.lead("changed_on").over(change_window), 1), F.lit(period.last_day)
    )
    intervals = changes.withColumns(
        {
            "remaining": F.sum(F.col("entered") - F.col("ended")).over(change_window),
            "until": interval_end,
        }
    )
    is_change_day = F.col("day") == F.col("changed_on")
    n_ended = F.when(is_change_day, F.col("ended")).otherwise(0)
    return (
        intervals.withColumn("day", F.explode(F.sequence("changed_on", "until")))
        .select(
            "day",
            group_col,
            (F.col("remaining") + n_ended).alias("n_observed"),
            F.when(is_change_day, F.col("started")).otherwise(0).alias("n_started"),
            n_ended.alias("n_ended"),
        )
        .filter(F.col("n_observed") > 0)
    )
