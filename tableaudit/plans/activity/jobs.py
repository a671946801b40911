"""Named jobs that report on added, updated, removed and observed records."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE
from tableaudit.operators import activity, filters
from tableaudit.operators.coverage import summarize_crawl_output
from tableaudit.operators.distributions import compute_lifetime_percentiles
from tableaudit.periods import MonthOfYear, Period
from tableaudit.plans.defaults import AUDIT_TIME, HISTORY_PERIOD
from tableaudit.sources.frames import union_all
from tableaudit.sources.tables import load_tables

EARLIER_REVIEW_TIME = datetime(2018, 10, 28, 12, tzinfo=UTC)
LOOKBACK_WINDOWS = (
    (AUDIT_TIME, 7),
    (EARLIER_REVIEW_TIME, 7),
    (EARLIER_REVIEW_TIME, 30),
)


def newest_sets(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AUDIT_TIME,
    cutoff: datetime = datetime(2018, 10, 28, 11, 10, 50, tzinfo=UTC),
    days: int = 250,
    n: int = 100,
) -> DataFrame:
    """List the live sets with the highest ids, with human-readable timestamps.

    Returns four listings: the top 3 overall, and the top ``n`` first seen after ``cutoff``,
    before ``as_of``, and within the trailing ``days``.
    """
    live = load_tables(spark, data_dir).live.select("id", "first_seen", "last_seen")
    listings = {
        "newest": (F.lit(True), 3),
        "after_cutoff": (filters.is_between("first_seen", after=cutoff), n),
        "before_now": (filters.is_between("first_seen", before=as_of), n),
        f"last_{days}_days": (
            filters.is_in_trailing_days("first_seen", days, as_of),
            n,
        ),
    }
    latest_sets = filters.get_latest_rows_by_listing(live, listings)
    return filters.decode_epochs(
        latest_sets.select("listing", "id", "place", "first_seen", "last_seen")
    )


def active_set_counts(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[tuple[datetime, int]] = LOOKBACK_WINDOWS,
) -> DataFrame:
    """Count the live sets that were active in each lookback window."""
    return activity.count_active_sets(load_tables(spark, data_dir).live, horizons)


def period_activity(
    spark: SparkSession, data_dir: str, period: Period = Period.month(date(2018, 10, 1))
) -> DataFrame:
    """Count the sets added, updated and removed in one period, reading only that period's rows."""
    tables = load_tables(spark, data_dir)
    live, archive = (
        tables.during(name, "first_seen", period) for name in tables.spec.set_tables
    )
    counts = {
        "added": activity.count_added_sets(live, period),
        "updated": activity.count_updated_sets(tables.live, period),
        "removed": activity.count_removed_sets(archive, period),
    }
    return union_all(
        count_df.select(F.lit(event), "*").toDF("event", "n_sets")
        for event, count_df in counts.items()
    )


def daily_activity(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Count the live sets added and updated per day, and warn about days with no updates."""
    return activity.compute_daily_activity(load_tables(spark, data_dir).live, period)


def monthly_activity(
    spark: SparkSession, data_dir: str, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Count the sets added, updated, removed and ended in each month."""
    tables = load_tables(spark, data_dir)
    return activity.compute_monthly_activity(tables.live, tables.archive, time_zone)


def updated_sets_listing(
    spark: SparkSession,
    data_dir: str,
    month: date = date(2019, 7, 1),
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """List the live sets counted as updated in a given month, with human-readable timestamps."""
    last_seen_in_month = filters.filter_period(
        load_tables(spark, data_dir).live, "last_seen", Period.month(month, time_zone)
    )
    return filters.decode_epochs(filters.filter_changed_rows(last_seen_in_month))


def linked_rows_listing(
    spark: SparkSession,
    data_dir: str,
    month: date = date(2019, 8, 1),
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """List a given month's link rows that already have an archive id, with human-readable timestamps."""
    tables = load_tables(spark, data_dir)
    period = Period.month(month, time_zone)
    linked_rows = filters.filter_linked_rows(
        tables.during(tables.spec.link, "seen", period), period
    )
    return filters.decode_epochs(linked_rows, ["seen"])


def archive_change_check(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Check for each month that sets were updated at least once before they were archived."""
    return activity.check_monthly_archive_changes(
        load_tables(spark, data_dir).archive, period
    )


def link_population_check(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Check for each month that archive ids are being populated in link rows."""
    months = dict.fromkeys(
        MonthOfYear(month.first_day.month, period.time_zone)
        for month in period.each_month()
    )
    return activity.check_monthly_link_population(
        load_tables(spark, data_dir).around(*months).links, period
    )


def daily_observed_sets(
    spark: SparkSession, data_dir: str, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Reconstruct the daily count of observed sets by type, including days without an audit."""
    return activity.count_observed_sets_by_day(
        load_tables(spark, data_dir).sets, period
    )


def set_lifetime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact lifetime percentiles of archived sets by type."""
    return compute_lifetime_percentiles(load_tables(spark, data_dir).archive)


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawler run's output, and warn when sets were ingested but a stats table received no rows."""
    tables = load_tables(spark, data_dir)
    return summarize_crawl_output(
        tables["run_stats"], tables.sets, tables.links, tables.stats
    )
