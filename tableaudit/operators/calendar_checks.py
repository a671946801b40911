"""Run the daily audit's freshness and link checks for every day of a period, in one or more time zones."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.epochs import epoch_to_date, day_start_epoch
from tableaudit.functions.status import check_status
from tableaudit.operators.checks import ContentRule
from tableaudit.periods import Period
from tableaudit.sources.frames import union_all
from tableaudit.sources.tables import Tables


def run_calendar_checks(
    tables: Tables, rules: Mapping[str, ContentRule], periods: Sequence[Period]
) -> DataFrame:
    """Return metrics and check statuses per ``time_zone`` and ``day``. ``periods`` must have distinct time zones.

    ``n_added`` and ``n_updated`` count the day's live sets, ``n_unchanged`` the archived sets of its month that were
    never updated, and ``n_linked`` the link rows with an archive id in that month of any year. Each table is scanned
    once, regardless of the number of time zones.
    """
    spec = tables.spec
    live_rule = rules[spec.live.sets]
    archive_rule = rules[spec.archive.sets]
    link_rule = rules[spec.link]
    month_periods = [period.whole_months() for period in periods]
    is_in_range = F.col("time").between(
        min(period.start for period in month_periods),
        max(period.end for period in month_periods),
    )

    def select_event_times(rule: ContentRule) -> DataFrame:
        return (
            tables[rule.table]
            .filter(rule.selection.condition)
            .select(F.col(rule.selection.column).alias("time"))
        )

    def join_counts(
        calendar: DataFrame,
        events: DataFrame,
        to_bucket: Callable[[Column], Column],
        **agg_exprs: Column
    ) -> DataFrame:
        """Aggregate ``events`` by time zone and date bucket, and left join the counts onto ``calendar``."""
        local_buckets = [
            F.struct(
                F.lit(period.time_zone),
                to_bucket(epoch_to_date("time", period.time_zone)),
            )
            for period in periods
        ]
        exploded = events.select(
            "*", F.inline(F.array(*local_buckets)).alias("time_zone", "unit")
        )
        totals = exploded.groupBy("time_zone", "unit").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        # The buckets are days or months in range, or the twelve month numbers, which bounds the broadcast size.
        return calendar.withColumn("unit", to_bucket(F.col("day"))).join(
            F.broadcast(totals), ["time_zone", "unit"], "left"
        )

    calendar = union_all(_build_calendar(tables, period) for period in periods)
    event_times = F.array(
        "first_seen",
        F.when(live_rule.selection.condition, F.col(live_rule.selection.column)),
    )
    live_events = tables.live.select(
        F.posexplode(event_times).alias("is_update", "time")
    ).filter(is_in_range)
    calendar = join_counts(
        calendar,
        live_events,
        lambda day: day,
        n_added=F.sum(1 - F.col("is_update")),
        n_updated=F.sum("is_update"),
    )
    calendar = join_counts(
        calendar,
        select_event_times(archive_rule).filter(is_in_range),
        lambda day: F.trunc(day, "month"),
        n_unchanged=F.count("*"),
    )
    calendar = join_counts(
        calendar, select_event_times(link_rule), F.month, n_linked=F.count("*")
    )

    rules_by_metric = {
        "n_updated": live_rule,
        "n_unchanged": archive_rule,
        "n_linked": link_rule,
    }
    statuses = (
        check_status(rule.is_violated(F.col(metric)), rule.severity).alias(rule.check)
        for metric, rule in rules_by_metric.items()
    )
    return calendar.fillna(0).select(
        "time_zone",
        "day",
        "day_start",
        "day_seconds",
        "n_added",
        *rules_by_metric,
        *statuses
    )


def _build_calendar(tables: Tables, period: Period) -> DataFrame:
    start, end = (
        day_start_epoch(F.date_add("day", day_offset), period.time_zone)
        for day_offset in (0, 1)
    )
    days = period.days(tables.spark).select(
        F.lit(period.time_zone), "day", start, (end - start).cast("int")
    )
    return days.toDF("time_zone", "day", "day_start", "day_seconds")
