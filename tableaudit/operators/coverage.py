"""Crawler coverage metrics: output per run, distinct zones polled and polling frequency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE, epoch_to_date, epoch_to_month
from tableaudit.functions.status import PASS, WARN
from tableaudit.operators.activity import fill_calendar
from tableaudit.operators.filters import filter_period
from tableaudit.operators.intervals import count_in_intervals
from tableaudit.operators.ordered import EPOCH_BITS, aggregate_preceding_rows
from tableaudit.operators.skew import find_skewed_values, lookup_join
from tableaudit.periods import Period
from tableaudit.sources.workspace import materialize
from tableaudit.spec import DNS_STORE, AuditSpec

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def summarize_crawl_output(
    runs_df: DataFrame,
    sets_df: DataFrame,
    links_df: DataFrame,
    stats_df: DataFrame,
    spec: AuditSpec = DNS_STORE,
) -> DataFrame:
    """For each crawler run, count the sets and sightings in its time range and the stats rows with its id.

    A run that found new sets but wrote no rows to one of the stats tables gets a WARN status.
    """
    events = {
        "n_sets": sets_df.select("first_seen"),
        "n_sightings": links_df.select("seen"),
    }
    event_counts_df = count_in_intervals(
        runs_df, F.col("started") - 1, F.col("ended"), events
    )
    stats_counts_df = (
        stats_df.filter(F.col("id").isNotNull())
        .groupBy("crawl_id")
        .agg(
            F.count("*").alias("n_stat_rows"),
            F.count_distinct("table_name").alias("n_stats_tables"),
        )
    )
    status = (
        F.when(F.col("started").isNull() | F.col("ended").isNull(), "UNFINISHED")
        .when((F.col("n_sets") > 0) & (F.col("n_stats_tables") < len(spec.stats)), WARN)
        .otherwise(PASS)
    )
    return (
        event_counts_df.withColumnRenamed("id", "crawl_id")
        .join(stats_counts_df, "crawl_id", "left")
        .fillna(0, ["n_stat_rows", "n_stats_tables"])
        .select(
            "crawl_id", *events, "n_stat_rows", "n_stats_tables", status.alias("status")
        )
    )


def estimate_polled_zones(
    stats_df: DataFrame, period: Period, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the distinct zones polled in rolling windows of ``window_days`` ending on each day of ``period``.

    One HyperLogLog sketch is built per day. Longer windows merge the daily sketches without rescanning the rows.
    """
    polls_df = filter_period(
        stats_df, "seen", period.with_lead_in(max(window_days) - 1)
    ).filter(F.col("zone_id").isNotNull())
    sketches_df = polls_df.groupBy(
        epoch_to_date("seen", period.time_zone).alias("polled_on")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("zone_id", SKETCH_BITS).alias("sketch"),
    )
    age = F.col("age")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")))
        ).alias(f"zones_{days}d")
        for days in window_days
    )
    merged_df = (
        sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("polled_on", age).alias("day"))
        .agg(F.sum(F.when(age == 0, F.col("n_rows"))).alias("n_rows"), *estimates)
    )
    return fill_calendar(period.days(stats_df.sparkSession), merged_df)


def compute_sighting_gaps(links_df: DataFrame) -> DataFrame:
    """Return ``seen`` and the ``gap`` in seconds since the previous sighting for each distinct repeat sighting.

    Non-skewed sets are sorted with a single shuffle. Sets with too many sightings for one task are partitioned
    into time blocks instead, which scales to any number of skewed sets.
    """
    sightings_df = links_df.select("set_id", "seen").dropna()
    hot_keys_df = materialize(
        find_skewed_values(sightings_df.select("set_id")), "hot-sets"
    )
    previous_seen = (
        F.lag("seen").over(Window.partitionBy("set_id").orderBy("seen")).alias("before")
    )
    if hot_keys_df.isEmpty():
        lagged_df = sightings_df.select("*", previous_seen)
    else:
        flagged_df = lookup_join(sightings_df, hot_keys_df, "set_id")
        is_hot = F.col("slices").isNotNull()
        non_skewed_df = flagged_df.filter(~is_hot).select(
            "set_id", "seen", previous_seen
        )
        skewed_df = flagged_df.filter(is_hot).select("set_id", "seen").distinct()
        lagged_df = non_skewed_df.unionByName(
            aggregate_preceding_rows(
                skewed_df, "seen", F.max, {"before": "seen"}, ["set_id"], EPOCH_BITS
            )
        )
    return lagged_df.select(
        "set_id", "seen", (F.col("seen") - F.col("before")).alias("gap")
    ).filter(F.col("gap") > 0)


def estimate_gap_quantiles(
    gaps_df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Return the exact count, exact maximum and approximate percentiles of gaps, by the month they ended in."""
    estimates = F.percentile_approx(
        "gap", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return gaps_df.groupBy(epoch_to_month("seen", time_zone).alias("month")).agg(
        F.count("*").alias("n_gaps"),
        F.max("gap").alias("max_gap"),
        *(
            estimates[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )
