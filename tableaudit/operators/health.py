"""Health metrics for each zone and each subtree of the zone hierarchy."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.operators.hierarchy import roll_up
from tableaudit.operators.integrity import MISSING_PAYLOAD, SIGNED
from tableaudit.periods import epoch_seconds_days_before, to_epoch_seconds

# A set is active if it was last seen within this many days.
ACTIVE_DAYS = 7


def score_zones(
    zones: DataFrame,
    classified_sets: DataFrame,
    as_of: datetime,
    active_days: int = ACTIVE_DAYS,
) -> DataFrame:
    """Return one row per zone that is monitored or has sets, given the output of ``classify_sets``.

    ``status`` is the first match of: UNKNOWN (not monitored), EMPTY, BROKEN (a set is missing its payload),
    STALE or OK. Timestamps after ``as_of`` are treated as clock errors and do not count towards freshness.
    """
    valid_last_seen = F.when(
        F.col("last_seen") <= to_epoch_seconds(as_of), F.col("last_seen")
    )
    zone_stats = (
        classified_sets.filter(F.col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("n_sets"),
            F.count_if(F.col("outcome") == MISSING_PAYLOAD).alias("n_missing"),
            F.count_if(F.col("outcome") == SIGNED).alias("n_signed"),
            F.max(valid_last_seen).alias("last_seen"),
        )
    )
    monitored = zones.select(
        F.col("id").alias("zone_id"), "name", F.lit(True).alias("is_monitored")
    )
    status = (
        F.when(F.col("is_monitored").isNull(), "UNKNOWN")
        .when(F.col("n_sets") == 0, "EMPTY")
        .when(F.col("n_missing") > 0, "BROKEN")
        .when(F.col("last_seen") > epoch_seconds_days_before(as_of, active_days), "OK")
        .otherwise("STALE")
    )
    joined = monitored.join(zone_stats, "zone_id", "full").fillna(
        0, ["n_sets", "n_missing", "n_signed"]
    )
    return joined.withColumn("status", status).drop("is_monitored")


def compute_subtree_counts(
    zones: DataFrame, live: DataFrame, as_of: datetime, active_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Return each zone's root, depth and subtree counts of zones, live sets and active sets, including its own."""
    is_active = F.col("last_seen") > epoch_seconds_days_before(as_of, active_days)
    direct_counts = live.groupBy(F.col("zone_id").alias("id")).agg(
        F.count("*").alias("n_sets"), F.count_if(is_active).alias("n_active")
    )
    nodes = zones.select("id", "parent_id", F.lit(1).cast("long").alias("n_zones"))
    node_counts = nodes.join(direct_counts, "id", "left").fillna(
        0, ["n_sets", "n_active"]
    )
    return roll_up(node_counts, ["n_zones", "n_sets", "n_active"]).withColumnRenamed(
        "id", "zone_id"
    )
